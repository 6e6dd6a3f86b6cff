"""Bulk lifecycle commands: a plain sequential replay over the collected
tables is the reference for the distributed replay."""

import os

import pandas as pd
import pytest

from storeworks.operators import lifecycle
from storeworks.sources.tables import load_db

ALLOWED = {"edit": {"new", "in_progress", "completed"}, "send": {"new"}, "assign": {"in_progress"},
           "close": {"completed"}, "cancel": {"new", "in_progress"}}
TARGET = {"send": "in_progress", "assign": "completed", "close": "closed", "cancel": "cancelled"}


def _blank(s):
    return s is None or (isinstance(s, float) and pd.isna(s)) or str(s).strip(" \t\n\r\f\x0b") == ""


def _na(v):
    return v is None or (not isinstance(v, str) and pd.isna(v))


def _bad_payload(r):
    return (_blank(r["title"]) or len(str(r["title"]).rstrip(" ")) > 300 or _na(r["date_start"])
            or _na(r["date_end"]) or r["date_end"] < r["date_start"])


def brute_force_replay(db):
    tasks = {int(r["id"]): dict(r) for r in db.service_tasks.toPandas().to_dict("records")}
    users = {int(r["id"]): r for r in db.users.toPandas().to_dict("records")}
    store_ids = set(db.stores.toPandas()["id"].dropna().astype(int))
    specialists = set(db.specialists.toPandas()["id"].dropna().astype(int))
    log = db.task_status_history.toPandas()
    last = log.dropna(subset=["changed_at"]).groupby("task_id")["changed_at"].max().to_dict()
    cmds = db.task_commands.toPandas()
    out = {}
    creates = cmds[cmds["kind"] == "create"]
    ok = []
    for r in creates.to_dict("records"):
        u = users.get(r["actor_id"])
        if u is None or u["role"] != "store_manager" or _na(u["store_id"]) or int(u["store_id"]) not in store_ids:
            out[r["cmd_id"]] = ("rejected", "wrong_actor", None)
        elif _na(r["at"]) or _bad_payload(r):
            out[r["cmd_id"]] = ("rejected", "invalid_payload", None)
        else:
            ok.append(r)
    next_id = max(tasks) if tasks else 0
    for r in sorted(ok, key=lambda r: (r["at"], r["cmd_id"])):
        next_id += 1
        u = users[r["actor_id"]]
        tasks[next_id] = {"id": next_id, "status": "new", "store_id": u["store_id"], "title": r["title"],
                          "date_start": r["date_start"], "date_end": r["date_end"],
                          "created_by": r["actor_id"]}
        last[next_id] = r["at"]
        out[r["cmd_id"]] = ("accepted", None, next_id, "new")
    rest = cmds[cmds["kind"] != "create"].copy()
    rest["_at"] = rest["at"].fillna(pd.Timestamp.max)
    for r in rest.sort_values(["_at", "cmd_id"]).to_dict("records"):
        kind, tid = r["kind"], (None if _na(r["task_id"]) else int(r["task_id"]))
        t = tasks.get(tid)
        reason = None
        if kind not in ALLOWED:
            reason = "invalid_payload"
        elif t is None:
            reason = "unknown_target"
        else:
            u = users.get(r["actor_id"])
            role = None if u is None else u["role"]
            if kind in ("assign", "close"):
                actor_ok = role == "office_manager"
            else:
                actor_ok = (role == "store_manager" and not _na(u["store_id"]) and not _na(t["store_id"])
                            and int(u["store_id"]) == int(t["store_id"]))
            stale = _na(r["at"]) or (tid in last and not _na(last[tid]) and r["at"] < last[tid])
            if not actor_ok:
                reason = "wrong_actor"
            elif t["status"] not in ALLOWED[kind]:
                reason = "wrong_status"
            elif stale:
                reason = "invalid_payload"
            elif kind == "edit" and _bad_payload(r):
                reason = "invalid_payload"
            elif kind == "send" and (_blank(t["title"]) or _na(t["store_id"]) or _na(t["date_start"])
                                     or _na(t["date_end"]) or _na(t["created_by"])):
                reason = "invalid_payload"
            elif kind == "assign" and (_na(r["specialist_id"]) or int(r["specialist_id"]) not in specialists):
                reason = "invalid_payload"
        if reason is None:
            if kind == "edit":
                for c in ("title", "date_start", "date_end"):
                    t[c] = r[c]
            else:
                t["status"] = TARGET[kind]
                last[tid] = r["at"]
        out[r["cmd_id"]] = ("accepted" if reason is None else "rejected", reason, tid,
                            None if t is None else t["status"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential_brute_force(spark, folder):
    db = load_db(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    results, new_tasks, new_log = lifecycle.apply_task_commands(db)
    got = {r["cmd_id"]: r for r in results.collect()}
    expected = brute_force_replay(db)
    assert set(got) == set(expected)
    for cmd_id, exp in expected.items():
        r = got[cmd_id]
        assert (r["outcome"], r["reason"]) == exp[:2], (cmd_id, r, exp)
        if len(exp) > 3:
            assert r["status_after"] == exp[3], (cmd_id, r, exp)
    # The new log has consecutive ids above the old maximum, one per status change.
    ids = sorted(r["id"] for r in new_log.select("id").collect())
    old_max = db.task_status_history.agg({"id": "max"}).collect()[0][0]
    assert ids == list(range(old_max + 1, old_max + 1 + len(ids)))
    n_changes = sum(1 for r in got.values() if r["outcome"] == "accepted") - sum(
        1 for c, r in got.items() if r["outcome"] == "accepted"
        and c in set(db.task_commands.where("kind = 'edit'").toPandas()["cmd_id"]))
    assert len(ids) == n_changes
    # Every task keeps exactly one row.
    assert new_tasks.count() == new_tasks.select("id").distinct().count()


def test_every_command_judged_once(spark, sf001):
    db = load_db(spark, sf001)
    for kind in ("edit", "send", "assign", "close", "cancel"):
        judged = lifecycle.judge_task_commands(db, kind).select("cmd_id")
        n_cmds = db.task_commands.where(f"kind = '{kind}'").count()
        assert judged.count() == n_cmds == judged.distinct().count()


def test_append_history_numbers_rows_after_existing_log(spark, sf001):
    db = load_db(spark, sf001)
    rows = lifecycle.append_history(db, lifecycle.judge_all_kinds(db)).toPandas()
    old_max = db.task_status_history.agg({"id": "max"}).collect()[0][0]
    assert sorted(rows["id"]) == list(range(old_max + 1, old_max + 1 + len(rows)))
    ordered = rows.sort_values("id")
    keys = list(zip(ordered["changed_at"], ordered["cmd_id"]))
    assert keys == sorted(keys)
