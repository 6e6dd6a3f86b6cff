"""Lifecycle changes in bulk.

A user changes one task per click.  Here each change type takes a
table of commands and judges all of them against the tables as they were
before the batch (a *guarded update*): join commands to their target and
actor, test the guards in a fixed order, keep one valid command per target,
and rewrite the target rows with a left join.  The first reason that applies
is reported: ``unknown_target``, ``wrong_actor``, ``wrong_status``,
``invalid_payload``, ``candidate_exists``, ``superseded``.

``apply_task_commands`` instead replays a mixed batch in time order per task,
each command seeing the effect of the earlier accepted ones.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_blank, norm_region, ntz_micros
from ..functions.sequence import ordered_sequence
from ..sources.schema import RECRUITMENT_REQUESTS, SERVICE_TASKS
from ..sources.tables import Db
from .ingest import fill_defaults

# Status a task must have for each change, and the status it moves to.
TASK_CHANGES = {
    "edit": (("new", "in_progress", "completed"), None),
    "send": (("new",), "in_progress"),
    "assign": (("in_progress",), "completed"),
    "close": (("completed",), "closed"),
    "cancel": (("new", "in_progress"), "cancelled"),
}
STORE_ROLE_KINDS = ("create", "edit", "send", "cancel")
EDIT_FIELDS = ["title", "description", "date_start", "date_end", "executor_requirements"]


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in rules:
        hit = F.coalesce(cond, F.lit(False))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr


def _fails(cond: Column) -> Column:
    """True unless ``cond`` holds; a NULL (missing actor, status) fails."""
    return ~F.coalesce(cond, F.lit(False))


def bad_payload(title: Column, start: Column, end: Column) -> Column:
    """Task fields a store manager may not submit: blank or overlong title,
    missing dates, or an end before the start."""
    return (is_blank(title) | (F.char_length(F.rtrim(title)) > 300)
            | start.isNull() | end.isNull() | (end < start))


def task_context(db: Db, commands: DataFrame) -> DataFrame:
    """The commanded tasks with the time of their latest dated log row
    (``last_logged``).

    Commands concern few of all tasks, so tasks and log are cut down to the
    ``task_id`` values of ``commands`` before anything is grouped or joined.
    """
    asked = commands.select("task_id").distinct()
    last = (db.task_status_history.where(F.col("changed_at").isNotNull()).join(asked, "task_id", "left_semi")
            .groupBy("task_id").agg(F.max("changed_at").alias("last_logged")))
    known = db.service_tasks.join(asked.select(F.col("task_id").alias("id")), "id", "left_semi")
    t = known.select(
        F.col("id").alias("task_id"), F.lit(True).alias("_exists"),
        F.col("status").alias("task_status"), F.col("store_id").alias("task_store"),
        F.col("title").alias("task_title"), F.col("date_start").alias("task_start"),
        F.col("date_end").alias("task_end"), F.col("created_by").alias("task_creator"))
    return t.join(last, "task_id", "left")


def _actors(db: Db) -> DataFrame:
    return db.users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                           F.col("store_id").alias("actor_store"))


def judge_task_commands(db: Db, kind: str, commands: DataFrame | None = None) -> DataFrame:
    """Judge commands of one kind against the tables before the batch.

    Returns the commands with ``outcome`` and ``reason``, the task's
    previous status (``task_status``) and all command columns.
    """
    cmds = (commands if commands is not None else db.task_commands).where(F.col("kind") == kind)
    allowed, _ = TASK_CHANGES[kind]
    j = cmds.join(task_context(db, cmds), "task_id", "left").join(_actors(db), "actor_id", "left")
    if kind == "assign":
        sp = db.specialists.select(F.col("id").alias("_sp"))
        j = j.join(sp, F.col("specialist_id") == F.col("_sp"), "left")
    if kind in STORE_ROLE_KINDS:
        actor_ok = (F.col("actor_role") == "store_manager") & (F.col("actor_store") == F.col("task_store"))
    else:
        actor_ok = F.col("actor_role") == "office_manager"
    stale = F.col("at").isNull() | (F.col("at") < F.col("last_logged"))
    if kind == "edit":
        payload = stale | bad_payload(F.col("title"), F.col("date_start"), F.col("date_end"))
    elif kind == "send":
        not_ready = (is_blank("task_title") | F.col("task_store").isNull() | F.col("task_start").isNull()
                     | F.col("task_end").isNull() | F.col("task_creator").isNull())
        payload = stale | not_ready
    elif kind == "assign":
        payload = stale | F.col("specialist_id").isNull() | F.col("_sp").isNull()
    else:
        payload = stale
    reason = _first_reason([
        ("unknown_target", F.col("_exists").isNull()),
        ("wrong_actor", _fails(actor_ok)),
        ("wrong_status", _fails(F.col("task_status").isin(*allowed))),
        ("invalid_payload", payload),
    ])
    j = j.withColumn("reason", reason)
    order = [F.col("at").desc(), F.col("cmd_id").desc()] if kind == "edit" else ["at", "cmd_id"]
    w = Window.partitionBy("task_id").orderBy(*order)
    valid = j.where(F.col("reason").isNull()).withColumn("_rank", F.row_number().over(w))
    judged = (valid.withColumn("reason", F.when(F.col("_rank") > 1, F.lit("superseded")))
              .drop("_rank")
              .unionByName(j.where(F.col("reason").isNotNull())))
    return judged.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted"))
                             .otherwise(F.lit("rejected")))


def apply_task_change(db: Db, kind: str, judged: DataFrame) -> DataFrame:
    """The task table after the accepted commands of one kind."""
    won = judged.where(F.col("outcome") == "accepted")
    sets: dict[str, Column] = {"updated_at": F.col("at")}
    if kind == "edit":
        sets.update({c: F.col(c) for c in EDIT_FIELDS})
    else:
        sets["status"] = F.lit(TASK_CHANGES[kind][1])
    if kind == "send":
        sets["sent_to_office_at"] = F.col("at")
    elif kind == "assign":
        sets.update({"assigned_specialist_id": F.col("specialist_id"), "assigned_by": F.col("actor_id"),
                     "assigned_at": F.col("at")})
    elif kind == "close":
        sets.update({"closed_by": F.col("actor_id"), "closed_at": F.col("at")})
    elif kind == "cancel":
        sets.update({"cancelled_by": F.col("actor_id"), "cancelled_at": F.col("at"),
                     "cancel_reason": F.col("cancel_reason")})
    changes = won.select(F.col("task_id").alias("_tid"),
                         *[v.alias(f"_new_{k}") for k, v in sets.items()])
    t = db.service_tasks.join(changes, F.col("id") == F.col("_tid"), "left")
    hit = F.col("_tid").isNotNull()
    return t.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(dtype).alias(c)
                      if c in sets else F.col(c) for c, dtype in SERVICE_TASKS.columns])


def judge_creates(db: Db, commands: DataFrame | None = None) -> DataFrame:
    """Create commands with outcome, reason and, when accepted, new task ids
    above the largest task id in (at, cmd_id) order."""
    cmds = (commands if commands is not None else db.task_commands).where(F.col("kind") == "create")
    stores = db.stores.select(F.col("id").alias("_store"))
    j = (cmds.join(_actors(db), "actor_id", "left")
         .join(stores, F.col("actor_store") == F.col("_store"), "left"))
    reason = _first_reason([
        ("wrong_actor", (F.col("actor_role") != "store_manager") | F.col("actor_role").isNull()
         | F.col("_store").isNull()),
        ("invalid_payload", F.col("at").isNull()
         | bad_payload(F.col("title"), F.col("date_start"), F.col("date_end"))),
    ])
    j = j.withColumn("reason", reason)
    start = db.service_tasks.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    ok = ordered_sequence(j.where(F.col("reason").isNull()), ["at", "cmd_id"], name="new_id",
                          start=start)
    bad = j.where(F.col("reason").isNotNull()).withColumn("new_id", F.lit(None).cast("long"))
    return ok.unionByName(bad).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def create_tasks(db: Db, commands: DataFrame | None = None):
    """Returns (results, the new task rows, the new log rows)."""
    j = judge_creates(db, commands)
    accepted = F.col("outcome") == "accepted"
    results = j.select("cmd_id", "outcome", "reason",
                       F.col("new_id").alias("task_id"),
                       F.when(accepted, F.col("actor_store")).alias("store_id"),
                       F.when(accepted, F.lit("new")).alias("status"))
    won = j.where(accepted)
    rows = fill_defaults(won.select(
        F.col("new_id").alias("id"), *EDIT_FIELDS, F.col("actor_store").alias("store_id"),
        F.lit("new").alias("status"), F.col("actor_id").alias("created_by"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at")), SERVICE_TASKS)
    return results, rows, append_history(db, {"create": j})


HISTORY_COLUMNS = ["id", "cmd_id", "task_id", "old_status", "new_status", "changed_by", "comment",
                   "changed_at"]


def history_rows(judged_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Log rows (without ids) for the accepted status changes."""
    frames = []
    for kind, j in judged_by_kind.items():
        won = j.where(F.col("outcome") == "accepted")
        if kind == "create":
            frames.append(won.select("cmd_id", F.col("new_id").alias("task_id"),
                                     F.lit(None).cast("string").alias("old_status"),
                                     F.lit("new").alias("new_status"),
                                     F.col("actor_id").alias("changed_by"),
                                     F.lit(None).cast("string").alias("comment"),
                                     F.col("at").alias("changed_at")))
        elif kind != "edit":
            frames.append(won.select("cmd_id", "task_id", F.col("task_status").alias("old_status"),
                                     F.lit(TASK_CHANGES[kind][1]).alias("new_status"),
                                     F.col("actor_id").alias("changed_by"), "comment",
                                     F.col("at").alias("changed_at")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def append_history(db: Db, judged_by_kind: dict[str, DataFrame]) -> DataFrame:
    """New log rows with ids consecutive above the largest log id, in
    (at, cmd_id) order; earlier rows are never rewritten."""
    rows = history_rows(judged_by_kind)
    start = db.task_status_history.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return ordered_sequence(rows, ["changed_at", "cmd_id"], name="id", start=start).select(*HISTORY_COLUMNS)


def judge_all_kinds(db: Db, commands: DataFrame | None = None) -> dict[str, DataFrame]:
    out = {"create": judge_creates(db, commands)}
    for kind in ("send", "assign", "close", "cancel"):
        out[kind] = judge_task_commands(db, kind, commands)
    return out


# ------------------------------------------------------------ recruitment

def judge_open_requests(db: Db, commands: DataFrame | None = None) -> DataFrame:
    cmds = (commands if commands is not None else db.request_commands).where(F.col("kind") == "open")
    t = db.service_tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("_exists"),
                                F.col("status").alias("task_status"), F.col("store_id").alias("task_store"))
    s = db.stores.select(F.col("id").alias("task_store"), F.col("region").alias("store_region"))
    trades = db.specializations.select(F.col("id").alias("_trade"))
    pool = (db.specialists
            .where((F.col("contract_status") == "active") & (F.col("is_available") == F.lit(True))
                   & F.col("region").isNotNull())
            .select(F.col("specialization_id").alias("_ps"), norm_region("region").alias("_pr"))
            .distinct())
    j = (cmds.join(t, "task_id", "left").join(s, "task_store", "left")
         .join(_actors(db), "actor_id", "left")
         .join(trades, F.col("specialization_id") == F.col("_trade"), "left")
         .join(pool, (F.col("specialization_id") == F.col("_ps"))
               & (norm_region("store_region") == F.col("_pr")), "left"))
    reason = _first_reason([
        ("unknown_target", F.col("_exists").isNull()),
        ("wrong_actor", _fails(F.col("actor_role") == "office_manager")),
        ("wrong_status", _fails(F.col("task_status") == "in_progress")),
        ("invalid_payload", F.col("at").isNull() | F.col("_trade").isNull()),
        ("candidate_exists", F.col("_ps").isNotNull()),
    ])
    j = j.withColumn("reason", reason)
    w = Window.partitionBy("task_id").orderBy("at", "cmd_id")
    valid = j.where(F.col("reason").isNull()).withColumn("_rank", F.row_number().over(w))
    valid = valid.withColumn("reason", F.when(F.col("_rank") > 1, F.lit("superseded"))).drop("_rank")
    ok = valid.where(F.col("reason").isNull())
    start = db.recruitment_requests.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    ok = ordered_sequence(ok, ["at", "cmd_id"], name="request_id_new", start=start)
    rest = (valid.where(F.col("reason").isNotNull()).unionByName(j.where(F.col("reason").isNotNull()))
            .withColumn("request_id_new", F.lit(None).cast("long")))
    return ok.unionByName(rest).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def open_requests(db: Db, commands: DataFrame | None = None):
    """Returns (results, the new request rows)."""
    j = judge_open_requests(db, commands)
    results = j.select("cmd_id", "task_id", "outcome", "reason",
                       F.col("request_id_new").alias("request_id"))
    rows = fill_defaults(
        j.where(F.col("outcome") == "accepted").select(
            F.col("request_id_new").alias("id"), "task_id", "specialization_id",
            F.col("store_region").alias("region"), "deadline", "requirements",
            F.lit("new").alias("status"), F.col("actor_id").alias("created_by"),
            F.col("at").alias("created_at")),
        RECRUITMENT_REQUESTS)
    return results, rows


def advance_requests(db: Db, commands: DataFrame | None = None):
    """HR accepts (``new`` -> ``in_progress``) and completes
    (``in_progress`` -> ``completed``) requests.  Returns (results,
    new_requests)."""
    cmds = (commands if commands is not None else db.request_commands).where(
        F.col("kind").isin("accept", "complete"))
    r = db.recruitment_requests.select(F.col("id").alias("request_id"), F.lit(True).alias("_exists"),
                                       F.col("status").alias("req_status"))
    sp = db.specialists.select(F.col("id").alias("_sp"))
    j = (cmds.join(r, "request_id", "left").join(_actors(db), "actor_id", "left")
         .join(sp, F.col("found_specialist_id") == F.col("_sp"), "left"))
    needed = F.when(F.col("kind") == "accept", F.lit("new")).otherwise(F.lit("in_progress"))
    reason = _first_reason([
        ("unknown_target", F.col("_exists").isNull()),
        ("wrong_actor", _fails(F.col("actor_role") == "hr_specialist")),
        ("wrong_status", _fails(F.col("req_status") == needed)),
        ("invalid_payload", (F.col("kind") == "complete") & F.col("_sp").isNull()),
    ])
    j = j.withColumn("reason", reason)
    w = Window.partitionBy("request_id", "kind").orderBy("at", "cmd_id")
    valid = j.where(F.col("reason").isNull()).withColumn("_rank", F.row_number().over(w))
    judged = (valid.withColumn("reason", F.when(F.col("_rank") > 1, F.lit("superseded"))).drop("_rank")
              .unionByName(j.where(F.col("reason").isNotNull()))
              .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted"))
                          .otherwise(F.lit("rejected"))))
    results = judged.select("cmd_id", "request_id", "outcome", "reason")
    won = judged.where(F.col("outcome") == "accepted")
    acc = won.where(F.col("kind") == "accept").select(
        F.col("request_id").alias("_a"), F.col("actor_id").alias("_assignee"))
    com = won.where(F.col("kind") == "complete").select(
        F.col("request_id").alias("_c"), F.col("found_specialist_id").alias("_found"),
        F.col("at").alias("_done"))
    req = (db.recruitment_requests.join(acc, F.col("id") == F.col("_a"), "left")
           .join(com, F.col("id") == F.col("_c"), "left"))
    cols = []
    for c, dtype in RECRUITMENT_REQUESTS.columns:
        if c == "status":
            v = (F.when(F.col("_c").isNotNull(), F.lit("completed"))
                 .when(F.col("_a").isNotNull(), F.lit("in_progress")).otherwise(F.col(c)))
        elif c == "assigned_to":
            v = F.when(F.col("_a").isNotNull(), F.col("_assignee")).otherwise(F.col(c))
        elif c == "found_specialist_id":
            v = F.when(F.col("_c").isNotNull(), F.col("_found")).otherwise(F.col(c))
        elif c == "completed_at":
            v = F.when(F.col("_c").isNotNull(), F.col("_done")).otherwise(F.col(c))
        else:
            v = F.col(c)
        cols.append(v.cast(dtype).alias(c))
    return results, req.select(*cols)


# ----------------------------------------------------- sequential replay

REPLAY_OUT = ("cmd_id long, task_id long, outcome string, reason string, status_after string, "
              "status_before string")


def _replay_rows(rows) -> list[tuple]:
    """Judge one task's commands, given in (at, cmd_id) order, each against
    the task as the earlier accepted commands left it."""
    first = rows[0]
    exists = bool(first["task_exists"]) if pd.notna(first["task_exists"]) else False
    status = first["task_status"] if exists else None
    store = first["task_store"]
    last_logged = first["last_logged_us"]
    title_blank = bool(first["task_title_blank"]) if pd.notna(first["task_title_blank"]) else True
    has_dates = bool(first["task_has_dates"]) if pd.notna(first["task_has_dates"]) else False
    has_creator = bool(first["task_has_creator"]) if pd.notna(first["task_has_creator"]) else False
    out = []
    for row in rows:
        kind = row["kind"]
        before = status
        reason = None
        at = row["at_us"]
        stale = pd.isna(at) or (pd.notna(last_logged) and at < last_logged)
        if kind not in TASK_CHANGES:
            reason = "invalid_payload"
        elif not exists:
            reason = "unknown_target"
        else:
            allowed, target = TASK_CHANGES[kind]
            if kind in STORE_ROLE_KINDS:
                actor_ok = (row["actor_role"] == "store_manager" and pd.notna(row["actor_store"])
                            and pd.notna(store) and row["actor_store"] == store)
            else:
                actor_ok = row["actor_role"] == "office_manager"
            if not actor_ok:
                reason = "wrong_actor"
            elif status not in allowed:
                reason = "wrong_status"
            elif stale:
                reason = "invalid_payload"
            elif kind == "edit" and bool(row["edit_payload_bad"]):
                reason = "invalid_payload"
            elif kind == "send" and (title_blank or pd.isna(store) or not has_dates or not has_creator):
                reason = "invalid_payload"
            elif kind == "assign" and not bool(row["specialist_known"]):
                reason = "invalid_payload"
            if reason is None:
                if kind == "edit":
                    title_blank = bool(row["cmd_title_blank"])
                    has_dates = True
                else:
                    status = target
                    last_logged = at
        out.append((row["cmd_id"], row["task_id"], "accepted" if reason is None else "rejected", reason,
                    status if exists else None, before))
    return out


def _replay_partition(batches):
    """Rows arrive clustered by task and sorted by (at, cmd_id) within a
    task, so one pass keeps only the current task's commands in memory; a
    task that spans two Arrow batches is carried over."""
    columns = ["cmd_id", "task_id", "outcome", "reason", "status_after", "status_before"]
    pending: list[dict] = []
    key = None
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            if pending and row["_key"] != key:
                out.extend(_replay_rows(pending))
                pending = []
            key = row["_key"]
            pending.append(row)
        if out:
            yield pd.DataFrame(out, columns=columns)
    if pending:
        yield pd.DataFrame(_replay_rows(pending), columns=columns)


def apply_task_commands(db: Db, commands: DataFrame | None = None, materialize=None):
    """Replay a mixed batch per task in (at, cmd_id) order.

    Creates are judged first and receive ids as in ``create_tasks``; then
    commands are hash-partitioned by task, sorted by (at, cmd_id) inside each
    partition, and replayed in one ``mapInPandas`` pass, since whether a
    command is accepted depends on all earlier accepted ones of its task.
    Only one task's commands are held at a time.  ``materialize`` (for
    example a checkpoint) is applied to the judged commands, which feed the
    results, the new tasks and the new log rows.  Returns (results,
    new_tasks, new_log_rows).
    """
    cmds = commands if commands is not None else db.task_commands
    creates = judge_creates(db, cmds)
    created = creates.where(F.col("outcome") == "accepted")
    new_rows = fill_defaults(created.select(
        F.col("new_id").alias("id"), *EDIT_FIELDS, F.col("actor_store").alias("store_id"),
        F.lit("new").alias("status"), F.col("actor_id").alias("created_by"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at")), SERVICE_TASKS)
    tasks = db.service_tasks.unionByName(new_rows)
    log_before = db.task_status_history.select("task_id", "changed_at").unionByName(
        created.select(F.col("new_id").alias("task_id"), F.col("at").alias("changed_at")))
    ctx_db = db.replace(service_tasks=tasks, task_status_history=log_before.select(
        F.lit(None).cast("long").alias("id"), "task_id", F.lit(None).cast("string").alias("old_status"),
        F.lit(None).cast("string").alias("new_status"), F.lit(None).cast("long").alias("changed_by"),
        F.lit(None).cast("string").alias("comment"), "changed_at"))
    others = cmds.where(~F.col("kind").eqNullSafe(F.lit("create")))
    ctx = task_context(ctx_db, others)
    sp = db.specialists.select(F.col("id").alias("_sp"))
    prepared = (others.join(ctx, "task_id", "left").join(_actors(db), "actor_id", "left")
                .join(sp, F.col("specialist_id") == F.col("_sp"), "left")
                .select("cmd_id", "task_id", "kind",
                        ntz_micros("at").alias("at_us"),
                        F.col("_exists").alias("task_exists"), "task_status", "task_store",
                        ntz_micros("last_logged").alias("last_logged_us"),
                        is_blank("task_title").alias("task_title_blank"),
                        (F.col("task_start").isNotNull() & F.col("task_end").isNotNull()).alias("task_has_dates"),
                        F.col("task_creator").isNotNull().alias("task_has_creator"),
                        "actor_role", "actor_store",
                        (F.col("specialist_id").isNotNull() & F.col("_sp").isNotNull()).alias("specialist_known"),
                        bad_payload(F.col("title"), F.col("date_start"), F.col("date_end")).alias("edit_payload_bad"),
                        is_blank("title").alias("cmd_title_blank")))
    # A null task id cannot be grouped with others; each such command is
    # judged alone under its own key.
    keyed = prepared.withColumn("_key", F.coalesce(F.col("task_id"), -F.col("cmd_id") - F.lit(1)))
    n_parts = int(db.service_tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = (keyed.repartition(n_parts, "_key")
              .sortWithinPartitions("_key", F.col("at_us").asc_nulls_last(), "cmd_id")
              .mapInPandas(_replay_partition, REPLAY_OUT))
    create_results = creates.select("cmd_id", F.col("new_id").alias("task_id"), "outcome", "reason",
                                    F.when(F.col("outcome") == "accepted", F.lit("new")).alias("status_after"),
                                    F.lit(None).cast("string").alias("status_before"),
                                    F.lit(True).alias("_create"))
    results = judged.withColumn("_create", F.lit(False)).unionByName(create_results)
    if materialize is not None:
        results = materialize(results)
    judged = results.where(~F.col("_create")).drop("_create")
    created = results.where(F.col("_create") & (F.col("outcome") == "accepted")).select(
        "cmd_id", F.col("task_id").alias("new_id")).join(
        cmds.select("cmd_id", "actor_id", "at"), "cmd_id", "inner")
    won = judged.where(F.col("outcome") == "accepted").join(
        others.select("cmd_id", "at", "actor_id", "specialist_id", "comment", "cancel_reason",
                      "kind", *EDIT_FIELDS), "cmd_id", "inner")
    new_tasks = _replay_updates(tasks, won)
    log_rows = (won.where(F.col("kind") != "edit")
                .select("cmd_id", "task_id", F.col("status_before").alias("old_status"),
                        F.col("status_after").alias("new_status"), F.col("actor_id").alias("changed_by"),
                        "comment", F.col("at").alias("changed_at"))
                .unionByName(created.select(
                    "cmd_id", F.col("new_id").alias("task_id"),
                    F.lit(None).cast("string").alias("old_status"), F.lit("new").alias("new_status"),
                    F.col("actor_id").alias("changed_by"), F.lit(None).cast("string").alias("comment"),
                    F.col("at").alias("changed_at"))))
    start = db.task_status_history.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    new_log = ordered_sequence(log_rows, ["changed_at", "cmd_id"], name="id",
                               start=start).select(*HISTORY_COLUMNS)
    return results.select("cmd_id", "task_id", "outcome", "reason", "status_after"), new_tasks, new_log


def _replay_updates(tasks: DataFrame, won: DataFrame) -> DataFrame:
    """Fold accepted commands into the task rows: each field takes the value
    of the last accepted command that sets it."""
    order = F.struct("at", "cmd_id")

    def last(kind_cond: Column, value: Column) -> Column:
        return F.max_by(F.when(kind_cond, F.struct(value.alias("v"))), F.when(kind_cond, order))

    k = F.col("kind")
    agg = won.groupBy("task_id").agg(
        F.max_by("status_after", order).alias("u_status"),
        F.max("at").alias("u_updated_at"),
        last(k == "send", F.col("at")).alias("u_sent"),
        last(k == "assign", F.struct("specialist_id", "actor_id", "at")).alias("u_assign"),
        last(k == "close", F.struct("actor_id", "at")).alias("u_close"),
        last(k == "cancel", F.struct("actor_id", "at", "cancel_reason")).alias("u_cancel"),
        last(k == "edit", F.struct(*EDIT_FIELDS)).alias("u_edit"),
    )
    t = tasks.join(agg, F.col("id") == F.col("task_id"), "left")

    def pick(new: Column, old: str) -> Column:
        return F.when(new.isNotNull(), new).otherwise(F.col(old))

    mapping = {
        "status": F.when(F.col("task_id").isNotNull(), F.col("u_status")).otherwise(F.col("status")),
        "updated_at": pick(F.col("u_updated_at"), "updated_at"),
        "sent_to_office_at": pick(F.col("u_sent.v"), "sent_to_office_at"),
        "assigned_specialist_id": F.when(F.col("u_assign").isNotNull(), F.col("u_assign.v.specialist_id")).otherwise(F.col("assigned_specialist_id")),
        "assigned_by": F.when(F.col("u_assign").isNotNull(), F.col("u_assign.v.actor_id")).otherwise(F.col("assigned_by")),
        "assigned_at": F.when(F.col("u_assign").isNotNull(), F.col("u_assign.v.at")).otherwise(F.col("assigned_at")),
        "closed_by": F.when(F.col("u_close").isNotNull(), F.col("u_close.v.actor_id")).otherwise(F.col("closed_by")),
        "closed_at": F.when(F.col("u_close").isNotNull(), F.col("u_close.v.at")).otherwise(F.col("closed_at")),
        "cancelled_by": F.when(F.col("u_cancel").isNotNull(), F.col("u_cancel.v.actor_id")).otherwise(F.col("cancelled_by")),
        "cancelled_at": F.when(F.col("u_cancel").isNotNull(), F.col("u_cancel.v.at")).otherwise(F.col("cancelled_at")),
        "cancel_reason": F.when(F.col("u_cancel").isNotNull(), F.col("u_cancel.v.cancel_reason")).otherwise(F.col("cancel_reason")),
    }
    for c in EDIT_FIELDS:
        mapping[c] = F.when(F.col("u_edit").isNotNull(), F.col(f"u_edit.v.{c}")).otherwise(F.col(c))
    return t.select(*[(mapping[c] if c in mapping else F.col(c)).cast(dtype).alias(c)
                      for c, dtype in SERVICE_TASKS.columns])
