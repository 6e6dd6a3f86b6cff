"""Sketches, graph jobs and similarity search against exact brute force on
small tables."""

import os
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from storeworks.plans import catalog

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("service_tasks", "stores", "task_needs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{_dir(folder)}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_specialists_within_five_percent(spark, folder):
    got = {r["region"]: r for r in catalog.approx_distinct_specialists(spark, _dir(folder)).collect()}
    exact = _duck(folder, r"""
        SELECT lower(regexp_replace(s.region, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS region,
               count(*), count(DISTINCT t.assigned_specialist_id)
        FROM service_tasks t JOIN stores s ON s.id = t.store_id
        WHERE t.status IN ('completed', 'closed') GROUP BY 1""")
    assert len(got) == len(exact)
    for region, n, d in exact:
        assert got[region]["n_tasks"] == n
        assert abs(got[region]["n_specialists_est"] - d) <= 0.05 * d + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_lead_time_quantiles_within_tolerance(spark, folder):
    got = {r["specialization_id"]: r for r in catalog.approx_lead_time_quantiles(spark, _dir(folder)).collect()}
    rows = _duck(folder, """
        SELECT DISTINCT t.id, n.specialization_id,
               (epoch_us(t.assigned_at) - epoch_us(t.sent_to_office_at)) / 3600000000.0
        FROM service_tasks t JOIN task_needs n ON n.task_id = t.id
        WHERE t.sent_to_office_at IS NOT NULL AND t.assigned_at IS NOT NULL
          AND t.assigned_at >= t.sent_to_office_at""")
    by_trade = {}
    for _, z, h in rows:
        by_trade.setdefault(z, []).append(h)
    assert set(got) == set(by_trade)
    for z, vals in by_trade.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        assert got[z]["n"] == n
        for p, name in ((0.5, "p50_est"), (0.9, "p90_est"), (0.99, "p99_est")):
            rank = max(int(np.ceil(p * n)), 1)
            exact = vals[rank - 1]
            est = got[z][name]
            est_rank = np.searchsorted(vals, est, side="right")
            assert abs(est - exact) <= 0.05 * abs(exact) or abs(est_rank - rank) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_stores_bounds(spark, folder):
    got = {r["store_id"]: r["share_est"] for r in catalog.frequent_stores(spark, _dir(folder)).collect()}
    exact = dict(_duck(folder, """
        SELECT store_id, count(*) / (SELECT count(*) FROM service_tasks)::DOUBLE
        FROM service_tasks WHERE store_id IS NOT NULL GROUP BY 1"""))
    for store, share in exact.items():
        if share >= 0.01:
            assert store in got
    for store, est in got.items():
        assert exact[store] >= 0.009
        assert abs(est - exact[store]) <= 0.1 * exact[store]


def _edges(folder):
    return _duck(folder, """SELECT DISTINCT store_id, assigned_specialist_id FROM service_tasks
                            WHERE store_id IS NOT NULL AND assigned_specialist_id IS NOT NULL""")


@pytest.mark.parametrize("folder", FOLDERS)
def test_clusters_match_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for store, spec in _edges(folder):
        parent.setdefault(store, store)
        if spec in first:
            a, b = find(store), find(first[spec])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[spec] = store
    comp = {}
    for s in parent:
        comp.setdefault(find(s), []).append(s)
    expected = {s: (min(m), len(m)) for m in comp.values() for s in m}
    got = {r["store_id"]: (r["cluster_id"], r["cluster_size"])
           for r in catalog.store_service_clusters(spark, _dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_pagerank_matches_dense_power_iteration(spark, folder):
    edges = _edges(folder)
    stores = sorted({s for s, _ in edges})
    idx = {s: i for i, s in enumerate(stores)}
    by_spec = {}
    for s, p in edges:
        by_spec.setdefault(p, []).append(idx[s])
    n = len(stores)
    w = np.zeros((n, n))
    for members in by_spec.values():
        for a, b in combinations(members, 2):
            w[a, b] += 1
            w[b, a] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        nr = 0.15 / n + 0.85 * (w.T @ share + r[out == 0].sum() / n)
        if np.abs(nr - r).max() < 1e-14:
            r = nr
            break
        r = nr
    got = {row["store_id"]: row["rank"] for row in catalog.store_backlog_ranks(spark, _dir(folder)).collect()}
    assert set(got) == set(stores)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for s in stores:
        assert abs(got[s] - r[idx[s]]) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates_recall_and_precision(spark, folder):
    rows = _duck(folder, """SELECT id, store_id, epoch_us(created_at), description FROM service_tasks
                            WHERE description IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL""")
    tasks = []
    for tid, store, us, text in rows:
        words = {w for w in re.split(r"[^\w]|_", text.lower()) if w}
        if len(words) >= 5:
            tasks.append((tid, store, us, words))
    by_store = {}
    for t in tasks:
        by_store.setdefault(t[1], []).append(t)
    truth = set()
    for members in by_store.values():
        members.sort(key=lambda t: t[2])
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if b[2] - a[2] > 14 * 86_400_000_000:
                    break
                if len(a[3] & b[3]) / len(a[3] | b[3]) >= 0.8:
                    truth.add((min(a[0], b[0]), max(a[0], b[0])))
    got = catalog.near_duplicate_tasks(spark, _dir(folder)).collect()
    found = {(r["task_a"], r["task_b"]) for r in got}
    assert all(r["similarity"] >= 0.7 for r in got)
    assert len(found & truth) >= 0.9 * len(truth)
