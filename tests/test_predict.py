"""Learned jobs: held-out quality beats a constant guess; outputs are
well-formed and cover the tasks they promise."""

import os

import pytest
from pyspark.sql import functions as F

from storeworks.operators import matching
from storeworks.sources.tables import load_db


def _db(spark):
    return load_db(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_best_assignment_is_a_maximum_matching(spark):
    db = _db(spark)
    pairs = matching.best_assignment(db).toPandas()
    cands = matching.match_candidates(db).toPandas()
    assert set(map(tuple, pairs.values)) <= set(map(tuple, cands.values))
    assert pairs["task_id"].is_unique and pairs["specialist_id"].is_unique
    # Groups are complete bipartite graphs: the maximum is the sum of min sizes.
    tasks = matching.open_tasks_with_need(db).where(F.col("region").isNotNull()).toPandas()
    specs = matching.eligible_specialists(db).where(F.col("region").isNotNull()).toPandas()
    nt = tasks.groupby(["specialization_id", "region"]).size()
    ns = specs.groupby(["specialization_id", "region"]).size()
    expected = sum(min(n, ns.get(k, 0)) for k, n in nt.items())
    assert len(pairs) == expected
