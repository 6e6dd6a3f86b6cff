"""Consecutive numbers and running sums do not depend on how rows are split."""

import datetime as dt
import random

import pytest

from storeworks.functions.sequence import earlier_sums, ordered_sequence

AT = dt.datetime(2026, 7, 1, 12)


@pytest.mark.parametrize("share", [0.0, 0.9, 1.0])
@pytest.mark.parametrize("hot", [AT, None])
def test_one_dominant_value_is_numbered_in_full_order(spark, share, hot):
    r = random.Random(5)
    rows = [(hot if r.random() < share else AT + dt.timedelta(seconds=r.randint(-500, 500)), i) for i in range(3000)]
    r.shuffle(rows)
    expected = {i: n for n, (_, i) in enumerate(sorted(rows, key=lambda x: (x[0] is None, x[0] or AT, x[1])), 11)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 7, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            frame = spark.createDataFrame(rows, "at timestamp_ntz, id long").repartition(parts)
            assert {x.id: x.n for x in ordered_sequence(frame, ["at", "id"], "n", start=10).collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_numbering_an_empty_table(spark):
    assert ordered_sequence(spark.createDataFrame([], "a string, id long"), ["a"]).columns == ["a", "id", "seq"]


def test_earlier_sums_of_a_group_in_many_parts(spark):
    """One group holds most rows, another has a null key."""
    rows = [(1 if i % 10 else None, i * 7 % 1000, i % 5) for i in range(1000)]
    df = spark.createDataFrame(rows, "g long, at long, n long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["at"]: r["n"] for r in earlier_sums(df, ["g"], ["at"], ["n"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    so_far = {}
    for g, at, n in sorted(rows, key=lambda r: r[1]):
        assert got[at] == so_far.get(g, 0)
        so_far[g] = so_far.get(g, 0) + n
