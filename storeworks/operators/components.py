"""Connected components of a link table by alternating star rounds.

Every round replaces links by links to the smallest neighbour, so chains of
any length shrink geometrically and the number of links never grows.  Rounds
run until no link changes; there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one of them.

    ``large``: move only neighbours above the node; otherwise move the node
    and its neighbours below it.  ``links`` holds (a, b) with a > b.
    """
    if large:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select("a", "b")
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one orderable type, one row per link; null
    ends and self-links are ignored, repeated links count once.  Returns
    ``node`` and ``component`` (the smallest node reachable), one row per node
    with at least one link; an empty link table gives an empty result.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    state = cut_lineage(links.where(x != y)
                        .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())

    def digest(df):
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                            F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())

    before = digest(state)
    while before[0]:
        state = cut_lineage(_star(_star(state, large=True), large=False))
        after = digest(state)
        if after == before:
            break
        before = after
    return (state.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(state.select("b", "b").distinct()))
