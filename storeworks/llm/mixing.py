"""Mix sources to target weights by a low-discrepancy schedule.

The multiples of the golden ratio, taken modulo one, spread evenly over the unit
interval at every length.  Mapped through the sources' cumulative shares, they
say which source each slot of the mix draws from, so every stretch of the mix is
close to the target weights.  A source's documents are shuffled, laid end to end
as often as needed and cut into blocks of equal numbers of words; the k-th slot
of a source holds its k-th block.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0x9E3779B97F4A7C15  # 2^64 divided by the golden ratio
#: Words in a block of a large source, and blocks of a small one.
BLOCK, LEAST_BLOCKS = 2048, 8


def measured(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Documents as (row, id, source, size): a number of their own, and their words.

    Null texts have no words.  The table is written, so ``row`` stays the same.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                   F.col(source_col).alias("source"), size.alias("size")))


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """How many words to take from each source.

    ``share`` of all words is dealt by weight.  No source gives more than
    ``most`` times its size; what it cannot give goes to the others by weight.
    """
    total, full = share * sum(sizes.values()), {}
    while True:
        rest, weight = total - sum(full.values()), sum(w for s, w in weights.items() if s not in full)
        dealt = {s: rest * w / weight for s, w in weights.items() if s not in full}
        over = {s: most * sizes[s] for s, t in dealt.items() if t > most * sizes[s]}
        if not over:
            return full | dealt
        full |= over


def _running(rows: DataFrame, groups: list[str], bucket: Column, amount: Column, order: list[str]) -> DataFrame:
    """``before``: the amounts of a group's rows that come first by bucket and order.

    Sums are taken in each bucket and over the buckets, so no task holds a group.
    """
    cut = rows.withColumn("bucket", bucket).withColumn("amount", amount)
    inside = F.sum("amount").over(Window.partitionBy(*groups, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    buckets = cut.groupBy(*groups, "bucket").agg(F.sum("amount").alias("sum"))
    earlier = F.sum("sum").over(Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("inside", F.coalesce(inside, F.lit(0)))
            .join(buckets.select(*groups, "bucket", F.coalesce(earlier, F.lit(0)).alias("earlier")), [*groups, "bucket"])
            .withColumn("before", F.col("earlier") + F.col("inside")).drop("bucket", "amount", "inside", "earlier"))


def mix_sources(sized: DataFrame, targets: dict[str | None, float], seed: int = 0) -> DataFrame:
    """The mix, as pieces of documents in slots.

    ``sized`` comes from ``measured``; ``targets`` names every source that takes
    part and how many words it gives.  Returns ``slot`` (from 0, the order of the
    mix), ``start`` (where in the source's stream the piece begins, which orders
    the pieces of a slot), ``row``, ``id``, ``source``, ``from_word`` and
    ``words``.  Each source gives its target, rounded down.  Its documents repeat
    only after all of them were taken.  Documents without words and sources of
    size zero give nothing.
    """
    spark = sized.sparkSession
    totals = {r.source: r for r in sized.where("size > 0").groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    taking = [(s, int(t)) for s, t in targets.items() if s in totals and t >= 1]
    slots = np.array([max(LEAST_BLOCKS, ceil(t / BLOCK)) for _, t in taking], np.int64)
    edges = np.cumsum(slots) / max(1, slots.sum())

    @F.pandas_udf("int")
    def drawn(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy().astype(np.uint64) * np.uint64(GOLDEN)) / 2.0**64
        return pd.Series(np.minimum(edges.searchsorted(point, "right"), len(edges) - 1))

    def per_bucket(rows: int) -> int:
        """Bits of a bucket that hold about as many rows as there are buckets."""
        return ceil(log2(max(rows, 1)) / 2)

    schedule = spark.range(int(slots.sum())).select(F.col("id").alias("slot"), drawn("id").alias("nr"))
    given = dict(schedule.groupBy("nr").count().collect())
    known = spark.createDataFrame([(s, i, t, totals[s].size, -(-t // given[i])) for i, (s, t) in enumerate(taking)],
                                  "same string, nr int, target long, whole long, block long")
    ranked = _running(schedule, ["nr"], F.shiftright("slot", per_bucket(int(slots.sum()))), F.lit(1), ["slot"])

    bits = per_bucket(sum(r.n for r in totals.values()))
    rounds = max((-(-t // totals[s].size) for s, t in taking), default=0)
    # One row per source named in ``targets``.
    dealt = (sized.where("size > 0").join(F.broadcast(known), F.col("source").eqNullSafe(F.col("same")))
             .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max(0, rounds - 1))))).where("round * whole < target")
             .withColumn("dice", F.xxhash64(F.lit(seed), "round", "id", "size")))
    placed = _running(dealt, ["nr", "round"], F.shiftrightunsigned("dice", 64 - max(1, bits)), F.col("size"), ["dice", "id", "size", "row"])
    start = F.col("whole") * F.col("round") + F.col("before")
    pieces = (placed.withColumn("begin", start).withColumn("end", F.least(F.col("begin") + F.col("size"), "target")).where("begin < end")
              .withColumn("part", F.explode(F.sequence(F.expr("begin div block"), F.expr("(end - 1) div block"))))
              .withColumn("start", F.greatest("begin", F.col("part") * F.col("block")))
              .withColumn("words", F.least("end", (F.col("part") + 1) * F.col("block")) - F.col("start")))
    return (pieces.join(ranked.select("nr", F.col("before").alias("part"), "slot"), ["nr", "part"])
            .select("slot", "start", "row", "id", "source", (F.col("start") - F.col("begin")).alias("from_word"), "words"))
