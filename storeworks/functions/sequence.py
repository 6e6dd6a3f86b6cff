"""Consecutive numbering without funnelling rows through one task.

A global ``row_number()`` moves every row into a single partition, and a
window per group does the same for a hot group.  The helpers here number or add
up rows inside smaller parts and add what the parts before hold, which comes
from a small table of one row per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

#: Spark's row ids hold the partition above so many bits of the place in it.
PLACE_BITS = 33


def ordered_sequence(df: DataFrame, order_cols: list[str], name: str = "seq", start: Column | int = 0) -> DataFrame:
    """Add ``name`` = start + 1, 2, 3 ... in ``order_cols`` order (nulls last).

    Rows are range-partitioned by all order columns together, so a value that
    most rows share, or null, is split by the columns after it.  The adaptive
    planner sizes the partitions.  They are written once, so a lost executor
    cannot change the ranges halfway.  If no two rows agree in all order columns,
    the numbers depend only on the values.
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", PLACE_BITS)
    earlier = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select("_part", F.coalesce(earlier, F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_at") - F.shiftleft("_part", PLACE_BITS)
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, (start_col + F.col("_before") + place + 1).cast("long")).drop("_part", "_before", "_at"))


def earlier_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sums: list[str]) -> DataFrame:
    """Replace each column of ``sums`` by its sum over the earlier rows of the group.

    Rows are range-partitioned by group and order, so a hot group spreads over
    many parts.  A part continues at most one group of the part before it;
    what that group held until then is one row, small enough to broadcast.
    """
    placed = cut_lineage(df.repartitionByRange(*group_cols, *order_cols).withColumn("_part", F.spark_partition_id()))
    before = Window.unboundedPreceding, -1
    inside = Window.partitionBy(*group_cols, "_part").orderBy(*order_cols).rowsBetween(*before)
    across = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(*before)
    carried = (placed.groupBy(*group_cols, "_part").agg(*[F.sum(c).alias(c) for c in sums])
               .select(*[F.col(c).alias(f"_of_{c}") for c in group_cols], F.col("_part").alias("_into"),
                       F.count("*").over(across).alias("_parts"), *[F.sum(c).over(across).alias(f"_{c}") for c in sums])
               .where("_parts > 0"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols]
    kept = [c for c in df.columns if c not in sums]
    return (placed.select(*kept, "_part", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(c) for c in sums])
            .join(F.broadcast(carried), [F.col("_part") == F.col("_into"), *same], "left")
            .select(*kept, *[(F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in sums]))


def number_within_groups(df: DataFrame, group_cols: list[str], order_col: str,
                         name: str = "rank", salts: int = 32) -> DataFrame:
    """Add ``name`` = 1..n inside each group, in no particular order across
    salts, robust to a group holding a large share of all rows.

    Each group is split into ``salts`` sub-groups by a hash of ``order_col``;
    rows are numbered inside a sub-group and shifted by the sizes of the
    group's earlier sub-groups.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(order_col)), F.lit(salts)))
    sizes = salted.groupBy(*group_cols, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *group_cols, "_salt",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_salt")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    offsets = offsets.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols],
                             F.col("_salt").alias("_g_salt"), "_offset")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    cond.append(F.col("_salt") == F.col("_g_salt"))
    w = Window.partitionBy(*group_cols, "_salt").orderBy(order_col)
    return (salted.join(offsets, cond, "left")
            .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_salt", "_offset", "_g_salt", *[f"_g_{c}" for c in group_cols]))
