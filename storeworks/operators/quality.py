"""Constraints of the domain tables as data-quality jobs.

Parquet cannot enforce keys, checks or foreign keys, so each rule becomes a
job that returns its violations as rows ``(table_name, row_id, rule,
column_name, ...)``.  Every table is scanned once per rule family; the few
violating rows are de-duplicated at the end, which makes exact repeated input
rows count once without de-duplicating the (large) tables themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schema import DOMAIN_TABLES, TableSpec
from ..sources.tables import Db

VIOLATION_COLUMNS = ["table_name", "row_id", "rule", "column_name"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _specs(db: Db, tables=None):
    for name, spec in DOMAIN_TABLES.items():
        if tables is None or name in tables:
            yield spec, db.table(name)


def not_null_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rows of one table with a NULL in a required column."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
    return (
        df.select(F.col(spec.key).alias("row_id"),
                  F.explode(F.array_compact(flags)).alias("column_name"))
        .select(F.lit(spec.name).alias("table_name"), "row_id",
                F.lit("not_null").alias("rule"), "column_name")
    )


def check_not_null(db: Db) -> DataFrame:
    """NULLs in required columns and primary keys of the seven tables."""
    return _union([not_null_violations(s, df) for s, df in _specs(db)]).distinct()


def unique_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rows whose non-null unique value occurs in more than one distinct row.

    Rows are compared by a digest of all their columns, so exact copies of one
    row are no violation, and only values and digests are grouped, never whole
    rows.  Copies may be listed more than once.
    """
    # A digest passes over nulls, so where they stand is part of it.
    digest = F.xxhash64(*spec.column_names, *[F.isnull(c) for c in spec.column_names])
    frames = []
    for c in spec.unique:
        clashing = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.min(digest).alias("_low"), F.max(digest).alias("_high"))
                    .where("_low <> _high").select(c))
        rows = clashing if c == spec.key else df.join(clashing, c, "left_semi")
        frames.append(
            rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"),
                        F.lit("unique").alias("rule"), F.lit(c).alias("column_name"))
        )
    return _union(frames)


def check_unique(db: Db) -> DataFrame:
    """Every row sharing a primary key, username, user email or trade name
    with a different row; exact comparison, NULLs never collide."""
    return _union([unique_violations(s, df) for s, df in _specs(db)]).distinct()


def enum_violations(spec: TableSpec, df: DataFrame) -> DataFrame | None:
    if not spec.enums:
        return None
    pairs = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*domain),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, domain in spec.enums.items()
    ])
    return (
        df.select(F.col(spec.key).alias("row_id"), F.explode(F.array_compact(pairs)).alias("v"))
        .select(F.lit(spec.name).alias("table_name"), "row_id", F.lit("enum").alias("rule"),
                "v.column_name", "v.value")
    )


def check_enum(db: Db) -> DataFrame:
    """Non-null values outside their domain in the six enum columns
    (exact, case-sensitive)."""
    frames = [f for s, df in _specs(db) if (f := enum_violations(s, df)) is not None]
    return _union(frames).distinct()


def length_violations(spec: TableSpec, df: DataFrame) -> DataFrame | None:
    if not spec.lengths:
        return None
    pairs = F.array(*[
        F.when(F.char_length(F.rtrim(F.col(c))) > n,
               F.struct(F.lit(c).alias("column_name"),
                        F.char_length(F.col(c)).cast("int").alias("length")))
        for c, n in spec.lengths.items()
    ])
    return (
        df.select(F.col(spec.key).alias("row_id"), F.explode(F.array_compact(pairs)).alias("v"))
        .select(F.lit(spec.name).alias("table_name"), "row_id", F.lit("length").alias("rule"),
                "v.column_name", "v.length")
    )


def check_length(db: Db) -> DataFrame:
    """Text longer than its character limit, measured in code points after
    removing trailing spaces; ``length`` is the untrimmed count."""
    frames = [f for s, df in _specs(db) if (f := length_violations(s, df)) is not None]
    return _union(frames).distinct()


def foreign_key_violations(spec: TableSpec, df: DataFrame, parents: dict[str, DataFrame],
                           include_cascade: bool = True) -> list[DataFrame]:
    """Orphans on each foreign key of one table: a non-null value absent from
    the parent's ids.  ``parents`` maps table names to frames with ``id``."""
    frames = []
    for fk in spec.foreign_keys:
        if fk.cascade and not include_cascade:
            continue
        ids = parents[fk.parent].select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull())
        frames.append(
            df.where(F.col(fk.column).isNotNull())
            .join(ids, F.col(fk.column) == F.col("_pid"), "left_anti")
            .select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"),
                    F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"),
                    F.col(fk.column).alias("value"))
        )
    return frames


def check_foreign_keys(db: Db) -> DataFrame:
    """Orphans on the sixteen foreign keys; parents count as they are."""
    parents = {name: db.table(name) for name in DOMAIN_TABLES}
    frames = []
    for spec, df in _specs(db):
        frames.extend(foreign_key_violations(spec, df, parents))
    return _union(frames).distinct()


def date_order_violations(tasks: DataFrame) -> DataFrame:
    return (tasks.where(F.col("date_end") < F.col("date_start"))
            .select(F.col("id").alias("task_id"), "date_start", "date_end",
                    F.datediff("date_start", "date_end").cast("int").alias("days")))


def check_date_order(db: Db) -> DataFrame:
    """Tasks whose planned work ends before it starts."""
    return date_order_violations(db.service_tasks).distinct()


def check_terminal_actor(db: Db) -> DataFrame:
    """Closed tasks without a closing user, cancelled ones without a
    cancelling user."""
    t = db.service_tasks
    closed = (t.where((F.col("status") == "closed") & F.col("closed_by").isNull())
              .select(F.col("id").alias("row_id"), F.lit("closed_by").alias("column_name")))
    cancelled = (t.where((F.col("status") == "cancelled") & F.col("cancelled_by").isNull())
                 .select(F.col("id").alias("row_id"), F.lit("cancelled_by").alias("column_name")))
    return (closed.unionByName(cancelled)
            .select(F.lit("service_tasks").alias("table_name"), "row_id",
                    F.lit("terminal_actor").alias("rule"), "column_name")
            .distinct())


def check_delete_blockers(db: Db, table: str, ids: DataFrame) -> DataFrame:
    """Child rows that forbid deleting the given parent ids through a
    non-cascading foreign key.  ``ids`` is a one-column DataFrame."""
    keys = ids.select(F.col(ids.columns[0]).alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    frames = []
    for spec, df in _specs(db):
        for fk in spec.foreign_keys:
            if fk.parent != table or fk.cascade:
                continue
            frames.append(
                df.join(keys, F.col(fk.column) == F.col("_pid"), "inner")
                .select(F.lit(table).alias("parent_table"), F.col("_pid").alias("parent_id"),
                        F.lit(spec.name).alias("child_table"),
                        F.col(spec.key).alias("child_id"),
                        F.lit(fk.column).alias("column_name"))
            )
    if not frames:
        spark = ids.sparkSession
        return spark.createDataFrame([], "parent_table string, parent_id bigint, child_table string, "
                                         "child_id bigint, column_name string")
    return _union(frames).distinct()


def all_violations(db: Db) -> DataFrame:
    """Every violation of every rule as ``(table_name, row_id, rule,
    column_name)``, not yet de-duplicated."""
    parents = {name: db.table(name) for name in DOMAIN_TABLES}
    frames = []
    for spec, df in _specs(db):
        frames.append(not_null_violations(spec, df))
        frames.append(unique_violations(spec, df))
        if (e := enum_violations(spec, df)) is not None:
            frames.append(e.select(*VIOLATION_COLUMNS))
        if (ln := length_violations(spec, df)) is not None:
            frames.append(ln.select(*VIOLATION_COLUMNS))
        frames.extend(f.select(*VIOLATION_COLUMNS)
                      for f in foreign_key_violations(spec, df, parents))
    frames.append(date_order_violations(db.service_tasks).select(
        F.lit("service_tasks").alias("table_name"), F.col("task_id").alias("row_id"),
        F.lit("date_order").alias("rule"), F.lit("date_end").alias("column_name")))
    frames.append(check_terminal_actor(db))
    return _union(frames)


def distinct_row_count(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Number of distinct rows of a table, as a one-row DataFrame.

    Exact copies share their key, so only rows whose key occurs more than
    once are de-duplicated; the rest are counted as they are.
    """
    key = spec.key
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    singles = per_key.where(F.col("n") == 1).agg(F.count(F.lit(1)).alias("c"))
    multi = per_key.where(F.col("n") > 1).select(F.col(key).alias("_k"))
    repeated = (df.join(multi, F.col(key).eqNullSafe(F.col("_k")), "left_semi")
                .distinct().agg(F.count(F.lit(1)).alias("c")))
    return (singles.unionByName(repeated)
            .agg(F.sum("c").cast("long").alias("n_table_rows"))
            .select(F.lit(spec.name).alias("table_name"), "n_table_rows"))


def quality_summary(db: Db, violations: DataFrame | None = None) -> DataFrame:
    """Violations per (table, rule, column): distinct violating rows and the
    table's distinct row count.  Combinations without violations are absent."""
    v = (violations if violations is not None else all_violations(db)).distinct()
    counts = (v.groupBy("table_name", "rule", "column_name")
              .agg(F.count_distinct(F.coalesce(F.col("row_id").cast("string"), F.lit(""))).alias("n_rows")))
    sizes = _union([distinct_row_count(s, df) for s, df in _specs(db)])
    return (counts.join(F.broadcast(sizes), "table_name", "left")
            .select("table_name", "rule", "column_name", "n_rows", "n_table_rows"))
