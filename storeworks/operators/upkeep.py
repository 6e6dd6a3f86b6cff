"""Upkeep of the stored tables: bulk inserts and deletes in batches, repairs
from the status log, one spelling per region, and a full validation.

Every operator returns what it decided and the rows to write; only temporary
tables are written here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clock_text, norm_region, strip_ws
from ..sources.schema import DOMAIN_TABLES, NOW, SERVICE_TASKS
from ..sources.tables import Db
from . import quality
from .history import log_milestones
from .ingest import assign_ids, distinct_rows, validate_task_batch

#: How far a status is along the process; the two ends rank equal.
PROGRESS = {"new": 0, "in_progress": 1, "completed": 2, "closed": 3, "cancelled": 3}
MILESTONES = ("sent_to_office_at", "assigned_at", "closed_at", "cancelled_at")
REGION_TABLES = {"stores": "n_stores", "specialists": "n_specialists", "recruitment_requests": "n_requests"}


def _supplied(column: str) -> Column:
    """A delivered value, or the default if the batch omits the column."""
    default = SERVICE_TASKS.defaults.get(column)
    omitted = F.col("loaded_at") if default == NOW else F.lit(default)
    return F.when(F.array_contains("column_list", column), F.col(column)).otherwise(omitted)


def judge_task_batches(db: Db, batches: DataFrame) -> DataFrame:
    """Delivered tasks with defaults filled, judged batch by batch.

    ``column_list`` names the columns a batch supplies; a supplied null stays
    null.  One bad row rejects its whole batch.  Returns the task columns with
    ``row_id``, ``batch_id``, ``accepted`` and ``reasons``; ``id`` continues the
    task table over accepted rows in (batch, row) order and is null for others.
    """
    filled = batches.select("row_id", "batch_id", *[_supplied(c).cast(t).alias(c) for c, t in SERVICE_TASKS.columns if c != "id"])
    checks = validate_task_batch(db, filled.withColumn("id", F.col("row_id"))).select(
        F.col("task_id").alias("row_id"), "reasons")
    checked = filled.join(checks, "row_id")
    failed = checked.where(F.size("reasons") > 0).select("batch_id").distinct()
    rejected = checked.join(failed, "batch_id", "left_semi").withColumn("id", F.lit(None).cast("long"))
    accepted = assign_ids(checked.join(failed, "batch_id", "left_anti"), db.service_tasks, ["batch_id", "row_id"])
    return accepted.withColumn("accepted", F.lit(True)).unionByName(rejected.withColumn("accepted", F.lit(False)))


def judge_deletions(db: Db, deletions: DataFrame) -> DataFrame:
    """What happens to each (batch, task) of a list of tasks to delete.

    Batches are all or nothing and apply in order.  One fails if any of its
    tasks has a recruitment request; such a task can never go, so batches can
    be judged side by side.  ``outcome`` is ``deleted``, ``kept`` or, for a task
    that does not exist or went with an earlier batch, ``unknown``.
    """
    asked = deletions.select("batch_id", "task_id").distinct()
    tasks = db.service_tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("exists"))
    requests = (db.recruitment_requests.join(asked.select("task_id").distinct(), "task_id", "left_semi")
                .groupBy("task_id").agg(F.count_distinct("id").alias("requests")))
    known = asked.join(tasks, "task_id", "left").join(requests, "task_id", "left")
    failed = known.where("exists AND requests > 0").select("batch_id").distinct().withColumn("failed", F.lit(True))
    known = known.join(failed, "batch_id", "left")
    gone = known.where("exists AND failed IS NULL").groupBy("task_id").agg(F.min("batch_id").alias("gone_with"))
    log_rows = (db.task_status_history.join(gone, "task_id", "left_semi").distinct()
                .groupBy("task_id").agg(F.count("*").alias("log_rows")))
    outcome = (F.when(F.col("exists").isNull() | (F.col("batch_id") > F.col("gone_with")), "unknown")
               .when(F.col("batch_id") == F.col("gone_with"), "deleted").otherwise("kept"))
    return (known.join(gone, "task_id", "left").join(log_rows, "task_id", "left").withColumn("outcome", outcome)
            .select("batch_id", "task_id", "outcome",
                    F.when(F.col("outcome") == "deleted", F.coalesce("log_rows", F.lit(0))).otherwise(0).cast("long").alias("n_log_rows"),
                    F.when(F.col("outcome") != "unknown", F.coalesce("requests", F.lit(0))).otherwise(0).cast("long").alias("n_blockers")))


def without_tasks(db: Db, task_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The task table and its log without the given ``task_id`` values."""
    return (db.service_tasks.join(task_ids.select(F.col("task_id").alias("id")), "id", "left_anti").select(*db.service_tasks.columns),
            db.task_status_history.join(task_ids, "task_id", "left_anti").select(*db.task_status_history.columns))


def repair_tasks(db: Db) -> tuple[DataFrame, DataFrame]:
    """Tasks brought up to date with their status log, and every change made.

    A milestone takes the log's time where there is one.  The log may lack
    rows, so the status only moves forward.  Returns the whole task table with
    ``changed_fields``, and (task_id, field, old_value, new_value).
    """
    rank = F.create_map(*[F.lit(x) for pair in PROGRESS.items() for x in pair])
    ahead = F.coalesce(rank[F.col("h_status")] > F.coalesce(rank[F.col("status")], F.lit(-1)), F.lit(False))
    fresh = {"status": F.when(ahead, F.col("h_status")).otherwise(F.col("status")),
             **{c: F.coalesce(f"h_{c}", c) for c in MILESTONES}}
    changes = F.array_compact(F.array(*[
        F.when(~new.eqNullSafe(F.col(c)), F.struct(
            F.lit(c).alias("field"), *[(v if c == "status" else clock_text(v)).alias(name)
                                       for name, v in (("old_value", F.col(c)), ("new_value", new))]))
        for c, new in sorted(fresh.items())]))
    log = log_milestones(db.task_status_history).withColumnRenamed("task_id", "id")
    repaired = db.service_tasks.join(log, "id", "left").select(
        *[fresh.get(c, F.col(c)).alias(c) for c in SERVICE_TASKS.column_names], changes.alias("changes"))
    return (repaired.select(*SERVICE_TASKS.column_names, F.col("changes.field").alias("changed_fields")),
            repaired.select(F.col("id").alias("task_id"), F.explode("changes").alias("c")).select("task_id", "c.*"))


def standard_regions(db: Db) -> DataFrame:
    """Every stored spelling of a region with the spelling to use instead.

    Spellings that the specialist search treats alike are one region; the one
    most rows use becomes standard, of equally frequent ones the smallest.
    """
    seen = reduce(DataFrame.unionByName, [
        db.table(t).select("region", *[F.lit(int(t == other)).alias(n) for other, n in REGION_TABLES.items()])
        for t in REGION_TABLES])
    counts = (seen.where(strip_ws("region") != "").groupBy("region").agg(*[F.sum(n).alias(n) for n in REGION_TABLES.values()])
              .withColumn("same", norm_region("region")))
    uses = counts.groupBy("same", strip_ws("region").alias("spelling")).agg(F.sum(F.expr("+".join(REGION_TABLES.values()))).alias("n"))
    chosen = uses.groupBy("same").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("standard_region"))
    return counts.join(chosen, "same").select("region", "standard_region", *REGION_TABLES.values())


def with_standard_regions(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """``rows`` with standard spellings in ``region``; all else unchanged."""
    spelled = rows.join(regions.select("region", "standard_region"), "region", "left")
    return spelled.withColumn("region", F.coalesce("standard_region", "region")).select(*rows.columns)


def broken_rules(db: Db) -> DataFrame:
    """Per table and row id, the sorted names of the table rules it breaks."""
    return (quality.all_violations(db).where("rule <> 'terminal_actor'").groupBy("table_name", "row_id")
            .agg(F.array_sort(F.collect_set("rule")).alias("reasons")))


def judged_rows(db: Db, table: str, broken: DataFrame) -> DataFrame:
    """The distinct rows of a table with the ``reasons`` against each."""
    spec = DOMAIN_TABLES[table]
    own = broken.where(F.col("table_name") == table).select("row_id", "reasons")
    return (db.table(table).distinct().join(own, F.col(spec.key).eqNullSafe(F.col("row_id")), "left")
            .select(*spec.column_names, F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")))


def split_judged(db: Db, table: str, broken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct rows of a table that break no rule, and the others with their ``reasons``.

    The few bad rows are picked out first, and good ones stay where they are
    unless their key repeats.
    """
    rows, own = db.table(table), broken.where(F.col("table_name") == table)
    listed = F.col(DOMAIN_TABLES[table].key).eqNullSafe(F.col("row_id"))
    return (distinct_rows(rows.join(own, listed, "left_anti"), DOMAIN_TABLES[table].key),
            judged_rows(db.replace(**{table: rows.join(own, listed, "left_semi")}), table, broken))


def task_overview(db: Db) -> DataFrame:
    """Every task with how many log rows and requests it has; exact repeats of
    a log row count once."""
    log = db.task_status_history.distinct().groupBy("task_id").agg(F.count("*").alias("n_log_rows"))
    requests = db.recruitment_requests.groupBy("task_id").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("status").isin("new", "in_progress")).alias("n_open_requests"))
    counted = db.service_tasks.withColumnRenamed("id", "task_id").join(log, "task_id", "left").join(requests, "task_id", "left")
    return counted.select("task_id", "title", "store_id", "date_start", "date_end", "status", "assigned_specialist_id", "created_at", "updated_at",
                          *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_log_rows", "n_requests", "n_open_requests")])
