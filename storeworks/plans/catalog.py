"""Runnable jobs: each function takes a session and a data folder holding the
tables, applies the operator with its standard parameters, and returns a
lazy DataFrame.  These are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (approx, dump, duplicates, features, graph, history, ingest, lifecycle, matching, quality, reports,
                         predict, similarity, upkeep, views)
from ..sources import sinks
from ..sources.schema import DOMAIN_TABLES, SERVICE_TASKS, TASK_STATUS_HISTORY
from ..sources.tables import load_db, load_stored, table_path


def _busiest_stores(tasks: DataFrame, n: int) -> DataFrame:
    """The ``n`` stores with most rows in ``tasks`` (ties by smaller id).

    A top-k over the per-store counts: the aggregate is partial on the map
    side, and the ordered limit keeps only ``n`` rows per partition.
    """
    counts = tasks.where(F.col("store_id").isNotNull()).groupBy("store_id").count()
    return counts.orderBy(F.desc("count"), F.asc("store_id")).limit(n).select("store_id")


def tasks_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The office queue; the three queues are also published as views."""
    db = load_db(spark, data_dir)
    views.publish_views(db)
    return views.tasks_in_progress(db)


def tasks_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive, the library's flagship; the three queues are also
    published as views (``v_tasks_archive`` and the others)."""
    db = load_db(spark, data_dir)
    views.publish_views(db)
    return views.tasks_archive(db)


def recruitment_for_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR queue; the three queues are also published as views."""
    db = load_db(spark, data_dir)
    views.publish_views(db)
    return views.recruitment_for_hr(db)


def active_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.active_tasks(load_db(spark, data_dir))


def filter_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir)
    stores = _busiest_stores(db.service_tasks, 5).unionByName(
        spark.createDataFrame([(1,)], "store_id bigint"))
    return views.filter_tasks(db, statuses=["new", "in_progress"], store_ids=stores,
                              date_from="2025-03-01", date_to="2025-03-31")


def filter_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir)
    archived = db.service_tasks.where(F.col("status").isin(*views.ARCHIVE_STATUSES))
    stores = _busiest_stores(archived, 10).unionByName(
        spark.createDataFrame([(1,)], "store_id bigint"))
    return views.filter_archive(db, store_ids=stores, specialization_ids=[1, 3, 9],
                                date_from="2025-01-01", date_to="2025-06-30")


def visible_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir)
    u = db.users
    chosen = u.where(F.col("id").isin(1, 2, 41)
                     | ((F.pmod(F.col("id"), F.lit(10)) == 7) & (F.col("role") == "store_manager")))
    return views.visible_tasks(db, chosen.select(F.col("id").alias("viewer_id")))


def draft_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.draft_readiness(load_db(spark, data_dir))


def search_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.search_specialists(
        load_db(spark, data_dir), specialization_ids=[1, 2],
        regions=["Заречный округ", "Озёрный край"], contract_statuses=["active"],
        available=True)


# ---------------------------------------------------------------- data quality

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(load_db(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(load_db(spark, data_dir))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_enum(load_db(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_length(load_db(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(load_db(spark, data_dir))


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_date_order(load_db(spark, data_dir))


def check_terminal_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_terminal_actor(load_db(spark, data_dir))


def check_delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blockers for deleting every task cancelled before 2025."""
    db = load_db(spark, data_dir)
    ids = (db.service_tasks
           .where((F.col("status") == "cancelled")
                  & (F.col("cancelled_at") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")))
           .select("id"))
    return quality.check_delete_blockers(db, "service_tasks", ids)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table, rule and column; the full violation list
    is written next to the summary."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "quality_summary", data_dir)
    path = sinks.commit_table(quality.all_violations(db).distinct(), f"{folder}/violations",
                              partition_by=["table_name"])
    violations = spark.read.parquet(path)
    return quality.quality_summary(db, violations)


# ------------------------------------------------------------------- matching

def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_candidates(load_db(spark, data_dir))


def route_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.route_tasks(load_db(spark, data_dir))


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.candidate_counts(load_db(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.coverage_gaps(load_db(spark, data_dir))


def best_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.best_assignment(load_db(spark, data_dir))


# -------------------------------------------------------------------- reports

def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assignment_audit(load_db(spark, data_dir))


def lapsed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lapsed_contracts(load_db(spark, data_dir), as_of="2026-07-01")


def expiring_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiring_contracts(load_db(spark, data_dir), as_of="2026-07-01", days=30)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.double_bookings(load_db(spark, data_dir))


def specialist_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.specialist_utilization(load_db(spark, data_dir))


def workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.workload(load_db(spark, data_dir), by="specialist")


def workload_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.workload(load_db(spark, data_dir), by="store")


def workload_by_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.workload(load_db(spark, data_dir), by="trade")


def assignment_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assignment_wait_curve(load_db(spark, data_dir), as_of="2026-07-01 00:00:00")


def replacement_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.replacement_specialists(load_db(spark, data_dir), as_of="2026-07-01")


def recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recurrence(load_db(spark, data_dir), min_tasks=2)


def recruitment_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recruitment_timeliness(load_db(spark, data_dir), as_of="2026-07-01")


def task_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.task_rollup(load_db(spark, data_dir))


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_report(load_db(spark, data_dir))


def assignment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assignment_lead_times(load_db(spark, data_dir))


def top_backlog_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_backlog_stores(load_db(spark, data_dir), k=10)


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_fulfilment(load_db(spark, data_dir))


def office_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.office_throughput(load_db(spark, data_dir))


def overdue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overdue_tasks(load_db(spark, data_dir), as_of="2026-07-01")


def inactive_store_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_store_tasks(load_db(spark, data_dir))


def stale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_requests(load_db(spark, data_dir))


def duplicate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_tasks(load_db(spark, data_dir))


# ---------------------------------------------------------------- status log

def status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_as_of(load_db(spark, data_dir), as_of="2025-06-30 23:59:59")


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stage_durations(load_db(spark, data_dir))


def history_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_conformance(load_db(spark, data_dir))


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reconcile_history(load_db(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_backlog(load_db(spark, data_dir), "2024-01-01", "2026-06-30")


def process_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.process_variants(load_db(spark, data_dir))


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.transition_counts(load_db(spark, data_dir))


def task_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.task_timeline(load_db(spark, data_dir))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.actor_sessions(load_db(spark, data_dir), gap_minutes=30)


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the de-duplicated log ordered by task and time and returns it
    read back from the written folder."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "dedupe_history", data_dir)
    clean = history.dedupe_history(db.task_status_history)
    path = sinks.commit_table(clean, f"{folder}/task_status_history",
                              cluster_by=["task_id"], sort_within=["task_id", "changed_at", "id"])
    return spark.read.schema(db.task_status_history.schema).parquet(path)


# ------------------------------------------------------------------ ingestion

def load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the seven tables into a run folder; returns the
    per-table counts."""
    folder = sinks.run_folder(spark, "load_database", data_dir)
    return ingest.load_database(spark, data_dir, folder)


def dump_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the accepted rows of all domain tables as a PostgreSQL dump.

    ``declarations`` is run first, then each file of ``rows/<table>`` is loaded
    with COPY, parents first, then ``next_ids`` is run.  Returns the written lines.
    """
    folder = sinks.run_folder(spark, "dump_database", data_dir)
    ingest.load_database(spark, data_dir, folder)
    tables = {name: ingest.read_written(spark, spec, f"{folder}/accepted/{name}") for name, spec in DOMAIN_TABLES.items()}
    sinks.commit_text(spark.createDataFrame([(dump.declarations(),)], "line string").coalesce(1), f"{folder}/dump/declarations")
    sinks.commit_text(dump.next_ids(tables), f"{folder}/dump/next_ids")
    written = []
    for name, rows in tables.items():
        path = sinks.commit_text(rows.select(dump.copy_line(DOMAIN_TABLES[name])), f"{folder}/dump/rows/{name}")
        row_id = F.substring_index("value", "\t", 1).cast("long")
        written.append(spark.read.text(path, lineSep="\n").select(F.lit(name).alias("table_name"), row_id.alias("row_id"), F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, written)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New task ids for the create commands, above the largest task id."""
    db = load_db(spark, data_dir)
    batch = db.task_commands.where(F.col("kind") == "create").select("cmd_id", "at")
    return ingest.assign_ids(batch, db.service_tasks, ["at", "cmd_id"], floor=0).select("cmd_id", "id")


def validate_task_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir)
    return ingest.validate_task_batch(db, db.service_tasks, mode="quarantine")


def write_clustered_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clustered layouts and returns the tasks read back."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "write_clustered_tasks", data_dir)
    paths = ingest.write_clustered(db, folder)
    back = ingest.read_written(spark, SERVICE_TASKS, paths["service_tasks"])
    return back.select("id", "title", "store_id", "date_start", "date_end", "status", "created_at")


def intake_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends accepted HR submissions to a new specialists version, writes
    the rejected ones with their reason, and returns the accepted rows."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "intake_specialists", data_dir)
    accepted, rejected, new_specialists = ingest.intake_specialists(db, db.specialist_intake)
    sinks.commit_table(new_specialists, f"{folder}/specialists")
    sinks.commit_table(rejected, f"{folder}/rejected_intake")
    return accepted


def purge_cancelled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes task and log versions without the purged tasks (never over
    the folders being read) and returns one outcome per candidate."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "purge_cancelled_tasks", data_dir)
    outcomes, new_tasks, new_log = ingest.purge_cancelled(db, cutoff="2025-01-01 00:00:00")
    outcomes_path = sinks.commit_table(outcomes, f"{folder}/outcomes")
    sinks.commit_table(new_tasks, f"{folder}/service_tasks")
    sinks.commit_table(new_log, f"{folder}/task_status_history")
    return spark.read.parquet(outcomes_path).select("task_id", "outcome", "n_log_rows", "n_blockers")


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the accepted tasks of the delivered batches to the stored task
    table and writes rejected batches with their reasons.  Returns one row per
    delivery."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "append_rows", data_dir)
    judged = spark.read.parquet(sinks.commit_table(upkeep.judge_task_batches(db, db.task_batches), f"{folder}/judged"))
    sinks.append_run(db.service_tasks, judged.where("accepted").select(*SERVICE_TASKS.column_names), f"{folder}/service_tasks", "batches")
    sinks.commit_table(judged.where("NOT accepted").drop("id"), f"{folder}/rejected")
    return judged.select("row_id", "batch_id", "accepted", "reasons", F.col("id").alias("task_id"),
                         *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("status", "created_at", "updated_at")])


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes listed tasks with their log, batch by batch, into new versions
    of both tables; fails if a log row of a deleted task remains."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "delete_cascade", data_dir)
    outcomes = spark.read.parquet(sinks.commit_table(upkeep.judge_deletions(db, db.task_deletions), f"{folder}/outcomes"))
    deleted = outcomes.where("outcome = 'deleted'").select("task_id")
    tasks, log = upkeep.without_tasks(db, deleted)
    sinks.commit_table(tasks, f"{folder}/service_tasks")
    written = sinks.commit_table(log, f"{folder}/task_status_history")
    if not spark.read.parquet(written).join(deleted, "task_id", "left_semi").isEmpty():
        raise RuntimeError(f"log rows of deleted tasks remain in {written}")
    return outcomes


def repair_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the task table repaired from the status log, and every change."""
    folder = sinks.run_folder(spark, "repair_tasks", data_dir)
    repaired, changes = upkeep.repair_tasks(load_db(spark, data_dir))
    sinks.commit_table(repaired.drop("changed_fields"), f"{folder}/service_tasks")
    sinks.commit_table(changes, f"{folder}/changes")
    return repaired.select(F.col("id").alias("task_id"), "status", *upkeep.MILESTONES, "changed_fields")


def standardize_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes stores, specialists and requests with one spelling per region."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "standardize_regions", data_dir)
    regions = spark.read.parquet(sinks.commit_table(upkeep.standard_regions(db), f"{folder}/regions"))
    for name in upkeep.REGION_TABLES:
        sinks.commit_table(upkeep.with_standard_regions(db.table(name), regions), f"{folder}/{name}")
    return regions


def validate_batch_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every domain table as an incoming batch; writes accepted rows,
    and bad rows with their reasons to a quarantine folder."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "validate_batch_all_tables", data_dir)
    broken = spark.read.parquet(sinks.commit_table(upkeep.broken_rules(db), f"{folder}/broken_rules"))
    verdicts = []
    for name, spec in DOMAIN_TABLES.items():
        good, bad = upkeep.split_judged(db, name, broken)
        good = ingest.read_written(spark, spec, sinks.commit_table(good, f"{folder}/accepted/{name}"))
        bad = spark.read.schema(bad.schema).parquet(sinks.commit_table(bad, f"{folder}/quarantine/{name}"))
        rows = good.select(spec.key, F.array().cast("array<string>").alias("reasons")).union(bad.select(spec.key, "reasons"))
        verdicts.append(rows.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"), "reasons",
                                    (F.size("reasons") == 0).alias("accepted_quarantine"), (~bad.exists()).alias("accepted_strict")))
    return reduce(DataFrame.unionByName, verdicts)


# ------------------------------------------------------------------ lifecycle

def _commit_results(spark, folder, results):
    """Write the verdicts, and the rejected commands on their own."""
    path = sinks.commit_table(results, f"{folder}/results")
    sinks.commit_table(results.where(F.col("outcome") == "rejected"), f"{folder}/rejected")
    return spark.read.parquet(path).select(*results.columns)


def _append_log(db, folder, new_log):
    sinks.append_run(db.task_status_history, new_log.select(*TASK_STATUS_HISTORY.column_names), f"{folder}/task_status_history", "commands")


def create_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the new tasks and their log rows to the stored tables."""
    db = load_db(spark, data_dir)
    results, new_tasks, new_log = lifecycle.create_tasks(db)
    folder = sinks.run_folder(spark, "create_tasks", data_dir)
    sinks.append_run(db.service_tasks, new_tasks, f"{folder}/service_tasks", "commands")
    _append_log(db, folder, new_log)
    return _commit_results(spark, folder, results)


def _single_kind(spark, data_dir, kind, job):
    """Writes a new version of the task table and appends to the stored log."""
    db = load_db(spark, data_dir)
    judged = lifecycle.judge_task_commands(db, kind)
    folder = sinks.run_folder(spark, job, data_dir)
    sinks.commit_table(lifecycle.apply_task_change(db, kind, judged), f"{folder}/service_tasks", partition_by=["status"])
    if kind != "edit":
        _append_log(db, folder, lifecycle.append_history(db, {kind: judged}))
    return _commit_results(spark, folder, judged.select("cmd_id", "task_id", "outcome", "reason"))


def edit_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_kind(spark, data_dir, "edit", "edit_tasks")


def send_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_kind(spark, data_dir, "send", "send_tasks")


def assign_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_kind(spark, data_dir, "assign", "assign_specialists")


def close_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_kind(spark, data_dir, "close", "close_tasks")


def cancel_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_kind(spark, data_dir, "cancel", "cancel_tasks")


def cancel_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancels tasks that a store raised again, in the name of the central
    dispatch account; writes the new task table and appends to the stored log."""
    db = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "cancel_duplicates", data_dir)
    judged = spark.read.parquet(sinks.commit_table(duplicates.judge_duplicates(db), f"{folder}/results"))
    tasks, log = duplicates.cancel_duplicates(db, judged, actor_id=1, at="2026-07-01 00:00:00")
    sinks.commit_table(tasks, f"{folder}/service_tasks", partition_by=["status"])
    _append_log(db, folder, log)
    return judged


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends log rows for the accepted create, send, assign, close and cancel
    commands to the stored log, whose earlier rows are never rewritten."""
    db = load_db(spark, data_dir)
    rows = lifecycle.append_history(db, lifecycle.judge_all_kinds(db))
    folder = sinks.run_folder(spark, "append_history", data_dir)
    results = spark.read.parquet(sinks.commit_table(rows, f"{folder}/results"))
    _append_log(db, folder, results)
    return results.select(*lifecycle.HISTORY_COLUMNS)


def open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the new requests to the stored table."""
    db = load_db(spark, data_dir)
    results, new_requests = lifecycle.open_requests(db)
    folder = sinks.run_folder(spark, "open_requests", data_dir)
    sinks.append_run(db.recruitment_requests, new_requests, f"{folder}/recruitment_requests", "commands")
    return _commit_results(spark, folder, results)


def advance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_db(spark, data_dir)
    results, new_requests = lifecycle.advance_requests(db)
    folder = sinks.run_folder(spark, "advance_requests", data_dir)
    path = sinks.commit_table(results, f"{folder}/results")
    sinks.commit_table(new_requests, f"{folder}/recruitment_requests", partition_by=["status"])
    return spark.read.parquet(path).select(*results.columns)


def apply_task_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays all task commands in time order; writes the new task version,
    the appended log rows and the rejected commands once per input."""
    db = load_db(spark, data_dir)
    results, new_tasks, new_log = lifecycle.apply_task_commands(db, materialize=sinks.cut_lineage)
    folder = sinks.run_folder(spark, "apply_task_commands", data_dir)
    sinks.commit_table(new_tasks, f"{folder}/service_tasks", partition_by=["status"])
    _append_log(db, folder, new_log)
    return _commit_results(spark, folder, results)


def update_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies everything received since the last snapshot, step by step.

    New specialists, task batches, task commands, request commands and
    deletions each see the tables as the steps before left them.  Every step is
    written before the next, so a rerun after a stop goes on where it stopped.
    Four stored tables hold received and new rows, new ones in a partition of
    their own; ``rejected`` holds what was refused, with reasons.  Returns the
    stored tasks with their log rows and requests counted.
    """
    db = received = load_db(spark, data_dir)
    folder = sinks.run_folder(spark, "update_database", data_dir)

    def written(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(sinks.commit_table(rows, f"{folder}/{name}"))

    _, rejected, specialists = ingest.intake_specialists(db, db.specialist_intake)
    written(rejected, "rejected/specialist_intake")
    db = db.replace(specialists=written(specialists, "steps/intake/specialists"))

    judged = written(upkeep.judge_task_batches(db, db.task_batches), "steps/batches")
    written(judged.where("NOT accepted").drop("id"), "rejected/task_batches")
    db = db.replace(service_tasks=db.service_tasks.unionByName(judged.where("accepted").select(*SERVICE_TASKS.column_names)))

    results, tasks, log = lifecycle.apply_task_commands(db, materialize=sinks.cut_lineage)
    written(results.where("outcome = 'rejected'"), "rejected/task_commands")
    log = written(log.select(*TASK_STATUS_HISTORY.column_names), "steps/commands/task_status_history")
    db = db.replace(service_tasks=written(tasks, "steps/commands/service_tasks"), task_status_history=db.task_status_history.unionByName(log))

    results, requests = lifecycle.advance_requests(db)
    written(results.where("outcome = 'rejected'"), "rejected/advance_requests")
    db = db.replace(recruitment_requests=written(requests, "steps/advance/recruitment_requests"))
    results, requests = lifecycle.open_requests(db)
    written(results.where("outcome = 'rejected'"), "rejected/open_requests")
    db = db.replace(recruitment_requests=db.recruitment_requests.unionByName(written(requests, "steps/open/recruitment_requests")))

    outcomes = written(upkeep.judge_deletions(db, db.task_deletions), "steps/deletions")
    written(outcomes.where("outcome <> 'deleted'"), "rejected/task_deletions")
    tasks, log = upkeep.without_tasks(db, outcomes.where("outcome = 'deleted'").select("task_id"))
    db = db.replace(service_tasks=tasks, task_status_history=log)

    stored = {}
    for name in ("specialists", "service_tasks", "task_status_history", "recruitment_requests"):
        last = received.table(name).agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        rows, new = db.table(name), F.coalesce(F.col("id") > last, F.lit(False))
        stored[name] = load_stored(spark, name, sinks.append_run(rows.where(~new), rows.where(new), f"{folder}/{name}", "update"))
    return upkeep.task_overview(db.replace(**stored))


# ------------------------------------------------------------------ streaming

def _stream_dir(spark, job, data_dir):
    """For streams that close their windows at the end of the input: changed
    input is read afresh as a whole, so no late row is lost."""
    return sinks.run_folder(spark, job, data_dir)


def _lasting_dir(spark, job, data_dir, *tables):
    """For streams that go on where they stopped when new files arrive."""
    return sinks.stream_folder(spark, job, *[table_path(data_dir, t) for t in tables])


def stream_notifications_late(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_late_notifications(spark, data_dir, _lasting_dir(spark, "stream_notifications_late", data_dir, "live_feed"))


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_notifications(spark, data_dir, _lasting_dir(spark, "stream_notifications", data_dir, "task_status_history", "recruitment_requests"))


def stream_task_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_task_state(spark, data_dir, _lasting_dir(spark, "stream_task_state", data_dir, "task_status_history"))


def stream_hourly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_hourly_transitions(spark, data_dir,
                                       _stream_dir(spark, "stream_hourly_transitions", data_dir))


def stream_unassigned_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_unassigned_alerts(spark, data_dir,
                                      _stream_dir(spark, "stream_unassigned_alerts", data_dir))


def stream_dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_dedup_history(spark, data_dir, _lasting_dir(spark, "stream_dedup_history", data_dir, "task_status_history"))


def stream_request_board(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_request_board(spark, data_dir, _lasting_dir(spark, "stream_request_board", data_dir, "recruitment_requests"))


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_actor_sessions(spark, data_dir, _stream_dir(spark, "stream_actor_sessions", data_dir))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..streaming import jobs
    return jobs.run_late_rows(spark, data_dir, _lasting_dir(spark, "stream_late_rows", data_dir, "task_status_history"))


# ------------------------------------------------------ sketches and graphs

def approx_distinct_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_specialists(load_db(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_lead_time_quantiles(load_db(spark, data_dir))


def frequent_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_stores(load_db(spark, data_dir))


def store_service_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.store_service_clusters(load_db(spark, data_dir))


def store_backlog_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.store_backlog_ranks(load_db(spark, data_dir))


def near_duplicate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_tasks(load_db(spark, data_dir))


# ---------------------------------------------------------------- prediction

def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of each new or in-progress task, with the
    model's held-out ROC AUC on every row."""
    scores, auc = predict.predict_cancellation(load_db(spark, data_dir))
    return scores.withColumn("model_auc", F.lit(float(auc)))


def assignment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.assignment_features(load_db(spark, data_dir))


def predict_close_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted hours to closing for assigned tasks, with the held-out
    mean absolute error of the model and of a constant guess."""
    pred, mae, base = predict.predict_close_hours(load_db(spark, data_dir))
    return pred.withColumn("model_mae", F.lit(float(mae))).withColumn("baseline_mae", F.lit(float(base)))


def forecast_task_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.forecast_task_demand(load_db(spark, data_dir), horizon=3)


def recommend_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.recommend_specialists(load_db(spark, data_dir))


def specialist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.specialist_scorecard(load_db(spark, data_dir))
