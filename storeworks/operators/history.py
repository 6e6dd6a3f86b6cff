"""Analyses of the task status log.

The log holds one row per status change.  Rows may arrive twice as exact
copies and a few lack their time.  Per-task analyses partition the log by
``task_id`` and order it by ``(changed_at, id)``; copies sit next to each
other in that order and are dropped inside the same window pass, so no
separate de-duplication shuffle is needed.  Per-user analyses cannot
partition by user alone (one account makes a tenth of all changes), so they
work on (user, day) slices and stitch the slices together through a small
per-slice summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clock_text, hours_between, month_start, ntz_micros, seconds_between
from ..sources.tables import Db



def _task_order():
    return Window.partitionBy("task_id").orderBy("changed_at", "id")

# The legal status changes of a task and the role that makes each one:
# (old status, new status, role).
LEGAL_TRANSITIONS = [
    (None, "new", "store_manager"),
    ("new", "in_progress", "store_manager"),
    ("in_progress", "completed", "office_manager"),
    ("completed", "closed", "office_manager"),
    ("new", "cancelled", "store_manager"),
    ("in_progress", "cancelled", "store_manager"),
]

MILESTONES = [("created_at", "new"), ("sent_at", "in_progress"), ("assigned_at", "completed"),
              ("closed_at", "closed"), ("cancelled_at", "cancelled")]


def dated_log(history: DataFrame) -> DataFrame:
    """Dated log rows, each distinct row once, in per-task order.

    Adds ``prev_status`` (new status of the previous row of the task, NULL
    for the first), ``prev_at`` and ``next_at`` (times of the neighbours).
    """
    TASK_ORDER = _task_order()
    dated = history.where(F.col("changed_at").isNotNull())
    marked = dated.withColumn("_prev_id", F.lag("id").over(TASK_ORDER))
    distinct = marked.where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("id"))).drop("_prev_id")
    return (distinct
            .withColumn("prev_status", F.lag("new_status").over(TASK_ORDER))
            .withColumn("prev_at", F.lag("changed_at").over(TASK_ORDER))
            .withColumn("next_at", F.lead("changed_at").over(TASK_ORDER))
            .withColumn("is_first", F.row_number().over(TASK_ORDER) == 1))


def status_as_of(db: Db, as_of="2025-06-30 23:59:59") -> DataFrame:
    """Each task's status at a moment (inclusive): the last dated row at or
    before it.  Copies do not change a maximum, so no de-duplication runs."""
    h = db.task_status_history.where(
        F.col("changed_at").isNotNull()
        & (F.col("changed_at") <= F.lit(str(as_of)).cast("timestamp_ntz")))
    last = F.max_by(F.struct("new_status", "changed_at"), F.struct("changed_at", "id"))
    return (h.groupBy("task_id").agg(last.alias("_l"))
            .select("task_id", F.col("_l.new_status").alias("status"),
                    F.col("_l.changed_at").alias("since")))


def stage_durations(db: Db) -> DataFrame:
    """Time each task spent in each status, one row per dated log row."""
    log = dated_log(db.task_status_history)
    return log.select("task_id", F.col("id").alias("history_id"),
                      F.col("new_status").alias("status"),
                      F.col("changed_at").alias("entered_at"), F.col("next_at").alias("left_at"),
                      seconds_between("changed_at", "next_at").alias("seconds"))


def history_conformance(db: Db) -> DataFrame:
    """Log rows that break the process: ``missing_time``,
    ``illegal_transition``, ``wrong_role`` and ``broken_chain``."""
    spark = db.task_status_history.sparkSession
    legal = spark.createDataFrame(LEGAL_TRANSITIONS,
                                  "l_old string, l_new string, l_role string")
    h = db.task_status_history
    missing = (h.where(F.col("changed_at").isNull())
               .select(F.col("id").alias("history_id"), "task_id", F.lit("missing_time").alias("rule")))
    users = db.users.select(F.col("id").alias("changed_by"), F.col("role").alias("_role"))
    checked = (h.join(F.broadcast(legal), F.col("old_status").eqNullSafe(F.col("l_old"))
                      & (F.col("new_status") == F.col("l_new")), "left")
               .join(users, "changed_by", "left"))
    illegal = (checked.where(F.col("l_new").isNull())
               .select(F.col("id").alias("history_id"), "task_id",
                       F.lit("illegal_transition").alias("rule")))
    wrong_role = (checked.where(F.col("l_new").isNotNull()
                                & ~F.coalesce(F.col("_role") == F.col("l_role"), F.lit(False)))
                  .select(F.col("id").alias("history_id"), "task_id", F.lit("wrong_role").alias("rule")))
    log = dated_log(h)
    broken = (log.where(F.when(F.col("is_first"), F.col("old_status").isNotNull())
                        .otherwise(~F.col("old_status").eqNullSafe(F.col("prev_status"))))
              .select(F.col("id").alias("history_id"), "task_id", F.lit("broken_chain").alias("rule")))
    return missing.unionByName(illegal).unionByName(wrong_role).unionByName(broken).distinct()


def log_milestones(history: DataFrame) -> DataFrame:
    """Per task from the dated log: last status and the latest time of each
    milestone status.  A partial aggregate; copies change nothing."""
    h = history.where(F.col("changed_at").isNotNull())
    last = F.max_by("new_status", F.struct("changed_at", "id"))

    def latest(status):
        return F.max(F.when(F.col("new_status") == status, F.col("changed_at")))

    return h.groupBy("task_id").agg(
        last.alias("h_status"), latest("in_progress").alias("h_sent_to_office_at"),
        latest("completed").alias("h_assigned_at"), latest("closed").alias("h_closed_at"),
        latest("cancelled").alias("h_cancelled_at"))


def reconcile_history(db: Db) -> DataFrame:
    """Tasks whose stored status or milestone times disagree with the log."""
    m = log_milestones(db.task_status_history)
    t = db.service_tasks.select(F.col("id").alias("task_id"), "status", "sent_to_office_at",
                                "assigned_at", "closed_at", "cancelled_at")
    j = t.join(m, "task_id", "left")
    fields = ["status", "sent_to_office_at", "assigned_at", "closed_at", "cancelled_at"]

    def text(c, f):
        return F.col(c) if f == "status" else clock_text(c)

    pairs = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"h_{f}")),
               F.struct(F.lit(f).alias("field"), text(f, f).alias("task_value"),
                        text(f"h_{f}", f).alias("history_value")))
        for f in fields
    ])
    return (j.select("task_id", F.explode(F.array_compact(pairs)).alias("d"))
            .select("task_id", "d.field", "d.task_value", "d.history_value"))


def daily_backlog(db: Db, first_day="2024-01-01", last_day="2026-06-30") -> DataFrame:
    """Tasks per status at the end of every day of the period.

    The status at the end of a day is the last change on or before that day.
    Each task contributes an interval of days per status; intervals become
    +1/-1 events, and a running sum over the calendar per status gives the
    counts.  Work grows with the log and the calendar, not their product.
    """
    p0 = F.lit(first_day).cast("date")
    p1 = F.lit(last_day).cast("date")
    h = db.task_status_history.where(F.col("changed_at").isNotNull())
    per_day = (h.groupBy("task_id", F.to_date("changed_at").alias("d"))
               .agg(F.max_by("new_status", F.struct("changed_at", "id")).alias("status")))
    w = Window.partitionBy("task_id").orderBy("d")
    spans = (per_day.withColumn("until", F.lead("d").over(w))
             .select("status", F.greatest("d", p0).alias("start"),
                     F.least(F.coalesce("until", F.date_add(p1, 1)), F.date_add(p1, 1)).alias("stop"))
             .where(F.col("start") < F.col("stop")))
    events = (spans.select("status", F.col("start").alias("day"), F.lit(1).alias("delta"))
              .unionByName(spans.select("status", F.col("stop").alias("day"), F.lit(-1).alias("delta")))
              .groupBy("status", "day").agg(F.sum("delta").alias("delta")))
    calendar = (events.select("status").distinct()
                .select("status", F.explode(F.sequence(p0, p1)).alias("day")))
    running = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = (calendar.join(events, ["status", "day"], "left")
              .withColumn("n_tasks", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long")))
    return counts.where(F.col("n_tasks") > 0).select("day", "status", "n_tasks")


def process_variants(db: Db) -> DataFrame:
    """Distinct paths through the statuses, with their share of tasks."""
    log = dated_log(db.task_status_history)
    paths = (log.groupBy("task_id")
             .agg(F.array_sort(F.collect_list(F.struct("changed_at", "id", "new_status"))).alias("_p"))
             .select(F.concat_ws(">", F.transform("_p", lambda x: x["new_status"])).alias("variant")))
    counts = paths.groupBy("variant").agg(F.count(F.lit(1)).alias("n_tasks"))
    total = db.task_status_history.where(F.col("changed_at").isNotNull()).select(F.count_distinct("task_id")).scalar()
    return counts.withColumn("share", F.col("n_tasks").cast("double") / total.cast("double"))


def transition_counts(db: Db) -> DataFrame:
    """Status changes per month with the median seconds spent before them."""
    log = dated_log(db.task_status_history).where(~F.col("is_first"))
    t = log.select(month_start("changed_at").alias("month"), F.col("prev_status").alias("from_status"),
                   F.col("new_status").alias("to_status"),
                   seconds_between("prev_at", "changed_at").alias("seconds"))
    return (t.groupBy("month", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long")
                 .alias("median_seconds")))


def task_timeline(db: Db) -> DataFrame:
    """One row per task with the first time of each milestone and the hours
    between them."""
    h = db.task_status_history.where(F.col("changed_at").isNotNull())
    aggs = [F.min(F.when(F.col("new_status") == s, F.col("changed_at"))).alias(name)
            for name, s in MILESTONES]
    g = h.groupBy("task_id").agg(*aggs)
    return g.select("task_id", *[name for name, _ in MILESTONES],
                    hours_between("created_at", "sent_at").alias("hours_to_send"),
                    hours_between("sent_at", "assigned_at").alias("hours_to_assign"),
                    hours_between("assigned_at", "closed_at").alias("hours_to_close"))


def actor_sessions(db: Db, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per user: a gap over ``gap_minutes`` starts a new one.

    Rows are processed in (user, day) slices so no single task holds all of
    a busy user's history.  A slice's first row looks back to the last row
    of the user's previous active day through a small per-slice summary, and
    rows before a slice's first session start inherit the last start of
    earlier slices the same way.
    """
    gap = gap_minutes * 60 * 1_000_000
    h = db.task_status_history.where(F.col("changed_at").isNotNull())
    h = h.select(F.col("changed_by").alias("user_id"), "task_id", "id", "changed_at",
                 F.to_date("changed_at").alias("day"))
    slice_w = Window.partitionBy("user_id", "day").orderBy("changed_at", "id")
    # Exact copies share id and time, so they are neighbours in slice order.
    h = (h.withColumn("_dup", F.lag("id").over(slice_w) == F.col("id"))
         .where(~F.coalesce("_dup", F.lit(False))).drop("_dup"))
    h = h.withColumn("_prev", F.lag("changed_at").over(slice_w))

    summary = h.groupBy("user_id", "day").agg(F.max("changed_at").alias("_last"))
    user_w = Window.partitionBy("user_id").orderBy("day")
    summary = summary.withColumn("_before", F.lag("_last").over(user_w))
    h = h.join(summary.select("user_id", "day", "_before"), ["user_id", "day"], "left")
    prev = F.coalesce("_prev", "_before")
    starts = prev.isNull() | ((ntz_micros("changed_at") - ntz_micros(prev)) > gap)
    h = h.withColumn("_start", F.when(starts, F.col("changed_at")))
    h = h.withColumn("_open", F.max("_start").over(slice_w.rowsBetween(Window.unboundedPreceding, 0)))

    last_start = h.groupBy("user_id", "day").agg(F.max("_start").alias("_ls"))
    carry = last_start.withColumn(
        "_carry", F.max("_ls").over(user_w.rowsBetween(Window.unboundedPreceding, -1)))
    h = h.join(carry.select("user_id", "day", "_carry"), ["user_id", "day"], "left")
    h = h.withColumn("session_start", F.coalesce("_open", "_carry"))
    return (h.groupBy("user_id", "session_start")
            .agg(F.max("changed_at").alias("session_end"), F.count(F.lit(1)).alias("n_changes"),
                 F.count_distinct("task_id").alias("n_tasks"))
            .select("user_id", "session_start", "session_end", "n_changes", "n_tasks"))


def dedupe_history(history: DataFrame) -> DataFrame:
    """Each distinct log row once, all columns unchanged, late rows kept."""
    return history.distinct()


def late_rows(history: DataFrame, tolerance_hours: int = 24, buckets: int = 64,
              initial_newest=None) -> DataFrame:
    """Rows whose time is more than ``tolerance_hours`` behind the newest
    time among rows that arrived earlier (smaller id).

    The running maximum in arrival order is computed without one global
    window: rows are cut into id ranges, each range keeps its own running
    maximum, and the maxima of all earlier ranges come from a small
    per-range summary.  ``initial_newest`` is the newest time seen before
    these rows (a column over no input, such as a scalar subquery).
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = history.agg(F.percentile_approx(F.col("id").cast("double"), fractions, 10000)).scalar()
    h = (history.withColumn("_bounds", bounds)
         .withColumn("_b", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("id").cast("double"))))
         .drop("_bounds"))
    per = h.groupBy("_b").agg(F.max("changed_at").alias("_m"))
    order = Window.partitionBy("_b").orderBy("id")
    # Exact copies share their id, so they are neighbours in arrival order.
    h = (h.withColumn("_dup", F.lag("id").over(order) == F.col("id"))
         .where(~F.coalesce("_dup", F.lit(False))).drop("_dup"))
    w = order.rowsBetween(Window.unboundedPreceding, -1)
    h = h.withColumn("_inner", F.max("changed_at").over(w))
    per = per.withColumn("_earlier", F.max("_m").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    h = h.join(F.broadcast(per.select("_b", "_earlier")), "_b", "left")
    newest = F.greatest("_inner", "_earlier", *([initial_newest] if initial_newest is not None else []))
    behind = seconds_between(F.col("changed_at"), newest)
    return (h.where(F.col("changed_at").isNotNull() & newest.isNotNull()
                    & ((ntz_micros(newest) - ntz_micros("changed_at"))
                       > F.lit(tolerance_hours * 3_600_000_000)))
            .select(F.col("id").alias("history_id"), "task_id", "changed_at",
                    behind.alias("behind_seconds")))
