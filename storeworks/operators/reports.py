"""Reports over tasks, specialists and recruitment requests.

All are grouped aggregates with partial (map-side) aggregation; joins are to
dimensions.  Where a report needs per-day detail (utilisation) a task keeps its
days of a month as bits of one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DAY_US, hours_between, days_between, month_start, norm_region, ntz_micros, strip_ws, week_start
from ..sources.tables import Db
from .views import ACTIVE_STATUSES, ARCHIVE_STATUSES


def _date(v) -> F.Column:
    return F.lit(str(v)).cast("date")


# ------------------------------------------------------------------ contracts

def assignment_audit(db: Db) -> DataFrame:
    """Past assignments checked against the search criteria: another region
    than the store's, or planned work outside the contract period."""
    t = db.service_tasks.select(F.col("id").alias("task_id"), "store_id",
                                F.col("assigned_specialist_id").alias("specialist_id"),
                                "date_start", "date_end")
    s = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("store_region"))
    sp = db.specialists.select(F.col("id").alias("specialist_id"),
                               norm_region("region").alias("spec_region"),
                               "contract_start", "contract_end")
    outside = (F.coalesce(F.col("date_start") < F.col("contract_start"), F.lit(False))
               | F.coalesce(F.col("date_end") > F.col("contract_end"), F.lit(False)))
    return (t.join(sp, "specialist_id", "inner").join(s, "store_id", "inner")
            .select("task_id", "specialist_id",
                    (F.col("store_region") != F.col("spec_region")).alias("other_region"),
                    outside.alias("outside_contract")))


def lapsed_contracts(db: Db, as_of="2026-07-01") -> DataFrame:
    """Specialists still marked active whose contract ended before ``as_of``,
    with their count of assigned-but-unclosed (``completed``) tasks."""
    sp = db.specialists.where((F.col("contract_status") == "active")
                              & F.col("contract_end").isNotNull()
                              & (F.col("contract_end") < _date(as_of)))
    open_tasks = (db.service_tasks.where(F.col("status") == "completed")
                  .where(F.col("assigned_specialist_id").isNotNull())
                  .groupBy(F.col("assigned_specialist_id").alias("specialist_id"))
                  .agg(F.count(F.lit(1)).alias("open_tasks")))
    return (sp.select(F.col("id").alias("specialist_id"), "contract_end")
            .join(open_tasks, "specialist_id", "left")
            .select("specialist_id", "contract_end",
                    F.datediff(_date(as_of), F.col("contract_end")).cast("int").alias("days_lapsed"),
                    F.coalesce("open_tasks", F.lit(0)).cast("long").alias("open_tasks")))


def expiring_contracts(db: Db, as_of="2026-07-01", days: int = 30) -> DataFrame:
    """Active contracts ending within ``days`` of ``as_of``, with the work
    still assigned and how much of it runs past the contract."""
    sp = db.specialists.where((F.col("contract_status") == "active")
                              & (F.col("contract_end") >= _date(as_of))
                              & (F.col("contract_end") <= F.date_add(_date(as_of), days)))
    sp = sp.select(F.col("id").alias("specialist_id"), "specialization_id", "contract_end")
    t = (db.service_tasks.where(F.col("status") == "completed")
         .select(F.col("assigned_specialist_id").alias("specialist_id"), "date_end"))
    counts = (sp.join(t, "specialist_id", "inner")
              .groupBy("specialist_id")
              .agg(F.count(F.lit(1)).alias("n_assigned"),
                   F.count_if(F.col("date_end") > F.col("contract_end")).alias("n_after_end")))
    return (sp.join(counts, "specialist_id", "left")
            .select("specialist_id", "specialization_id", "contract_end",
                    F.datediff("contract_end", _date(as_of)).cast("int").alias("days_left"),
                    F.coalesce("n_assigned", F.lit(0)).cast("long").alias("n_assigned"),
                    F.coalesce("n_after_end", F.lit(0)).cast("long").alias("n_after_end")))


def _booked_tasks(db: Db) -> DataFrame:
    return (db.service_tasks
            .where(F.col("status").isin(*ARCHIVE_STATUSES)
                   & F.col("assigned_specialist_id").isNotNull()
                   & (F.col("date_end") >= F.col("date_start")))
            .select(F.col("id").alias("task_id"),
                    F.col("assigned_specialist_id").alias("specialist_id"),
                    "date_start", "date_end"))


def double_bookings(db: Db) -> DataFrame:
    """Pairs of a specialist's assigned tasks whose planned days overlap.

    Each task is listed once per week its dates touch and tasks meet on
    (specialist, week), in the first week both touch, so tasks far apart in
    time are never paired.
    """
    def week(day):
        return F.floor(F.unix_date(day) / 7)

    t = _booked_tasks(db).withColumn("week", F.explode(F.sequence(week("date_start"), week("date_end"))))
    a, b = t.alias("a"), t.alias("b")
    start, end = F.greatest("a.date_start", "b.date_start"), F.least("a.date_end", "b.date_end")
    return (a.join(b, (F.col("a.specialist_id") == F.col("b.specialist_id")) & (F.col("a.week") == F.col("b.week"))
                   & (F.col("a.task_id") < F.col("b.task_id")) & (start <= end) & (F.col("a.week") == week(start)))
            .select("a.specialist_id", F.col("a.task_id").alias("task_a"), F.col("b.task_id").alias("task_b"),
                    (F.datediff(end, start) + 1).cast("int").alias("overlap_days")))


def specialist_utilization(db: Db) -> DataFrame:
    """Per specialist and month: tasks touching the month, distinct busy days
    and booked days (overlaps counted twice).

    A task is one row per month with a bit set for each of its days, so busy
    days are a bitwise or, combined before the shuffle.
    """
    months = F.sequence(month_start("date_start"), month_start("date_end"), F.expr("INTERVAL 1 MONTH"))
    first = F.dayofmonth(F.greatest("date_start", "month"))
    last = F.dayofmonth(F.least("date_end", F.last_day("month")))
    return (_booked_tasks(db).withColumn("month", F.explode(months))
            .select("specialist_id", "month", (F.pow(2, last) - F.pow(2, first - 1)).cast("long").alias("days"))
            .groupBy("specialist_id", "month")
            .agg(F.count("*").alias("n_tasks"), F.bit_count(F.bit_or("days")).cast("int").alias("busy_days"),
                 F.sum(F.bit_count("days")).cast("long").alias("booked_days")))


# ------------------------------------------------------------------- workload

def workload(db: Db, by: str = "specialist") -> DataFrame:
    """Archived tasks per specialist, store or trade and month of planned
    start: count, planned days (both ends included) and stores served."""
    t = db.service_tasks.where(F.col("status").isin(*ARCHIVE_STATUSES))
    if by == "store":
        group = F.col("store_id")
    else:
        sp = db.specialists.select(F.col("id").alias("_sid"), F.col("specialization_id").alias("_trade"))
        t = t.join(sp, F.col("assigned_specialist_id") == F.col("_sid"), "left")
        group = F.col("_sid") if by == "specialist" else F.col("_trade")
    return (t.groupBy(group.alias("group_id"), month_start("date_start").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.sum(F.datediff("date_end", "date_start") + 1).cast("long").alias("planned_days"),
                 F.count_distinct("store_id").alias("n_stores")))


def recurrence(db: Db, min_tasks: int = 2) -> DataFrame:
    """Trades a store needs again and again, from archived tasks with an
    existing specialist."""
    t = db.service_tasks.where(F.col("status").isin(*ARCHIVE_STATUSES))
    sp = db.specialists.select(F.col("id").alias("assigned_specialist_id"), "specialization_id")
    g = (t.join(sp, "assigned_specialist_id", "inner")
         .groupBy("store_id", "specialization_id")
         .agg(F.count(F.lit(1)).alias("n_tasks"), F.min("date_start").alias("first_start"),
              F.max("date_start").alias("last_start")))
    return (g.where(F.col("n_tasks") >= min_tasks)
            .select("store_id", "specialization_id", "n_tasks", "first_start", "last_start",
                    F.try_divide(F.datediff("last_start", "first_start").cast("double"),
                                 (F.col("n_tasks") - 1).cast("double")).alias("mean_gap_days")))


def recruitment_timeliness(db: Db, as_of="2026-07-01") -> DataFrame:
    """Per trade and region: requests, open, overdue and completed late."""
    r = db.recruitment_requests
    is_open = F.col("status").isin("new", "in_progress")
    return (r.groupBy("specialization_id", "region")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(is_open).alias("n_open"),
                 F.count_if(is_open & (F.col("deadline") < _date(as_of))).alias("n_overdue"),
                 F.count_if((F.col("status") == "completed")
                            & (F.to_date("completed_at") > F.col("deadline"))).alias("n_late")))


def task_rollup(db: Db) -> DataFrame:
    """Task counts over region > store > month of creation, and status, with
    every subtotal; ``level`` tells detail rows (4) from subtotals."""
    t = db.service_tasks.select("store_id", "status", "created_at")
    s = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("region"))
    j = t.join(s, "store_id", "inner").withColumn("month", month_start("created_at"))
    level = (F.lit(4) - F.grouping("status") - F.grouping("month") - F.grouping("store_id")
             - F.grouping("region"))
    return (j.rollup("region", "store_id", "month", "status")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.count_if(F.col("status") == "cancelled").alias("n_cancelled"),
                 level.cast("int").alias("level"))
            .select("level", "region", "store_id", "month", "status", "n_tasks", "n_cancelled"))


def cancellation_report(db: Db) -> DataFrame:
    """Per store: tasks, cancellations before and after sending, rate and the
    most common reason (trimmed; ties to the smaller text)."""
    t = db.service_tasks
    cancelled = F.col("status") == "cancelled"
    base = (t.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.count_if(cancelled).alias("n_cancelled"),
                 F.count_if(cancelled & F.col("sent_to_office_at").isNull()).alias("n_cancelled_draft")))
    reasons = (t.where(cancelled & F.col("cancel_reason").isNotNull())
               .groupBy("store_id", strip_ws("cancel_reason").alias("reason"))
               .agg(F.count(F.lit(1)).alias("n")))
    top = (reasons.groupBy("store_id")
           .agg(F.min_by("reason", F.struct(-F.col("n"), F.col("reason"))).alias("top_reason")))
    return (base.join(top, "store_id", "left")
            .select("store_id", "n_tasks", "n_cancelled", "n_cancelled_draft",
                    (F.col("n_cancelled") / F.col("n_tasks")).cast("double").alias("cancel_rate"),
                    "top_reason"))


def lead_time_values(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """Hours from sending to assignment, per task with a chosen trade."""
    needs = needs if needs is not None else db.task_needs
    n = needs.select("task_id", "specialization_id").distinct()
    t = (db.service_tasks
         .where(F.col("sent_to_office_at").isNotNull() & F.col("assigned_at").isNotNull()
                & (F.col("assigned_at") >= F.col("sent_to_office_at")))
         .select(F.col("id").alias("task_id"), "sent_to_office_at",
                 hours_between("sent_to_office_at", "assigned_at").alias("hours")))
    return t.join(n, "task_id", "inner")


def assignment_lead_times(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """Exact nearest-rank percentiles of sending-to-assignment hours per
    trade and month of sending.

    Uses ``percentile_disc``, an exact aggregate over each group's values;
    groups are (trade, month), so one group is a month of one trade.
    """
    v = lead_time_values(db, needs).withColumn("month", month_start("sent_to_office_at"))
    return (v.groupBy("specialization_id", "month")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("p50"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY hours)").alias("p90"),
                 F.max("hours").alias("max_hours")))


def assignment_wait_curve(db: Db, as_of="2026-07-01 00:00:00") -> DataFrame:
    """Per trade and whole days since sending: the share of tasks that still
    lack a specialist, by the Kaplan-Meier estimate.

    Cancelled and still open tasks count as waiting for as long as they were
    seen to wait.  The windows run over one row per trade and day.
    """
    now = F.lit(str(as_of)).cast("timestamp_ntz")

    def known(c):
        return F.when(F.col(c) <= now, F.col(c))

    trades = db.task_needs.select("task_id", "specialization_id").distinct()
    waits = (db.service_tasks.where(F.col("sent_to_office_at") <= now)
             .select(F.col("id").alias("task_id"), known("assigned_at").isNotNull().alias("assigned"),
                     (ntz_micros(F.coalesce(known("assigned_at"), known("cancelled_at"), now)) - ntz_micros("sent_to_office_at")).alias("micros"))
             .where("micros >= 0").join(trades, "task_id"))
    per_day = (waits.groupBy("specialization_id", F.floor(F.col("micros") / DAY_US).cast("int").alias("days"))
               .agg(F.count("*").alias("n"), F.count_if("assigned").alias("n_assigned")))
    by_trade = Window.partitionBy("specialization_id")
    return (per_day.withColumn("n_waiting", F.sum("n").over(by_trade.orderBy(F.desc("days"))))
            .where("n_assigned > 0")
            .select("specialization_id", "days", "n_waiting", "n_assigned",
                    F.product(1 - F.col("n_assigned") / F.col("n_waiting")).over(by_trade.orderBy("days")).alias("share_waiting")))


def top_backlog_stores(db: Db, k: int = 10) -> DataFrame:
    """Per region, the ``k`` stores with most active tasks."""
    t = (db.service_tasks.where(F.col("status").isin(*ACTIVE_STATUSES))
         .groupBy("store_id").agg(F.count(F.lit(1)).alias("n_active"),
                                  F.min("created_at").alias("oldest_created_at")))
    s = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("region"))
    j = t.join(s, "store_id", "inner")
    w = Window.partitionBy("region").orderBy(F.desc("n_active"), F.asc("store_id"))
    return (j.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("region", "store_id", "n_active", "oldest_created_at", "rank"))


def request_fulfilment(db: Db) -> DataFrame:
    """Per trade: completed requests, mean days to complete, on time, and how
    often the specialist found got the task."""
    r = db.recruitment_requests.where((F.col("status") == "completed")
                                      & (F.col("completed_at") >= F.col("created_at")))
    t = db.service_tasks.select(F.col("id").alias("task_id"),
                                F.col("assigned_specialist_id").alias("_assigned"))
    j = r.join(t, "task_id", "left")
    return (j.groupBy("specialization_id")
            .agg(F.count(F.lit(1)).alias("n_completed"),
                 F.avg(days_between("created_at", "completed_at")).alias("mean_days"),
                 F.count_if(F.col("deadline").isNotNull()
                            & (F.to_date("completed_at") <= F.col("deadline"))).alias("n_on_time"),
                 F.count_if(F.col("found_specialist_id").isNotNull()
                            & (F.col("found_specialist_id") == F.col("_assigned"))).alias("n_found_assigned")))


def office_throughput(db: Db) -> DataFrame:
    """Per user and ISO week: tasks assigned and tasks closed."""
    t = db.service_tasks
    assigned = (t.where(F.col("assigned_by").isNotNull() & F.col("assigned_at").isNotNull())
                .select(F.col("assigned_by").alias("user_id"), week_start("assigned_at").alias("week"),
                        F.lit(1).alias("a"), F.lit(0).alias("c")))
    closed = (t.where(F.col("closed_by").isNotNull() & F.col("closed_at").isNotNull())
              .select(F.col("closed_by").alias("user_id"), week_start("closed_at").alias("week"),
                      F.lit(0).alias("a"), F.lit(1).alias("c")))
    g = (assigned.unionByName(closed).groupBy("user_id", "week")
         .agg(F.sum("a").cast("long").alias("n_assigned"), F.sum("c").cast("long").alias("n_closed")))
    u = db.users.select(F.col("id").alias("user_id"), "role")
    return g.join(u, "user_id", "left").select("user_id", "week", "n_assigned", "n_closed", "role")


def overdue_tasks(db: Db, as_of="2026-07-01") -> DataFrame:
    """Tasks whose planned work has ended but that are still not closed."""
    t = db.service_tasks.where(F.col("status").isin("new", "in_progress", "completed")
                               & (F.col("date_end") < _date(as_of)))
    s = db.stores.select(F.col("id").alias("store_id"), F.col("region").alias("store_region"))
    return (t.join(s, "store_id", "left")
            .select(F.col("id").alias("task_id"), "store_id", "status",
                    F.datediff(_date(as_of), F.col("date_end")).cast("int").alias("days_overdue"),
                    "store_region"))


def inactive_store_tasks(db: Db) -> DataFrame:
    """Active tasks at stores, or by users, marked inactive."""
    t = db.service_tasks.where(F.col("status").isin(*ACTIVE_STATUSES))
    s = db.stores.select(F.col("id").alias("store_id"), F.col("is_active").alias("_s_active"))
    u = db.users.select(F.col("id").alias("created_by"), F.col("is_active").alias("_u_active"))
    j = (t.join(s, "store_id", "left").join(u, "created_by", "left")
         .select(F.col("id").alias("task_id"), "store_id", "created_by",
                 F.coalesce(F.col("_s_active") == F.lit(False), F.lit(False)).alias("store_inactive"),
                 F.coalesce(F.col("_u_active") == F.lit(False), F.lit(False)).alias("creator_inactive")))
    return j.where(F.col("store_inactive") | F.col("creator_inactive"))


def stale_requests(db: Db) -> DataFrame:
    """Open recruitment requests whose task is already cancelled, assigned or
    closed."""
    r = db.recruitment_requests.where(F.col("status").isin("new", "in_progress"))
    t = (db.service_tasks.where(F.col("status").isin("cancelled", "completed", "closed"))
         .select(F.col("id").alias("task_id"), F.col("status").alias("task_status"),
                 F.when(F.col("status") == "cancelled", F.col("cancelled_at"))
                 .when(F.col("status") == "completed", F.col("assigned_at"))
                 .otherwise(F.col("closed_at")).alias("task_changed_at")))
    return (r.join(t, "task_id", "inner")
            .select(F.col("id").alias("request_id"), "task_id",
                    F.col("status").alias("request_status"), "task_status", "task_changed_at"))


def duplicate_tasks(db: Db, bucket_days: int = 7) -> DataFrame:
    """Tasks a store raised twice: same store, same normalised title (NFC,
    lower case, white space collapsed) and overlapping planned dates.

    A range join by time buckets: each task is listed once per week its
    planned dates touch, tasks meet on (store, title, week), and a pair is
    kept only in the first week both touch.  Pairs are thus formed only
    between tasks close in time, never across a whole (store, title) group.
    """
    from ..functions.text import normalize_title

    lo = F.least("date_start", "date_end")
    hi = F.greatest("date_start", "date_end")
    t = (db.service_tasks.where(~F.col("status").eqNullSafe(F.lit("cancelled")))
         .where(F.col("store_id").isNotNull() & F.col("date_start").isNotNull()
                & F.col("date_end").isNotNull())
         .select(F.col("id").alias("task_id"), "store_id", "date_start", "date_end",
                 normalize_title(F.col("title")).alias("title_norm"),
                 F.floor(F.unix_date(lo) / bucket_days).alias("b_lo"),
                 F.floor(F.unix_date(hi) / bucket_days).alias("b_hi"))
         .where(F.col("title_norm").isNotNull() & (F.col("title_norm") != "")))
    t = t.withColumn("bucket", F.explode(F.sequence("b_lo", "b_hi")))
    a, b = t.alias("a"), t.alias("b")
    return (a.join(b, (F.col("a.store_id") == F.col("b.store_id"))
                   & (F.col("a.title_norm") == F.col("b.title_norm"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.task_id") < F.col("b.task_id"))
                   & (F.col("a.bucket") == F.greatest(F.col("a.b_lo"), F.col("b.b_lo")))
                   & (F.col("a.date_start") <= F.col("b.date_end"))
                   & (F.col("b.date_start") <= F.col("a.date_end")), "inner")
            .select(F.col("a.store_id").alias("store_id"), F.col("a.task_id").alias("task_a"),
                    F.col("b.task_id").alias("task_b"), F.col("a.title_norm").alias("title_norm")))


def specialist_scorecard(db: Db) -> DataFrame:
    """Per specialist: tasks assigned, closed, closed by the planned end,
    mean hours from assignment to closing, stores served and assignments
    outside the specialist's region.  Every specialist appears, with zeros
    when nothing was assigned."""
    sp = db.specialists.select(F.col("id").alias("specialist_id"), "specialization_id",
                               norm_region("region").alias("spec_region"))
    s = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("store_region"))
    t = (db.service_tasks.where(F.col("assigned_specialist_id").isNotNull())
         .select(F.col("assigned_specialist_id").alias("specialist_id"), "store_id", "status",
                 "date_end", "assigned_at", "closed_at")
         .join(s, "store_id", "left"))
    closed = F.col("status") == "closed"
    hours = hours_between("assigned_at", "closed_at")
    per = (t.join(sp.select("specialist_id", "spec_region"), "specialist_id", "inner")
           .groupBy("specialist_id")
           .agg(F.count(F.lit(1)).alias("n_assigned"),
                F.count_if(closed).alias("n_closed"),
                F.count_if(closed & (F.to_date("closed_at") <= F.col("date_end"))).alias("n_closed_on_time"),
                F.avg(F.when(closed & (hours >= 0), hours)).alias("mean_close_hours"),
                F.count_distinct("store_id").alias("n_stores"),
                F.count_if(F.col("store_region") != F.col("spec_region")).alias("n_other_region")))
    return (sp.join(per, "specialist_id", "left")
            .select("specialist_id", "specialization_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("n_assigned", "n_closed", "n_closed_on_time")],
                    "mean_close_hours",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_stores", "n_other_region")]))
