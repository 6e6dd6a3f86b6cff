"""Matching tasks in progress to specialists.

The office search offers, for a task's chosen trade, every specialist of that
trade with an active contract who is available and works in the store's
region (compared trimmed and case-insensitively).  Candidates therefore form
disjoint groups keyed by (trade, region): every eligible specialist of a
group fits every task of it.  Counting, routing and even the maximum
assignment work on those groups and never list task x specialist pairs,
except ``match_candidates`` whose output is the list of pairs itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm_region
from ..functions.sequence import number_within_groups
from ..sources.tables import Db


def open_tasks_with_need(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """Tasks in progress with a store and a chosen trade:
    ``task_id, specialization_id, region`` (region normalised)."""
    needs = needs if needs is not None else db.task_needs
    n = needs.select("task_id", "specialization_id").distinct()
    t = (db.service_tasks.where(F.col("status") == "in_progress")
         .select(F.col("id").alias("task_id"), "store_id"))
    s = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("region"))
    return (t.join(n, "task_id", "inner").join(s, "store_id", "inner")
            .select("task_id", "specialization_id", "region"))


def eligible_specialists(db: Db) -> DataFrame:
    """Specialists the search may offer: active contract, available."""
    return (db.specialists
            .where((F.col("contract_status") == "active") & (F.col("is_available") == F.lit(True)))
            .select(F.col("id").alias("specialist_id"), "specialization_id",
                    norm_region("region").alias("region")))


def match_candidates(db: Db, needs: DataFrame | None = None,
                     same_region: bool = True) -> DataFrame:
    """Every (task, specialist) pair the office search would offer."""
    tasks = open_tasks_with_need(db, needs)
    specs = eligible_specialists(db)
    if same_region:
        tasks = tasks.where(F.col("region").isNotNull())
        specs = specs.where(F.col("region").isNotNull())
        keys = ["specialization_id", "region"]
    else:
        keys = ["specialization_id"]
    return (tasks.join(specs.drop(*[c for c in ["region"] if c not in keys]), keys, "inner")
            .select("task_id", "specialist_id"))


def _group_counts(db: Db, keys: list[str]) -> DataFrame:
    specs = eligible_specialists(db)
    if "region" in keys:
        specs = specs.where(F.col("region").isNotNull())
    return specs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def route_tasks(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """``assign`` when at least one candidate exists, else ``recruit``.

    A semi join against the distinct (trade, region) pairs of eligible
    specialists answers this without listing candidates."""
    tasks = open_tasks_with_need(db, needs)
    pairs = _group_counts(db, ["specialization_id", "region"]).select(
        F.col("specialization_id").alias("_z"), F.col("region").alias("_r"))
    hit = (tasks.join(pairs, (F.col("specialization_id") == F.col("_z"))
                      & (F.col("region") == F.col("_r")), "left")
           .select("task_id", "specialization_id", "region",
                   F.when(F.col("_z").isNotNull(), F.lit("assign"))
                   .otherwise(F.lit("recruit")).alias("route")))
    return hit


def candidate_counts(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """Candidates per routed task, in the store's region and in any region,
    from per-group counts of specialists."""
    tasks = open_tasks_with_need(db, needs)
    same = _group_counts(db, ["specialization_id", "region"]).withColumnRenamed("n", "n_same_region")
    anyr = _group_counts(db, ["specialization_id"]).withColumnRenamed("n", "n_any_region")
    return (tasks.join(same, ["specialization_id", "region"], "left")
            .join(anyr, ["specialization_id"], "left")
            .select("task_id",
                    F.coalesce("n_same_region", F.lit(0)).cast("long").alias("n_same_region"),
                    F.coalesce("n_any_region", F.lit(0)).cast("long").alias("n_any_region")))


def coverage_gaps(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """(trade, region) pairs with tasks routed to recruitment, and how many
    eligible specialists of the trade exist in any region."""
    routed = route_tasks(db, needs).where(F.col("route") == "recruit")
    gaps = routed.groupBy("specialization_id", "region").agg(F.count(F.lit(1)).alias("n_tasks"))
    anyr = _group_counts(db, ["specialization_id"]).withColumnRenamed("n", "n_specialists_any_region")
    return (gaps.join(anyr, "specialization_id", "left")
            .select("specialization_id", "region", "n_tasks",
                    F.coalesce("n_specialists_any_region", F.lit(0)).cast("long")
                    .alias("n_specialists_any_region")))


def best_assignment(db: Db, needs: DataFrame | None = None) -> DataFrame:
    """A maximum set of (task, specialist) candidate pairs with no task and
    no specialist twice.

    Each (trade, region) group is a complete bipartite graph, and groups
    share no task or specialist, so a maximum matching pairs the i-th task of
    a group with its i-th specialist: min(tasks, specialists) pairs per
    group.  Numbering within a group is salted so a hot group is spread
    over many tasks; the pairing is then an equi-join on (group, number).
    """
    tasks = open_tasks_with_need(db, needs).where(F.col("region").isNotNull())
    specs = eligible_specialists(db).where(F.col("region").isNotNull())
    keys = ["specialization_id", "region"]
    t = number_within_groups(tasks, keys, "task_id", name="slot")
    s = number_within_groups(specs, keys, "specialist_id", name="slot")
    return t.join(s, [*keys, "slot"], "inner").select("task_id", "specialist_id")


def _weeks(start: str, end: str) -> Column:
    """The weeks a span of days touches, each with a bit set per day."""
    first, last = F.unix_date(start), F.unix_date(end)

    def week(w):
        low, high = F.greatest(first - w * 7, F.lit(0)), F.least(last - w * 7, F.lit(6))
        return F.struct(w.alias("week"), (F.pow(2, high + 1) - F.pow(2, low)).cast("int").alias("days"))

    return F.transform(F.sequence(F.floor(first / 7), F.floor(last / 7)), week)


def replacement_specialists(db: Db, as_of="2026-07-01", needs: DataFrame | None = None) -> DataFrame:
    """Who could take over assigned work that its specialist can no longer do.

    Work is at risk if its specialist is ``missing``, ``not_active`` or the
    ``contract_ends`` before the work does.  A replacement fits trade and region,
    has a contract for all of the dates and no other work on any of them.  Busy
    days are kept as one bit mask per specialist and week, so bookings are never
    paired.  Work without a replacement has one row with null.
    """
    needs = needs if needs is not None else db.task_needs
    booked = (db.service_tasks.where("status = 'completed' AND assigned_specialist_id IS NOT NULL AND date_end >= date_start")
              .select(F.col("id").alias("task_id"), F.col("assigned_specialist_id").alias("specialist_id"), "store_id", "date_start", "date_end"))
    staff = db.specialists.select(F.col("id").alias("specialist_id"), F.lit(True).alias("known"), "contract_status", "contract_end")
    reason = (F.when(F.col("known").isNull(), "missing")
              .when(~F.col("contract_status").eqNullSafe(F.lit("active")), "not_active")
              .when(F.col("contract_end") < F.col("date_end"), "contract_ends"))
    risky = (booked.where(F.col("date_end") >= F.lit(str(as_of)).cast("date")).join(staff, "specialist_id", "left")
             .withColumn("reason", reason).where("reason IS NOT NULL"))
    places = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("region"))
    wanted = (risky.join(needs.select("task_id", "specialization_id").distinct(), "task_id").join(places, "store_id")
              .select("task_id", "specialization_id", "region", "date_start", "date_end"))
    terms = db.specialists.select(F.col("id").alias("specialist_id"), F.col("contract_start").alias("from"), F.col("contract_end").alias("to"))
    offers = (wanted.join(eligible_specialists(db).join(terms, "specialist_id"), ["specialization_id", "region"])
              .where("coalesce(from <= date_start, true) AND coalesce(to >= date_end, true)")
              .select("task_id", F.col("specialist_id").alias("replacement_id"), "date_start", "date_end"))
    busy = (booked.select(F.col("specialist_id").alias("replacement_id"), F.explode(_weeks("date_start", "date_end")).alias("w"))
            .groupBy("replacement_id", "w.week").agg(F.bit_or("w.days").alias("busy")))
    taken = (offers.select("task_id", "replacement_id", F.explode(_weeks("date_start", "date_end")).alias("w"))
             .select("task_id", "replacement_id", "w.*").join(busy, ["replacement_id", "week"])
             .where(F.col("days").bitwiseAND(F.col("busy")) != 0).select("task_id", "replacement_id"))
    free = offers.select("task_id", "replacement_id").join(taken, ["task_id", "replacement_id"], "left_anti")
    return risky.join(free, "task_id", "left").select("task_id", "specialist_id", "reason", "replacement_id")
