"""Approximate answers that stay cheap at very large scale.

* Distinct specialists per region: HyperLogLog++ (``approx_count_distinct``).
* Lead-time quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  one pass, merged across partitions.
* Frequent stores: a frequent-items summary with a fixed number of counters
  (``approx_top_k``), one pass, merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm_region
from ..sources.tables import Db
from .reports import lead_time_values
from .views import ARCHIVE_STATUSES


def approx_distinct_specialists(db: Db, rsd: float = 0.01) -> DataFrame:
    """Per store region: archived tasks (exact) and an estimate of distinct
    assigned specialists within about ``rsd`` relative error."""
    t = db.service_tasks.where(F.col("status").isin(*ARCHIVE_STATUSES))
    s = db.stores.select(F.col("id").alias("store_id"), norm_region("region").alias("region"))
    return (t.join(s, "store_id", "inner").groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.approx_count_distinct("assigned_specialist_id", rsd).cast("double")
                 .alias("n_specialists_est")))


def approx_lead_time_quantiles(db: Db, needs: DataFrame | None = None,
                               accuracy: int = 10000) -> DataFrame:
    """Per trade: exact count and estimated 50th, 90th and 99th percentile
    hours from sending to assignment; rank error about 1/accuracy."""
    v = lead_time_values(db, needs)
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("specialization_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("specialization_id", "n", F.col("_q")[0].alias("p50_est"),
                    F.col("_q")[1].alias("p90_est"), F.col("_q")[2].alias("p99_est")))


def frequent_stores(db: Db, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Stores raising about ``share`` of all tasks or more, with estimated share.

    One aggregate keeps ``tracked`` counters and the number of all tasks.  A
    count is never under the truth and at most 3.5 / ``tracked`` of all tasks
    over it, so the cut, a twentieth below ``share``, misses no such store.
    """
    most = int(2 / share)  # no more stores can reach the cut
    found = db.service_tasks.agg(F.expr(f"approx_top_k(store_id, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (found.select(F.inline("top"), "n")
            .select(F.col("item").alias("store_id"), (F.col("count") / F.col("n")).alias("share_est"))
            .where((F.col("share_est") >= share * 0.95) & F.col("store_id").isNotNull()))
