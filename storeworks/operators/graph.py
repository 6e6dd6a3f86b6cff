"""The specialist-sharing network of stores.

Two stores are linked when one specialist worked at both.  Store-to-store
pairs are never listed: a specialist who serves many stores would turn into
a quadratic number of pairs.  Both jobs instead iterate over the bipartite
(store, specialist) edge list, aggregating per specialist and then per store,
and cut lineage with a checkpoint between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from ..sources.tables import Db
from .components import connected_components


def store_specialist_edges(db: Db) -> DataFrame:
    """Distinct (store, specialist) pairs of assigned tasks, any status."""
    return (db.service_tasks
            .where(F.col("assigned_specialist_id").isNotNull() & F.col("store_id").isNotNull())
            .select("store_id", F.col("assigned_specialist_id").alias("specialist_id"))
            .distinct())


def store_service_clusters(db: Db) -> DataFrame:
    """Connected components of stores: ``cluster_id`` is the smallest store
    id in the component.

    Each store is linked to the smallest store of each of its specialists,
    which connects the same stores as all pairs would.
    """
    edges = cut_lineage(store_specialist_edges(db))
    least = edges.groupBy("specialist_id").agg(F.min("store_id").alias("first_store"))
    parts = connected_components(edges.join(least, "specialist_id").select("store_id", "first_store"))
    labels = (edges.select("store_id").distinct().join(parts.withColumnRenamed("node", "store_id"), "store_id", "left")
              .select("store_id", F.coalesce("component", "store_id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("store_id", "cluster_id", "cluster_size")


def store_backlog_ranks(db: Db, damping: float = 0.85, tol: float = 5e-10) -> DataFrame:
    """PageRank of stores in the specialist-sharing network.

    The edge weight w(i, j) is the number of specialists both stores share.
    Since w(i, j) sums over shared specialists, a store's incoming mass is
    the sum, over its specialists s, of S(s) minus its own share, where
    S(s) adds r(j) / W(j) over the stores of s.  Each round therefore needs
    one aggregate per specialist and one per store.

    Links work both ways, so Chebyshev steps apply: they mix each new rank
    with the one before and need about 35 rounds where plain repetition needs
    130.  Rounds end once no rank is further than ``tol`` of the average rank
    from what its neighbours give it.
    """
    edges = cut_lineage(store_specialist_edges(db))
    degree = edges.groupBy("specialist_id").agg(F.count(F.lit(1)).alias("deg"))
    edges = edges.join(degree, "specialist_id")
    # Of a specialist with one store nothing flows on.
    shared = F.col("deg") > 1
    stores = cut_lineage(edges.groupBy("store_id").agg(F.sum(F.col("deg") - 1).alias("W"), F.count_if(shared).alias("n_specs")))
    n, alone = stores.agg(F.count(F.lit(1)), F.count_if(F.col("W") == 0)).first()
    if n == 0:
        return stores.select("store_id", F.lit(0.0).alias("rank"))
    # Stores without edges spread their rank evenly, so each keeps what every store gets.
    base = (1 - damping) / (n - damping * alone)
    # Each copy lies in the order of its aggregate, which then moves one row per
    # specialist or store instead of one per edge.
    by_specialist = cut_lineage(edges.where(shared).select("store_id", "specialist_id").repartition("specialist_id"))
    by_store = cut_lineage(by_specialist.repartition("store_id"))
    ranks = stores.where(F.col("W") > 0).withColumns({"rank": F.lit(1.0 / n), "before": F.lit(0.0)})
    weight = 1.0
    while alone < n:
        x = ranks.select("store_id", (F.col("rank") / F.col("W")).alias("x"))
        # Written, the sums have a known size, and small ones are not joined by moving all edges.
        per_spec = cut_lineage(by_specialist.join(x, "store_id").groupBy("specialist_id").agg(F.sum("x").alias("S")))
        incoming = by_store.join(per_spec, "specialist_id").groupBy("store_id").agg(F.sum("S").alias("in_sum"))
        given = F.lit(base) + F.lit(damping) * (F.col("in_sum") - F.col("n_specs") * F.col("rank") / F.col("W"))
        # A round reads the previous ranks twice, so chaining rounds would
        # multiply the plan; each round is written out instead.
        ranks = cut_lineage(ranks.join(incoming, "store_id").withColumn("given", given).select(
            "store_id", "W", "n_specs", (F.col("before") + F.lit(weight) * (F.col("given") - F.col("before"))).alias("rank"),
            F.col("rank").alias("before"), F.abs(F.col("given") - F.col("rank")).alias("off")))
        if ranks.agg(F.max("off")).first()[0] < tol / n:
            break
        weight = 1 / (1 - damping ** 2 * weight / (2 if weight == 1 else 4))
    return ranks.select("store_id", "rank").union(stores.where(F.col("W") == 0).select("store_id", F.lit(base)))
