"""Exact search for the largest inner products on an M-tree.

An extra coordinate turns inner products into distances: with M the largest
norm, (x, sqrt(M^2 - |x|^2)) is the nearer to (q, 0) the larger <q, x> is.  The
tree's leaves are pages of up to a few hundred vectors.  A page stores a member
as routing object, its covering radius, and each member's distance to the
routing object (its parent).  A search opens pages in the order of the least
distance they can hold, stops when that exceeds the k-th best, and inside a page
computes no distance that the stored parent distance already rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .vectors import best, in_blocks, matrix, ranked, usable

#: Squared distances are rounded, in proportion to the number of coordinates, and
#: their roots near zero much more so; a bound rules a vector out only beyond this.
SLACK = 4 * np.sqrt(np.finfo(float).eps)


def lifted(x: np.ndarray, largest: float) -> np.ndarray:
    """Vectors with the coordinate that gives all of them the norm ``largest``."""
    rest = np.sqrt(np.maximum(largest * largest - (x * x).sum(axis=1), 0.0))
    return np.column_stack([x, rest])


def build_pages(vectors: DataFrame, largest: float, page: int, part_rows: int, sample: int) -> tuple[DataFrame, int]:
    """Write the tree's pages; returns them and the number of their parts.

    Up to 256 pivots come from a sample of at most ``sample`` vectors.  Vectors
    are sorted by nearest pivot and distance, in parts of about ``part_rows``
    rows of equal size even if all vectors are alike, and cut into pages.
    """
    n = vectors.count()
    parts = max(1, -(-n // part_rows))
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(min(sample, max(1, min(256, n // page)))).toPandas()
    pivots = lifted(matrix(picked["v"]), largest) if len(picked) else np.zeros((1, 1))

    @F.pandas_udf("pivot int, away double")
    def nearest(v: pd.Series) -> pd.DataFrame:
        x = lifted(matrix(v), largest)
        d2 = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
        return pd.DataFrame({"pivot": d2.argmin(axis=1).astype(np.int32), "away": np.sqrt(np.maximum(d2.min(axis=1), 0))})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), page):
                ids, x = rows["id"].to_numpy()[i:i + page], matrix(rows["v"].iloc[i:i + page])
                up = lifted(x, largest)
                route = ((up - up.mean(axis=0)) ** 2).sum(axis=1).argmin()
                parent = np.sqrt(((up - up[route]) ** 2).sum(axis=1))
                yield pd.DataFrame({"part": [rows["part"].iloc[i]], "route": [up[route]], "radius": [parent.max()],
                                    "ids": [ids], "members": [x.ravel()], "parent": [parent]})

    pages = (vectors.withColumn("near", nearest("v"))
             .repartitionByRange(parts, "near.pivot", "near.away", "id").sortWithinPartitions("near.pivot", "near.away", "id")
             .select("id", "v", F.spark_partition_id().alias("part"))
             .mapInPandas(cut, "part int, route array<double>, radius double, ids array<long>, members array<double>, parent array<double>"))
    table = cut_lineage(pages)
    return table, (table.agg(F.max("part")).first()[0] or 0) + 1


def search_pages(q: np.ndarray, own: int, k: int, largest: float, pages: list[tuple], routes: np.ndarray,
                 radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best members for one query, best first."""
    point = np.append(q, 0.0)
    to_route = np.sqrt(((routes - point) ** 2).sum(axis=1))
    least = to_route - radii
    base = q @ q + largest * largest
    slack = SLACK * np.sqrt(len(point) * base)
    ids, scores, kth = np.empty(0, np.int64), np.empty(0), np.inf
    for i in np.argsort(least, kind="stable"):
        if least[i] > kth + slack:
            break
        names, members, parent = pages[i]
        open_ = (np.abs(to_route[i] - parent) <= kth + slack) & (names != own)
        # Summed row by row: a matrix product may round equal vectors differently.
        ids, scores = np.append(ids, names[open_]), np.append(scores, (members[open_] * q).sum(axis=1))
        top = best(ids, scores, k)
        ids, scores = ids[top], scores[top]
        if len(ids) == k:
            kth = np.sqrt(max(base - 2 * scores[-1], 0.0))
    return ids, scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int, page: int = 256, part_rows: int = 16_384,
                 block: int = 2_048, sample: int = 4_096) -> DataFrame:
    """For each query the k vectors with the largest inner product, exactly.

    Both tables have the columns (id, v) as ``vectors.usable`` gives them.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, a query never finds its own id, and all are returned if fewer than k.
    """
    largest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("m")).first()["m"] or 0.0
    largest = float(np.sqrt(largest))
    table, parts = build_pages(vectors, largest, page, part_rows, sample)
    asked, held = in_blocks(queries, table, F.col("part"), parts, block)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            routes, radii = matrix(rows["route"]), rows["radius"].to_numpy()
            pages = [(i, m.reshape(len(i), -1), p) for i, m, p in zip(rows["ids"], rows["members"], rows["parent"], strict=True)]
            for own, q in zip(asked["id"], matrix(asked["v"]), strict=True):
                ids, scores = search_pages(q, own, k, largest, pages, routes, radii)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (held.groupBy("part", "block").cogroup(asked.groupBy("part", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    return ranked(found, k)
