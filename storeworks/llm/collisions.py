"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on random lines, and each line keeps its own sorted
array.  A query opens a window around its own place on each line; a vector
collides with it once per window that holds it.  Near vectors collide on most
lines, so those above a threshold of collisions are verified by their exact
score.  While too few pass, all windows widen by the same factor, which
re-hashes virtually: the arrays stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mtree import lifted
from .vectors import best, in_blocks, matrix, ranked

LINES = 64
THRESHOLD = 0.8
FIRST_WIDTH = 1.6
WIDEN = 1.1
#: To verify before stopping: a share of a part's vectors, and so many times k.
VERIFY, VERIFY_K = 0.1, 15
#: Bands of vector lengths: how many until the length doubles, and the last one on either side of 1.
BANDS_PER_DOUBLING, SHORTEST_BAND = 2, 40


class SortedLines:
    """The sorted projections of one part, of up to 65,535 vectors.

    Besides each sorted array it keeps every vector's place in it, so a window
    is a range of places and counting collisions compares small integers.
    """

    def __init__(self, x: np.ndarray, largest: float, seed: int = 7):
        unit = lifted(x / largest, 1.0)
        self.lines = np.random.default_rng(seed).standard_normal((unit.shape[1], LINES))
        heights = (unit @ self.lines).T
        order = np.argsort(heights, axis=1)
        self.sorted = np.take_along_axis(heights, order, axis=1)
        self.places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.places, order, np.arange(order.shape[1], dtype=np.uint16)[None, :], axis=1)

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query (its row) the vectors above the collision threshold,
        at least ``enough`` of them if there are."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = np.column_stack([unit, np.zeros(len(unit))]) @ self.lines
        shifted, inside = np.empty_like(self.places), np.empty(self.places.shape, bool)
        waiting, width = np.arange(len(queries)), FIRST_WIDTH
        while len(waiting):
            edges = [[s.searchsorted(at[waiting, i] + side * width, "left" if side < 0 else "right") for side in (-1, 1)]
                     for i, s in enumerate(self.sorted)]
            low, high = np.array(edges, np.uint16).transpose(1, 2, 0)[..., None]
            again = []
            for i, query in enumerate(waiting):
                # Places below the window wrap around to large numbers.
                np.less(np.subtract(self.places, low[i], out=shifted), high[i] - low[i], out=inside)
                hits = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
                found = np.flatnonzero(hits >= THRESHOLD * LINES)
                if len(found) >= min(enough, len(hits)):
                    yield query, found
                else:
                    again.append(query)
            waiting, width = np.array(again, int), width * WIDEN


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int, part_rows: int = 8_192, block: int = 1_024) -> DataFrame:
    """For each query about the k vectors with the largest inner product.

    Both tables have the columns (id, v) as ``vectors.usable`` gives them; zero
    vectors take no part.  Returns query_id, rank (from 1), vec_id and score;
    scores are exact, ties go to the smaller id, a query never finds its own id,
    and all are returned if there are fewer than k.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    vectors, queries = vectors.where(norm > 0), queries.where(norm > 0)
    # Lines tell directions apart only among vectors of similar length.
    band = F.greatest(F.lit(-SHORTEST_BAND), F.least(F.lit(SHORTEST_BAND), F.round(F.log2(norm) / 2 * BANDS_PER_DOUBLING)))
    first, parts = {}, 0
    for r in vectors.groupBy(band.alias("band")).count().collect():  # at most 2 * SHORTEST_BAND + 1
        first[r.band] = (parts, -(-r["count"] // part_rows))
        parts += first[r.band][1]
    part = F.lit(0).cast("long")
    for b, (start, n) in first.items():
        part = F.when(band == b, start + F.pmod(F.xxhash64("id"), F.lit(n))).otherwise(part)
    asked, held = in_blocks(queries, vectors, part, max(1, parts), block)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            ids, x = rows["id"].to_numpy(), matrix(rows["v"])
            index = SortedLines(x, np.linalg.norm(x, axis=1).max())
            names, points = asked["id"].to_numpy(), matrix(asked["v"])
            for i, near in index.candidates(points, VERIFY_K * k + int(VERIFY * len(ids))):
                own, q = names[i], points[i]
                near = near[ids[near] != own]
                scores = x[near] @ q
                top = best(ids[near], scores, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][top], "score": scores[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (held.groupBy("part", "block").cogroup(asked.groupBy("part", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    return ranked(found, k)
