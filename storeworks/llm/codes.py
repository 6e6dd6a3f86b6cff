"""Compress vectors to short codes, with one small codebook per part.

A vector is cut into equal consecutive parts, and each part is replaced by the
index of its nearest codebook entry.  To find that entry, the part's cell on a
coarse grid is looked up in a memo.  It names the entries that can be nearest
somewhere in the cell: an entry whose least distance to the cell exceeds another
entry's greatest one is out.  Only the named ones are evaluated.

Components are integers, so every layout of the table gives the same codebooks.
Only the codebooks, and sums of their size, pass through the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of a grid cell; cells that a task remembers for each part before it starts anew.
CELL, REMEMBERED = 256, 1 << 17


class Nearest:
    """Nearest entries of one codebook, an array of (entry, component)."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell, self.memo = entries, cell, {}

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries are nearest to some point of it."""
        low = (cells * self.cell)[:, None]
        high = low + self.cell - 1
        least = np.maximum(0, np.maximum(low - self.entries, self.entries - high))
        most = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        return (least * least).sum(axis=2) <= (most * most).sum(axis=2).min(axis=1, keepdims=True)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry, ties to the lower index."""
        cells = np.ascontiguousarray(points // self.cell)
        keys, first, cell_of = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}")[:, 0], return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        if len(self.memo) > REMEMBERED:
            self.memo.clear()
        if new := [i for i, k in enumerate(keys) if k not in self.memo]:
            self.memo.update(zip([keys[i] for i in new], self._possible(cells[first[new]]), strict=True))
        row, entry = np.nonzero(np.array([self.memo[k] for k in keys])[cell_of])
        away = points[row] - self.entries[entry]
        distance = np.full((len(points), len(self.entries)), np.iinfo(np.int64).max)
        distance[row, entry] = (away * away).sum(axis=1)
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(points)), best]


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per batch: ids, the parts (row, part, component), and their entries and distances."""
    nearest = [Nearest(entries) for entries in codebooks]
    for batch in batches:
        if batch.num_rows:
            parts = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, len(codebooks), -1)
            found = [find(parts[:, i]) for i, find in enumerate(nearest)]
            yield batch.column(0), parts, *(np.stack(x, axis=1) for x in zip(*found, strict=True))


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of (part, entry, component).

    ``vectors`` has the columns (id, v), v being integers of equal number.  The
    codebooks start as the parts of the rows with the smallest ids.  Each round
    replaces every entry by the mean, rounded down, of the parts nearest to it;
    an entry that no part uses stays.  With fewer rows than ``entries`` there are
    as many entries as rows.
    """
    start = vectors.orderBy("id", "v").limit(entries).collect()
    codebooks = np.array([r.v for r in start], np.int64)
    if not start:
        return codebooks.reshape(parts, 0, 0)
    if codebooks.shape[1] % parts:
        raise ValueError(f"vectors of {codebooks.shape[1]} components cannot be cut into {parts} equal parts")
    codebooks = codebooks.reshape(len(start), parts, -1).swapaxes(0, 1).copy()

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            sums, used = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for _, cut, index, _ in _assigned(batches, codebooks):
                for part in range(len(codebooks)):
                    np.add.at(sums[part], index[:, part], cut[:, part])
                    used[part] += np.bincount(index[:, part], minlength=len(used[part]))
            totals = np.append(sums, used)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "total"])

        totals = defaultdict(int, vectors.mapInArrow(add_up, "place long, total long").where("total <> 0")
                             .groupBy("place").agg(F.sum("total")).collect())
        for entry, n in enumerate(totals[codebooks.size + i] for i in range(codebooks[..., 0].size)):
            if n:
                width = codebooks.shape[2]
                codebooks[entry // codebooks.shape[1], entry % codebooks.shape[1]] = [totals[entry * width + c] // n for c in range(width)]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Columns id, ``code`` (an entry's index for every part) and ``error``, the
    squared distances summed over the parts.  An empty table stays empty."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, index, distance in _assigned(batches, codebooks):
            code = pa.FixedSizeListArray.from_arrays(pa.array(index.ravel().astype(np.int32)), index.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([ids, code, pa.array(distance.sum(axis=1))], names=["id", "code", "error"])

    return vectors.select("id", "v").mapInArrow(look_up, f"id {vectors.schema['id'].dataType.simpleString()}, code array<int>, error long")
