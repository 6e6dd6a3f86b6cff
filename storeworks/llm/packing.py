"""Pack token pieces into fixed-length training sequences.

The lengths of all pieces form a histogram of at most ``capacity`` bars.  A
configuration is a multiset of lengths that fits one sequence; the linear
program asks for the fewest sequences whose configurations cover the
histogram.  Multiplicative weights price the lengths, a knapsack table finds
the best configuration at these prices, and the fractional result is rounded
down, with best fit for what is left.  Only the histogram and the plan, both
bounded by the capacity, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import cut_lineage
from .tokens import Encoder, read_ranks

PIECES = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_dir: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and cut those longer than a sequence.

    Per piece: the document's id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    ``end_id`` closes each document.  Documents over ``capacity`` tokens are cut
    into full pieces, the shorter rest first.  A null or empty text is one piece
    holding ``end_id`` alone.  Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                first = len(tokens) if len(tokens) <= capacity else len(tokens) % capacity or capacity
                edges = [0, *range(first, len(tokens) + 1, capacity)]
                for piece, (start, stop) in enumerate(pairwise(edges)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(tokens[start:stop].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col))


def _best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of lengths with the highest total price that fits."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        k = fitting[room]
        if k:
            worth = best[room - lengths[:k]] + prices[:k]
            chosen[room] = i = worth.argmax()
            best[room] = worth[i]
    picked, room = [], capacity
    while chosen[room] >= 0:
        picked.append(chosen[room])
        room -= lengths[chosen[room]]
    return np.array(picked)


def solve_configurations(counts: dict[int, int], capacity: int, learning_rate: float = 1.0,
                         spread: float = 0.01) -> list[tuple[list[int], float]]:
    """Fractional configurations for a length histogram, by multiplicative weights.

    The dual price of a token is the same in every length when sequences can be
    filled; on top, long pieces earn up to ``spread`` more while little of their
    length is covered, and that weight decays exponentially with coverage.  Each
    step covers half of the scarcest length in the best-priced configuration, or
    all of it if little is left and that configuration does not fill a sequence.
    It ends when less than one piece of every length is left.
    """
    lengths = np.array(sorted(counts))
    need = np.array([counts[x] for x in lengths], float)
    left, weight = need.copy(), np.ones(len(lengths))
    out: dict[tuple[int, ...], float] = {}
    while len(live := np.flatnonzero(left >= 1)):
        size = lengths[live]
        picked = live[_best_configuration(size, size * (1 + spread * weight[live] * size / capacity), capacity)]
        kinds, times = np.unique(picked, return_counts=True)
        amount = (left[kinds] / times).min()
        if lengths[picked].sum() == capacity or (left[kinds] > need[kinds] / 8).all():
            amount /= 2
        left[kinds] -= amount * times
        weight[kinds] *= np.exp(-learning_rate * amount * times / need[kinds])
        config = tuple(lengths[picked].tolist())
        out[config] = out.get(config, 0) + amount
    return [(list(config), amount) for config, amount in out.items()]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Longest first, each piece into the fullest sequence that has room.

    Sequences with equal contents are handled together, so the work depends on
    the number of lengths and not on the number of pieces.
    """
    by_room: dict[int, list[tuple[list[int], int]]] = {}

    def put(room: int, held: list[int], times: int) -> None:
        if times:
            by_room.setdefault(room, []).append((held, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((r for r in by_room if r >= length), default=capacity)
            held, times = by_room[room].pop() if room in by_room else ([], n)
            if not by_room.get(room, True):
                del by_room[room]
            each = room // length
            full = min(times, n // each)
            put(room - each * length, held + each * [length], full)
            n -= full * each
            if full < times:  # fewer than `each` pieces are left, for one more sequence
                put(room - n * length, held + n * [length], 1 if n else 0)
                if held:
                    put(room, held, times - full - (1 if n else 0))
                n = 0
    return [group for groups in by_room.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Whole numbers of configurations that hold every piece exactly once."""
    left = dict(counts)
    plan = [([capacity], left.pop(capacity))] if capacity in left else []
    for config, amount in solve_configurations(left, capacity):
        if times := int(amount + 1e-9):
            plan.append((config, times))
            for length in config:
                left[length] -= times
    return plan + best_fit({k: n for k, n in left.items() if n > 0}, capacity)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Give every piece a place in as few sequences as possible.

    Returns the columns of ``pieces`` with ``sequence_id`` (from 0) and
    ``offset`` (gapless from 0 in each sequence) in place of any so named.
    Lengths must lie between 1 and ``capacity``; repeated rows are placed
    separately and an empty table stays empty.
    """
    table = cut_lineage(pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("length"),
                                      F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("nr")))
    by_part = table.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and not (1 <= min(counts) and max(counts) <= capacity):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    # Slots: the k-th piece of a length goes to the slot range that holds k.
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for config, times in plan_sequences(counts, capacity):
        at = 0
        repeats: dict[int, int] = {}
        for length in config:
            slots.append((length, used[length] + repeats.get(length, 0) * times, sequence, at))
            repeats[length] = repeats.get(length, 0) + 1
            at += length
        for length, k in repeats.items():
            used[length] += k * times
        sequence += times
    slots.sort()
    length_of, first, sequence_of, offset_of = np.array(slots or [(0, 0, 0, 0)], np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        low = np.searchsorted(length_of, length.values, "left")
        high = np.searchsorted(length_of, length.values, "right")
        while (high - low > 1).any():  # the last range of the length that starts at or before the rank
            middle = (low + high) // 2
            right = first[middle] <= rank.values
            low, high = np.where(right, middle, low), np.where(right | (high - low <= 1), high, middle)
        return pd.DataFrame({"sequence_id": sequence_of[low] + rank.values - first[low], "offset": offset_of[low]})

    before = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("nr")) - 1
    placed = (table.withColumn("nth", nth).join(before, ["length", "part"])
              .select("row", place("length", (F.col("before") + F.col("nth")).cast("long")).alias("place")))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*(F.col("row").getField(c).alias(c) for c in names), "place.sequence_id", "place.offset")
