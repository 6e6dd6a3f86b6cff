"""Remove passages that repeat across documents.

Two kinds of windows stand for passages: three consecutive lines, and stretches
of at least SHORTEST words between break words.  In every REACH neighbouring
words the one with the lowest hash is a break word, so equal text breaks at
equal places wherever it stands and however its lines are wrapped.  Any run of
2 * REACH + SHORTEST - 1 = 51 words therefore holds a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import row_key, send_short_batches

LINES = 3
#: A power of two.
REACH = 16
SHORTEST = 20
#: Bytes of text hashed at once, and bytes of text whose windows meet in one group.
SLICE, GROUP = 1 << 18, 1 << 23
#: An odd number and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _mixed(h: np.ndarray, factor: int) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(factor)
    return h ^ (h >> np.uint64(29))


def _stretches(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of values[start:stop] that do not depend on where these stand."""
    def powers(base: int) -> np.ndarray:
        out = np.full(len(values) + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE)[:-1], out=sums[1:])
    return (sums[stop] - sums[start]) * powers(INVERSE)[start]


def _breaks(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the break words; ``text`` numbers the text of each word from 0."""
    at = np.arange(len(hashes)) + (text + 1) * (REACH - 1)  # no window reaches from text to text
    low = np.full(at[-1] + REACH, ~np.uint64(0))
    low[at] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), 0, -1).astype(np.uint64)
    step = 1
    while step < REACH:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    return np.unique(len(hashes) - (low[np.flatnonzero(np.diff(low, prepend=~low[:1]))] & np.uint64(0xFFFFFFFF)).astype(np.int64))


def text_windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of texts that lie one after the other, each closed by a line end.

    ``data`` holds their bytes and ``ends`` where each text ends.  Returns two
    hashes of each window's words, its text, and its first and last byte there.
    """
    edges = np.flatnonzero(np.diff(data > 32, prepend=False))
    first, last = edges[::2], edges[1::2]
    n = len(first)
    if not n:
        return (np.empty(0, np.uint64), np.empty(0, np.uint32), *np.empty((3, 0), np.int64))
    words = _mixed(_stretches(data.astype(np.uint64) + np.uint64(1), first, last), 0xD6E8FEB86659FD93)
    text = np.searchsorted(ends, first, "right")
    opening = np.flatnonzero(np.diff(text, prepend=-1))
    closing = np.append(opening[1:], n)
    nth = np.repeat(np.arange(len(opening)), closing - opening)

    cuts = np.unique(np.concatenate([_breaks(words, nth), opening, [n]]))
    to = np.searchsorted(cuts, cuts + SHORTEST)
    whole = to < len(cuts)
    long = closing - opening >= SHORTEST  # their last words belong to a window too
    tails = cuts[np.searchsorted(cuts, closing[long] - SHORTEST, "right") - 1]
    line = np.append(np.flatnonzero(np.diff(np.cumsum(data == 10)[first], prepend=-1)), n)
    start = np.concatenate([cuts[whole], tails, line[:-LINES]])
    stop = np.concatenate([cuts[to[whole]], closing[long], line[LINES:]])
    start, stop = np.divmod(np.unique((start << 32 | stop)[stop <= closing[nth[start]]]), 1 << 32)

    other = _stretches(_mixed(words, 0xA0761D6478BD642F), start, stop)
    begin = np.append(0, ends)[text[start]]
    return (_mixed(_stretches(words, start, stop), 0xE7037ED1A0B428DB), (other >> np.uint64(32)).astype(np.uint32),
            text[start], first[start] - begin, last[stop - 1] - begin)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """For sorted rows, the place of the first row that has the same keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges that later occurrences of repeated windows cover.

    One row per document with such ranges: its row key and ``spans``, an array
    of (start, stop).  Occurrences are ordered by id (null last), text and
    position; a later one that overlaps the first in its own document covers
    only what lies beyond it.
    """
    send_short_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = 1 + size // GROUP
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats within a batch are settled here, so a common passage is sent on once a batch."""
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            row_of = {key: row for row, key in enumerate(keys)}  # equal rows are one document
            rows = [row_of[key] for key in sorted(row_of, key=lambda x: (x[0] is None, *(x if x[0] is not None else x[1:])))]
            texts, found, held, size = batch.column(2), [], [], 0
            for rank, row in enumerate(rows):
                held.append(texts[row].as_py())
                size += len(held[-1])
                if size >= SLICE or rank == len(rows) - 1:
                    a, b, text, start, stop = text_windows(np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(x) for x in held]))
                    found.append((a, b, (text + rank + 1 - len(held)).astype(np.int32), start.astype(np.int32), stop.astype(np.int32)))
                    held, size = [], 0
            if not found:
                continue
            a, b, rank, start, stop = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(a, kind="stable")  # windows come in the order of documents and places
            if (a[order][1:] == a[order][:-1]).any():
                order = np.lexsort((b, a))
            a, b, rank, start, stop = (x[order] for x in (a, b, rank, start, stop))
            head = _runs(a, b)
            later = head != np.arange(len(a))
            start = np.where(later & (rank == rank[head]), np.maximum(start, stop[head]), start)
            group = np.where(later, rank % groups, (a >> np.uint64(11)) % np.uint64(groups)).astype(np.int64) * 2 + later
            order = np.argsort(group, kind="stable")
            group = group[order]
            edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
            row = np.array(rows)[rank[order]]
            columns = [a[order].view(np.int64), b[order].view(np.int32), batch.column(0).take(pa.array(row)),
                       batch.column(1).take(pa.array(row)), start[order], stop[order]]
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(group[edges[:-1]] // 2), pa.array(group[edges[:-1]] % 2 == 1), *lists],
                                             names=["group", "later", "a", "b", "id", "row_digest", "start", "stop"])

    def settle(table: pa.Table) -> pa.Table:
        names = ["id", "row_digest", "start", "stop"]

        def flat(later: bool) -> pa.Table:
            part = table.filter(pc.equal(table["later"], later))
            return pa.table({c: pc.list_flatten(part[c]) for c in ["a", "b", *names]})

        firsts = flat(False)
        a = firsts["a"].to_numpy()
        order = np.argsort(a)
        same = a[order][1:] == a[order][:-1]
        again = order[np.append(same, False) | np.append(False, same)]
        firsts = firsts.take(pa.array(again)).sort_by([(c, "ascending") for c in ["a", "b", *names]])
        head = _runs(firsts["a"].to_numpy(), firsts["b"].to_numpy())
        one = firsts.take(pa.array(head))
        alike = [pc.fill_null(pc.equal(firsts[c], one[c]), False).to_numpy() for c in names[1:]]
        ids = pc.or_kleene(pc.equal(firsts["id"], one["id"]), pc.and_(firsts["id"].is_null(), one["id"].is_null()))
        later = ~np.all([*alike, pc.fill_null(ids, False).to_numpy()], axis=0)
        return pa.concat_tables([flat(True), firsts.filter(pa.array(later))]).select(names)

    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), row_key(id_col, text_col)[1], F.concat(text_col, F.lit("\n")).cast("binary").alias("text"))
    found = texts.mapInArrow(find, f"group long, later boolean, a array<long>, b array<int>, id array<{kind}>, "
                                   "row_digest array<long>, start array<int>, stop array<int>")
    spans = found.groupBy("group").applyInArrow(settle, f"id {kind}, row_digest long, start int, stop int")
    return (spans.groupBy(row_key("id", "row_digest")[0], "row_digest")
            .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")))


def without(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """The text without sorted byte ranges; lines that lose all their words go."""
    merged: list[list[int]] = []
    for start, stop in zip(starts, stops, strict=True):
        if merged and not text[merged[-1][1]:start].strip():
            merged[-1][1] = max(merged[-1][1], stop)
        elif start < stop:
            merged.append([start + len(text[start:stop]) - len(text[start:stop].lstrip()), stop])
    out, at = [], 0
    for start, stop in merged:
        left = text[at:start]
        right = stop + len(text[stop:]) - len(text[stop:].lstrip(b" \t\r"))
        bare = left.rstrip(b" \t\r")
        opens, closes = bare.endswith(b"\n") or not bare and (not at or text[at - 1:at] == b"\n"), text[right:right + 1] in (b"", b"\n")
        if opens and closes:
            left, right = (bare, right + 1) if right < len(text) else (bare[:-1], right)
        elif closes:
            left = bare
        out.append(left)
        at = right
    return b"".join([*out, text[at:]])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           drop_emptied: bool = False) -> DataFrame:
    """All documents without the passages that repeat an earlier one.

    Keeps every column and row; ``text_col`` loses what later occurrences of
    repeated windows cover, and the first occurrence stays.  Of a repeated run
    of words, fewer than REACH may stay at either end.  A copy of another
    document ends up blank, or goes altogether with ``drop_emptied``; texts
    blank from the start stay.  Null texts and those under three lines and
    SHORTEST words pass unchanged; rows equal in id and text count as one
    document.  Spaces and blank lines neither form nor break a window.
    """
    @F.pandas_udf("binary")
    def rest(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without(t, a, b) for t, a, b in zip(text, starts, stops, strict=True)], dtype=object)

    spans = repeated_passages(docs, id_col, text_col)
    packed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    changed = F.when(F.col("spans").isNotNull(), F.col("text").cast("binary"))
    return (packed.join(spans, ["row_id", "row_digest"], "left")
            .select("row", "spans", rest(changed, F.col("spans.start"), F.col("spans.stop")).cast("string").alias("rest"))
            .select(F.col("row").withField(f"`{text_col}`", F.when(F.col("spans").isNull(), F.col("row").getField(text_col))
                                           .otherwise(F.col("rest"))).alias("row"), "spans")
            .where(F.lit(not drop_emptied) | F.col("spans").isNull() | F.col("row").getField(text_col).rlike(r"\S"))
            .select("row.*"))
