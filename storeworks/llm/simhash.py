"""Near-duplicate documents by SimHash and covering bit masks.

A fingerprint summarises the word shingles of a text in 64 bits; texts with
nearly the same shingles differ in few bits.  Pairs within ``radius`` bits are
found with a covering family of masks: every bit position gets a non-zero code
of ``radius + 1`` bits, and table v keeps the positions whose code has odd
overlap with v.  Any ``radius`` positions leave some v that misses them all, so
two fingerprints within the radius agree under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.sinks import cut_lineage
from .rows import row_key

BITS = 64


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``words`` words of a text.

    A-Z count as a-z; words end at ASCII white space.  A shorter text is one
    shingle; a text without words has none.
    """
    import xxhash

    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return np.empty(0, np.uint64)
    runs = zip(*(w[i:] for i in range(min(words, len(w)))), strict=False)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(b" ".join(r), 42) for r in runs], np.uint64)


def majority_bits(hashes: np.ndarray, block: int = 65_536) -> int:
    """The number whose bit i is set if it is set in over half of ``hashes``."""
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), block):
        part = hashes[i:i + block].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of a text column as a signed 64-bit number; zero without words."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            marks = [majority_bits(shingle_hashes(t, words)) for t in texts]
            yield pd.Series(np.array(marks, np.uint64).view(np.int64))

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """The 2^(radius+1) - 1 covering masks over 64 bits."""
    codes = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _midpoint_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links inside crowded buckets, in time linear in their size.

    Two fingerprints within the radius share a point within half of it
    (rounded down for one, up for the other), and inside a bucket that point
    differs from both only in unmasked bits.  Each member visits all such
    points.  At a point, everyone links to the smallest member of the inner
    half, which is within the radius of all of them, so no connection is lost.
    """
    steps = []
    for i, mask in enumerate(masks):
        free = [1 << b for b in range(BITS) if not mask >> b & 1]
        steps += [(i, n <= radius // 2, [_signed(sum(c)) for c in combinations(free, n)])
                  for n in range((radius + 1) // 2 + 1)]
    flips = members.sparkSession.createDataFrame(steps, "mask int, inner_half boolean, flips array<long>")
    points = (members.join(F.broadcast(flips), "mask")
              .select("fp", "inner_half", F.explode("flips").alias("flip"))
              .select("fp", "inner_half", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")))
    least = (points.groupBy("point").agg(F.min(F.when(F.col("inner_half"), F.col("fp"))).alias("low"),
                                         F.count("*").alias("n")).where("n > 1"))
    return points.join(least, "point").where("fp <> low").select(F.col("fp").alias("x"), F.col("low").alias("y"))


def near_links(prints: DataFrame, radius: int, crowd: int = 1000) -> DataFrame:
    """Links that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has the distinct fingerprints in column ``fp``.  Buckets with at
    most ``crowd`` members compare their pairs; larger ones meet at midpoints.
    Returns pairs (x, y) within the radius.
    """
    masks = covering_masks(radius)
    tables = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(masks)))
    keyed = prints.select("fp", F.explode(tables).alias("t")).select("t.mask", "t.key", "fp")
    buckets = cut_lineage(keyed.groupBy("mask", "key")
                          .agg(F.count("*").alias("n"), F.min("fp").alias("low"), F.max("fp").alias("high"))
                          .where("n > 1"))
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= radius
    links = buckets.where("n = 2").select(F.col("low").alias("x"), F.col("high").alias("y"))
    members = cut_lineage(keyed.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"]))
    # At most `crowd` fingerprints per group are gathered here.
    small = (members.where(F.col("n") <= crowd).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
             .select("fps", F.explode("fps").alias("x"))
             .select("x", F.explode(F.filter("fps", lambda y: (y > F.col("x")) & (F.bit_count(y.bitwiseXOR(F.col("x"))) <= radius))).alias("y")))
    links = links.union(small)
    crowded = members.where(F.col("n") > crowd)
    if not crowded.isEmpty():
        links = links.union(_midpoint_links(crowded, masks, radius))
    return links.where(close).distinct()


def _grouped(docs: DataFrame, radius: int, words: int, id_col: str, text_col: str, crowd: int) -> DataFrame:
    """Per input row: id, row key, fingerprint, group (any of its fingerprints)
    and the smallest id of the group."""
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col),
                                     fingerprint(F.col(text_col), words).alias("fp")))
    classes = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    parts = connected_components(near_links(classes, radius, crowd))
    linked = classes.join(parts, classes.fp == parts.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    named = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fp", "root", "component_id"), "fp")


def duplicate_groups(docs: DataFrame, radius: int, words: int, id_col: str = "doc_id",
                     text_col: str = "text", crowd: int = 1000) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` bits.

    One row per input row: the id, ``fingerprint`` (long) and ``component_id``,
    the smallest id reachable over links.  Null and wordless texts have
    fingerprint zero and are linked like any other.  A row with a null id is
    grouped too; ``component_id`` is null only if no row of a group has an id.
    Other columns are ignored.
    """
    return _grouped(docs, radius, words, id_col, text_col, crowd).select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, radius: int, words: int, id_col: str = "doc_id",
                       text_col: str = "text", crowd: int = 1000) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The row with the smallest id stays, rows without an id only if the group
    has no other; exact repeats of that row go as well.
    """
    rank = F.struct(F.col("id").isNull(), "id", "row_id", "row_digest")
    kept = (_grouped(docs, radius, words, id_col, text_col, crowd)
            .groupBy("root").agg(F.min(rank).alias("first")).select("first.row_id", "first.row_digest"))
    return (docs.select(*row_key(id_col, text_col), F.struct("*").alias("row"))
            .join(kept, ["row_id", "row_digest"], "left_semi")
            .dropDuplicates(["row_id", "row_digest"]).select("row.*"))
