"""Shared steps of vector searches: usable rows, query blocks, best matches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, v) whose vector is full and finite, v as doubles.

    Left out are null and empty vectors, those with null or non-finite
    components, and those whose length is not the most common one.
    """
    v = F.col(vector_col).cast("array<double>")
    whole = vectors.select(F.col(id_col).alias("id"), v.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = whole.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    return whole.where(F.size("v") == (sizes["size"] if sizes else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def in_blocks(queries: DataFrame, rows: DataFrame, part: Column, parts: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Queries and rows keyed so that each block of queries meets each part.

    Both tables get ``part`` and ``block``; rows are repeated once for about
    every ``block`` queries, and queries once for each part.
    """
    blocks = -(-queries.count() // block) or 1
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    held = (rows.withColumn("part", part.cast("long"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    return asked, held


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of (query_id, vec_id, score), ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
