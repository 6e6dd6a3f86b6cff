"""Rows on their way to tasks: keys where ids are null or repeat, and batches of texts."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two never-null columns, ``row_id`` and ``row_digest``.

    Rows agree in both only if id and text are equal, so such rows are exact
    repeats of each other.
    """
    ident = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("null"))
    return [ident.alias("row_id"), F.xxhash64(F.col(text_col), F.col(text_col).isNull()).alias("row_digest")]


def send_short_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Hand Python tasks at most ``rows`` rows at once.

    Whole texts are long, and a task holds a batch several times over.  Results
    are lazy, so the session keeps the setting, which changes none of them; a
    lower one stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)
