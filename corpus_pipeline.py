"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir), where ``docs`` is what the stage
before it kept, and returns a table; all but the last keep the columns of
``documents``.  Between stages the table is written to the shared checkpoint
folder, so a lost executor never sets the run back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeworks.llm import jobs, lines, packing, quality, secrets, simhash
from storeworks.sources.sinks import cut_lineage

#: Lower than for reports: a filter should rather keep a doubtful document.
KEEP_SCORE = 0.5


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = jobs.quality_weights(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), weights) >= KEEP_SCORE)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; whole copies go."""
    return _measured(lines.drop_repeated_passages(docs, drop_emptied=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, jobs.NEAR_BITS, jobs.SHINGLE_WORDS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _measured(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack(packing.token_pieces(docs, jobs.SEQUENCE, jobs.END_OF_TEXT), jobs.SEQUENCE)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
