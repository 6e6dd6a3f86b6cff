"""Runnable jobs: each reads the tables of a folder and returns one result."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import codes, collisions, lines, mixing, mtree, packing, phrases, pieces, quality, secrets, simhash, urls
from ..sources.sinks import cut_lineage
from .vectors import usable

#: A fourth of the ids never takes part in training.
HELD_OUT = 2
GOOD = 0.7
SEQUENCE = 1024
END_OF_TEXT = 2
SHINGLE_WORDS = 4
NEAR_BITS = 4
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Of the sources in order, each weighs as much as the one at its place here, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT


def quality_weights(docs: DataFrame, labels: DataFrame):
    return quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind and with their places."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))

    def places(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.stop)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)]
    known = F.filter("spans", lambda s: s.kind < secrets.KINDS.index("random"))
    return found.select("doc_id", *counts[:3], F.sha2(places(known), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"), counts[3])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near duplicates."""
    groups = simhash.duplicate_groups(table(spark, data_dir, "documents"), NEAR_BITS, SHINGLE_WORDS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token piece of every document lies in the training sequences."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), SEQUENCE, END_OF_TEXT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from part of the labels."""
    docs = table(spark, data_dir, "documents")
    weights = quality_weights(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document holds."""
    docs = table(spark, data_dir, "documents")
    return lines.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best integer inner products for every fiftieth vector."""
    vectors = usable(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    steps = vectors.select("id", F.transform("v", lambda x: F.floor(x * 256).cast("double")).alias("v"))
    found = mtree.top_products(steps, steps.where("id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector."""
    vectors = usable(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return collisions.near_vectors(vectors, vectors.where("id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives the text back."""
    checked = pieces.checked_pieces(F.col("text"), F.col("doc_id"), pieces.read_model())
    return table(spark, data_dir, "documents").select("doc_id", checked.alias("checked")).select("doc_id", "checked.*")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code of eight codebook entries, and what it loses."""
    rows = table(spark, data_dir, "embeddings").select(F.struct("vec_id", "label").alias("key"), "embedding")
    whole = cut_lineage(usable(rows, "key", "embedding").select("id", F.transform("v", lambda x: F.floor(x * 4096)).alias("v")))
    codebooks = codes.fit_codebooks(whole)
    coded = cut_lineage(codes.encode(whole, codebooks).select("id.vec_id", "id.label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", digits.alias("code"), "error", "label_error",
        F.lit(sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = mixing.measured(table(spark, data_dir, "documents"))
    sizes = dict(docs.groupBy("source").agg(F.sum("size")).collect())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.source_targets(sizes, {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(order)})
    taken = mixing.mix_sources(docs, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    sources = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in order], "same string, source_size long, target double")
    return (docs.join(taken, "row", "left").join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(table(spark, data_dir, "documents"))
