"""Text quality by logistic regression over hashed word n-grams.

Training visits labelled texts one by one and updates only the weights of the
n-grams that a text holds, by the follow-the-regularised-leader rule, which
keeps rare and useless n-grams at exactly zero.  Scoring is a sparse dot
product per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import send_short_batches

#: Words, and runs of signs, are the terms of the n-grams.
TERM = re.compile(r"\w+|[^\w\s]+")
BITS = 18


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms and pairs of terms of a text, with a total weight of one.

    Counts are damped by a square root.  The last slot stands for the text
    itself, so empty texts have a score too.
    """
    terms = TERM.findall(text or "")
    one = np.fromiter((crc32(t.encode("utf-8", "surrogatepass")) for t in terms), np.uint64, len(terms))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) >> np.uint64(64 - BITS)
    slots, counts = np.unique(np.concatenate([one & np.uint64((1 << BITS) - 1), two]), return_counts=True)
    worth = np.sqrt(counts)
    return np.append(slots, np.uint64(1 << BITS)), np.append(worth / max(np.linalg.norm(worth), 1.0), 0.3)


def train(texts: list[str | None], labels: list[int], passes: int = 3, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 0.005, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader updates over the texts in order."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = [ngrams(t) for t in texts]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for (slots, worth), label in zip(rows, labels, strict=True):
            w = weights(z[slots], n[slots])
            step = (1 / (1 + np.exp(-np.clip(w @ worth, -35, 35))) - label) * worth
            z[slots] += step - (np.sqrt(n[slots] + step * step) - np.sqrt(n[slots])) / alpha * w
            n[slots] += step * step
    return weights(z, n)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Learn weights from at most ``sample`` labelled documents.

    The sample is drawn by a hash of the id, so it does not depend on the
    layout of the tables.  Rows without a label or id are left out; without
    any labelled row all weights are zero and every score is one half.
    """
    send_short_batches(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(batches), ignore_index=True).drop_duplicates("id")
        order = table["id"].map(lambda x: crc32(str(x).encode())).argsort(kind="stable")
        table = table.iloc[order]
        w = train(table["text"].tolist(), table["label"].tolist())
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"slot": kept, "weight": w[kept]})

    # The whole sample, bounded above, is learnt in one task.
    found = rows.repartition(1).sortWithinPartitions("id", "text").mapInPandas(learn, "slot long, weight double").toPandas()
    w = np.zeros((1 << BITS) + 1)
    w[found["slot"].to_numpy(np.int64)] = found["weight"]
    return w


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Chance between 0 and 1 that a text is of good quality, from whole texts."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = [weights[slots] @ worth for slots, worth in map(ngrams, texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), dtype="float64")

    return score(text)
