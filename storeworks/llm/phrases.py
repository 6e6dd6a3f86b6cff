"""Collocations: phrases whose words occur together more than apart.

Phrases grow by one word at a time, best first.  If a phrase p starts with the
word w, no longer phrase that starts with p can score above
2 f(p) / (f(w) + f(p)), because it occurs at most f(p) times.  So only phrases
whose bound reaches a threshold are grown; the threshold of a language falls
until enough phrases at or above it have survived.

Counting is a pass over the texts for each length.  Small bitmaps of hashed
phrases say which occurrences are worth counting.  A bitmap may let others
through, but never keeps one out, and whatever is counted is counted in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import cut_lineage
from .rows import send_short_batches

#: Signs that end a piece, and white space inside one.
BREAKS, SPACES = b".,;:!?\x0a\x0b\x0c\x0d", b" \t"
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
PLAIN = bytes.maketrans(UPPER + BREAKS + SPACES, LOWER + b"." * len(BREAKS) + b" " * len(SPACES))
#: Bytes of text handled at once; bits that number a bitmap's places.
SLICE, BITS = 1 << 19, 26
#: Scores of phrases that always occur together, and the width of a bar in their histogram.
TOP_SCORE, BAR = 1_000_000, 500
LONGEST = 4


def _hashed(words: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """Hashes of phrases, from those of their last words and of what is before."""
    h = (words ^ np.uint64(before)) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _word_hashes(words: Iterable[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(list(words), object), categorize=False)


def _places(phrases: pd.Series) -> np.ndarray:
    h = 0
    for words in phrases.str.split(" ", expand=True).to_numpy().T if len(phrases) else []:
        h = _hashed(_word_hashes(words), h)
    return h >> np.uint64(64 - BITS) if len(phrases) else np.empty(0, np.uint64)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """The places of phrases of one length, 2^BITS bits however many there are."""
    place = F.pandas_udf(lambda s: pd.Series(_places(s).astype(np.int64)), "long")("phrase")
    parts = (phrases.select((place + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    out = np.zeros(1 << (BITS - 3), np.uint8)
    for r in parts:
        out[(r.bucket - 1) * len(r.bits):r.bucket * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def _held(places: np.ndarray, h: np.ndarray) -> np.ndarray:
    at = h >> np.uint64(64 - BITS)
    return places[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _slices(texts: Iterable[pa.Scalar]) -> Iterator[bytes]:
    """Texts in plain form, cut at spaces into about equal slices."""
    rest = bytearray()
    for text in texts:
        rest += text.as_py().translate(PLAIN).replace(b".", b" . ") + b" . "
        while len(rest) > SLICE and (end := rest.find(b" ", SLICE)) >= 0:
            yield bytes(rest[:end])
            del rest[:end]
    yield bytes(rest)


#: Decides from hash tables by length (index 1: words) which runs to count.
Chosen = Callable[[list[np.ndarray], int], np.ndarray]


def _runs(texts: Iterable[pa.Scalar], n: int, chosen: Chosen | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct chosen runs of ``n`` words in each slice, with their counts."""
    last = b""
    for data in _slices(texts):
        # The last words of a slice open the next one, so no run is lost or counted twice.
        data = last + b" " + data
        words = pc.ascii_split_whitespace(pa.array([data], pa.large_binary()).view(pa.large_string())).flatten()
        words = words.filter(pc.not_equal(pc.binary_length(words), 0)).dictionary_encode()
        last = b" ".join(x.as_py().encode() for x in words[max(0, len(words) - n + 1):]) if n > 1 else b""
        ids, names = words.indices.to_numpy(), words.dictionary
        count = len(ids) - n + 1
        if count <= 0:
            continue
        broken = np.append(0, np.cumsum(ids == pc.index(names, pa.scalar(".", names.type)).as_py()))
        keep = broken[n:] == broken[:-n]
        if chosen is not None:
            tables = [np.zeros(0, np.uint64), _word_hashes(names.to_pylist())[ids]]
            single = tables[1]
            tables[1] = _hashed(single)
            for length in range(2, n + 1):
                tables.append(_hashed(single[length - 1:], tables[-1][:len(single) - length + 1]))
            keep &= chosen(tables, count)
        at = np.flatnonzero(keep)
        code = ids[at].astype(np.int64)
        for k in range(1, n):
            code = code * len(names) + ids[at + k]
            if k + 1 < n:
                code = np.unique(code, return_inverse=True)[1]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        columns = [names.take(pa.array(ids[at[first] + k])) for k in range(n)]
        yield (pc.binary_join_element_wise(*columns, pa.scalar(" ", names.type)) if n > 1 else columns[0]), counts


def count_phrases(texts: DataFrame, n: int, chosen: Chosen | None = None, at_least: int = 1) -> DataFrame:
    """How often phrases of ``n`` words occur in (lang, text): lang, phrase, f."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                for phrases, counts in _runs(batch.column(1).filter(pc.equal(batch.column(0), lang)), n, chosen):
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), pa.array(counts)],
                                                     names=["lang", "phrase", "f"])

    found = texts.mapInArrow(count, "lang string, phrase string, f long")
    return cut_lineage(found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= at_least))


def _score(a: str, l: str, r: str) -> Column:
    """floor(2 * TOP_SCORE * a / (l + r)), exact beyond 64 bits."""
    return F.expr(f"(CAST({2 * TOP_SCORE} AS DECIMAL(7,0)) * CAST({a} AS DECIMAL(19,0))) div (CAST({l} AS DECIMAL(19,0)) + CAST({r} AS DECIMAL(19,0)))")


def scored(phrases: DataFrame, n: int, counted: DataFrame) -> DataFrame:
    """Phrases of ``n`` words with the counts ``l`` and ``r`` around their
    lowest-scoring cut, that ``score``, and ``unsure`` if the rest after a cut
    was not counted.  It occurs at least as often as the phrase, so ``score`` is
    then an upper bound.  Left out are phrases with an uncounted beginning."""
    cuts = phrases.withColumn("k", F.explode(F.array(*map(F.lit, range(1, n))))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr(f"substring_index(phrase, ' ', k - {n})").alias("tail"))
    heads = counted.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counted.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    known = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"], "left")
    known = known.withColumn("unsure", F.col("r").isNull()).withColumn("r", F.coalesce("r", "f")).withColumn("score", _score("f", "l", "r"))
    return (known.groupBy("lang", "phrase").agg(
        F.first("f").alias("f"), F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("unsure").alias("unsure"), F.count("*").alias("cuts"))
        .where(F.col("cuts") == n - 1).select("lang", "phrase", "f", "cut.l", "cut.r", "cut.score", "unsure"))


def _thresholds(phrases: DataFrame, wanted: int) -> dict[str, int]:
    """Per language the score that about ``wanted`` phrases reach, or 0."""
    bars: dict[str, list] = {}
    for r in phrases.groupBy("lang", F.expr(f"score div {BAR}").alias("bar")).agg(F.count("*").alias("n")).collect():
        bars.setdefault(r.lang, []).append((r.bar, r.n))
    out = {}
    for lang, found in bars.items():
        seen, out[lang] = 0, 0
        for bar, n in sorted(found, reverse=True):
            if (seen := seen + n) >= wanted:
                out[lang] = bar * BAR
                break
    return out


def collocations(docs: DataFrame, top: int = 2000, at_least: int = 30, absorbed: int = 80, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words in every language.

    A phrase that occurs ``a`` times, at least ``at_least``, scores
    2,000,000 a / (l + r), rounded down, where l and r count its two parts at the
    cut that gives the lowest score.  It is dropped if a longer such phrase
    around it occurs at least ``absorbed`` percent as often.  Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score.  Null languages are
    ``und``; null and empty texts hold no words.  Only A-Z is lower-cased.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    send_short_batches(docs.sparkSession)
    everything = count_phrases(texts, 1)
    words = everything.where(F.col("f") >= at_least)
    frequent = bitmap(words)
    pairs = count_phrases(texts, 2, lambda h, m: _held(frequent, h[1][:m]) & _held(frequent, h[1][1:]), at_least)
    two, often = cut_lineage(scored(pairs, 2, words)), bitmap(pairs)
    first = words.select("lang", F.col("phrase").alias("first"), F.col("f").alias("w"))

    wanted, done = 4 * top, []
    limits = _thresholds(two, wanted)
    while limits:
        least = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang"))
        still_open = F.col("lang").isin(*limits)

        def grown(shorter: DataFrame, good: DataFrame, n: int, least: Column = least, still_open: Column = still_open) -> DataFrame:
            """Phrases one word longer than promising ones, or around good ones."""
            promising = (shorter.where(still_open).withColumn("first", F.substring_index("phrase", " ", 1)).join(first, ["lang", "first"])
                         .where(_score("f", "w", "f") >= least))
            heads, tails = bitmap(promising), bitmap(good)
            return count_phrases(texts.where(still_open), n, lambda h, m: (_held(heads, h[n - 1][:m]) | _held(tails, h[n - 1][1:]))
                                 & np.all([_held(often, h[2][k:m + k]) for k in range(n - 1)], axis=0), at_least)

        good = [two.where(still_open).where(F.col("score") >= least)]
        triples = grown(pairs, good[0], 3)
        counted = words.unionByName(pairs).unionByName(triples)
        good.append(cut_lineage(scored(triples, 3, counted).where(F.col("score") >= least)))
        fours = grown(triples, good[1], 4)
        likely = cut_lineage(scored(fours, 4, counted).where(F.col("score") >= least))
        if not (unsure := likely.where("unsure")).isEmpty():
            tails = unsure.select(F.substring_index("phrase", " ", -3).alias("phrase"))
            asked = bitmap(tails)
            more = count_phrases(texts.where(still_open), 3, lambda h, m, asked=asked: _held(asked, h[3]), at_least)
            again = scored(unsure.select("lang", "phrase", "f"), 4, counted.unionByName(more).distinct()).where(F.col("score") >= least)
            likely = likely.where("NOT unsure").unionByName(again)
        good.append(likely)

        longer = [table.select("lang", "f", F.substring_index("phrase", " ", side * n).alias("phrase"))
                  for table, n in ((triples, 2), (fours, 3)) for side in (1, -1)]
        around = reduce(DataFrame.unionByName, longer).groupBy("lang", "phrase").agg(F.max("f").alias("around"))
        kept = cut_lineage(reduce(DataFrame.unionByName, good).join(around, ["lang", "phrase"], "left")
                           .where(F.coalesce(100 * F.col("around") < absorbed * F.col("f"), F.lit(True))))
        enough = {r.lang for r in kept.groupBy("lang").count().where(F.col("count") >= top).collect()}
        settled = [lang for lang, limit in limits.items() if lang in enough or not limit]
        done.append(kept.where(F.col("lang").isin(settled)))
        wanted *= 4
        limits = {lang: limit for lang, limit in _thresholds(two, wanted).items() if lang in limits and lang not in settled}

    if not done:
        done = [two]
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    sizes = everything.groupBy("lang").agg(F.sum("f").alias("n"))
    return (reduce(DataFrame.unionByName, done).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score"))
