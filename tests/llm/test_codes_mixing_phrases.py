"""Vector codes, source mixing and collocations against plain versions.

All texts and vectors here are made up for the test.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from storeworks.llm import codes, mixing, phrases


def plain_codes(rows, parts, entries, rounds):
    """rows: (id, vector) in order of ids."""
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].copy()

    def distances():
        return np.stack([((x[:, p, None] - books[None, :, p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)

    for _ in range(rounds):
        nearest = distances().argmin(axis=2)
        for p in range(parts):
            for e in set(nearest[:, p]):
                mine = x[nearest[:, p] == e, p]
                books[e, p] = mine.sum(axis=0) // len(mine)
    found = distances()
    return books.swapaxes(0, 1), {i: (c.tolist(), int(d)) for (i, _), c, d in zip(rows, found.argmin(axis=2), found.min(axis=2).sum(axis=1), strict=True)}


@pytest.mark.parametrize("n,spread", [(400, 900), (300, 5), (7, 3000)])
def test_codes_match_full_evaluation(spark, n, spread):
    r = np.random.default_rng(n)
    x = r.integers(-spread, spread, (n, 24))
    x[n // 2:n // 2 + n // 3] = x[1]  # copies hold a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "id long, v array<long>").repartition(5)
    books, expected = plain_codes(rows, 8, 16, 6)
    found = codes.fit_codebooks(frame)
    assert (found == books).all() and found.shape == (8, min(n, 16), 3)
    assert {r.id: (r.code, r.error) for r in codes.encode(frame, found).collect()} == expected


def test_codes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "id long, v array<long>")
    assert codes.encode(empty, codes.fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.fit_codebooks(spark.createDataFrame([(1, [1, 2, 3])], "id long, v array<long>"))


def test_targets_stop_at_twice_the_size():
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 10, "e": 0}
    targets = mixing.source_targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5, "e": 2})
    assert targets["a"] == 200 and targets[None] == 20 and targets["e"] == 0
    assert targets["b"] == 2 * targets["c"] == pytest.approx(2945 * 2 / 3)
    assert sum(targets.values()) == pytest.approx(1.5 * 2110)


def test_mix_takes_its_targets_and_spreads_them(spark):
    r = random.Random(3)
    texts = [(i, "big" if i % 3 else None, " ".join(["w"] * r.randint(1, 900)), "x") for i in range(400)]
    texts += [(400, "big", None, "x"), (401, None, " \t\n", "x"), (402, "small", "just five words in here", "x"), (403, "big", "v " * 60_000, "x"),
              (402, "small", "just five words in here", "x"), (404, "none", "", "x"), (405, "off", "not taken", "x")]
    docs = mixing.measured(spark.createDataFrame(texts, "doc_id long, source string, text string, slot string").repartition(3))
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += row.size
    targets = {"big": 1.3 * sizes["big"], None: 2.0 * sizes[None], "small": 15.0, "none": 0.0, "missing": 5.0}
    mix = mixing.mix_sources(docs, targets).toPandas()
    taken = mix.groupby("source", dropna=False).words.sum()
    assert taken["big"] == int(targets["big"]) and taken["small"] == 15 and taken[np.nan] == 2 * sizes[None] and "off" not in taken
    whole = {row.row: row.size for row in docs.collect()}
    times = mix.groupby("row").words.sum() / mix.groupby("row").row.first().map(whole)
    sources = mix.groupby("row").source.first()
    assert times[sources == "big"].between(1, 2).all() and (times[sources.isna()] == 2).all()
    assert (mix.from_word >= 0).all() and (mix.from_word + mix.words <= mix.row.map(whole)).all()
    # Every stretch of the mix is close to the target shares.
    ordered = mix.sort_values(["slot", "start"])
    for part in np.array_split(ordered, 8):
        assert part[part.source == "big"].words.sum() / part.words.sum() == pytest.approx(targets["big"] / sum(taken), abs=0.12)
    again = mixing.mix_sources(docs.repartition(7), targets).toPandas().sort_values(["slot", "start"])
    assert again.drop(columns="row").reset_index(drop=True).equals(ordered.drop(columns="row").reset_index(drop=True))


def test_mix_of_an_empty_table(spark):
    docs = mixing.measured(spark.createDataFrame([], "doc_id long, source string, text string"))
    assert mixing.mix_sources(docs, {}).count() == 0 == mixing.mix_sources(docs, {"a": 3.0}).count()


def plain_runs(text, n):
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    pieces = [re.findall("[^\x20\x09]+", piece) for piece in re.split("[.,;:!?\x0a-\x0d]", plain)]
    return Counter(" ".join(words[i:i + n]) for words in pieces for i in range(len(words) - n + 1))


def plain_collocations(docs, top, at_least, absorbed=80):
    out = []
    for lang in {x or "und" for _, x, *_ in docs}:
        f = {n: sum((plain_runs(t, n) for _, x, t, *_ in docs if (x or "und") == lang), Counter()) for n in range(1, 5)}

        def count(words, f=f):
            return f[len(words)][" ".join(words)]

        found, gone = {}, set()
        for n in (2, 3, 4):
            for phrase, a in f[n].items():
                words = phrase.split(" ")
                if a >= at_least:
                    score, k = min((2_000_000 * a // (count(words[:k]) + count(words[k:])), k) for k in range(1, n))
                    found[phrase] = (a, count(words[:k]), count(words[k:]), sum(f[1].values()), score)
                    inner = [" ".join(words[i:i + m]) for m in range(2, n) for i in range(n - m + 1)]
                    gone |= {p for p in inner if 100 * a >= absorbed * found[p][0]}
        order = sorted((-v[4], -v[0], p.encode()) for p, v in found.items() if p not in gone)[:top]
        out += [(lang, rank, p.decode(), *found[p.decode()]) for rank, (_, _, p) in enumerate(order, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_collocations_match_a_full_count(spark, top):
    r = random.Random(1)
    words = "Red blue é grün one two three ten of the \x1c".split(" ")
    fixed = ["of the red blue", "one two three", "ten, of the", "blue\tgrün", "the the the the"]
    docs = [(i, r.choice(["en", "en", "en", None, "und", "fr"]),
             " ".join(r.choice(fixed) if r.random() < 0.4 else r.choice(words) + r.choice(["", "", ".", "\n", " "]) for _ in range(60)), i)
            for i in range(150)]
    docs += [(i, "en", "copied words stay together here", i) for i in range(80)]
    docs += [(900, "en", None, 1), (901, "en", "", 1), (902, None, " . ! ", 1), (903, "es", "the " * 5000, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, lang string, text string, phrase long").repartition(6)
    found = sorted(tuple(x) for x in phrases.collocations(frame, top, 5).collect())
    assert found == plain_collocations(docs, top, 5)


def test_collocations_of_an_empty_table(spark):
    rows = phrases.collocations(spark.createDataFrame([], "lang string, text string"))
    assert rows.count() == 0 and rows.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("n", [1, 2, 4])
def test_slices_lose_and_repeat_no_run(monkeypatch, n):
    monkeypatch.setattr(phrases, "SLICE", 40)
    r = random.Random(n)
    texts = [" ".join(r.choice(["a", "bb", "c.", "dddddd", "x" * 90]) for _ in range(k)) for k in (0, 1, 2, 3, 400, 5)]
    seen = defaultdict(int)
    for runs, counts in phrases._runs(pa.array([t.encode() for t in texts]), n, None):
        for phrase, count in zip(runs.to_pylist(), counts, strict=True):
            seen[phrase] += count
    assert seen == sum((plain_runs(t, n) for t in texts), Counter())


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000_000
    row = spark.createDataFrame([(big, big, big + 1)], "a long, l long, r long").select(phrases._score("a", "l", "r").alias("s")).first()
    assert row.s == 2_000_000 * big // (2 * big + 1)


def test_bitmaps_hold_every_phrase(spark):
    names = [f"w{i} v{i % 7}" for i in range(3000)]
    places = phrases.bitmap(spark.createDataFrame([(n,) for n in names], "phrase string"))
    h = [phrases._word_hashes(part) for part in zip(*(n.split(" ") for n in names), strict=True)]
    assert phrases._held(places, phrases._hashed(h[1], phrases._hashed(h[0]))).all()
    assert np.unpackbits(places).sum() <= 3000
