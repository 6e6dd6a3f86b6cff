"""Find credentials in text, by known forms and by tests of randomness.

Known forms (assignments, access keys, long hexadecimal strings) come from
patterns.  Other long tokens go through a battery of tests: the encoding is
inferred from the characters used, then three statistics are compared with what
readable names of the same length give in that encoding:

* chi-squared against a uniform alphabet: readable tokens repeat few letters,
* runs: readable tokens seldom change between character classes,
* serial correlation of the classes: neighbours in readable tokens are alike.

Each gives a p-value for "this token is readable", so a small one speaks for a
secret.  The mean of the three scores is used as one normal score, which stays
valid however strongly the tests depend on each other.  A Benjamini-Hochberg threshold per band of lengths then bounds the share of false
discoveries; short tokens, on which the tests have little power, cannot borrow
from long ones.

Everything is built from column functions; only a histogram of p-values, of
fixed size, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

#: Known forms, in output order; the failing ones (see _known) are dropped.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
ASSIGNED_LENGTH = 8
#: Other tokens that are long enough to test.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
PATTERNS = (ASSIGN, ACCESS, HEX, TOKEN)

#: Encodings, narrowest first: characters, size of the alphabet, and for
#: readable tokens the chance that two characters are equal, that neighbours
#: differ in class, and the correlation of neighbouring classes.
ENCODINGS = (
    ("[0-9]+", 10, 0.130, 0.02, 0.9),
    ("[0-9a-f]+|[0-9A-F]+", 16, 0.100, 0.15, 0.6),
    ("[A-Z2-7]+=*", 32, 0.068, 0.08, 0.6),
    ("[a-z0-9]+", 36, 0.066, 0.08, 0.6),
    (".*", 64, 0.060, 0.25, 0.5),
)
#: Lower ends of the bands of token lengths, each with its own threshold.
BANDS = (20, 24, 32, 48, 64, 128)
#: p-values are counted in bins of equal width on the scale of -20 ln p.
BINS, PER_BIN = 800, 20.0

#: Character classes; signs that join words count as lower-case letters.
CLASSES = {"0": "abcdefghijklmnopqrstuvwxyz+/_=-", "1": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "2": "0123456789"}
SPAN = "struct<start:int,stop:int,kind:int,value:string>"
#: Items of a long array that are handled together.
RUN = 64


def _followed(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Results of ``step`` for the items in order, as an array of ``kind``.

    ``step`` takes where the last item ended and an item, and returns where that
    one ends and its result.  Results are gathered in runs of RUN, as adding to a
    long array copies it.  ``items`` must be a plain column.
    """
    def add(seen: Column, x: Column) -> Column:
        end, out = step(seen.end, x)
        return F.struct(end.alias("end"), F.concat(seen.out, F.array(out)).alias("out"))

    def add_run(seen: Column, run: Column) -> Column:
        inner = F.aggregate(run, F.struct(seen.end.alias("end"), F.array().cast(f"array<{kind}>").alias("out")), add)
        return F.get(F.transform(F.array(inner), lambda x: F.struct(x.end.alias("end"), F.concat(seen.out, F.array(x.out)).alias("out"))), F.lit(0))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RUN).cast("int")), lambda k: F.slice(items, k * RUN + 1, RUN))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.when(F.size(items) > 0, F.aggregate(runs, start, add_run, lambda seen: F.flatten(seen.out))).otherwise(F.array().cast(f"array<{kind}>"))


def _located(pairs: Column, kind: int) -> Column:
    """Spans of matches, given with the lengths of the text before them."""
    def step(end: Column, x: Column) -> tuple[Column, Column]:
        stop = end + x.gap + F.length(x.hit)
        return stop, F.struct((end + x.gap).alias("start"), stop.alias("stop"), F.lit(kind).alias("kind"), x.hit.alias("value"))

    return _followed(pairs, SPAN, step)


def _score(tokens: Column) -> Column:
    """Tokens as (start, stop, band, bin): the bin of the battery's p-value."""
    def encoding(v: Column) -> Column:
        return F.coalesce(*(F.when(v.rlike(f"^(?:{chars})$"), F.struct(
            F.lit(float(size)).alias("size"), F.lit(equal).alias("equal"), F.lit(change).alias("change"),
            F.lit(alike).alias("alike"))) for chars, size, equal, change, alike in ENCODINGS))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def counted(t: Column) -> Column:
        n = (t.stop - t.start).cast("double")
        times = F.transform(F.array_distinct(F.split(t.value, "")),
                            lambda c: n - F.length(F.replace(t.value, c, F.lit(""))))
        classes = F.translate(t.value, "".join(CLASSES.values()), "".join(k * len(v) for k, v in CLASSES.items()))
        return F.struct(t.start.alias("start"), t.stop.alias("stop"), n.alias("n"), encoding(t.value).alias("e"),
                        total(F.transform(times, lambda k: k * k)).alias("squares"),
                        F.split(classes, "").cast("array<double>").alias("classes"))

    def neighbours(t: Column) -> Column:
        mean = total(t.classes) / t.n
        rest = (t.n - 1).cast("int")
        pairs = F.zip_with(F.slice(t.classes, 1, rest), F.slice(t.classes, 2, rest),
                           lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        return t.withField("changes", total(F.transform(pairs, lambda p: (p.x != p.y).cast("double")))) \
            .withField("together", total(F.transform(pairs, lambda p: p.x * p.y)) - (t.n - 1) * mean * mean) \
            .withField("spread", total(F.transform(t.classes, lambda x: x * x)) - t.n * mean * mean)

    def combined(t: Column) -> Column:
        n, e = t.n, t.e
        chi = e.size / n * t.squares - n
        readable_chi = e.size / n * (e.equal * n * (n - 1) + n) - n
        chi_sd = 2 * e.size / n * F.sqrt(n * (n - 1) / 2 * e.equal + n * (n - 1) * (n - 2) * e.equal * e.equal / 2)
        runs = (t.changes - (n - 1) * e.change) / F.sqrt((n - 1) * e.change * (1 - e.change))
        serial = F.greatest(F.lit(-0.99), F.least(F.lit(0.99), t.together / t.spread))
        # Tokens of a single class say nothing about runs and correlation of classes.
        classes = F.when(t.spread > 1e-9, (runs + (F.atanh(e.alike) - F.atanh(serial)) * F.sqrt(n - 3)))
        return t.withField("chi", (readable_chi - chi) / chi_sd).withField("classed", classes)

    def normal(t: Column) -> Column:
        return t.withField("z", F.coalesce((t.chi + t.classed) / 3, t.chi))

    def tail(t: Column) -> Column:
        """Upper tail of the normal distribution, by a rational approximation."""
        k = F.transform(F.array(1 / (1 + 0.2316419 * F.abs(t.z))),
                        lambda k: k * (0.1274148 + k * (-0.1422484 + k * (0.7107069 + k * (-0.7265760 + k * 0.5307027)))))
        return t.withField("tail", F.exp(-t.z * t.z / 2) * F.get(k, F.lit(0)))

    def binned(t: Column) -> Column:
        p = F.greatest(F.lit(1e-300), F.when(t.z > 0, t.tail).otherwise(1 - t.tail))
        band = sum((t.n >= lower).cast("int") for lower in BANDS[1:])
        return F.struct(t.start.alias("start"), t.stop.alias("stop"), band.alias("band"),
                        F.least(F.lit(BINS - 1), F.floor(-PER_BIN * F.ln(p)).cast("int")).alias("bin"))

    return reduce(F.transform, (counted, neighbours, combined, normal, tail, binned), tokens)


def _once(rows: DataFrame) -> DataFrame:
    """The same rows, each column computed once.

    Spark merges projections, and would work out a column anew for every
    element of an array that is compared with it; it never merges a generator.
    """
    return rows.select(F.explode(F.array(F.struct("*"))).alias("r")).select("r.*")


def _scan(docs: DataFrame, text_col: str, *carried: Column) -> DataFrame:
    """The carried columns with ``known`` spans and scored ``tokens`` per row."""
    keep = [f"c{i}" for i in range(len(carried))]
    found = _once(docs.select(*(c.alias(k) for c, k in zip(carried, keep, strict=True)),
                              F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        *keep, "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"hits{i}") for i, p in enumerate(PATTERNS))))
    pairs = _once(found.select(*keep, *(F.when(F.size(f"hits{i}") > 0, F.zip_with(
        f"hits{i}", F.slice(F.transform(F.split("text", p, -1), lambda x: F.length(x)), 1, F.size(f"hits{i}")),
        lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))).alias(f"pairs{i}") for i, p in enumerate(PATTERNS))))
    spans = [_located(F.col(f"pairs{i}"), i) for i in range(4)]
    assigned = F.filter(spans[0], lambda s: F.length(F.regexp_extract(s.value, ASSIGN, 2)) >= ASSIGNED_LENGTH)
    known = F.transform(F.concat(assigned, spans[1], spans[2]), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.stop.alias("stop")))
    located = _once(pairs.select(*keep, F.array_sort(known).alias("known"), spans[3].alias("tokens")))
    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size("known") / RUN).cast("int")), lambda k: F.slice("known", k * RUN + 1, RUN))
    ranges = F.transform(runs, lambda r: F.struct(F.array_min(r.start).alias("start"), F.array_max(r.stop).alias("stop"), r.alias("spans")))

    def overlaps(s: Column, t: Column) -> Column:
        return (s.start < t.stop) & (t.start < s.stop)

    free = F.filter("tokens", lambda t: ~F.exists("ranges", lambda r: F.coalesce(overlaps(r, t), F.lit(False)) & F.exists(r.spans, lambda s: overlaps(s, t))))
    return _once(_once(located.select("*", ranges.alias("ranges"))).select(*keep, "known", _score(free).alias("tokens")))


def _cuts(scanned: DataFrame, false_share: float) -> list[int]:
    """Per band of lengths, the first bin that counts as a discovery."""
    rows = (scanned.select(F.explode("tokens").alias("t")).groupBy("t.band", "t.bin").agg(F.count("*").alias("n"))
            .collect())  # at most bands times bins
    cuts = []
    for band in range(len(BANDS)):
        bins = {r.bin: r.n for r in rows if r.band == band}
        tests, above, cut = sum(bins.values()), 0, BINS
        for b in sorted(bins, reverse=True):
            above += bins[b]
            if tests * 2.718281828459045 ** (-b / PER_BIN) <= false_share * above:
                cut = b
        cuts.append(cut)
    return cuts


def _all_spans(cuts: list[int]) -> Column:
    cut = F.array(*(F.lit(c) for c in cuts))
    random = F.transform(F.filter("tokens", lambda t: t.bin >= F.get(cut, t.band)),
                         lambda t: F.struct(t.start.alias("start"), F.lit(3).alias("kind"), t.stop.alias("stop")))
    return F.array_sort(F.concat("known", random))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """Secrets in every text.

    One row per input row: the id and ``spans``, an array of (start, kind,
    stop) in that order; positions are in code points, ``stop`` is exclusive
    and ``kind`` an index into KINDS.
    ``false_share`` bounds the expected share of false ones among the random
    tokens of each length band; tokens that overlap a known form are not
    tested.  Null and empty texts have no spans; other columns are ignored.
    """
    scanned = cut_lineage(_scan(docs, text_col, F.col(id_col)))
    return scanned.select(F.col("c0").alias(id_col), _all_spans(_cuts(scanned, false_share)).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", false_share: float = 0.05) -> DataFrame:
    """All rows and columns, with each secret in the text replaced by ``mark``.

    Overlapping spans become one mark.  Texts without secrets, null ones
    included, stay as they are.
    """
    cuts = _cuts(_scan(docs, text_col), false_share)
    found = _once(_scan(docs, text_col, F.struct("*")).select(F.col("c0").alias("row"), _all_spans(cuts).alias("spans")))
    text = F.col("row").getField(text_col)

    def step(end: Column, s: Column) -> tuple[Column, Column]:
        before = F.when(s.start >= end, F.concat(F.substring(text, end + 1, s.start - end), F.lit(mark))).otherwise("")
        return F.greatest(end, s.stop), before

    clean = F.concat(F.array_join(_followed(F.col("spans"), "string", step), ""), F.substring(text, F.array_max("spans.stop") + 1, F.length(text)))
    return found.select(F.col("row").withField(f"`{text_col}`", F.when(F.size("spans") > 0, clean).otherwise(text))
                        .alias("row")).select("row.*")
