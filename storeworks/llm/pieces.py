"""Sampled SentencePiece segmentations and lossless decoding.

A text is a lattice whose edges are vocabulary pieces.  A forward pass sums, for
every position, the weight of all segmentations up to it; a backward pass then
draws one segmentation edge by edge, each in proportion to its share.  The draws
come from a hash of the row's key, the word's place and the step, so a row gets
the same pieces on any cluster, in any order, after any retry.

Pieces never continue past a space, so the lattice falls into words and the
forward pass runs once per distinct word of a batch.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def read_model(folder: str | None = None) -> bytes:
    """The model file's content; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class Vocabulary:
    """Pieces with log weights, found by a rolling hash of their characters."""

    BASE = np.uint64(0x9E3779B97F4A7C15)
    FILTER_BITS = 20

    def __init__(self, model: bytes, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_proto=model)
        self.size = m.get_piece_size()
        names = [m.id_to_piece(i) for i in range(self.size)]
        scores = np.array([m.get_score(i) for i in range(self.size)])
        # Merge ranks, unlike log probabilities, are whole numbers; by Zipf's law
        # a piece's frequency falls as one over its rank.
        if (scores == np.round(scores)).all():
            scores = -np.log(2 - scores) - np.log(np.log(self.size + 2))
        plain = [i for i in range(self.size) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.longest = max(len(names[i]) for i in plain)
        # Past the pieces: a character spelled in bytes, and (at -1) no piece.
        self.weights = np.append(sharpness * scores, [sharpness * (scores.min() - 10), -np.inf]).astype(np.float32)
        keys = np.array([self.key(names[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        self.maybe = np.zeros(1 << self.FILTER_BITS, bool)
        self.maybe[keys >> np.uint64(64 - self.FILTER_BITS)] = True
        self.byte_ids = {int(BYTE.fullmatch(names[i])[1], 16): i for i in range(self.size) if m.is_byte(i)}
        self.spelled = [b""] * self.size
        for i in plain:
            self.spelled[i] = names[i].replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.spelled[i] = bytes([value])

    def key(self, piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(self.BASE) + ord(c) + 1) % 2**64
        return key

    def edges(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The piece of each length that ends at each character, or -1.

        ``place`` is a character's place in its word, which pieces stay inside.
        Characters without a piece get a number past the vocabulary.
        """
        out = np.full((len(codes), self.longest), -1, np.int32)
        codes = codes.astype(np.uint64) + np.uint64(1)
        at, key = np.arange(len(codes)), codes.copy()
        for n in range(self.longest):
            if n:  # one character more, where the word began early enough
                at = at[place[at] >= n]
                key[at] = key[at - 1] * self.BASE + codes[at]
            likely = at[self.maybe[key[at] >> np.uint64(64 - self.FILTER_BITS)]]
            found = np.minimum(np.searchsorted(self.keys, key[likely]), len(self.keys) - 1)
            hit = self.keys[found] == key[likely]
            out[likely[hit], n] = self.ids[found[hit]]
        lone = out[:, 0] < 0
        out[lone, 0] = self.size + codes[lone].astype(np.int32) - 1
        return out

    def spell(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode()]

    def decode(self, ids: np.ndarray) -> str:
        """The text of encoded pieces, exactly."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8")[1:]


class Lattice:
    """Forward sums over the words of a block, for drawing segmentations.

    Per character, ``pieces`` holds the edges that end there by length, and
    ``share`` the cumulative part each has in all segmentations up to there.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.place = np.arange(len(codes)) - np.repeat(starts, sizes)
        self.ends = starts + sizes - 1
        self.pieces = vocabulary.edges(codes, self.place)
        self.share = np.ones(self.pieces.shape, np.float32)
        sums, back = np.zeros(len(codes), np.float32), np.arange(1, vocabulary.longest + 1)
        order = np.argsort(-sizes, kind="stable")
        starts, shorter = starts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        for place, live in enumerate(shorter):
            at, most = starts[:live] + place, min(place + 1, len(back))
            before = sums[at[:, None] - back[:most]]
            if place < len(back):
                before[:, place] = 0.0
            scores = before + vocabulary.weights[np.minimum(self.pieces[at, :most], vocabulary.size)]
            top = scores.max(axis=1)
            running = np.exp(scores - top[:, None]).cumsum(axis=1)
            sums[at] = top + np.log(running[:, -1])
            self.share[at, :most] = running / running[:, -1:]

    def sample(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation of each word; its pieces in a row, and their counts."""
        at, live, counts, drawn = self.ends[words], np.arange(len(words)), np.zeros(len(words), np.int64), []
        while len(live):
            u = uniform(keys[live], len(drawn)).astype(np.float32)
            edge = (self.share[at] <= np.minimum(u, np.float32(1 - 2**-24))[:, None]).sum(axis=1)
            drawn.append((live, self.pieces[at, edge]))
            counts[live] += 1
            more = edge < self.place[at]
            at, live = (at - edge - 1)[more], live[more]
        out, stops = np.empty(counts.sum(), np.int64), np.cumsum(counts)
        for step, (live, pieces) in enumerate(drawn):
            out[stops[live] - 1 - step] = pieces
        return out, counts


def uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit keys and a step, by SplitMix64."""
    x = keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def encode_texts(v: Vocabulary, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
    """Sampled piece ids of each text.  A literal U+2581 is spelled in bytes."""
    literal = np.array(v.spell(SPACE))
    parts, owners = [], []
    for i, text in enumerate(texts):
        for n, part in enumerate(f" {text}".split(SPACE)):
            parts.append(WORD.findall(part.replace(" ", SPACE)))
            owners.append((i, n))
    distinct: dict[str, int] = defaultdict(count().__next__)  # numbers words as they come
    words = np.fromiter(map(distinct.__getitem__, chain.from_iterable(parts)), np.int64, sum(map(len, parts)))
    sizes = np.array([len(words) for words in parts])
    starts = np.cumsum(sizes) - sizes
    # A word's key: its row's seed, the part and the place in the part.
    seed = np.array([(seeds[i] + n * 0xD1342543DE82EF95) % 2**64 for i, n in owners], np.uint64)
    places = (np.arange(len(words)) - np.repeat(starts, sizes)).astype(np.uint64)
    ids, counts = Lattice(v, list(distinct)).sample(words, np.repeat(seed, sizes) ^ (places * np.uint64(0xA0761D6478BD642F)))
    cuts = np.concatenate([[0], np.cumsum(counts)])
    one_byte = np.flatnonzero((ids >= v.size) & (ids < v.size + 128))
    ids[one_byte] = np.array(v.spell("".join(map(chr, range(128)))))[ids[one_byte] - v.size]
    out: list[list[np.ndarray]] = [[] for _ in texts]
    for (i, n), start, size in zip(owners, starts, sizes, strict=True):
        found = ids[cuts[start]:cuts[start + size]]
        if (found >= v.size).any():
            found = np.concatenate([v.spell(chr(x - v.size)) if x >= v.size else [x] for x in found.tolist()])
        out[i] += [literal, found] if n else [found]
    return [np.concatenate(x).astype(np.int32) for x in out]


def encode_blocks(v: Vocabulary, batches: Iterator[tuple[pd.Series, pd.Series]],
                  block: int) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Texts and their sampled piece ids, in blocks of about ``block`` characters."""
    for texts, seeds in batches:
        texts, at = texts.fillna("").tolist(), 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= block):
                size += len(texts[end])
                end += 1
            yield texts[at:end], encode_texts(v, texts[at:end], seeds.iloc[at:end].tolist())
            at = end


def sample_pieces(text: Column, key: Column, model: bytes, sharpness: float = 0.5, block: int = 1_000_000) -> Column:
    """Piece ids of a segmentation of each text, drawn by the row's key.

    ``sharpness`` 1 follows the pieces' frequencies; towards 0 all segmentations
    become equally likely.  Null texts count as empty; an empty text is one
    space piece.  Rows with equal text and key get equal pieces.
    """
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for _, ids in encode_blocks(Vocabulary(model, sharpness), batches, block):
            yield pd.Series(ids)

    return encode(text, F.xxhash64(key))


def checked_pieces(text: Column, key: Column, model: bytes, sharpness: float = 0.5, block: int = 1_000_000) -> Column:
    """``piece_ids`` as from ``sample_pieces``, and ``lossless``: whether decoding
    them gives the text back.  Both in one pass, so texts go to Python once."""
    @F.pandas_udf("piece_ids array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        v = Vocabulary(model, sharpness)
        for texts, ids in encode_blocks(v, batches, block):
            yield pd.DataFrame({"piece_ids": ids, "lossless": [v.decode(x) == t for x, t in zip(ids, texts, strict=True)]})

    return encode(text, F.xxhash64(key))


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that piece ids were made from, exactly; null for null."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(model, 1.0)
        for rows in batches:
            yield pd.Series([None if x is None else vocabulary.decode(x) for x in rows], dtype=object)

    return decode(ids)
