"""Byte-level BPE token ids for whole texts, from a rank file."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the rank file's vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Not in the rank file, but one token of the vocabulary wherever a text holds it.
SPECIAL = {"<|endoftext|>": 50256}

#: White space of a length on which the split pattern could fail; Python counts four control signs more.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content, read once by the caller and shipped to tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Encodes texts to token ids; a special token's string becomes that token."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, special_tokens=SPECIAL,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> np.ndarray:
        """Unsigned 32-bit ids of one text.

        Before a word, all but the last sign of white space are split off as one
        piece; at the end of a text or before a special token, all of them are.
        """
        out, at = [], 0
        for run in LONG_SPACE.finditer(text):
            ends = run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end())
            stop = run.end() if ends else run.end() - 1
            out.append(self._bpe.encode_to_numpy(text[at:run.start()], allowed_special="all"))
            out.append(np.array(self._bpe._encode_single_piece(text[run.start():stop]), np.uint32))
            at = stop
        return np.concatenate([*out, self._bpe.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.uint32)
