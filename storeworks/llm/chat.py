"""Chat formatting: one training example per assistant reply.

Each reply becomes the trainable end of its own example, with all turns before
it as context.  Strings that control the template, or that common chat models
reserve, are escaped inside texts by a backslash after their first character;
where one is there already, one more is added, so escaping can be undone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>"
RESERVED = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]")

_FIRST = "[" + "".join(re.escape(c) for c in sorted({r[0] for r in RESERVED})) + "]"
_REST = "(?=" + "|".join(re.escape(r[1:]) for r in RESERVED) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<={_FIRST})(\\*){_REST}", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<={_FIRST})\\(\\*){_REST}", "$1")


def _role(role: Column) -> Column:
    """A role on one line: % and line ends are written as %25 and %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def expand_targets(turns: DataFrame, id_col: str = "conv_id", trained: str = "assistant") -> DataFrame:
    """Explode conversations (id, turn, role, text) into training examples.

    One row per turn of role ``trained``: the id, ``upto`` (that turn's place,
    from 0), ``text`` (all turns up to it) and the trainable characters
    ``loss_start`` to ``loss_stop`` (exclusive, code points), which are the
    reply without its markup.  Turns after the last reply come as one more
    example with nothing trainable.  Turns are ordered by number, role and
    text, missing numbers first; null roles and texts count as empty; repeated
    rows are turns of their own.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # A conversation is gathered in one row, as its examples hold it whole.
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    shown = chats.select("id", F.transform("turns", lambda t: F.struct(
        (t.role == trained).alias("trained"), F.length(escape(t.text)).alias("size"),
        F.concat(F.lit(TURN), _role(t.role), F.lit("\n"), escape(t.text), F.lit(f"{END}\n")).alias("shown"))).alias("turns"))
    cut = (shown.select("id", "turns", F.posexplode("turns").alias("upto", "last"))
           .where(F.col("last.trained") | (F.col("upto") == F.size("turns") - 1)))
    texts = cut.select("id", "upto", "last", F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("upto") + 1), lambda t: t.shown), "").alias("text"))
    stop = F.length("text") - len(END) - 1
    return texts.select(F.col("id").alias(id_col), "upto", "text",
                        F.when(F.col("last.trained"), stop - F.col("last.size")).otherwise(0).alias("loss_start"),
                        F.when(F.col("last.trained"), stop).otherwise(0).alias("loss_stop"))


def read_back(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Conversations as they can be read from their examples.

    Per conversation: ``turns``, an array of (role, text); ``replies``, the
    trainable texts in order; and ``formatted_chars`` over all its examples.
    """
    reply = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start")))
    whole = examples.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.struct("upto", "text")).getField("text").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("loss_stop") > 0, F.struct("upto", reply.alias("text"))))).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    shown = F.split("text", re.escape(f"{END}\n"), -1)
    parts = F.slice(shown, 1, F.size(shown) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = unescape(F.substring(head, len(TURN) + 1, F.length(head)))
        return F.struct(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    return whole.select(F.col("id").alias(id_col), F.transform(parts, turn).alias("turns"),
                        F.transform("replies", lambda r: r.text).alias("replies"), "formatted_chars")


def digests(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of conversations from ``read_back``.

    ``turns_sha256`` covers role, line end, text, line end of each turn;
    ``loss_sha256`` and ``loss_chars`` the replies, joined without a gap.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learnt = F.array_join("replies", "")
    return conversations.select(id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                                F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                                "formatted_chars")
