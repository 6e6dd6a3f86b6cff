"""Allow and block lists for page addresses, matched on a trie.

The trie branches on host labels from the right (net, example, www) and then
on path segments, so one walk per address finds the longest rule that fits,
however many rules there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Everything after "://": host, then path, then query or fragment.
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
SEGMENT = re.compile(r"[^/]*/")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """Nested dicts over (verdict, host, path) rules.

    A host node holds its longer hosts by label and, under "", a path node.  A
    path node holds longer paths by segment, slash included, and under "" the
    rules that end there as (rest of the path, rule, verdict).
    """
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("", {})
        for segment in SEGMENT.findall(path):
            node = node.setdefault(segment, {})
        rest = path[path.rfind("/") + 1:]
        node.setdefault("", []).append((rest, host + path, verdict))
    return root


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without "://"."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The rule with the longest host, and then path, that fits, and its verdict."""
    hosts, node = [], trie
    for label in reversed(host.split(".")):
        if not label or (node := node.get(label)) is None:
            break
        hosts.append(node.get(""))
    for node in reversed(hosts):
        nodes, at = [], 0
        while node is not None:
            nodes.append((node.get("", ()), at))
            segment = SEGMENT.match(path, at)
            node = node.get(segment[0]) if segment else None
            at = segment.end() if segment else at
        for rules, start in reversed(nodes):
            fitting = [r for r in rules if path.startswith(r[0], start)]
            if fitting:
                _, rule, verdict = max(fitting, key=lambda r: (len(r[0]), r[2] == "block"))
                return rule, verdict
    return None, None


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url", max_rules: int = 1_000_000) -> DataFrame:
    """Judge every address by the longest (verdict, host, path) rule that fits.

    A rule fits its host and all subdomains if the path starts with its path.
    The longer host wins, then the longer path; of equal rules, block wins.
    One row per input row: the id, ``host``, ``path``, ``rule`` (host and path,
    null without one) and ``verdict``, which is ``default`` without a rule.
    A null url, or one without "://", has an empty host and path.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} are sent to every executor")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = [(host, path, *match(trie.value, host, path)) for host, path in map(split_address, urls)]
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    judged = pages.select(F.col(id_col), judge(F.col(url_col)).alias("judged"))
    return judged.select(id_col, "judged.host", "judged.path", "judged.rule",
                         F.coalesce("judged.verdict", F.lit(default)).alias("verdict"))
