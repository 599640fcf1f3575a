"""Allow and block lists for web addresses.

The rules form one trie: host labels from the right (``org``, ``example``, ...),
then the segments of the path.  A url is judged by the longest rule that fits it,
so a short rule can block a domain and a longer one allow a part of it.  The trie
holds only the configured rules, so it is broadcast to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Trie over reversed host labels; each host node holds a trie over path segments."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        """``rules`` are (verdict, rule) pairs; a rule is a host, then a path from its first ``/``."""
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, rest = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *whole, last = (slash + rest).split("/")
            node = node.setdefault("paths", {})
            for segment in whole:
                node = node.setdefault("segments", {}).setdefault(segment, {})
            # The last segment of a rule fits every segment that begins with it.
            ends = node.setdefault("ends", {})
            if ends.get(last, (None,))[0] != BLOCK:
                ends[last] = (verdict, rule)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the longest rule that fits; a tie goes to the longer host."""
        best = None
        node = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            paths = node.get("paths")
            for segment in segments:
                if paths is None:
                    break
                for start, found in paths.get("ends", {}).items():
                    if segment.startswith(start) and (best is None or len(found[1]) >= len(best[1])):
                        best = found
                paths = paths.get("segments", {}).get(segment)
        return best


def with_url_verdict(
    df: DataFrame,
    rules: Iterable[tuple[str, str]],
    url: str = "url",
    into: str = "url_verdict",
    default: str = ALLOW,
) -> DataFrame:
    """Append struct ``into``: host, path, the rule that decided (or null) and the verdict.

    A rule fits its host and all subdomains when the url's path starts with the
    rule's.  The longest rule wins; a rule listed on both sides blocks.  A url that
    no rule fits, a null url included, gets ``default``.
    """
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in batches:
            found = [find(h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [f[1] for f in found], "verdict": [f[0] for f in found]})

    host, path = url_host(F.col(url)), url_path(F.col(url))
    verdict = judge(host, path)
    return df.withColumn(
        into,
        F.struct(
            host.alias("host"),
            path.alias("path"),
            verdict["rule"].alias("rule"),
            verdict["verdict"].alias("verdict"),
        ),
    )
