"""URL allow and block rules in a trie over reversed host labels and path segments.

A rule names a host and a path prefix.  It fits the host and all its subdomains, where the
URL's path begins with the rule's.  The rule with the most host labels wins, then the one
with the longest path; of two equal rules, the block rule.

Odd input: the host of a URL without ``://``, and of a null URL, is empty, as is its path;
such a URL, like all that no rule fits, gets the default verdict and a null rule.  An empty
rule list gives every URL the default verdict.  All columns are kept.  A long rule list takes
several passes over the pages, so that a task holds one part of it at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.columns import free_name

#: Rules that are broadcast at once; more take several passes.
MAX_RULES = 1_000_000
#: A rule that fits: of two, the greater wins.
FOUND_TYPE = "labels int, path_chars int, verdict string, rule string"


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str = "/"


@dataclass
class Node:
    """A host label, or a path segment; ``ends`` holds rules that end within the next segment."""

    below: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    ends: dict[str, Rule] = field(default_factory=dict)
    longest: int = 0  # of the ends

    def child(self, label: str) -> Node:
        return self.below.setdefault(label, Node())


def build_trie(rules: Iterable[Rule]) -> Node:
    """Insert the rules; raises ValueError for an unknown verdict."""
    root = Node()
    for rule in rules:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"no rule allows or blocks by {rule.verdict}: {rule}")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.child(label)
        node.paths = node = node.paths or Node()
        *whole, last = rule.path.split("/")
        for segment in whole:
            node = node.child(segment)
        if last not in node.ends or rule.verdict == "block":
            node.ends[last] = rule
            node.longest = max(node.longest, len(last))
    return root


def _longest_path(node: Node, path: str) -> Rule | None:
    best = None
    for segment in path.split("/"):
        if node.ends:
            for n in range(min(len(segment), node.longest), -1, -1):
                if segment[:n] in node.ends:
                    best = node.ends[segment[:n]]
                    break
        if segment not in node.below:
            break
        node = node.below[segment]
    return best


def match_rule(trie: Node, host: str, path: str) -> Rule | None:
    """The most specific rule that fits."""
    node, best = trie, None
    for label in reversed(host.split(".")):
        if label not in node.below:
            break
        node = node.below[label]
        if node.paths:
            best = _longest_path(node.paths, path) or best
    return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def best_rule(trie: Broadcast, host: Column, path: Column) -> Column:
    """Struct column of the most specific rule that fits, null if none does."""
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [match_rule(trie.value, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.array([r and {"labels": r.host.count("."), "path_chars": len(r.path), "verdict": r.verdict, "rule": r.host + r.path}
                         for r in found], pa.struct([("labels", pa.int32()), ("path_chars", pa.int32()),
                                                     ("verdict", pa.string()), ("rule", pa.string())]))

    return F.arrow_udf(judge, FOUND_TYPE)(host, path)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow",
               out_col: str = "url_filter", max_rules: int = MAX_RULES) -> DataFrame:
    """The pages with a struct column: host, path, rule and verdict."""
    host, path = url_parts(pages[url_col])
    best, other = free_name(pages, "best_rule"), free_name(pages, "other_rule")
    for i, part in enumerate(list(batched(rules, max_rules)) or [()]):
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(part))
        if i == 0:
            pages = pages.withColumn(best, best_rule(trie, host, path))
        else:
            pages = pages.checkpoint()
            host, path = url_parts(pages[url_col])
            pages = pages.withColumn(other, best_rule(trie, host, path))
            pages = pages.withColumn(best, F.greatest(best, other)).drop(other)
    return pages.withColumn(out_col, F.struct(
        host.alias("host"), path.alias("path"), F.col(best)["rule"].alias("rule"),
        F.coalesce(F.col(best)["verdict"], F.lit(default)).alias("verdict"))).drop(best)


def keep_allowed(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """The pages whose URL is allowed, columns as they were."""
    judged = free_name(pages, "judged")
    return judge_urls(pages, rules, url_col, default, judged).where(F.col(judged)["verdict"] == "allow").drop(judged)
