"""Allow or block URLs by longest-prefix matching against a broadcast trie of rules."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kerbline.llm.documents import temp_column_name
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name, filter_without_pushdown
from kerbline.runtime.scratch import ScratchSpace, materialize_result

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Trie nodes are dicts keyed by host label or path segment. These sentinels collide with neither.
_PATHS, _RULES = "/", "?"
# Field order defines precedence: when several rules match a URL, the greatest struct wins.
_MATCH_TYPE = pa.struct(
    {
        "host_length": pa.int32(),
        "path_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        invalid_host = not self.host or set(self.host) & set("/?#")
        invalid_path = self.path[:1] not in ("", "/") or set(self.path) & set("?#")
        if self.verdict not in (ALLOW, BLOCK) or invalid_host or invalid_path:
            raise ValueError(f"Invalid {self}")

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """A rule from a line such as ``block example.com/en/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_trie_entries: int = 2_000_000,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased;
    the path follows, up to ``?`` or ``#``. The matching rule with the most host labels takes
    precedence, then the one with the longest path; block wins ties. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    Rule sets with up to ``max_trie_entries`` labels and segments in total use a single trie and
    need no shuffle. Larger sets are split into several tries, which are broadcast sequentially.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rows are
    evaluated independently, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"Unknown verdict {default!r}")
    url = F.coalesce("url", F.lit(""))
    raw_host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)

    match_col = temp_column_name(pages, "match")
    join_key = temp_column_name(pages, "place")
    tries = _build_tries(rules, max_trie_entries)
    first_trie = next(tries)
    second_trie = next(tries, None)
    if second_trie is None:
        broadcast_trie = pages.sparkSession.sparkContext.broadcast(first_trie)
        matched = pages.withColumn(match_col, _match_trie(broadcast_trie, host, path))
    else:
        host_path = F.struct(host.alias("host"), path.alias("path"))
        best_matches = _match_all_tries(
            pages.select(host_path.alias("place")),
            chain([first_trie, second_trie], tries),
        )
        matched = lookup_join(
            pages.withColumn(join_key, host_path),
            best_matches.toDF(join_key, match_col),
            join_key,
        )
    rule = F.col(match_col).rule
    verdict = F.coalesce(F.col(match_col).verdict, F.lit(default))
    result = matched.withColumns(
        {"host": host, "path": path, "rule": rule, "verdict": verdict}
    )
    return result.drop(match_col, join_key)


def _match_trie(trie: Broadcast, host: Column, path: Column) -> Column:
    """Return the best match in one trie as a :data:`_MATCH_TYPE` struct, or null."""

    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array([_longest_match(root, *url) for url in urls], _MATCH_TYPE)

    return match(host, path)


def _match_all_tries(host_paths: DataFrame, tries: Iterable[dict]) -> DataFrame:
    """Return the best match across all tries for each distinct ``place`` that matches a rule."""
    spark = host_paths.sparkSession
    host_path = F.col("place")
    with ScratchSpace(spark) as scratch:
        distinct_host_paths = scratch.save(host_paths.distinct())
        matches = []
        for trie in map(spark.sparkContext.broadcast, tries):
            candidates = distinct_host_paths.withColumn(
                "match", _match_trie(trie, host_path.host, host_path.path)
            )
            matches.append(
                scratch.save(filter_without_pushdown(candidates, F.isnotnull("match")))
            )
            trie.destroy()
        return materialize_result(
            union_by_name(matches).groupBy("place").agg(F.max("match"))
        )


def _build_tries(rules: Iterable[UrlRule], max_entries: int) -> Iterator[dict]:
    """Yield tries keyed by reversed host labels, full path segments and a final segment prefix."""
    root, num_entries = {}, 0
    for rule in rules:
        host = rule.host.translate(_LOWER_CASE)
        *segments, prefix = rule.path.split("/")
        keys = [*reversed(host.split(".")), _PATHS, *segments, _RULES]
        if root and num_entries + len(keys) > max_entries:
            yield root
            root, num_entries = {}, 0
        node, num_entries = root, num_entries + len(keys)
        for key in keys:
            node = node.setdefault(key, {})
        match = (len(host), len(rule.path), rule.verdict, host + rule.path)
        node[prefix] = max(match, node.get(prefix, match))
    yield root


def _longest_match(root: dict, host: str, path: str) -> tuple | None:
    segments = path.split("/")
    for host_node in reversed([*_walk_trie(root, reversed(host.split(".")))]):
        path_nodes = zip(_walk_trie(host_node.get(_PATHS), segments), segments)
        for path_node, segment in reversed([*path_nodes]):
            rules_by_prefix = path_node.get(_RULES, {})
            if (prefix := _longest_prefix(rules_by_prefix, segment)) is not None:
                return rules_by_prefix[prefix]
    return None


def _walk_trie(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    keys = iter(keys)
    while node is not None:
        yield node
        node = node.get(next(keys, None))


def _longest_prefix(prefixes: dict, segment: str) -> str | None:
    """Return the longest key in ``prefixes`` that ``segment`` starts with, or None.

    Scans either the keys or the segment's own prefixes, whichever are fewer.
    """
    if len(prefixes) <= len(segment):
        return max(filter(segment.startswith, prefixes), key=len, default=None)
    candidates = (segment[:length] for length in range(len(segment), -1, -1))
    return next((candidate for candidate in candidates if candidate in prefixes), None)
