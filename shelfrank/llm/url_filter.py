"""Allow or block URLs by host and path, using longest-match lookup in a broadcast trie."""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    translate,
)

from shelfrank.sources.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PATH_SEGMENT_PATTERN = re.compile(
    r"[^/]*/|[^/]+"
)  # Keep the trailing slash so "/en/" does not match "/english"
RULES_PER_TRIE = 250_000
MAX_RULE_LENGTH = 2048
# Fields are in order of precedence. "block" sorts after "allow", so it wins ties.
MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"
# Sentinel trie keys that cannot collide with a host label or path segment.
PATHS, ENDS_HERE, OPEN_LENGTHS = range(3)


def classify_urls(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = "allow",
    rules_per_trie: int = RULES_PER_TRIE,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, winning ``rule`` (or null), ``verdict`` and ``url``.

    A rule is a host plus a path prefix, such as ``example.org/docs/``, and matches that host and its subdomains.
    The longest rule wins; ties go to the longer host, then to the block rule. URLs that match no rule get the
    ``default`` verdict.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. Null
    URLs and URLs without ``://`` have an empty host and path. Rows are classified independently, so null and
    duplicate IDs pass through. Other columns are ignored, and empty input produces an empty result.

    Each broadcast holds at most ``rules_per_trie`` rules. Larger rule sets take one pass per trie.
    """
    if default not in ("allow", "block"):
        raise ValueError(
            f"the default verdict must be 'allow' or 'block', not {default!r}"
        )
    url = col("url").cast("string")
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = pages.select(
        "page_id",
        url.alias("url"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        lit(None).cast(MATCH_SCHEMA).alias("best"),
    )
    rules = [(rule, "allow") for rule in allow] + [(rule, "block") for rule in block]
    for batch_index, rule_batch in enumerate(batched(rules, rules_per_trie)):
        urls_df = materialize(urls_df) if batch_index else urls_df
        urls_df = urls_df.withColumn(
            "best", greatest("best", _find_best_match(pages, build_trie(rule_batch)))
        )
    verdict = coalesce("best.verdict", lit(default))
    return urls_df.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict"), "url"
    )


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Build a trie of nested dicts, keyed by host labels in reverse order and then, under ``PATHS``, by path segments."""
    trie: dict = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        if not host or len(rule) > MAX_RULE_LENGTH:
            raise ValueError(
                f"a rule needs a host and at most {MAX_RULE_LENGTH} characters: {rule[:80]!r}"
            )
        node = trie
        for label in reversed(host.encode().lower().decode().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(PATHS, {})
        for segment in PATH_SEGMENT_PATTERN.findall(slash + path):
            if not segment.endswith("/"):
                node.setdefault(OPEN_LENGTHS, set()).add(len(segment))
            node = node.setdefault(segment, {})
        node[ENDS_HERE] = max(
            node.get(ENDS_HERE, ()), (len(rule), len(host), verdict, rule)
        )
    return trie


def matches(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield every rule that matches the host and path, as a ``MATCH_SCHEMA`` tuple."""
    node = trie
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if PATHS in node:
            yield from (
                path_node[ENDS_HERE]
                for path_node in _iter_prefix_nodes(node[PATHS], path)
                if ENDS_HERE in path_node
            )


def _iter_prefix_nodes(node: dict, path: str) -> Iterator[dict]:
    """Yield the trie nodes for prefixes of ``path``. A rule that ends mid-segment matches any continuation of it."""
    yield node
    for segment in PATH_SEGMENT_PATTERN.findall(path):
        yield from (
            node.get(segment[:length], {}) for length in node.get(OPEN_LENGTHS, ())
        )
        if (node := node.get(segment)) is None:
            return
        yield node


def _find_best_match(pages: DataFrame, trie: dict) -> Column:
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)
    match_type = pa.struct(
        {
            "length": pa.int32(),
            "host_length": pa.int32(),
            "verdict": pa.utf8(),
            "rule": pa.utf8(),
        }
    )

    @arrow_udf(MATCH_SCHEMA)
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(matches(broadcast_trie.value, *url), default=None) for url in urls],
            match_type,
        )

    return best_match("host", "path")
