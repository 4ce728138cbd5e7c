"""Allow or block pages by host and path, using longest-match lookup in a broadcast trie of rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import batched_udf
from tapehouse.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"
MAX_TRIE_BYTES = 128 * 2**20

_BYTES_PER_NODE = 400
_MATCH_SCHEMA = "length int, host_length int, rule string, verdict string"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Classify each row's URL, returning `page_id`, `host`, `path`, the best matching `rule` or null, and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the path from there to the
    next `?` or `#`. Both are empty if the URL is null or has no `://`. A rule (`host`, `path`, `verdict`) matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    broken by the longer host and then in favor of blocking. If no rule matches, the verdict is `default`.

    A rule with a null path matches every path, and one with a null host is ignored. URLs are never truncated, ids may
    be null or duplicated, duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    If the estimated trie size exceeds `max_trie_bytes`, an equivalent join is used instead of broadcasting the trie.
    """
    classified = _apply_rules(
        pages.select("page_id", "url"), rules, default, max_trie_bytes
    )
    return classified.select("row.page_id", "host", "path", "match.rule", "verdict")


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that `classify_urls` allows, unchanged."""
    return (
        _apply_rules(pages, rules, default, MAX_TRIE_BYTES)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )


@dataclass(slots=True)
class _TrieNode:
    """Trie node. `endings` holds the rules that terminate here, keyed by the part of the path after the last slash."""

    children: dict[str | None, _TrieNode] = field(default_factory=dict)
    endings: dict[str, tuple] = field(default_factory=dict)
    longest_ending: int = -1


class RuleTrie:
    """Trie of URL rules, keyed by host labels in reverse order, then a None separator, then path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self.root = _TrieNode()
        for host, path, verdict in rules:
            *parent_segments, last_segment = path.split("/")
            node = self.root
            for edge in (*reversed(host.split(".")), None, *parent_segments):
                node = node.children.setdefault(edge, _TrieNode())
            node.endings[last_segment] = (
                len(host + path),
                len(host),
                host + path,
                verdict,
            )
            node.longest_ending = max(node.longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> tuple | None:
        """Return (length, host length, rule text, verdict) for the longest matching rule, or None if none matches."""
        return max(self._matches(host, path.split("/")), default=None)

    def _matches(self, host: str, segments: list[str]) -> Iterator[tuple]:
        host_node = self.root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node.children.get(None)
            for segment in segments:
                if node is None:
                    break
                prefixes = (
                    segment[:size]
                    for size in range(min(len(segment), node.longest_ending) + 1)
                )
                yield from filter(None, map(node.endings.get, prefixes))
                node = node.children.get(segment)


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: str, max_trie_bytes: int
) -> DataFrame:
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )

    rules = _validate_rules(rules)
    num_labels = F.size(F.split("host", r"\."))
    num_segments = F.size(F.split("path", "/"))
    rule_bytes = (num_labels + num_segments) * _BYTES_PER_NODE + 2 * F.octet_length(
        F.concat("host", "path")
    )
    trie_bytes, max_labels, max_segments = rules.agg(
        F.sum(rule_bytes), F.max(num_labels), F.max(num_segments)
    ).first()
    if (trie_bytes or 0) <= max_trie_bytes:
        trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules.collect()))
        match_udf = batched_udf(
            lambda *url_parts: trie.value.longest_match(*url_parts), _MATCH_SCHEMA
        )
        matched = parsed.withColumn("match", match_udf("host", "path"))
    else:
        matched = lookup_join(
            parsed,
            _match_rules_by_join(parsed, rules, max_labels, max_segments),
            ["host", "path"],
        )
    return matched.withColumn("verdict", F.coalesce("match.verdict", F.lit(default)))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate verdicts and deduplicate rules by normalized host and path. Blocking takes precedence on conflict."""
    verdict_error = F.raise_error(
        f"A URL rule's verdict must be '{ALLOW}' or '{BLOCK}'."
    )
    is_block = F.when(
        F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK
    ).otherwise(verdict_error)
    group_keys = [
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ]
    verdict = F.when(F.bool_or(is_block), BLOCK).otherwise(ALLOW)
    return (
        rules.dropna(subset="host").groupBy(*group_keys).agg(verdict.alias("verdict"))
    )


def _match_rules_by_join(
    parsed: DataFrame, rules: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Find the best `match` for each distinct `host` and `path` by joining on host suffixes and path prefixes."""

    def explode_levels(
        col_name: str, delimiter: str, max_depth: int, truncate
    ) -> Column:
        depth = F.least(F.size(F.split(col_name, f"[{delimiter}]")), F.lit(max_depth))
        return F.explode(F.transform(F.sequence(F.lit(1), depth), truncate))

    def take_parts(col_name: str, delimiter: str, count: Column) -> Column:
        return F.call_function(
            "substring_index", F.col(col_name), F.lit(delimiter), count
        )

    distinct_urls = parsed.select("host", "path").distinct()
    url_keys = distinct_urls.withColumn(
        "domain",
        explode_levels("host", ".", max_labels, lambda n: take_parts("host", ".", -n)),
    )
    url_keys = url_keys.withColumn(
        "folder",
        explode_levels(
            "path", "/", max_segments, lambda n: take_parts("path", "/", n - 1)
        ),
    )
    rule_text = F.concat("host", "path")
    keyed_rules = rules.select(
        F.col("host").alias("domain"),
        take_parts("path", "/", F.size(F.split("path", "/")) - 1).alias("folder"),
        F.col("path").alias("prefix"),
        F.struct(
            F.length(rule_text), F.length("host"), rule_text.alias("rule"), "verdict"
        ).alias("match"),
    )
    matches = lookup_join(
        url_keys,
        keyed_rules,
        ["domain", "folder"],
        "inner",
        [F.startswith("path", "prefix")],
    )
    return matches.groupBy("host", "path").agg(F.max("match").alias("match"))
