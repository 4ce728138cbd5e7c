"""Quality filtering: remove lines repeated across a host's documents and reject documents with too little text left."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tapehouse.llm.batches import batched_udf
from tapehouse.llm.corpus import (
    attach,
    row_key,
    materialise,
    to_utf8_bytes,
    replace_text,
)
from tapehouse.operators.joins import salted_join

SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = b" \t\n\v\f\r"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_PROFILE_SCHEMA = (
    "".join(f"{name} long, " for name in _COUNT_COLUMNS)
    + "lines array<struct<number: int, line: binary, words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `assess_quality`.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of the host's documents and in more
    than `max_line_share` of them. A multi-word line that appears in more than `max_phrase_documents` is exempt from the
    share threshold, so templates are still detected on large hosts. A document with removed lines is flagged `depleted`
    if fewer than `min_words_left` words or less than `min_share_left` of its words remain. Regardless of line removal,
    a document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    them fall in repeated word trigrams.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.002
    min_words_left: int = 20
    min_share_left: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    max_phrase_documents: int = 100


def assess_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, quality metrics, `base_failed`, `kept` and line removal results for each input row.

    Words are split on ASCII whitespace. `n_words` counts the words, `word_chars` their code points, `n_symbols` the
    characters in `SYMBOLS`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the
    words in repeated trigrams. `removed_lines` lists the zero-based indices of the boilerplate lines, `words_left` is
    the word count after removing them, and `kept` is true unless the document is `depleted` or fails the base rules.

    Lines are compared after normalising case, whitespace and digits, and blank lines are never removed. Documents are
    counted per host by distinct text, so exact copies and duplicate rows count once and are left to deduplication. A
    value equal to a threshold passes. Null text is treated as empty and fails, long text is processed in full, null
    hosts form their own group, and IDs may be null or non-unique. Other columns are ignored, and an empty input returns
    an empty result.
    """
    return _compute_quality_metrics(docs, host, rules).drop("key")


def apply_quality_filter(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns preserved and boilerplate lines removed."""
    passing_docs = (
        _compute_quality_metrics(docs, host, rules)
        .filter("kept")
        .select("key", "removed_lines")
        .distinct()
    )
    text = F.col("row.text")
    removed_indices = F.col("removed_lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    joined = attach(docs, row_key(host), passing_docs, "inner").withColumn(
        "lines", F.split(text, "\n")
    )
    return replace_text(
        joined, F.when(F.size(removed_indices) > 0, cleaned_text).otherwise(text)
    )


def _compute_quality_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    profiles = docs.select(
        "doc_id",
        row_key(host).alias("key"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(to_utf8_bytes()).alias("content"),
        batched_udf(_profile_text, _PROFILE_SCHEMA)(to_utf8_bytes()).alias("profile"),
    )
    # The surrogate IDs are stable once materialised, and are cheaper to shuffle than the row keys.
    with_ids = profiles.select(
        "*", "profile.*", F.monotonically_increasing_id().alias("serial")
    )
    profiles = materialise(with_ids.drop("profile"))
    lines = profiles.select("serial", "host", "content", F.inline("lines"))
    boilerplate = materialise(_find_boilerplate_lines(profiles, lines, rules))
    removed = salted_join(
        lines, boilerplate.drop("count"), ["host", "line"], "inner", counts=boilerplate
    )
    removal_stats = removed.groupBy("serial").agg(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("lost")
    )

    n_words = F.col("n_words")
    words_left = n_words - F.coalesce("lost", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (words_left < n_words) & (
        (words_left < rules.min_words_left)
        | (words_left < rules.min_share_left * n_words)
    )
    return profiles.join(removal_stats, "serial", "left").select(
        "key",
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        words_left.alias("words_left"),
        F.sort_array(F.coalesce("numbers", F.array())).alias("removed_lines"),
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the (`host`, `line`) pairs that exceed the thresholds, each with its occurrence `count`.

    To limit skew, distinct counts shuffle by content, which spreads a hot line across partitions, and the join on host
    is salted.
    """
    line_stats = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("holders"),
        F.count("*").alias("count"),
        F.max("words").alias("words"),
    )
    host_stats = profiles.groupBy("host").agg(
        F.count_distinct("content").alias("documents")
    )
    frequent_lines = line_stats.filter(F.col("holders") > rules.max_line_documents)
    joined = salted_join(
        frequent_lines,
        host_stats,
        ["host"],
        "inner",
        counts=profiles.groupBy("host").count(),
    )
    exceeds_share = F.col("holders") > rules.max_line_share * F.col("documents")
    is_template = (F.col("words") > 1) & (F.col("holders") > rules.max_phrase_documents)
    return joined.filter(exceeds_share | is_template).select("host", "line", "count")


def _profile_text(text: bytes) -> tuple:
    words, distinct_lines, lines = [], set(), []
    for line_idx, line in enumerate(text.split(b"\n")):
        if line_words := line.split():
            words += line_words
            distinct_lines.add(line)
            normalised = (
                b" ".join(line_words)
                .translate(_DIGITS_TO_ZERO)
                .decode(errors="replace")
                .casefold()
            )
            lines.append(
                (line_idx, xxh3_128_digest(normalised.encode()), len(line_words))
            )
    word_chars = len(text.translate(None, _WHITE_SPACE).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(distinct_lines),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.minimum(np.diff(repeat_starts), 3).sum()) + 3
