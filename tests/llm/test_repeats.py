from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import repeats
from tapehouse.llm.queries import suffix_array_dedup
from tapehouse.llm.repeats import (
    cut_repeated_spans,
    find_repeat_groups,
    deduplicate_substrings,
)
from tapehouse.llm.suffix_array import EnhancedSuffixArray
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_conflicting_columns,
    words,
)


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                row[0],
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def brute_force_passages(rows: list[tuple], min_words: int) -> list[tuple]:
    tokens_by_doc = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (row[1] or "").encode()))
        for row in rows
    ]
    ngrams_by_doc = [
        list(
            zip(*([token[0] for token in tokens[shift:]] for shift in range(min_words)))
        )
        for tokens in tokens_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for row, tokens, ngrams in zip(rows, tokens_by_doc, ngrams_by_doc):
        repeat_mask = bytearray(len(tokens))
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeat_mask[start : start + min_words] = b"\1" * min_words
        runs = re.finditer(b"\1+", repeat_mask)
        results.append(
            (
                row[0],
                [
                    (tokens[run.start()].start(), tokens[run.end() - 1].end())
                    for run in runs
                ],
            )
        )
    return results


def collect_dedup_results(result_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    )


def brute_force_maximal_repeats(segments: list[bytes], min_length: int) -> set[tuple]:
    occurrences_by_substring = defaultdict(list)
    for segment_id, text in enumerate(segments):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left_context = text[start - 1] if start else ("start", segment_id)
                right_context = text[end] if end < len(text) else ("end", segment_id)
                occurrences_by_substring[text[start:end]].append(
                    (text, start, left_context, right_context)
                )
    return {
        (len(substring), frozenset(occurrence[:2] for occurrence in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab\0", min_size=1, max_size=40).map(str.encode),
        st.booleans(),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 9),
)
def test_maximal_repeats_and_occurrences_match_brute_force(duplicate_flags, min_length):
    segments = list(duplicate_flags)
    index = EnhancedSuffixArray(segments, np.array(list(duplicate_flags.values())))
    actual = []
    for group in index.maximal_repeats(min_length):
        segment_ids, offsets = index.locate(index.suffixes[group.first : group.stop])
        actual.append(
            (
                group.length,
                frozenset(
                    (segments[segment_id], offset)
                    for segment_id, offset in zip(segment_ids, offsets)
                ),
            )
        )
    expected = brute_force_maximal_repeats(
        segments + [text for text in segments if duplicate_flags[text]], min_length
    )
    assert len(actual) == len(expected) and set(actual) == expected


def make_overlapping_repeat_rows(seed: int) -> list[tuple]:
    """Generate rows with exact duplicates, near-duplicates, shared passages of varying length and periodic strings."""
    rng = random.Random(seed)
    original = prose(rng, 150)
    passage = prose(rng, 90)
    texts = [original, original, "a" * 1_000, "xyz" * 150, prose(rng, 100)]
    for _ in range(25):
        edit_pos = rng.randrange(len(original))
        suffix_length = rng.randrange(len(passage))
        texts += [
            original[:edit_pos] + "!" + original[edit_pos + 1 :],
            prose(rng, 30) + passage[-suffix_length:] + prose(rng, 30),
        ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 2**20), (400, 1), (37, 300), (3, 1)]
)
def test_dedup_matches_brute_force_across_shard_sizes(spark, length, shard_bytes):
    rows = make_overlapping_repeat_rows(length)
    result_df = cut_repeated_spans(
        create_documents_df(spark, rows), length, shard_bytes
    )
    assert collect_dedup_results(result_df) == sort_rows(
        brute_force_remove_repeats(rows, length)
    )


def test_dedup_matches_brute_force_with_skewed_anchors_and_segments(
    spark, narrow_lanes
):
    rows = make_overlapping_repeat_rows(7)
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    assert collect_dedup_results(
        cut_repeated_spans(create_documents_df(spark, rows))
    ) == sort_rows(brute_force_remove_repeats(rows, 400))


def test_edge_case_digests_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        prose(rng, 200).encode("ascii", "ignore").decode() for _ in range(3)
    )
    rows = make_edge_case_rows(long_words=15_000)
    long_text = rows[6][1]
    rows += [
        (20, f"<{at_threshold[:400]}>"),
        (21, f"[{at_threshold[:400]}]"),
        (22, f"<{below_threshold[:399]}>"),
        (23, f"[{below_threshold[:399]}]"),
    ]
    rows += [
        (24, split_text[:250]),
        (25, split_text[250:500]),
        (26, split_text[:500]),
        (27, long_text[50_000:70_000]),
    ]
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            n_bytes := len((row[1] or "").encode()),
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for row, (doc_id, spans, deduped) in zip(
            rows, brute_force_remove_repeats(rows, 400)
        )
    ]
    actual = suffix_array_dedup(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    edge_cases = sorted(row for row in actual if row.doc_id in range(20, 27))
    assert [row.n_removed for row in edge_cases] == [400, 400] + [0] * 5


def test_removal_threshold_counts_bytes_not_words_and_n_bytes_is_input_length(
    spark, tmp_path
):
    rng = random.Random(5)
    rows = []
    expected_removed = []
    for n_words, word_length, n_removed in [
        (51, 6, 0),
        (79, 4, 0),
        (51, 7, 407),
        (81, 4, 404),
        (20, 20, 419),
    ]:
        passage = " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words)
        )
        for middle in (f"<{passage}>", f"[{passage}]", " "):
            rows.append((len(rows), prose(rng, 60) + middle + prose(rng, 60)))
        expected_removed += [n_removed, n_removed, 0]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(suffix_array_dedup(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in actual] == expected_removed
    assert [row.n_bytes for row in actual] == [len(text.encode()) for _, text in rows]


def test_reports_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    rng, rows, expected = random.Random(6), [], []
    for n_words, word_length, n_passage_bytes, n_removed in [
        (51, 1, 101, 0),
        (60, 5, 359, 0),
        (50, 5, 0, 0),
        (51, 8, 458, 460),
    ]:
        passage = " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words)
        )
        for middle in (f"< {passage} >", f"[ {passage} ]", " "):
            rows.append((len(rows), prose(rng, 60) + middle + prose(rng, 60)))
        expected += [(n_passage_bytes > 0, n_passage_bytes, n_removed)] * 2 + [
            (False, 0, 0)
        ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(suffix_array_dedup(spark, str(tmp_path)).collect())
    assert [
        (row.has_repeated_passage, row.n_passage_bytes, row.n_removed) for row in actual
    ] == expected


@pytest.mark.parametrize("length, shard_bytes", [(51, 2**20), (9, 1)])
def test_passage_detection_matches_brute_force_and_does_not_affect_removal(
    spark, length, shard_bytes
):
    passage = words(random.Random(8), 55)
    rows = make_overlapping_repeat_rows(length) + make_edge_case_rows(long_words=70_000)
    long_text = max((row[1] or "" for row in rows), key=len)
    rows += [
        (200 + i, separator.join(passage))
        for i, separator in enumerate([" ", "\t\r\n\x0b\x0c ", "\xa0", "\x1f"])
    ]
    rows += [
        (210, " ".join(passage).upper()),
        (211, " ".join(long_text.split()[65_500:65_600])),
    ]
    actual = cut_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, rows)),
        400,
        shard_bytes,
        passage_words=length,
    ).collect()
    passages = sort_rows((row.doc_id, list(map(tuple, row.passages))) for row in actual)
    assert passages == sort_rows(brute_force_passages(rows, length))
    dedup_results = sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    )
    assert dedup_results == sort_rows(brute_force_remove_repeats(rows, 400))


def test_word_hash_collision_is_not_reported_as_repeated_passage(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [(1, "one plumless word"), (2, "one buckeroo word"), (3, "short")]
    assert [
        row.passages
        for row in cut_repeated_spans(
            create_documents_df(spark, rows), passage_words=3
        ).collect()
    ] == [[]] * 3


def test_repeat_group_lists_all_occurrences(spark):
    rng = random.Random(2)
    passage = prose(rng, 300)
    rows = [
        (doc_id, f"{'-' * doc_id}{chr(65 + doc_id)}{passage}{chr(65 + doc_id)}")
        for doc_id in range(6)
    ]
    n_bytes = len(passage.encode())
    digest = hashlib.md5(passage.encode()).hexdigest()
    expected = [
        (digest, doc_id, doc_id + 1, doc_id + 1 + n_bytes) for doc_id in range(6)
    ]
    assert (
        sort_rows(
            find_repeat_groups(
                create_documents_df(spark, [*rows, (9, prose(rng, 300))])
            ).collect()
        )
        == expected
    )


def test_suffix_arrays_respect_shard_size_limit_when_documents_share_a_passage(
    spark, monkeypatch
):
    rng = random.Random(4)
    passage = prose(rng, 100)
    rows = [
        (doc_id, prose(rng, 40) + passage + prose(rng, 40)) for doc_id in range(150)
    ]
    original_scan, shard_sizes = repeats._scan, []

    def spy_on_scan(segments, level, report):
        sizes_df = (
            segments.selectExpr("shard", "length(text) AS size")
            .groupBy("shard")
            .sum("size")
        )
        shard_sizes.extend(size for _, size in sizes_df.collect())
        return original_scan(segments, level, report)

    monkeypatch.setattr(repeats, "_scan", spy_on_scan)
    assert collect_dedup_results(
        cut_repeated_spans(create_documents_df(spark, rows), shard_bytes=5_000)
    ) == sort_rows(brute_force_remove_repeats(rows, 400))
    assert max(shard_sizes) <= 5_000


def test_dedup_preserves_schema_and_utf8_character_boundaries(spark):
    passage = prose(random.Random(5), 100)
    # In UTF-8, é and è share a leading byte, and é and ĩ share a continuation byte.
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ĩ{passage}è fin"),
        (3, None),
        (4, "untouched"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(
        deduped_df.select("doc_id", "text", "n_chars", "key").collect()
    ) == [
        (1, "one  end", 8, "key"),
        (2, "two  fin", 8, "key"),
        (3, None, 0, "key"),
        (4, "untouched", 9, "key"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cut_repeated_spans(create_documents_df(spark, [])).collect() == []
