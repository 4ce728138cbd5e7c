from __future__ import annotations

import random
import re
from collections import Counter

from tapehouse.llm.line_quality import (
    QualityRules,
    assess_quality,
    apply_quality_filter,
)
from tapehouse.llm.queries import line_frequency_quality
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(1)
    repeated_text = " ".join(f"t{n}" for n in range(15))
    unique_words = [f"u{n}" for n in range(30)]
    rows = [*make_edge_case_rows(), (30, prose(rng, 49)), (31, prose(rng, 50))]
    rows += [
        (32, " ".join([repeated_text, *unique_words, repeated_text])),
        (33, " ".join([repeated_text, *unique_words[1:], repeated_text])),
    ]
    actual = assess_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (row[0], *brute_force_counts(row[1])) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert sorted(
        row.doc_id for row in actual if row.kept and row.doc_id in range(30, 34)
    ) == [31, 32]


def test_sample_counts_match_brute_force(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = (
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = line_frequency_quality(spark, folder).collect()
    assert sorted(row[:7] for row in actual) == sorted(
        (doc_id, *brute_force_counts(text)) for doc_id, text in texts
    )
    assert any(row.removed_lines for row in actual)
    assert sum(row.kept for row in actual) > 0.98 * sum(
        not row.base_failed for row in actual
    )


def make_boilerplate_rows() -> tuple[list[tuple], dict[int, str]]:
    """Return five shop and four blog rows containing variants of one boilerplate line, plus the body texts by id."""
    rng = random.Random(2)
    boilerplate = prose(rng, 60, per_line=60)
    bodies = {doc_id: prose(rng, 60) for doc_id in range(8)}
    rows = [
        (n, f"{bodies[n]}\n {boilerplate.upper()}  200{n}\n\nend{'s' * n}", "shop")
        for n in range(4)
    ]
    rows += [
        (doc_id, f"{bodies[doc_id]}\n{boilerplate} 2024", "blog")
        for doc_id in range(4, 8)
    ]
    return [
        *rows,
        (8, f"{boilerplate} 1999\nfew words left\n{boilerplate} 1998", "shop"),
    ], bodies


def test_removes_line_only_on_hosts_where_it_exceeds_frequency_threshold(spark):
    rows, _ = make_boilerplate_rows()
    rules = QualityRules(max_repeat_percent=100)
    actual = {
        row.doc_id: row
        for row in assess_quality(
            create_documents_df(spark, rows), rules=rules
        ).collect()
    }
    assert [actual[doc_id].removed_lines for doc_id in range(9)] == [[2]] * 4 + [
        []
    ] * 4 + [[0, 2]]
    assert [actual[doc_id].words_left for doc_id in (0, 4, 8)] == [61, 121, 3]
    assert [
        (row.base_failed, row.depleted, row.kept) for row in (actual[0], actual[8])
    ] == [
        (False, False, True),
        (False, True, False),
    ]


def test_keeps_line_within_host_share_threshold(spark):
    rows, _ = make_boilerplate_rows()
    rows += [(20 + n, f"other {'x' * n}", "shop") for n in range(5)]
    actual_df = assess_quality(
        create_documents_df(spark, rows), rules=QualityRules(max_line_share=0.5)
    )
    assert actual_df.filter("size(removed_lines) > 0").count() == 0


def test_removes_low_share_template_on_large_host_but_keeps_near_duplicates_and_single_words(
    spark,
):
    rng = random.Random(5)
    template = prose(rng, 60, per_line=60)
    article = prose(rng, 80)
    texts = [f"{template}\n{'x' * (n + 1)}" for n in range(101)]
    texts += [f"{article}\n{'x' * (n + 1)}" for n in range(100)]
    texts += [f"{prose(rng, 60)}\nyes" for _ in range(101)]
    filler_df = create_documents_df(
        spark, [(None, f"other {n}") for n in range(51_000)]
    )
    actual = (
        assess_quality(
            create_documents_df(spark, list(enumerate(texts))).union(filler_df)
        )
        .filter("doc_id is not null")
        .collect()
    )
    assert [(row.kept, row.words_left) for row in sorted(actual)] == (
        [(False, 1)] * 101 + [(True, 81)] * 100 + [(True, 61)] * 101
    )


def test_removes_boilerplate_once_per_document_with_skewed_line_and_host_keys(
    spark, narrow_lanes
):
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            f"{prose(rng, 60)}\nall rights reserved",
            "hot" if doc_id > 2 else None,
        )
        for doc_id in range(90)
    ]
    actual = (
        assess_quality(create_documents_df(spark, rows))
        .select("doc_id", "removed_lines", "words_left")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, [2], 60) if n > 2 else (n, [], 63) for n in range(90)
    ]


def test_exact_duplicates_count_as_one_document(spark):
    text = prose(random.Random(3), 80)
    assert (
        assess_quality(
            create_documents_df(spark, [(doc_id, text) for doc_id in range(30)])
        )
        .filter("kept")
        .count()
        == 30
    )


def test_quality_filter_removes_boilerplate_and_preserves_schema(spark):
    rows, bodies = make_boilerplate_rows()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], *make_edge_case_rows()])
    )
    filtered_df = apply_quality_filter(docs_df)
    expected = [
        (doc_id, f"{bodies[doc_id]}\n\nend{'s' * doc_id}") for doc_id in (0, 0, 1, 2, 3)
    ]
    expected += [
        row[:2]
        for row in rows[4:8] + make_edge_case_rows()
        if not brute_force_counts(row[1])[-1]
    ]
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(
        filtered_df.select("doc_id", "text", "n_chars", "lines").collect()
    ) == sort_rows((doc_id, text, len(text), "lines") for doc_id, text in expected)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_filter(create_documents_df(spark, [])).collect() == []
