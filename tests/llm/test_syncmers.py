from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapehouse.llm.syncmers import (
    KMER_BYTES,
    SMER_BYTES,
    count_aligned_anchors,
    closed_syncmers,
    encode_anchors,
    jaccard_similarity,
    find_matching_passages,
    update_syncmers,
    with_anchors,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_conflicting_columns,
)

GUARANTEED_MATCH_BYTES = 2 * KMER_BYTES - SMER_BYTES - 1


def brute_force_anchors(spark, texts: list[bytes], k: int, s: int) -> list[list[int]]:
    smers = sorted(
        {
            text[start : start + s]
            for text in texts
            for start in range(len(text) - s + 1)
        }
    )
    hash_rows = (
        spark.createDataFrame([(smer,) for smer in smers], "smer binary")
        .select("smer", F.hash("smer"))
        .collect()
    )
    hash_by_smer = {bytes(smer): value for smer, value in hash_rows}
    results = []
    for text in texts:
        smer_hashes = [
            hash_by_smer[text[start : start + s]] for start in range(len(text) - s + 1)
        ]
        windows = [
            smer_hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)
        ]
        syncmers = [
            (start, text[start : start + k])
            for start, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        results.append(
            [
                start << 32 | xxh64_intdigest(kmer, 42) % 2**32
                for start, kmer in syncmers or [(0, text)]
                if kmer
            ]
        )
    return results


def create_anchored_pairs_df(spark, text_pairs: list[tuple[str | None, str | None]]):
    pairs_df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(text_pairs)],
        "pair_id long, a string, b string",
    )
    return with_anchors(pairs_df, {"first": "a", "second": "b"})


@pytest.mark.parametrize("k, s", [(KMER_BYTES, SMER_BYTES), (5, 1)])
def test_edge_case_anchors_match_brute_force(spark, k, s):
    rng = random.Random(1)
    rows = make_edge_case_rows(long_words=4_000) + [
        (size, prose(rng, 20)[:size], None) for size in range(18, 44)
    ]
    expected = brute_force_anchors(
        spark, [(row[1] or "").encode() for row in rows], k, s
    )
    actual = (
        with_conflicting_columns(create_documents_df(spark, rows))
        .select("doc_id", closed_syncmers("text", k, s))
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], anchors) for row, anchors in zip(rows, expected)
    )


def test_passage_of_guaranteed_match_length_yields_shared_anchor_in_any_context(spark):
    rng = random.Random(2)
    passages = [
        "".join(rng.choices("abcdefgh ", k=GUARANTEED_MATCH_BYTES)) for _ in range(300)
    ]
    text_pairs = [
        tuple(prose(rng, 9) + passage + prose(rng, 9) for _ in range(2))
        for passage in passages
    ]
    assert (
        create_anchored_pairs_df(spark, text_pairs)
        .agg(F.min(jaccard_similarity("first", "second")))
        .first()[0]
        > 0
    )


def test_incremental_anchor_update_matches_full_recompute(spark):
    rng = random.Random(5)
    parts = [
        [prose(rng, 40)[: rng.choice([0, rng.randrange(90)])] for _ in range(3)]
        for _ in range(1_000)
    ]
    edits_df = spark.createDataFrame(parts, "kept string, old string, new string")
    old_text = F.concat("kept", "old")
    new_text = F.concat("kept", "new")
    updated_anchors = update_syncmers(
        new_text, closed_syncmers(old_text), F.octet_length("kept")
    )
    assert all(
        actual == expected
        for actual, expected in edits_df.select(
            updated_anchors, closed_syncmers(new_text)
        ).collect()
    )


def test_similarity_metrics_reflect_text_overlap(spark):
    rng = random.Random(3)
    text = prose(rng, 2_000)
    other_text = prose(rng, 2_000)
    prefix_length = len(text) * 3 // 4
    cases = [
        (text, text),
        (None, ""),
        ("hi", "hi"),
        ("hi", "ho"),
        (text, ""),
        (text, other_text),
    ]
    cases += [
        (text, text[:prefix_length] + other_text[prefix_length:]),
        (text, "!" + text),
    ]
    pairs_df = create_anchored_pairs_df(spark, cases).orderBy("pair_id")
    actual = pairs_df.select(
        jaccard_similarity("first", "second"),
        encode_anchors("first") == encode_anchors("second"),
        F.try_divide(count_aligned_anchors("first", "second"), F.size("first")),
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [1, 1, 1, 0, 0, 0, 0.6, 1], abs=0.02
    )
    assert [row[1] for row in actual] == [True] * 3 + [False] * 5
    assert [row[2] for row in actual[-2:]] == pytest.approx([0.75, 0], abs=0.02)


def test_swapped_passages_are_located_in_both_texts(spark):
    rng = random.Random(4)
    passage_a, passage_b, filler = (prose(rng, n_words) for n_words in (100, 150, 50))
    texts = (passage_a + filler + passage_b, passage_b + "|" + passage_a)
    matches = sorted(
        find_matching_passages(
            create_anchored_pairs_df(spark, [texts, (passage_a, passage_b)])
        ).collect()
    )
    assert [row.pair_id for row in matches] == [0, 0]
    for row, passage in zip(matches, (passage_a, passage_b)):
        matched_bytes = texts[0].encode()[row.first_start :][: row.length]
        assert matched_bytes == texts[1].encode()[row.second_start :][: row.length]
        assert (
            matched_bytes in passage.encode()
            and row.length > len(passage.encode()) - GUARANTEED_MATCH_BYTES
        )


def test_plan_has_no_python_udfs_or_shuffles_and_empty_input_returns_no_rows(
    spark, capsys
):
    anchored_df = with_anchors(create_documents_df(spark, []), {"anchors": "text"})
    anchored_df.select(
        encode_anchors("anchors"), jaccard_similarity("anchors", "anchors")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert anchored_df.collect() == []
