from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tapehouse.llm.queries import simhash_near_dedup
from tapehouse.llm.simhash import (
    PigeonringScheme,
    iter_bounded_buckets,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_conflicting_columns,
    words,
)


def brute_force_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(fingerprints, max_distance: int) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [(100 + i, prose(rng, 200)) for i in range(20)]
    for group in range(3):
        tokens = words(rng, 400)
        for step in range(15):
            tokens[rng.randrange(400)] = f"Edit{step}"
            rows.append((200 + 20 * group + step, " ".join(tokens)))
    return rows + make_edge_case_rows()


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force_fingerprint(row[1]) for row in rows]
    components = brute_force_components(set(fingerprints), 3)
    component_doc_ids = {
        fp: [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        ]
        for fp in fingerprints
    }
    min_doc_ids = {
        fp: min(set(doc_ids) - {None}, default=None)
        for fp, doc_ids in component_doc_ids.items()
    }
    return [
        (row[0], f"{fp:016x}", min_doc_ids[fp]) for row, fp in zip(rows, fingerprints)
    ]


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rows = make_near_duplicate_rows()
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = compute_expected_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert sort_rows(simhash_near_dedup(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    df = spark.sql(
        "SELECT 'Three  é\tWords' AS text, xxhash64('three é words') AS expected"
    )
    actual, expected = df.select(simhash("text"), "expected").first()
    assert actual == expected


def test_chain_filter_has_no_false_negatives_within_hamming_distance_three():
    scheme = PigeonringScheme(3)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(4)
        for bits in combinations(range(64), n_bits)
    ]
    differences = np.array(flip_masks, np.uint64)
    detected = np.zeros(len(flip_masks), bool)
    for table_id, mask in enumerate(scheme.key_masks):
        candidates = np.flatnonzero(differences & mask == 0)
        detected[
            candidates[
                scheme.viable(
                    differences[candidates], np.full(len(candidates), table_id)
                )
            ]
        ] = True
    assert detected.all()


def test_chain_filter_prunes_nearly_all_false_positives_in_a_bucket():
    scheme = PigeonringScheme(3)
    differences = (
        np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
        & ~scheme.key_masks[0]
    )
    assert len(scheme.viable(differences, np.zeros(len(differences), int))) < 20


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 8), (1, 1_024), (3, 8), (5, 16), (7, 1_024)]
)
def test_edges_produce_same_components_as_all_pairs_comparison(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = set()
    for _ in range(4):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), 10 + 3 * distance
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4))
            - 2**63
            for _ in range(90)
        }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, bucket_size).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def make_bucket_colliding_fingerprints(count: int, loose_bits: int) -> set[int]:
    """Generate fingerprints that differ only in their high bits (including the sign bit), so they share some buckets."""
    rng = random.Random(count)
    return {
        (rng.getrandbits(loose_bits) << 64 - loose_bits | 12_345) - 2**63
        for _ in range(count)
    }


def test_skewed_buckets_are_split_to_size_limit_and_preserve_components(
    spark, narrow_lanes
):
    fingerprints = make_bucket_colliding_fingerprints(1_200, loose_bits=21)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    bucket_size_dfs = [
        level_df.groupBy("table", "mask", "bits").count()
        for level_df in iter_bounded_buckets(fingerprints_df, PigeonringScheme(3), 16)
    ]
    assert len(bucket_size_dfs) > 2
    assert all(sizes_df.filter("count > 16").isEmpty() for sizes_df in bucket_size_dfs)
    expected = brute_force_components(fingerprints, 3)
    assert 300 < len(set(expected.values())) < 900
    assert (
        find_connected_components(
            fingerprints, build_fingerprint_edges(fingerprints_df, 3, 16).collect()
        )
        == expected
    )


@pytest.mark.parametrize("distance, loose_bits", [(1, 12), (2, 16), (4, 22)])
def test_bucket_splitting_preserves_components_across_hamming_distances(
    spark, distance, loose_bits
):
    fingerprints = make_bucket_colliding_fingerprints(400, loose_bits)
    edges_df = build_fingerprint_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long"),
        distance,
        1,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == brute_force_components(fingerprints, distance)


def test_bucket_splitting_avoids_quadratic_comparisons(spark):
    fingerprints = make_bucket_colliding_fingerprints(40_000, loose_bits=32)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    bucket_size_dfs = [
        level_df.groupBy("table", "mask", "bits").count()
        for level_df in iter_bounded_buckets(fingerprints_df, PigeonringScheme(3), 64)
    ]
    n_comparisons = sum(
        sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0] or 0
        for sizes_df in bucket_size_dfs
    )
    assert n_comparisons < 50 * len(fingerprints)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = make_near_duplicate_rows()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    # The two documents with a null doc_id and the two with doc_id 6 each form a separate group.
    expected = [*{row[2] for row in compute_expected_groups(rows)}, None, 6]
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(deduped_df.select("doc_id", "key").collect()) == sort_rows(
        (doc_id, "key") for doc_id in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
