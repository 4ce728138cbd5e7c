from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.packing import (
    SEQUENCE_CAPACITY,
    MAX_PIECES_PER_SOURCE,
    pack_best_fit,
    pack_documents,
    pack_lengths,
)
from tapehouse.llm.queries import best_fit_packing
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def brute_force_best_fit(
    items: list[tuple], capacity: int, max_per_source: int
) -> list[tuple[int, int]]:
    bins, placements = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= capacity
            and (
                source is None
                or [item[1] for item in bin_items].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        neg_offset, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        placements.append((bin_index, -neg_offset))
    return placements


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 20),
            *[st.none() | st.integers(0, max_id) for max_id in (2, 5)],
        ),
        min_size=1,
    ),
    st.integers(1, 3),
)
def test_best_fit_matches_brute_force(items, max_per_source):
    assert pack_best_fit(*zip(*items), 20, max_per_source) == brute_force_best_fit(
        items, 20, max_per_source
    )


def test_best_fit_skips_bins_with_source_or_cluster_conflicts():
    sizes = [9, 8, 7, 6, 1]
    sources = [0, 1, 2, 3, 0]
    clusters = [0, 1, 2, 3, 1]
    assert pack_best_fit(sizes, sources, clusters, capacity=10, per_source=1)[-1] == (
        2,
        7,
    )


def validate_and_count_sequences(
    pieces: list, capacity: int, max_per_source: int
) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.n_tokens)):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        offsets = [0, *accumulate(piece.n_tokens for piece in sequence)]
        assert [piece.offset for piece in sequence] == offsets[:-1] and offsets[
            -1
        ] <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            assert all(
                count <= limit
                for count in Counter(
                    row[column] for row in sequence if row[column] is not None
                ).values()
            )
    return len(sequences)


def test_skewed_source_and_cluster_are_distributed_across_shards_and_sequences(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            rng.randint(1, 90),
            "hot" if doc_id % 3 == 0 else f"s{doc_id % 7}",
            0 if doc_id % 3 == 1 else doc_id,
        )
        for doc_id in range(1_500)
    ]
    rows += [(2_000, 40, "s1", 2_000)] * 700
    rows += [(None, None, None, None), (2_001, -5, None, None), (2_002, 350, "s1", 5)]
    packed = pack_lengths(
        spark.createDataFrame(rows, LENGTHS_SCHEMA), 100, 1, shard_pieces=300
    ).collect()
    total_tokens = sum(max(row[1] or 0, 0) for row in rows)
    assert (len(packed), sum(piece.n_tokens for piece in packed)) == (
        len(rows) + 3,
        total_tokens,
    )
    # Lower bound: each of the 700 duplicates and each piece over 60 tokens needs a separate sequence.
    min_sequences = 700 + sum(piece.n_tokens > 60 for piece in packed)
    assert validate_and_count_sequences(packed, 100, 1) < 1.1 * min_sequences
    assert max(Counter(piece.sequence_id >> 32 for piece in packed).values()) < 360
    reordered_df = spark.createDataFrame(rows[::-1], LENGTHS_SCHEMA).repartition(5)
    assert sort_rows(
        pack_lengths(reordered_df, 100, 1, shard_pieces=300).collect()
    ) == sort_rows(packed)


def test_packed_pieces_reconstruct_edge_case_texts(spark):
    rows = make_edge_case_rows()
    packed = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), capacity=500
    ).collect()
    validate_and_count_sequences(packed, 500, MAX_PIECES_PER_SOURCE)
    assert all(piece.n_tokens == len(piece.text.encode().split()) for piece in packed)
    long_doc_pieces = sorted(
        (piece.piece, piece.text) for piece in packed if piece.doc_id == 3
    )
    unsplit_docs = [(piece.doc_id, piece.text) for piece in packed if piece.doc_id != 3]
    assert sort_rows(
        [*unsplit_docs, (3, "".join(text for _, text in long_doc_pieces))]
    ) == sort_rows(
        (doc_id, text if text and text.strip() else "") for doc_id, text, _ in rows
    )
    assert len({piece.sequence_id for piece in packed if piece.doc_id == 7}) == 2


def test_packing_sample_data_preserves_token_count_with_high_utilization(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    packed = best_fit_packing(spark, data_dir).collect()
    total_tokens = sum(
        len(row.text.encode().split())
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    )
    assert sum(piece.n_tokens for piece in packed) == total_tokens
    assert (
        total_tokens
        / (
            SEQUENCE_CAPACITY
            * validate_and_count_sequences(
                packed, SEQUENCE_CAPACITY, MAX_PIECES_PER_SOURCE
            )
        )
        > 0.9
    )


def test_cross_source_near_duplicates_are_packed_separately_regardless_of_doc_id(
    spark, tmp_path
):
    rng = random.Random(2)
    mixed_id_text, null_id_text = (f"{prose(rng, 21)} " * 10 for _ in range(2))
    rows = [
        (doc_id, f"{mixed_id_text}end{i}", f"a{i}")
        for i, doc_id in enumerate([1, 2, 2, None])
    ]
    rows += [(None, f"{null_id_text}end{i}", f"b{i}") for i in range(3)]
    rows += [rows[0], (3, "", None), (4, "", None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = best_fit_packing(spark, str(tmp_path)).collect()
    assert sort_rows(
        (piece.doc_id, piece.text, piece.source) for piece in packed
    ) == sort_rows(rows)
    for text, n_duplicates in ((mixed_id_text, 5), (null_id_text, 3)):
        assert (
            len({piece.sequence_id for piece in packed if piece.text.startswith(text)})
            == n_duplicates
        )
    assert {
        (piece.doc_id, piece.cluster) for piece in packed if piece.doc_id in (2, 3)
    } == {(2, "1"), (3, None)}


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
