"""Best-fit bin packing of documents into training sequences, keeping duplicates apart and sources mixed."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from tapehouse.llm.batches import batched_udf
from tapehouse.llm.corpus import row_key, to_utf8_bytes
from tapehouse.operators.joins import lookup_join
from tapehouse.session import materialize

SEQUENCE_CAPACITY = 2_048
MAX_PIECES_PER_SOURCE = 2
SHARD_PIECES = 4_096

_PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "doc_id",
    "piece",
    "n_tokens",
    "source",
    "cluster",
]


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    per_source: int = MAX_PIECES_PER_SOURCE,
    cluster: Column | DataFrame | None = None,
) -> DataFrame:
    """Pack documents as in `pack_lengths`, using words as tokens and including each piece's `text`.

    Concatenating a document's pieces reproduces its text.

    `cluster` identifies each document's duplicate cluster. It is either a column or a DataFrame such as the output of
    `find_near_duplicate_clusters`. A DataFrame is joined without shuffling the text, and blank texts get no cluster. By
    default, documents with the same words after ASCII lowercasing form a cluster. A null, empty or blank text yields
    one empty piece. Other columns are ignored.
    """
    word_stats = batched_udf(_count_and_hash_words, "words long, wording string")(
        to_utf8_bytes()
    )
    lengths = docs.select(
        row_key().alias("key"),
        "doc_id",
        "source",
        word_stats["words"].alias("n_tokens"),
        (cluster if isinstance(cluster, Column) else word_stats["wording"]).alias(
            "cluster"
        ),
    )
    if isinstance(cluster, DataFrame):
        lengths = lookup_join(
            lengths.drop("cluster"), cluster.select("key", "cluster"), ["key"]
        )
        lengths = lengths.withColumn(
            "cluster", F.when(F.col("n_tokens") > 0, F.col("cluster"))
        )
    chunks = F.regexp_extract_all(
        "text", F.lit(rf"\G\s*+(?:\S++\s*+){{1,{capacity}}}+"), 0
    )
    piece_texts = docs.select(row_key().alias("key"), "text").select(
        "key", F.posexplode(chunks).alias("piece", "text")
    )
    placements = _pack(lengths, capacity, per_source, SHARD_PIECES)
    with_text = placements.join(
        piece_texts.dropDuplicates(["key", "piece"]), ["key", "piece"], "left"
    )
    return with_text.select(
        *_PLACEMENT_COLUMNS, F.coalesce("text", F.lit("")).alias("text")
    )


def pack_lengths(
    lengths: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    per_source: int = MAX_PIECES_PER_SOURCE,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`, `source`, `cluster`) into sequences of at most `capacity` tokens.

    Returns one row per piece with its `sequence_id`, token `offset` in the sequence, `doc_id`, `piece`, `n_tokens`,
    `source` and `cluster`. Only documents longer than `capacity` are split, with piece `n` starting at token
    `n * capacity`. A sequence contains at most one piece per cluster and at most `per_source` pieces per source.

    Pieces are hash-partitioned into shards of about `shard_pieces`, without grouping by source or cluster. Within a
    shard, the pieces that are hardest to place are packed first: long ones and those with many conflicts. Ties are
    broken by lowest ID and earliest sequence, so the result does not depend on input row order.

    A null source or cluster never conflicts, a null or negative length is treated as zero, IDs may be null or
    non-unique, and every copy of a duplicate row is packed. Other columns are ignored, and an empty input returns an
    empty result.
    """
    n_tokens = F.greatest("n_tokens", F.lit(0)).cast("long")
    clamped_lengths = lengths.select(
        "doc_id", "source", "cluster", n_tokens.alias("n_tokens")
    )
    return _pack(clamped_lengths, capacity, per_source, shard_pieces).select(
        *_PLACEMENT_COLUMNS
    )


@dataclass(slots=True)
class _Bin:
    """Bitmaps for an open sequence: a unary piece counter per source, and a single bit per cluster."""

    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int | None],
    clusters: Sequence[int | None],
    capacity: int,
    per_source: int,
) -> list[tuple[int, int]]:
    """Return each item's bin and offset, assigning items in order to the fullest bin with space and no conflict."""
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_low_bit = 0 if source is None else 1 << source * per_source
        source_high_bit = source_low_bit << per_source - 1
        cluster_bit = 0 if cluster is None else 1 << cluster
        for candidate_idx in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            free_space, bin_idx = bins_by_free_space[candidate_idx]
            target_bin = bins[bin_idx]
            if not (
                target_bin.sources & source_high_bit
                or target_bin.clusters & cluster_bit
            ):
                del bins_by_free_space[candidate_idx]
                break
        else:
            free_space = capacity
            bin_idx = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.sources |= (
            target_bin.sources & source_high_bit - source_low_bit
        ) << 1 | source_low_bit
        target_bin.clusters |= cluster_bit
        insort(bins_by_free_space, (free_space - size, bin_idx))
        placements.append((bin_idx, capacity - free_space))
    return placements


def _pack(
    lengths: DataFrame, capacity: int, per_source: int, shard_pieces: int
) -> DataFrame:
    if min(capacity, per_source, shard_pieces) < 1:
        raise ValueError("capacity, per_source and shard_pieces must be at least 1.")
    n_pieces = F.greatest(F.ceil(F.col("n_tokens") / capacity), F.lit(1))
    piece_counts = materialize(
        lengths.groupBy(*lengths.columns).agg((F.count("*") * n_pieces).alias("total"))
    )
    n_shards = max(
        math.ceil((piece_counts.agg(F.sum("total")).first()[0] or 0) / shard_pieces), 1
    )

    # Enumerate the pieces of all copies of a row in blocks, so array size stays bounded regardless of the piece count.
    blocks = piece_counts.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(shard_pieces))),
    )
    serials = F.sequence("block", F.least(F.col("block") + shard_pieces, "total") - 1)
    pieces = blocks.withColumn("serial", F.explode(serials))
    pieces = pieces.withColumn("piece", (F.col("serial") % n_pieces).cast("int"))
    sharded = pieces.withColumns(
        {
            "shard": F.pmod(F.xxhash64(*lengths.columns, "serial"), F.lit(n_shards)),
            "n_tokens": F.least(
                F.col("n_tokens") - F.col("piece").cast("long") * capacity,
                F.lit(capacity),
            ),
        }
    ).drop("total", "block", "serial")
    schema = sharded.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    ).schema
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, per_source), schema
    )


def _pack_shard(pieces: pa.Table, capacity: int, per_source: int) -> pa.Table:
    pieces = pieces.sort_by(
        [
            (name, "ascending")
            for name in dict.fromkeys(["doc_id", *pieces.column_names])
        ]
    )
    conflict_rates = np.maximum(
        _conflict_rate(pieces["source"]) / per_source, _conflict_rate(pieces["cluster"])
    )
    pieces = pieces.take(
        np.argsort(
            -pieces["n_tokens"].to_numpy() / capacity - conflict_rates, kind="stable"
        )
    )
    sources, clusters = (
        _dictionary_encode(pieces[name]).to_pylist() for name in ("source", "cluster")
    )
    bins, offsets = np.array(
        pack_best_fit(
            pieces["n_tokens"].to_pylist(), sources, clusters, capacity, per_source
        )
    ).T
    sequence_ids = pieces["shard"].to_numpy() << 32 | bins
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _dictionary_encode(values: pa.ChunkedArray) -> pa.Array:
    """Encode a shard's values as small integers to keep the bitmaps compact. Nulls are preserved."""
    return values.combine_chunks().dictionary_encode().indices


def _conflict_rate(values: pa.ChunkedArray) -> np.ndarray:
    """For each piece, return the number of other pieces with the same value as a fraction of the shard size."""
    codes = _dictionary_encode(values).fill_null(-1).to_numpy() + 1
    return np.where(codes > 0, np.bincount(codes)[codes] - 1, 0) / len(codes)


def _count_and_hash_words(text: bytes) -> tuple[int, str | None]:
    words = text.lower().split()
    return len(words), xxh64_hexdigest(b" ".join(words)) if words else None
