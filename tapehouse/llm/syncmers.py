"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer of a text's UTF-8 bytes is a closed syncmer if its first or last s-mer has the minimum hash of all its s-mers.
Selection depends only on the k-mer, so a passage has the same anchors wherever it appears. Any `k - s` consecutive
k-mers contain a syncmer, so texts with a common substring of `2 * k - s - 1` bytes share an anchor.

An anchor is a long with the k-mer's byte position in the upper 32 bits and its hash in the lower 32 bits.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.binding import let
from tapehouse.llm.corpus import to_utf8_bytes

KMER_BYTES = 24
SMER_BYTES = 8

_BLOCK_KMERS = 8_192
_HASH_BITS = 32
_HASH_MASK = 2**_HASH_BITS - 1


def closed_syncmers(
    text: Column | str, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> Column:
    """Return a text's anchors, ordered by position. A boundary s-mer wins ties with interior s-mers.

    Null or empty text has no anchors. Any other text without a syncmer gets one fallback anchor covering all its
    bytes. Long texts are processed in blocks, so only the anchors accumulate in memory.
    """
    return let(
        to_utf8_bytes(text),
        lambda data: _with_fallback_anchor(data, _syncmers_from(data, F.lit(0), k, s)),
    )


def update_syncmers(
    text: Column | str,
    old_anchors: Column | str,
    prefix_length: Column,
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> Column:
    """Incrementally compute `closed_syncmers` for a text whose first `prefix_length` bytes are unchanged.

    Anchors are context-independent, so the `old_anchors` within the prefix are reused and only the rest is scanned.
    """

    def update_anchors(data: Column) -> Column:
        # Rescan if the prefix is short: the old text may have had only a fallback anchor and no syncmers.
        scan_start = F.when(prefix_length >= 2 * k, prefix_length - k + 1).otherwise(0)
        reused = let(
            scan_start,
            lambda start: F.filter(
                old_anchors, lambda anchor: _anchor_position(anchor) < start
            ),
        )
        return _with_fallback_anchor(
            data, F.concat(reused, _syncmers_from(data, scan_start, k, s))
        )

    return let(to_utf8_bytes(text), update_anchors)


def with_anchors(df: DataFrame, text_columns: Mapping[str, Column | str]) -> DataFrame:
    """Add or replace an anchor column for each entry of `text_columns`, which maps output names to text columns.

    Rows are processed independently, so null or duplicate ids, duplicate rows and empty input need no special handling.
    """
    return df.withColumns(
        {name: closed_syncmers(text) for name, text in text_columns.items()}
    )


def encode_anchors(anchors: Column | str) -> Column:
    """Encode anchors as space-separated hex numbers. The last eight digits of each are the hash."""
    return F.lower(F.array_join(F.transform(anchors, F.hex), " "))


def jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the Jaccard similarity of two anchor arrays, ignoring positions. Two empty arrays score 1.0."""

    def jaccard(sets: Column) -> Column:
        union_size = F.size(F.array_union(sets[0], sets[1]))
        return F.coalesce(
            F.try_divide(F.size(sets[0]) + F.size(sets[1]), union_size) - 1, F.lit(1.0)
        )

    return let(
        F.array(
            *[
                F.array_distinct(F.transform(anchors, _anchor_hash))
                for anchors in (first, second)
            ]
        ),
        jaccard,
    )


def count_aligned_anchors(first: Column | str, second: Column | str) -> Column:
    """Count the syncmers that occur at the same position in both texts."""
    return F.size(F.array_intersect(first, second))


def find_matching_passages(
    pairs: DataFrame, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Find matching passages in each pair of texts, given `pair_id` and the anchor arrays `first` and `second`.

    Returns `pair_id`, `first_start`, `second_start`, `length` in bytes and the number of `anchors`. A passage is a run
    of shared anchors with the same offset between the texts. The nth occurrence of a syncmer in one text is matched
    with its nth occurrence in the other, so repetitive texts cause no join fan-out. `pair_id` must be unique.
    """

    def explode_anchors(side: str) -> DataFrame:
        anchors = pairs.select("pair_id", F.explode(side).alias("anchor"))
        unpacked = anchors.select(
            "pair_id",
            _anchor_hash(F.col("anchor")).alias("hash"),
            _anchor_position("anchor").alias(side),
        )
        return unpacked.withColumn(
            "nth",
            F.row_number().over(Window.partitionBy("pair_id", "hash").orderBy(side)),
        )

    position = F.col("first")
    matches = explode_anchors("first").join(
        explode_anchors("second"), ["pair_id", "hash", "nth"]
    )
    shift_window = Window.partitionBy("pair_id", "shift").orderBy(position)
    with_shift = matches.withColumn("shift", F.col("second") - position)
    with_gaps = with_shift.withColumn(
        "gap", position - F.lag(position).over(shift_window) > k - s
    )
    runs = with_gaps.withColumn("run", F.count_if("gap").over(shift_window)).groupBy(
        "pair_id", "shift", "run"
    )
    return runs.agg(
        F.min("first").alias("first_start"),
        F.min("second").alias("second_start"),
        (F.max("first") - F.min("first") + k).alias("length"),
        F.count("*").alias("anchors"),
    ).drop("shift", "run")


def _syncmers_from(data: Column, scan_start: Column, k: int, s: int) -> Column:
    """Return the anchors of the syncmers that start at or after `scan_start`."""
    if not 0 < s < k - 1:
        raise ValueError("s must be positive, and less than k - 1.")

    def find_anchors(block: Column, start: Column) -> Column:
        def select_syncmers(hashes: Column) -> Column:
            def anchor_if_closed(edge_hash: Column, pos: Column) -> Column:
                # Right-nest the conjunction so that it short-circuits after a few comparisons for most k-mers.
                is_closed = reduce(
                    lambda acc, cond: cond & acc,
                    [edge_hash <= hashes[pos + n] for n in range(1, k - s)],
                )
                return F.when(
                    is_closed, _pack_anchor(start + pos, F.substring(block, pos + 1, k))
                )

            kmer_starts = F.sequence(F.lit(0), F.length(block) - k)
            edge_hashes = F.transform(
                kmer_starts, lambda pos: F.least(hashes[pos], hashes[pos + (k - s)])
            )
            return F.array_compact(F.transform(edge_hashes, anchor_if_closed))

        smer_starts = F.sequence(F.lit(1), F.length(block) - s + 1)
        return let(
            F.transform(smer_starts, lambda pos: F.hash(F.substring(block, pos, s))),
            select_syncmers,
        )

    def scan_block(start: Column) -> Column:
        return let(
            F.substring(data, start + 1, _BLOCK_KMERS + k - 1),
            lambda block: find_anchors(block, start),
        )

    scan_end = F.length(data) - k
    block_starts = F.when(
        scan_start <= scan_end, F.sequence(scan_start, scan_end, F.lit(_BLOCK_KMERS))
    ).otherwise(F.array())
    return F.flatten(F.transform(block_starts, scan_block))


def _with_fallback_anchor(data: Column, syncmers: Column) -> Column:
    fallback = F.array(_pack_anchor(F.lit(0), data))
    return let(
        syncmers,
        lambda anchors: F.when(
            (F.size(anchors) == 0) & (F.length(data) > 0), fallback
        ).otherwise(anchors),
    )


def _pack_anchor(position: Column, kmer: Column) -> Column:
    return F.shiftleft(position.cast("long"), _HASH_BITS) + _anchor_hash(
        F.xxhash64(kmer)
    )


def _anchor_hash(anchor: Column) -> Column:
    return anchor.bitwiseAND(_HASH_MASK)


def _anchor_position(anchor: Column | str) -> Column:
    return F.shiftright(anchor, _HASH_BITS)
