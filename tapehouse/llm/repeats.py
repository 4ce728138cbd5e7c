"""Exact substring deduplication using a suffix array sharded across the cluster.

1. Select an *anchor* (minimizer) for each window of `min_length` bytes: its substring with the minimum hash. Identical
   windows have identical anchors, so a window whose anchor occurs once in the corpus is unique and can be skipped.
2. Merge the remaining windows into *segments* and partition them into *shards*, one per set of documents that share
   anchors. This co-locates all occurrences of a window, and identical segments are sent to their shard only once.
3. Build an enhanced suffix array for each shard and scan it for maximal repeats and all their occurrences.
4. Reprocess the segments of oversized shards with longer anchors, using one shard per anchor. At the last level the
   anchor is the whole window and each shard holds one segment, so task size is bounded for any input.

Anchor hashes are used only for partitioning. Window equality is determined by comparing bytes.

The same algorithm finds repeated *passages*, with windows, anchors and offsets measured in words instead of bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import (
    batched_udf,
    find_run_starts,
    iter_text_slices,
    split_ranges_by_weight,
    rebatch_by_group,
)
from tapehouse.llm.corpus import (
    attach,
    row_key,
    materialise,
    to_utf8_bytes,
    replace_text,
)
from tapehouse.llm.suffix_array import EnhancedSuffixArray, merge_spans
from tapehouse.operators.joins import lookup_join, salted_join, union_all

MIN_LENGTH = 400
# Sequences of more than 50 words rarely repeat by chance, even when they are far shorter than `MIN_LENGTH` bytes.
PASSAGE_WORDS = 51
# Building a suffix array needs about 100 times the text size in memory.
SHARD_BYTES = 2**20

_BLOCK_WINDOWS = 2**16
_BATCH_BYTES = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCES_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "group_id": pa.string(),
    }
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_Reporter = Callable[
    [EnhancedSuffixArray, pa.RecordBatch, int], Iterator[pa.RecordBatch]
]


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `group_id`, `doc_id`, and byte offsets `start` and `end`.

    `group_id` is the MD5 of the repeated bytes. Repeats are maximal only within a shard. A repeat is split into
    overlapping groups where the set of documents sharing it changes, every 64 KiB, and where its shard was split.
    """
    occurrences = _find_repeats(
        docs, _ByteUnit, min_length, shard_bytes, _report_all_occurrences
    )
    doc_ids = docs.select(row_key().alias("key"), "doc_id")
    return lookup_join(occurrences, doc_ids, ["key"], "inner").select(
        "group_id", "doc_id", "start", "end"
    )


def cut_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, the maximal `removed` spans (`start`, `end`) and the `kept` bytes. All
    occurrences are removed, even overlapping ones within a text, so no tie-breaking is needed. Matches never cross
    document boundaries.

    Null text is treated as empty, and long texts are not truncated. IDs may be null or non-unique. Duplicate rows count
    as repeats, so their text is removed. Other columns are ignored, and empty input returns an empty result.

    If `passage_words` is set, a second search adds `passages`: the byte spans of the maximal runs of words covered by
    a repeated sequence of that many words. Words are compared exactly, ignoring differences in the ASCII whitespace
    between them. Passages are only reported and do not affect `removed` or `kept`.
    """
    repeats_by_column = {
        "spans": _find_repeats(
            docs, _ByteUnit, min_length, shard_bytes, _report_covered_runs
        )
    }
    columns = ["row.doc_id", "cut.removed", "cut.kept"]
    if passage_words is not None:
        # Materialise so that the two searches do not need to retain their shuffle files at the same time.
        repeats_by_column["word_spans"] = materialise(
            _find_repeats(
                docs, _WordUnit, passage_words, shard_bytes, _report_covered_runs
            )
        )
        columns.append(
            batched_udf(_word_spans_to_byte_spans, _SPANS_TYPE)(
                to_utf8_bytes("row.text"), "word_spans"
            ).alias("passages")
        )
    return _attach_and_cut_spans(
        docs, repeats_by_column, whole_characters=False
    ).select(*columns)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the same spans as `cut_repeated_spans`, expanded to UTF-8 character boundaries.

    All rows and columns are preserved. Fully duplicated text becomes empty, and null text stays null.
    """
    deduplicated = _attach_and_cut_spans(
        docs,
        {
            "spans": _find_repeats(
                docs, _ByteUnit, min_length, shard_bytes, _report_covered_runs
            )
        },
        whole_characters=True,
    )
    return replace_text(
        deduplicated,
        F.when(F.col("row.text").isNotNull(), F.col("cut.kept").cast("string")),
    )


class _ByteUnit:
    """Byte-level text operations: splitting, joining, anchor hashing and indexing."""

    split = join = bytes
    index = EnhancedSuffixArray

    @staticmethod
    def hashes(text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)


class _WordUnit:
    """Word-level text operations. Each index assigns its own word IDs, so hash collisions cause no false matches."""

    split, join = bytes.split, b" ".join

    @staticmethod
    def index(
        segments: Sequence[bytes], is_duplicated: np.ndarray
    ) -> EnhancedSuffixArray:
        get_word_id = defaultdict(count().__next__).__getitem__
        encoded_segments = [
            np.fromiter(map(get_word_id, segment.split()), np.uint32).tobytes()
            for segment in segments
        ]
        return EnhancedSuffixArray(encoded_segments, is_duplicated, width=4)

    @staticmethod
    def hashes(text: bytes) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, text.split()), np.uint32)


_Unit = type[_ByteUnit] | type[_WordUnit]


@dataclass(frozen=True)
class _ShardingLevel:
    """Settings for one level of sharding. Runs of windows are merged only if they start in the same `cell`."""

    unit: _Unit
    window: int
    anchor: int
    cell: int
    by_documents: bool = False


def _attach_and_cut_spans(
    docs: DataFrame, repeats_by_column: dict[str, DataFrame], whole_characters: bool
) -> DataFrame:
    """Join each search's spans to `docs` as a named column, and add `cut` with the result of removing `spans`."""
    runs = union_all(
        repeats.select("key", F.array("start", "end").alias(name))
        for name, repeats in repeats_by_column.items()
    )
    spans = runs.groupBy("key").agg(
        *[F.collect_set(name).alias(name) for name in repeats_by_column]
    )
    remove_spans_udf = batched_udf(
        partial(_remove_spans, whole_characters=whole_characters),
        f"removed {_SPANS_TYPE}, kept binary",
    )
    return attach(docs, row_key(), spans, "left").withColumn(
        "cut", remove_spans_udf(to_utf8_bytes("row.text"), "spans")
    )


def _find_repeats(
    docs: DataFrame, unit: _Unit, min_length: int, shard_bytes: int, report: _Reporter
) -> DataFrame:
    if min_length < 1:
        raise ValueError(
            f"{'min_length' if unit is _ByteUnit else 'passage_words'} must be at least 1."
        )
    max_anchor_offset = min_length // 8
    levels = [
        _ShardingLevel(
            unit,
            min_length,
            anchor=max(min_length // 4, 1),
            cell=_BLOCK_WINDOWS,
            by_documents=True,
        ),
        _ShardingLevel(
            unit,
            min_length,
            anchor=min_length - max_anchor_offset,
            cell=max_anchor_offset + 1,
        ),
        _ShardingLevel(unit, min_length, anchor=min_length, cell=1),
    ]
    texts = docs.select(
        row_key().alias("key"),
        to_utf8_bytes().alias("text"),
        F.lit(1).cast("long").alias("copies"),
    )
    return _search_shards(
        texts.filter(F.length("text") >= min_length), levels, shard_bytes, report
    )


def _search_shards(
    texts: DataFrame,
    levels: Sequence[_ShardingLevel],
    shard_bytes: int,
    report: _Reporter,
) -> DataFrame:
    """Shard `texts` (`key`, `text`, `copies`) and return the matches from `report` (`key`, `start`, `end`, `group_id`)."""
    level, *remaining_levels = levels
    candidates = materialise(_find_candidate_segments(texts, level))
    segments = candidates.groupBy("shard", F.col("segment").alias("key"), "text").agg(
        F.sum("copies").alias("copies")
    )
    if (
        remaining_levels
        and not (oversized := _find_oversized_shards(candidates, shard_bytes)).isEmpty()
    ):
        matches = _scan(
            segments.join(oversized, "shard", "anti"), level, report
        ).unionByName(
            _search_shards(
                materialise(segments.join(oversized, "shard", "semi").drop("shard")),
                remaining_levels,
                shard_bytes,
                report,
            )
        )
    else:
        matches = _scan(segments, level, report)
    segment_offsets = candidates.select("segment", "key", "offset").distinct()
    counts = candidates.groupBy("segment").count()
    joined = salted_join(
        segment_offsets,
        matches.withColumnRenamed("key", "segment"),
        ["segment"],
        "inner",
        counts=counts,
    )
    return joined.select(
        "key",
        *[(F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")],
        "group_id",
    )


def _find_candidate_segments(texts: DataFrame, level: _ShardingLevel) -> DataFrame:
    """Return the text segments whose anchors occur more than once, each with its `shard` and content hash `segment`."""
    runs = texts.mapInArrow(
        partial(_iter_anchor_runs, level=level),
        "key binary, anchor long, first int, stop int, uses long",
    )
    runs = materialise(runs)
    # A sum of 30-bit hashes is enough to identify a document set: a collision only puts two sets in the same shard.
    shard = (
        F.try_sum(F.shiftright(F.hash("key"), 2))
        if level.by_documents
        else F.col("anchor")
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("uses").alias("uses"),
        F.count("*").alias("count"),
        F.coalesce(shard, "anchor").alias("shard"),
    )
    anchors = materialise(anchors.filter(F.col("uses") > 1).drop("uses"))
    candidate_runs = salted_join(
        runs.drop("uses"), anchors.drop("count"), ["anchor"], "inner", counts=anchors
    )
    runs_per_text = candidate_runs.groupBy("key").agg(
        F.sort_array(F.collect_set(F.array("first", "stop", "shard"))).alias("runs")
    )
    texts_with_runs = lookup_join(texts, runs_per_text, ["key"], "inner")
    segments = texts_with_runs.mapInArrow(
        partial(_iter_segments, level=level),
        "key binary, copies long, offset long, shard long, text binary",
    )
    return segments.withColumn("segment", F.unhex(F.sha2("text", 256)))


def _find_oversized_shards(candidates: DataFrame, shard_bytes: int) -> DataFrame:
    segment_sizes = candidates.select(
        "shard", "segment", F.length("text").alias("size")
    ).distinct()
    shard_sizes = segment_sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    return materialise(
        shard_sizes.filter(F.col("size") > shard_bytes)
        .select("shard")
        .hint("rebalance")
    )


def _scan(segments: DataFrame, level: _ShardingLevel, report: _Reporter) -> DataFrame:
    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in rebatch_by_group(batches, ["shard"]):
            shard_sizes = np.add.reduceat(
                pc.binary_length(rows["text"]).to_numpy(), bounds[:-1], dtype=np.int64
            )
            # Small shards can safely share one suffix array because they have no windows in common.
            for first, stop in split_ranges_by_weight(shard_sizes, _BATCH_BYTES):
                shards = rows[bounds[first] : bounds[stop]]
                index = level.unit.index(
                    shards["text"].to_pylist(), shards["copies"].to_numpy() > 1
                )
                yield from report(index, shards, level.window)

    partitioned = segments.repartition("shard").sortWithinPartitions("shard")
    return partitioned.mapInArrow(
        scan_shards, "key binary, start long, end long, group_id string"
    )


def _report_covered_runs(
    index: EnhancedSuffixArray, segments: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    starts, ends = index.covered(min_length)
    segment_indices, offsets = index.locate(starts)
    columns = [
        segments["key"].take(segment_indices),
        offsets,
        offsets + ends - starts,
        pa.nulls(len(segment_indices)),
    ]
    yield pa.record_batch(columns, schema=_OCCURRENCES_SCHEMA)


def _report_all_occurrences(
    index: EnhancedSuffixArray, segments: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    for group in index.maximal_repeats(min_length):
        segment_indices, offsets = index.locate(
            np.unique(index.suffixes[group.first : group.stop])
        )
        group_id = hashlib.md5(
            segments["text"][segment_indices[0]]
            .as_buffer()
            .slice(offsets[0], group.length)
        ).hexdigest()
        columns = [
            segments["key"].take(segment_indices),
            offsets,
            offsets + group.length,
            pa.repeat(group_id, len(segment_indices)),
        ]
        yield pa.record_batch(columns, schema=_OCCURRENCES_SCHEMA)


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], level: _ShardingLevel
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows [`first`, `stop`) that share an anchor, with the anchor's occurrence count in `uses`."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        blocks = [
            (row, _compute_anchor_runs(unit_hashes, start, level))
            for row, unit_hashes in enumerate(
                map(level.unit.hashes, rows["text"].to_pylist())
            )
            for start in range(0, len(unit_hashes) - level.window + 1, _BLOCK_WINDOWS)
        ]
        if not blocks:
            continue
        row_indices = np.repeat(
            [row for row, _ in blocks], [runs.shape[1] for _, runs in blocks]
        )
        anchors, starts, stops, counts = np.concatenate(
            [runs for _, runs in blocks], axis=1
        )
        yield pa.record_batch(
            {
                "key": rows["key"].take(row_indices),
                "anchor": anchors,
                "first": starts.astype(np.int32),
                "stop": stops.astype(np.int32),
                "uses": counts * rows["copies"].to_numpy()[row_indices],
            }
        )


def _compute_anchor_runs(
    unit_hashes: np.ndarray, start: int, level: _ShardingLevel
) -> np.ndarray:
    block = unit_hashes[start : start + _BLOCK_WINDOWS + level.window - 1]
    hashes = _sliding_reduce(
        block.astype(np.uint64) * _HASH_MULTIPLIER, level.anchor, _combine_hashes
    ).view(np.int64)
    # Store the position in the low bits so that the minimum encodes its own location and ties resolve to the leftmost.
    position_mask = 2 ** len(block).bit_length() - 1
    sort_keys = hashes & ~position_mask | np.arange(len(hashes))
    minimizers = _sliding_reduce(sort_keys, level.window - level.anchor + 1, np.minimum)
    run_starts = find_run_starts(minimizers)
    anchors = hashes[minimizers[run_starts] & position_mask]
    group_starts = find_run_starts(anchors, run_starts // level.cell)
    bounds = start + np.append(run_starts[group_starts], len(minimizers))
    return np.array(
        [
            anchors[group_starts],
            bounds[:-1],
            bounds[1:],
            np.append(group_starts[1:], len(run_starts)) - group_starts,
        ]
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + right


def _iter_segments(
    batches: Iterator[pa.RecordBatch], level: _ShardingLevel
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent runs in the same shard and extract the bytes covered by their windows."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        row_indices = pc.list_parent_indices(rows["runs"]).to_numpy()
        starts, stops, shards = (
            rows["runs"].flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        gap_counts = np.cumsum(starts != np.roll(stops, 1))
        group_starts = find_run_starts(
            row_indices, shards, gap_counts, starts // level.cell
        )
        ends = stops[np.append(group_starts[1:], len(stops)) - 1] + level.window - 1
        row_indices, starts, shards = (
            row_indices[group_starts],
            starts[group_starts],
            shards[group_starts],
        )
        texts = list(map(level.unit.split, rows["text"].to_pylist()))
        for chunk in (
            slice(*bounds)
            for bounds in split_ranges_by_weight(ends - starts, SHARD_BYTES)
        ):
            segments = [
                texts[row][start:end]
                for row, start, end in zip(
                    row_indices[chunk], starts[chunk], ends[chunk]
                )
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(row_indices[chunk]),
                    "copies": rows["copies"].take(row_indices[chunk]),
                    "offset": starts[chunk],
                    "shard": shards[chunk],
                    "text": pa.array(map(level.unit.join, segments), pa.binary()),
                }
            )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None, whole_characters: bool
) -> tuple[list[tuple], bytes]:
    if not spans:
        return [], text
    if whole_characters:
        spans = [
            [_find_utf8_boundary(text, start, -1), _find_utf8_boundary(text, end, 1)]
            for start, end in spans
        ]
    starts, ends = (bounds.tolist() for bounds in merge_spans(*np.array(spans).T))
    return list(zip(starts, ends)), b"".join(
        text[end:start] for end, start in zip([0, *ends], [*starts, None])
    )


def _word_spans_to_byte_spans(
    text: bytes, word_spans: list[list[int]] | None
) -> list[tuple]:
    """Merge word spans and convert each to byte offsets, from the start of its first word to the end of its last."""
    if not word_spans:
        return []
    word_starts, word_stops = merge_spans(*np.array(word_spans).T)
    is_boundary = np.diff(
        _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
    )
    byte_starts, byte_ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    return list(
        zip(byte_starts[word_starts].tolist(), byte_ends[word_stops - 1].tolist())
    )


def _find_utf8_boundary(text: bytes, position: int, step: int) -> int:
    """Move `position` in the direction of `step` until it is not on a UTF-8 continuation byte."""
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position
