"""Exchange clustering: reassign words between classes to increase the likelihood of a class bigram model.

The objective follows Brown et al. (1992), and the exchange step follows Martin, Liermann and Ney (1998). As in
Uszkoreit and Brants (2008), tasks reassign a subset of the words per pass, starting from the same class counts.

The clustered items are integer ids called *units*. Unit 0 is the end-of-text marker and the only member of class 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    find_run_starts,
)
from tapehouse.llm.corpus import materialise

END_ID = 0
PACKED_BIGRAMS_SCHEMA = "bucket long, size long, pairs binary"

# Parallel arrays of first units, second units and bigram counts. A negative count retracts occurrences of a bigram.
BigramCounts = tuple[np.ndarray, np.ndarray, np.ndarray]

# These lists are binary because every pass reads them: Spark sends bytes to Python in bulk, but arrays per element.
_NEIGHBOURS_SCHEMA = "unit int, followers binary, predecessors binary"
_ENTRY_DTYPE = np.dtype([("other", "<i4"), ("count", "<u2")])
_MAX_ENTRY_COUNT = np.iinfo(_ENTRY_DTYPE["count"]).max
_BIGRAM_BATCH_SIZE = 2**21
_UNITS_PER_BUCKET = 64
_TASKS_PER_SALT = 256


def count_and_pack_bigrams(
    bigrams: Iterable[BigramCounts], num_units: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's bigram counts into compressed `PACKED_BIGRAMS_SCHEMA` rows, bucketed by first unit.

    Most words have only a few neighbours within a task, so one row per word would shuffle several times as much data.
    """
    buffer = []
    buffer_size = 0
    num_buckets = _num_buckets(num_units)
    shift = _second_unit_bits(num_units)
    for first_units, second_units, counts in bigrams:
        bucket_positions = first_units // num_buckets
        slots = (
            first_units - bucket_positions * num_buckets
        ) * _UNITS_PER_BUCKET + bucket_positions
        buffer.append(
            np.array(
                [slots.astype(np.int64, copy=False) << shift | second_units, counts]
            )
        )
        buffer_size += len(counts)
        if buffer_size >= _BIGRAM_BATCH_SIZE:
            yield from _pack_counts(_merge_counts(buffer), shift)
            buffer, buffer_size = [], 0
    if buffer_size:
        yield from _pack_counts(_merge_counts(buffer), shift)


def aggregate_neighbour_counts(bigrams: DataFrame, num_units: int) -> DataFrame:
    """Aggregate `count_and_pack_bigrams` output into one row per `unit`, listing its `followers` and `predecessors`.

    A salted partial aggregation runs first to avoid skew from frequent words. In the intermediate rows, predecessor
    ids are offset by `num_units` to distinguish them from followers.
    """

    def emit_both_directions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BigramCounts]:
        for first_units, second_units, counts in _sum_by_bucket(batches, num_units):
            yield first_units, second_units, counts
            yield second_units, first_units + num_units, counts

    def group_by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, neighbours, counts in _sum_by_bucket(batches, num_units):
            unique_units = units[find_run_starts(units)]
            is_next = neighbours < num_units
            followers = _encode_neighbour_lists(
                unique_units, units[is_next], neighbours[is_next], counts[is_next]
            )
            predecessors = _encode_neighbour_lists(
                unique_units,
                units[~is_next],
                neighbours[~is_next] - num_units,
                counts[~is_next],
            )
            yield pa.record_batch(
                {
                    "unit": unique_units.astype(np.int32),
                    "followers": followers,
                    "predecessors": predecessors,
                }
            )

    def shuffle_by_bucket(packed: DataFrame, *salt_cols: str) -> DataFrame:
        return (
            packed.repartition("bucket", *salt_cols)
            .drop(*salt_cols)
            .sortWithinPartitions("bucket")
        )

    salted = shuffle_by_bucket(
        bigrams.withColumn("lane", F.floor(F.spark_partition_id() / _TASKS_PER_SALT)),
        "lane",
    )
    partial_counts = salted.mapInArrow(
        lambda batches: count_and_pack_bigrams(
            emit_both_directions(batches), num_units
        ),
        PACKED_BIGRAMS_SCHEMA,
    )
    return materialise(
        shuffle_by_bucket(partial_counts).mapInArrow(group_by_unit, _NEIGHBOURS_SCHEMA)
    )


def fit_word_classes(
    neighbours: DataFrame, num_units: int, num_classes: int, num_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units, returning their class assignments and the matrix of class transition counts.

    Concurrent moves can cancel out, so a pass is accepted only if the exact likelihood does not decrease. Otherwise,
    later passes move fewer units at a time. A unit moves only for a strict gain, and ties go to the lowest class id.
    """
    assigned = np.append(
        END_ID, 1 + np.arange(num_units - 1) % (num_classes - 1)
    ).astype(np.min_scalar_type(2 * num_classes))
    transitions = _count_transitions(neighbours, assigned, num_classes)
    num_subsets = 2
    for pass_idx in range(num_passes):
        candidates = neighbours.filter(
            (F.col("unit") % num_subsets == pass_idx % num_subsets)
            & (F.col("unit") != END_ID)
        )
        exchange = partial(_propose_moves, assigned=assigned, transitions=transitions)
        moves = candidates.mapInArrow(exchange, "unit long, target long").toArrow()
        proposed = assigned.copy()
        proposed[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        proposed_transitions = _count_transitions(neighbours, proposed, num_classes)
        if log_likelihood(proposed_transitions) >= log_likelihood(transitions):
            assigned = proposed
            transitions = proposed_transitions
        else:
            num_subsets *= 2
    return assigned, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def compute_assignment_gains(
    transitions: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Compute the change in `log_likelihood` from adding an unassigned unit to each class.

    `outgoing[c]` and `incoming[c]` count the unit's transitions to and from class `c`, and `self_loops` those to itself.
    """
    base = _n_log_n(transitions)
    diagonal = transitions.diagonal()
    sizes = transitions.sum(axis=1) + incoming
    rows = _n_log_n(transitions + outgoing)
    columns = _n_log_n(transitions + incoming[:, None])
    diagonal_correction = rows.diagonal() + columns.diagonal() - base.diagonal()
    intra_class, new_marginal, old_marginal = _n_log_n(
        np.array(
            [
                diagonal + outgoing + incoming + self_loops,
                sizes + outgoing.sum() + self_loops,
                sizes,
            ]
        )
    )
    return (
        (rows - base).sum(axis=1)
        + (columns - base).sum(axis=0)
        + intra_class
        - diagonal_correction
        - 2 * (new_marginal - old_marginal)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(logs, out=logs), out=logs)


def _num_buckets(num_units: int) -> int:
    return num_units // _UNITS_PER_BUCKET + 1


def _second_unit_bits(num_units: int) -> int:
    """Return the number of low bits in a bigram key that hold the second unit. Densely packed keys compress best."""
    return (2 * num_units).bit_length()


def _merge_counts(chunks: list[np.ndarray]) -> np.ndarray:
    """Merge (2, n) arrays of keys and counts into one sorted by key, summing duplicates and dropping zero counts."""
    keys, counts = np.concatenate(chunks, axis=1)
    min_count = counts.min()
    count_bits = int(counts.max() - min_count).bit_length()
    if int(keys.max()).bit_length() + count_bits < 64:
        # Packing the counts into the keys' low bits and sorting in place is faster than argsort.
        counts -= min_count
        keys <<= count_bits
        keys |= counts
        keys.sort()
        np.add(keys & 2**count_bits - 1, min_count, out=counts)
        keys >>= count_bits
    else:
        order = keys.argsort()
        keys[:], counts[:] = keys[order], counts[order]
    starts = find_run_starts(keys)
    summed = np.array([keys.take(starts), np.add.reduceat(counts, starts)])
    return summed if min_count > 0 else summed.compress(summed[1] != 0, axis=1)


def _pack_counts(key_counts: np.ndarray, shift: int) -> Iterator[pa.RecordBatch]:
    """Compress each bucket, after delta-encoding the keys and byte-shuffling all values to group their zero bytes."""
    buckets = (key_counts[0] >> shift) // _UNITS_PER_BUCKET
    starts = find_run_starts(buckets)
    codec = pa.Codec("zstd")
    sizes = np.diff(starts, append=len(buckets))
    encoded = key_counts.astype("<i8", order="C")
    encoded[0, 1:] -= key_counts[0, :-1]
    encoded[0, starts] = key_counts[0, starts]
    byte_planes = encoded[:, :, None].view(np.uint8).transpose(2, 0, 1)
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    packed = [
        codec.compress(byte_planes[:, :, start:stop].copy(), asbytes=True)
        for start, stop in bounds
    ]
    if packed:
        yield pa.record_batch(
            {"bucket": buckets[starts], "size": sizes, "pairs": packed}
        )


def _unpack_counts(size: int, packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 16 * size, "zstd"), np.uint8
    ).reshape(8, -1)
    key_counts = byte_planes.T.copy().view("<i8").reshape(2, size)
    key_counts[0] = key_counts[0].cumsum()
    return key_counts


def _encode_neighbour_lists(
    unique_units: np.ndarray,
    units: np.ndarray,
    neighbours: np.ndarray,
    counts: np.ndarray,
) -> pa.Array:
    """Serialize each unit's neighbour list. Nearly all counts are small, so large ones are split across entries."""
    full_entries = counts // _MAX_ENTRY_COUNT
    offsets = sizes_to_offsets(full_entries + 1)
    entries = np.empty(offsets[-1], _ENTRY_DTYPE)
    entries["other"], entries["count"] = (
        np.repeat(neighbours, full_entries + 1),
        _MAX_ENTRY_COUNT,
    )
    entries["count"][offsets[:-1]] = counts - full_entries * _MAX_ENTRY_COUNT
    bounds = pa.array(
        offsets[np.append(units.searchsorted(unique_units), len(units))]
        * _ENTRY_DTYPE.itemsize,
        pa.int32(),
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(unique_units),
        [None, bounds.buffers()[1], pa.py_buffer(entries)],
    )


def _decode_neighbour_lists(
    encoded: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize neighbour lists into parallel arrays of row index, neighbour id and count."""
    data, offsets = get_bytes_and_offsets(encoded)
    entries = data.view(_ENTRY_DTYPE)
    return (
        np.repeat(np.arange(len(encoded)), np.diff(offsets) // _ENTRY_DTYPE.itemsize),
        entries["other"],
        entries["count"],
    )


def _sum_by_bucket(
    batches: Iterator[pa.RecordBatch], num_units: int
) -> Iterator[BigramCounts]:
    """Yield each bucket's summed bigram counts, ordered by unit. The packed input rows must be sorted by bucket."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    shift = _second_unit_bits(num_units)
    for bucket, group in groupby(rows, itemgetter(0)):
        chunks, num_unmerged = [], 0
        for _, size, packed in group:
            chunks.append(_unpack_counts(size, packed))
            num_unmerged += size
            if num_unmerged >= _BIGRAM_BATCH_SIZE:
                chunks, num_unmerged = [_merge_counts(chunks)], 0
        keys, counts = _merge_counts(chunks)
        if len(keys):
            yield (keys >> shift) % _UNITS_PER_BUCKET * _num_buckets(
                num_units
            ) + bucket, keys & 2**shift - 1, counts


def _count_transitions(
    neighbours: DataFrame, assigned: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_classes * num_classes)
        for batch in batches:
            rows, follower_ids, counts = _decode_neighbour_lists(batch["followers"])
            row_offsets = (
                assigned[batch["unit"].to_numpy()].astype(np.int64) * num_classes
            )
            total += np.bincount(
                row_offsets.take(rows) + assigned.take(follower_ids), counts, total.size
            )
        yield pa.record_batch({"cell": np.arange(total.size), "count": total})

    followers = neighbours.select("unit", "followers")
    cells = (
        followers.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    transitions = np.zeros((num_classes, num_classes))
    transitions.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return transitions


def _iter_unit_contexts(
    batch: pa.RecordBatch, assigned: np.ndarray, num_classes: int
) -> Iterator[tuple]:
    """Iterate over a batch as (unit, class, outgoing, incoming, self_loops). See `compute_assignment_gains`."""

    def count_by_class(encoded: pa.Array) -> np.ndarray:
        rows, neighbours, counts = _decode_neighbour_lists(encoded)
        columns = np.where(
            neighbours == units.take(rows), num_classes, assigned.take(neighbours)
        )
        return np.bincount(
            rows * (num_classes + 1) + columns, counts, len(units) * (num_classes + 1)
        ).reshape(-1, num_classes + 1)

    units = batch["unit"].to_numpy()
    outgoing = count_by_class(batch["followers"])
    incoming = count_by_class(batch["predecessors"])
    return zip(
        units.tolist(),
        assigned[units].tolist(),
        outgoing[:, :-1],
        incoming[:, :-1],
        outgoing[:, -1].tolist(),
    )


def _propose_moves(
    batches: Iterator[pa.RecordBatch], assigned: np.ndarray, transitions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    transitions, moves = transitions.copy(), []
    for batch in batches:
        for unit, current, outgoing, incoming, self_loops in _iter_unit_contexts(
            batch, assigned, len(transitions)
        ):
            _add_unit(transitions, current, -outgoing, -incoming, -self_loops)
            gains = compute_assignment_gains(
                transitions, outgoing, incoming, self_loops
            )
            best = 1 + gains[1:].argmax()
            target = best if gains[best] > gains[current] else current
            _add_unit(transitions, target, outgoing, incoming, self_loops)
            if target != current:
                moves.append((unit, target))
    yield pa.record_batch(
        list(np.array(moves, np.int64).reshape(-1, 2).T), names=["unit", "target"]
    )


def _add_unit(
    transitions: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    transitions[target] += outgoing
    transitions[:, target] += incoming
    transitions[target, target] += self_loops
