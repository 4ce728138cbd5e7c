"""Arrow batch utilities for Spark tasks: size-bounded slicing, group-aligned batching and word dictionary encoding."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 * 2**20


def batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF that converts values to Python objects one row at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, spark_type)


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last item, is at most `limit`."""
    starts = find_run_starts((np.cumsum(weights) - weights) // limit).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_BYTES` to bound a task's working memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return (
        slice(start, stop) for start, stop in split_ranges_by_weight(sizes, SLICE_BYTES)
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by the integer `keys` so that no group spans batches, yielding (batch, group offsets)."""
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_offsets = find_run_starts(*(rows[key].to_numpy() for key in keys))
        if len(group_offsets) > 1:
            yield rows.slice(0, group_offsets[-1]), group_offsets
        if len(group_offsets):
            pending_group = rows.slice(group_offsets[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous data buffer and value offsets."""
    _, offsets, data = _copy_with_zero_offset(values).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words of several texts. Text `i` is `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise binary texts by lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(_copy_with_zero_offset(texts).view(pa.large_string()))
    )
    words = word_lists.flatten().view(pa.large_binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenisedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def _copy_with_zero_offset(values: pa.Array) -> pa.Array:
    """Copy an array so that its buffers start at its first value.

    Arrow's `ascii_lower` misreads a slice that was cast to a type with wider offsets.
    """
    return pa.concat_arrays([values]).cast(pa.large_binary())
