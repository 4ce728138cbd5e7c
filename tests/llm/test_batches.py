from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.batches import get_bytes_and_offsets, split_words, rebatch_by_group

TEXTS_STRATEGY = st.lists(
    st.text("aBé \n\x0b\x1c\xa0", max_size=12).map(str.encode), max_size=40
)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(0, 600))
def test_word_and_byte_extraction_respects_slice_bounds(texts, slice_offset):
    sliced = pa.array(
        [b"earlier text"] * slice_offset + texts + [b"later"], pa.binary()
    )[slice_offset:-1]
    words = split_words(sliced)
    actual = [
        words.distinct.take(words.codes[start:stop])
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert [tokens.to_pylist() for tokens in actual] == [
        text.lower().split() for text in texts
    ]
    data, offsets = get_bytes_and_offsets(sliced)
    assert [
        data[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])
    ] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_merges_groups_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for start, stop in zip(bounds, bounds[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
