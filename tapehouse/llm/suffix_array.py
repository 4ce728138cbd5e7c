"""Enhanced suffix array for a single shard, with traversal of its longest common prefix (LCP) interval tree.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tapehouse.llm.batches import sizes_to_offsets

# Byte values are offset to reserve two sentinels: one after the last segment and one before each segment.
_END, _BOUNDARY, _FIRST_BYTE = 0, 1, 2
_WORD_BITS = 63


class RepeatGroup(NamedTuple):
    """A maximal repeat of `length` bytes whose start positions are exactly `suffixes[first:stop]`."""

    length: int
    first: int
    stop: int


class EnhancedSuffixArray:
    """Suffix array (`suffixes`) over segments, with the LCP array (`common`) and each suffix's preceding byte (`left`).

    Matches never cross segment boundaries. A segment flagged in `is_duplicated` represents several identical segments:
    its first suffix is inserted twice so that the whole segment forms a repeat.

    If `width` is 2 or 4, symbols are unsigned integers of that size, and positions and lengths count symbols, not bytes.
    """

    def __init__(
        self, segments: Sequence[bytes], is_duplicated: np.ndarray, width: int = 1
    ) -> None:
        boundaries = sizes_to_offsets(
            [len(segment) // width + 1 for segment in segments]
        )
        concatenated = bytes(width).join([b"", *segments, b""])
        symbols = (
            np.frombuffer(concatenated, f"u{width}").astype(f"i{2 * width}")
            + _FIRST_BYTE
        )
        symbols[boundaries] = _BOUNDARY
        symbols[-1] = _END
        symbols_per_word = _WORD_BITS // int(symbols.max()).bit_length()
        packed_prefixes = _pack_prefixes(symbols, symbols_per_word)
        suffixes = _sort_suffixes(packed_prefixes, symbols_per_word)
        left_symbols = symbols[suffixes - 1]
        suffix_lengths = (
            np.repeat(boundaries, np.diff(boundaries, prepend=-1))[suffixes] - suffixes
        )
        lcp = np.minimum(
            _build_lcp_array(
                symbols, packed_prefixes, symbols_per_word, suffixes, left_symbols
            ),
            suffix_lengths,
        )

        self.starts = boundaries[:-1] + 1
        duplicate_indices = np.flatnonzero(
            np.isin(suffixes, self.starts[is_duplicated], kind="table")
        )
        self.suffixes = np.insert(
            suffixes, duplicate_indices + 1, suffixes[duplicate_indices]
        )
        self.common = np.insert(
            lcp, duplicate_indices + 1, suffix_lengths[duplicate_indices]
        )
        self.left = np.insert(left_symbols, duplicate_indices + 1, _BOUNDARY)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's segment index and its offset within that segment."""
        segment_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return segment_indices, positions - self.starts[segment_indices]

    def maximal_repeats(self, min_length: int) -> Iterator[RepeatGroup]:
        """Yield each repeat of at least `min_length` bytes that cannot be extended without losing an occurrence.

        Every LCP interval is right-maximal. It is also left-maximal if it is left-diverse, meaning its suffixes are not
        all preceded by the same byte. Nested groups are yielded before the groups that contain them.
        """
        left_differs = (self.left != np.roll(self.left, 1)) | (self.left == _BOUNDARY)
        change_counts = np.cumsum(left_differs)
        threshold_crossings = np.diff(self.common >= min_length, append=False)
        first_indices, last_indices = (
            np.flatnonzero(threshold_crossings).reshape(-1, 2).T
        )
        # Skip subtrees with only one distinct preceding byte, since they contain no left-diverse intervals.
        is_left_diverse = change_counts[last_indices] > change_counts[first_indices]
        for base, last in zip(
            first_indices[is_left_diverse].tolist(),
            last_indices[is_left_diverse].tolist(),
        ):
            subtree_changes = change_counts[base : last + 1].tolist()
            for length, first, stop in iter_lcp_intervals(
                self.common[base + 1 : last + 1].tolist()
            ):
                if subtree_changes[stop - 1] > subtree_changes[first]:
                    yield RepeatGroup(length, base + first, base + stop)

    def covered(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the merged spans covered by all occurrences of maximal repeats.

        Each suffix is assigned only the length of its innermost group, so nested groups are processed in linear time.
        """
        lengths = np.zeros(len(self.suffixes), np.int64)
        stack: list[RepeatGroup] = []
        for group in self.maximal_repeats(min_length):
            stop = group.stop
            while stack and stack[-1].first >= group.first:
                child = stack.pop()
                lengths[child.stop : stop] = group.length
                stop = child.first
            lengths[group.first : stop] = group.length
            stack.append(group)
        repeat_indices = np.flatnonzero(lengths)
        return merge_spans(
            self.suffixes[repeat_indices],
            self.suffixes[repeat_indices] + lengths[repeat_indices],
        )


def iter_lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield LCP intervals (length, first, stop) bottom-up. `lcp[i]` is the LCP length of suffixes i and i + 1."""
    stack = [(0, 0)]
    for stop, length in enumerate([*lcp, 0], start=1):
        first = stop - 1
        while length < stack[-1][0]:
            depth, first = stack.pop()
            yield depth, first, stop
        if length > stack[-1][0]:
            stack.append((length, first))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def _pack_prefixes(symbols: np.ndarray, symbols_per_word: int) -> np.ndarray:
    """Pack the first `symbols_per_word` symbols of each suffix into an integer that preserves lexicographic order."""
    packed_prefixes = np.zeros(len(symbols), np.int64)
    for offset in range(symbols_per_word):
        packed_prefixes <<= _WORD_BITS // symbols_per_word
        next_symbols = symbols[offset:]
        packed_prefixes[: len(next_symbols)] |= next_symbols
    return packed_prefixes


def _sort_suffixes(packed_prefixes: np.ndarray, symbols_per_word: int) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    suffixes = np.argsort(packed_prefixes)
    keys = packed_prefixes[suffixes]
    active_indices = np.arange(len(packed_prefixes))
    ranks = np.empty(len(packed_prefixes), np.int64)
    prefix_length = symbols_per_word
    while len(active_indices):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[active_indices]] = np.maximum.accumulate(
            active_indices * is_group_start
        )
        active_indices = active_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        tied_suffixes = suffixes[active_indices]
        keys = ranks[tied_suffixes] << 32 | ranks[tied_suffixes + prefix_length]
        order = np.argsort(keys)
        suffixes[active_indices], keys = tied_suffixes[order], keys[order]
        prefix_length *= 2
    return suffixes


def _build_lcp_array(
    symbols: np.ndarray,
    packed_prefixes: np.ndarray,
    symbols_per_word: int,
    suffixes: np.ndarray,
    left_symbols: np.ndarray,
) -> np.ndarray:
    """Build the LCP array, comparing only adjacent suffixes with different preceding bytes (irreducible LCP values).

    For any other pair, the LCP is one less than that of the same pair extended one byte to the left.
    """
    irreducible_indices = np.flatnonzero(left_symbols[1:] != left_symbols[:-1])
    prev_suffixes = suffixes[irreducible_indices]
    next_suffixes = suffixes[irreducible_indices + 1]
    match_ends = next_suffixes.copy()
    offsets = prev_suffixes - next_suffixes
    for values, step in ((packed_prefixes, symbols_per_word), (symbols, 1)):
        active_indices = np.arange(len(match_ends))
        while len(active_indices):
            positions = match_ends[active_indices]
            active_indices = active_indices[
                values[positions] == values[positions + offsets[active_indices]]
            ]
            match_ends[active_indices] += step
    ends = np.arange(len(symbols))
    ends[next_suffixes] = match_ends
    return np.maximum.accumulate(ends)[suffixes] - suffixes
