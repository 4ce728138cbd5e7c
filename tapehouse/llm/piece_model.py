"""SentencePiece segmentation using a single Viterbi pass over an Aho-Corasick automaton.

For a unigram model, the best path has the highest total score. For a BPE model, scores only set merge priority, so an
edge is valid only if its piece can follow the previous one, that is, if applying the merges to their concatenation
yields the same two pieces. Exactly one path meets this constraint, and it matches the result of standard BPE merging.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tapehouse.llm.batches import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    iter_text_slices,
)

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_RUNS = 400_000
_REMEMBERED_LENGTH = 32
_REMEMBERED_PAIRS = 2**18
_PAIR_SLOTS = 2**22
_PieceType = ModelProto.SentencePiece


class AhoCorasickAutomaton:
    """A trie of the vocabulary pieces, rooted at state 0.

    A state's `failure` link points to its longest proper suffix in the trie, and its `output` link to the longest
    proper suffix that is a complete piece.
    """

    def __init__(self, pieces: Mapping[str, float]) -> None:
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)} | {""},
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self.piece = [prefix if prefix in pieces else None for prefix in prefixes]
        self.children: list[dict[str, int]] = [{} for _ in prefixes]
        self.failure = [0] * len(prefixes)
        self.output = [0] * len(prefixes)
        for state, prefix in enumerate(prefixes[1:], start=1):
            parent = state_by_prefix[prefix[:-1]]
            suffix = self.failure[state] = (
                self.advance(self.failure[parent], prefix[-1]) if parent else 0
            )
            self.output[state] = suffix if self.piece[suffix] else self.output[suffix]
            self.children[parent][prefix[-1]] = state

    def advance(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(char, 0)


class MergeRules:
    """Determines which pieces can be adjacent in a BPE segmentation."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = scores
        self.history = cache(self._history)
        self.may_follow = lru_cache(_REMEMBERED_PAIRS)(self._may_follow)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the merges that build `piece`, or an empty list if it is unreachable.

        Each entry holds the merge score and the first and last symbols before that merge.
        """
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                return []
            merges.append((scores[best_idx], symbols[0], symbols[-1]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return [*merges, (-math.inf, piece, piece)]

    def _may_follow(self, previous_piece: str | None, piece: str) -> bool:
        """Check that no merge across the boundary of the two pieces takes priority over their own merges.

        Merges are replayed highest score first, with ties going to the leftmost.
        """
        right_merges = self.history(piece)
        if previous_piece is None or not right_merges:
            return bool(right_merges)
        left_merges = self.history(previous_piece)
        left_idx = 0
        for step in range(len(left_merges) + len(right_merges) - 1):
            (left_score, _, tail), (right_score, head, _) = (
                left_merges[left_idx],
                right_merges[step - left_idx],
            )
            boundary_score = self.scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            left_idx += left_score >= right_score
        return True


class PieceModel:
    """Encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        model = parse_model(serialized)
        vocab = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        self.ids = {
            vocab[i]: i
            for i, piece in enumerate(model.pieces)
            if piece.type == _PieceType.NORMAL
        }
        self.scores = {
            text: model.pieces[token_id].score for text, token_id in self.ids.items()
        }
        self.byte_ids = {
            int(vocab[i][1:-1], 16): i
            for i, piece in enumerate(model.pieces)
            if piece.type == _PieceType.BYTE
        }
        self.unknown_id = next(
            i
            for i, piece in enumerate(model.pieces)
            if piece.type == _PieceType.UNKNOWN
        )
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.automaton = AhoCorasickAutomaton(self.scores)
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self.may_follow = MergeRules(self.scores).may_follow if is_bpe else None

        surfaces = {token_id: text.encode() for text, token_id in self.ids.items()}
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in self.byte_ids.items()
        }
        surfaces[self.unknown_id] = model.trainer_spec.unk_surface.encode()
        self.surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(vocab))], pa.binary()
        )

        normalizer_spec = model.normalizer_spec
        self.prefix = " " if normalizer_spec.add_dummy_prefix else ""
        needs_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self.normalizer = (
            SentencePieceProcessor(model_proto=serialized) if needs_normalizer else None
        )
        self.joinable = np.zeros(_PAIR_SLOTS, bool)
        self.joinable[
            np.concatenate([_hash_char_pairs(_code_points(text)) for text in self.ids])
        ] = True
        self.remembered: dict[str, bytes] = {}

    def segment(self, texts: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each normalised text. An out-of-vocabulary character is its own segment.

        Viterbi state is reused for the prefix shared with the previous text, so sorted input is faster.
        """
        advance = self.automaton.advance
        pieces = self.automaton.piece
        outputs = self.automaton.output
        scores, may_follow = self.scores, self.may_follow
        states = [0]
        path_scores = [0.0]
        last_pieces = [None]
        previous_text = ""
        for text in texts:
            prefix_len = 0
            for char, previous_char in zip(text, previous_text):
                if char != previous_char:
                    break
                prefix_len += 1
            del (
                states[prefix_len + 1 :],
                path_scores[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
            )
            for char in text[prefix_len:]:
                state = advance(states[-1], char)
                best_score = (
                    -math.inf
                    if char in scores
                    else path_scores[-1] + self.unknown_score
                )
                best_piece = None
                match = state if pieces[state] else outputs[state]
                while match:
                    piece, match = pieces[match], outputs[match]
                    start = -len(piece)
                    if may_follow and not may_follow(last_pieces[start], piece):
                        continue
                    if (score := path_scores[start] + scores[piece]) > best_score:
                        best_score, best_piece = score, piece
                    if may_follow:
                        break
                states.append(state)
                path_scores.append(best_score)
                last_pieces.append(best_piece)
            path, end, previous_text = [], len(text), text
            while end:
                path.append(last_pieces[end] or text[end - 1])
                end -= len(path[-1])
            yield path[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each binary text as a list of token IDs."""
        batches = [
            self._encode(texts[batch_slice]) for batch_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Control pieces are dropped, and out-of-range IDs decode as unknown."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        texts = [
            text.as_py().decode(errors="replace").removeprefix(self.prefix)
            for text in joined
        ]
        return pa.array(texts, pa.string())

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts into *runs* at boundaries that no piece can span, and segment each distinct run once."""
        normalised = [
            self._normalise(text.as_py().decode(errors="replace")) for text in texts
        ]
        joined = "".join(normalised)
        text_starts = sizes_to_offsets(list(map(len, normalised)))
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[_hash_char_pairs(_code_points(joined))]
        is_boundary[text_starts] = True
        data = np.frombuffer(joined.encode(), np.uint8)
        run_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
            is_boundary
        ]
        runs = pa.LargeStringArray.from_buffers(
            len(run_starts) - 1, pa.py_buffer(run_starts), pa.py_buffer(data)
        )
        runs = runs.dictionary_encode()

        packed, offsets = get_bytes_and_offsets(
            self._packed_ids(runs.dictionary.to_pylist()).take(runs.indices)
        )
        ids = packed.view(np.int32)
        id_offsets = (
            offsets[np.searchsorted(np.flatnonzero(is_boundary), text_starts)] // 4
        )
        # Collapse consecutive unknown tokens within a text into a single ID.
        keep_mask = np.append((ids != self.unknown_id) | (ids != np.roll(ids, 1)), True)
        keep_mask[id_offsets] = True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[id_offsets], ids[keep_mask[:-1]]
        )

    def _normalise(self, text: str) -> str:
        if self.normalizer is not None:
            return self.normalizer.normalize(text).replace(_SPACE_MARK, " ")
        return text and self.prefix + text

    def _packed_ids(self, runs: list[str]) -> pa.Array:
        """Return each run's token IDs packed as bytes. Short runs are cached for later batches."""
        ids_by_run = {run: self.remembered.get(run) for run in runs}
        cache_misses = sorted(
            run for run, packed in ids_by_run.items() if packed is None
        )
        for run, path in zip(cache_misses, self.segment(cache_misses)):
            ids = list(map(self.ids.get, path))
            if None in ids:
                ids = [
                    token_id for piece in path for token_id in self._spelled_out(piece)
                ]
            ids_by_run[run] = array("i", ids).tobytes()
        if len(self.remembered) < _REMEMBERED_RUNS:
            self.remembered.update(
                (run, ids_by_run[run])
                for run in cache_misses
                if len(run) <= _REMEMBERED_LENGTH
            )
        return pa.array(ids_by_run.values(), pa.large_binary())

    def _spelled_out(self, piece: str) -> list[int]:
        if piece in self.ids or not self.byte_ids:
            return [self.ids.get(piece, self.unknown_id)]
        return [self.byte_ids[byte] for byte in piece.encode()]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only makes a run longer than necessary."""
    return (code_points[:-1] * 1_031 + code_points[1:]) % _PAIR_SLOTS


def parse_model(serialized: bytes) -> ModelProto:
    """Parse a serialized model, rejecting the rare variants that `PieceModel` would segment incorrectly."""
    model = ModelProto.FromString(serialized)
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("Models that put white space after a word are not supported.")
    if any(
        piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    return model
