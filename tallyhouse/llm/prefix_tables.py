"""Compute the token count of every prefix of a text by dynamic programming.

Truncating a text changes how its end is tokenized, so prefix counts cannot be derived from the
tokens of the full text. However, a sequence of pieces is a valid byte pair encoding (BPE) if and
only if every adjacent pair is the encoding of its own concatenation. Hence exactly one piece both
ends a prefix and can follow the last piece of the shorter prefix before it, and

    count[end] = count[end - len(piece)] + 1.

Texts are first split between any two characters that are never adjacent within a piece. The
resulting segments are encoded independently, so they are deduplicated and then solved together,
one character position per vectorized step.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"
# Placeholders for unknown characters of 1 to 4 bytes. Lone surrogates never occur in valid text.
_UNKNOWN_CHARS = "\ud801\ud802\ud803\ud804"
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_MAX_VECTORIZED_LENGTH = 256
_MAX_CACHE_ENTRIES = 2**20


class PrefixTokenCounter:
    """Computes prefix token counts for a SentencePiece BPE model that does not normalize text.

    Every prefix of a piece has a state ID: 0 for the empty string, followed by single characters.
    The state at a position in a text is the longest such prefix that ends there.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._piece_ids = _get_normal_pieces(self._model)
        pieces = {"", *_UNKNOWN_CHARS, *self._piece_ids}
        self._texts = sorted(
            {p[:end] for p in pieces for end in range(len(p) + 1)}, key=len
        )
        self._numbers = {text: state for state, text in enumerate(self._texts)}

        def find_longest_suffix_piece(text: str) -> int:
            while text not in pieces:
                text = text[1:]
            return self._numbers[text]

        self._longest = np.array(
            [find_longest_suffix_piece(text) for text in self._texts]
        )
        self._shorter = np.array(
            [find_longest_suffix_piece(text[1:]) for text in self._texts]
        )
        self._lengths = np.array([len(text) for text in self._texts])
        unknown_states = [self._numbers[char] for char in _UNKNOWN_CHARS]
        self._costs = np.ones(len(self._texts), np.int32)
        self._costs[unknown_states] = range(1, len(unknown_states) + 1)

        chars = [piece for piece in self._piece_ids if len(piece) == 1]
        range_sizes = np.diff([0, *_UTF8_LENGTH_THRESHOLDS, sys.maxunicode + 1])
        self._symbols = np.repeat(np.array(unknown_states, np.int32), range_sizes)
        self._symbols[list(map(ord, chars))] = [self._numbers[char] for char in chars]
        self._may_join = np.zeros((self._symbols.max() + 1,) * 2, bool)
        for first, second in {pair for piece in pieces for pair in pairwise(piece)}:
            self._may_join[self._numbers[first], self._numbers[second]] = True
        self._known_states, self._known_pairs = _VectorizedCache(
            len(self._texts)
        ), _VectorizedCache(len(self._texts))

    def tables(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each text, return the token count of ``text[:i]`` for ``i`` from 0 to its length."""
        # The model prepends a space to every non-empty text.
        joined = "".join(f" {text}" for text in texts).replace(" ", _SPACE_MARK)
        symbols = self._symbols.take(np.frombuffer(joined.encode("utf-32-le"), "<i4"))
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            symbols[:-1] * len(self._may_join) + symbols[1:]
        )
        is_boundary[text_ends] = True

        boundaries = np.flatnonzero(is_boundary)
        segments = _to_binary(symbols, boundaries).dictionary_encode()
        distinct_segments, offsets = _from_binary(segments.dictionary)
        counts = self._solve(distinct_segments, offsets)
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        deltas, _ = _from_binary(_to_binary(deltas, offsets).take(segments.indices))
        tables = [
            text_deltas.cumsum(dtype=np.int32)
            for text_deltas in np.split(deltas, text_ends[:-1])
        ]
        for table in tables:
            table[0] = 0
        return tables

    def _solve(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the prefix token count at each character, relative to the start of its segment."""
        counts, starts, sizes = (
            np.zeros(len(symbols), np.int32),
            offsets[:-1],
            np.diff(offsets),
        )
        # Long segments are too rare for vectorization to pay off, so solve them one at a time.
        is_long = sizes > _MAX_VECTORIZED_LENGTH
        for start, size in zip(starts[is_long], sizes[is_long]):
            counts[start : start + size] = self._solve_alone(
                symbols[start : start + size].tolist()
            )

        last_pieces, depth = np.zeros(len(symbols), np.int64), 0
        positions, sizes = starts[~is_long], sizes[~is_long]
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            states = self._known_states.look_up(
                states, symbols[positions], self._next_states
            )
            last_pieces[positions], unresolved = self._longest[states], positions
            # A single-character piece is the last candidate, so it needs no check.
            while len(
                unresolved := unresolved[self._lengths[last_pieces[unresolved]] > 1]
            ):
                lengths = self._lengths[last_pieces[unresolved]]
                prev_pieces = np.where(
                    lengths > depth, 0, last_pieces[unresolved - lengths]
                )
                is_valid = self._known_pairs.look_up(
                    prev_pieces, last_pieces[unresolved], self._may_follow
                )
                unresolved = unresolved[is_valid == 0]
                last_pieces[unresolved] = self._shorter[last_pieces[unresolved]]
            lengths = self._lengths[last_pieces[positions]]
            costs = self._costs[last_pieces[positions]]
            counts[positions] = (
                np.where(lengths > depth, 0, counts[positions - lengths]) + costs
            )
            depth += 1
            positions, sizes, states = (
                array[sizes > depth] for array in (positions + 1, sizes, states)
            )
        return counts

    def _solve_alone(self, symbols: list[int]) -> list[int]:
        next_state = lru_cache(_MAX_CACHE_ENTRIES)(
            lambda *pair: self._next_states([pair])[0]
        )
        may_follow = lru_cache(_MAX_CACHE_ENTRIES)(
            lambda *pair: self._may_follow([pair])[0]
        )
        state, last_pieces, counts = 0, [0], [0]
        for symbol in symbols:
            state = next_state(state, symbol)
            piece = self._longest.item(state)
            length = self._lengths.item(piece)
            while length > 1 and not may_follow(last_pieces[-length], piece):
                piece = self._shorter.item(piece)
                length = self._lengths.item(piece)
            counts.append(counts[-length] + self._costs.item(piece))
            last_pieces.append(piece)
        return counts[1:]

    def _next_states(self, transitions: Sequence[tuple[int, int]]) -> list[int]:
        def find_longest_suffix_state(text: str) -> int:
            while text not in self._numbers:
                text = text[1:]
            return self._numbers[text]

        return [
            find_longest_suffix_state(self._texts[state] + self._texts[symbol])
            for state, symbol in transitions
        ]

    def _may_follow(self, pairs: Sequence[tuple[int, int]]) -> list[bool]:
        # No piece contains a newline, so it keeps the pair from merging with the prepended space.
        pair_texts = [
            f"\n{self._texts[prev_piece]}{self._texts[piece]}"
            for prev_piece, piece in pairs
        ]
        encodings = zip(self._model.encode(pair_texts), pairs)
        return [
            ids[-1] == self._piece_ids[self._texts[piece]]
            for ids, (_, piece) in encodings
        ]


class _VectorizedCache:
    """Memoizes a function of two integers below ``limit``, with vectorized lookups."""

    def __init__(self, limit: int):
        self._limit = limit
        self._forget()

    def look_up(
        self, first_args: np.ndarray, second_args: np.ndarray, compute: Callable
    ) -> np.ndarray:
        if len(self._keys) > _MAX_CACHE_ENTRIES:
            self._forget()
        queries = pa.array(first_args * self._limit + second_args).dictionary_encode()
        keys = queries.dictionary.to_numpy()
        positions = np.searchsorted(self._keys, keys)
        values, misses = self._values[positions], np.flatnonzero(
            self._keys[positions] != keys
        )
        if len(misses):
            misses = misses[np.argsort(keys[misses])]
            values[misses] = compute(
                [divmod(key, self._limit) for key in keys[misses].tolist()]
            )
            self._keys = np.insert(self._keys, positions[misses], keys[misses])
            self._values = np.insert(self._values, positions[misses], values[misses])
        return values[queries.indices.to_numpy()]

    def _forget(self) -> None:
        self._keys, self._values = np.array([self._limit**2]), np.array([0])


def _get_normal_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-reserved piece to its ID. Raise ``ValueError`` if the model is unsupported."""
    probe = "  Aﬁ\t\n "
    if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError(
            "The model must add a leading space and otherwise leave text as it is."
        )
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("The model must fall back on bytes for unknown characters.")
    ids = list(range(len(model)))
    reserved_mask = map(
        any, zip(model.is_control(ids), model.is_unknown(ids), model.is_byte(ids))
    )
    pieces = {
        piece: piece_id
        for piece_id, piece, is_reserved in zip(
            ids, model.id_to_piece(ids), reserved_mask
        )
        if not is_reserved
    }
    if not set("".join(pieces)) <= pieces.keys() - {"\n"}:
        raise ValueError(
            "Pieces must be made of single-character pieces, and hold no line break."
        )
    return pieces


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View segments of 32-bit integers as byte strings, which Arrow can hash and gather quickly."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data_buffer = segments.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(segments) + 1) // 4
    return np.frombuffer(data_buffer, np.int32, offsets[-1]), offsets
