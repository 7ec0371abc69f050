"""Transfer matrices and max-plus algebra for SentencePiece segmentation.

A segmentation is a path through the lattice of all pieces that occur in a text. The *state* at a chunk boundary is
the piece that ends at or spans it. For each pair of states at a chunk's two boundaries, its transfer matrix holds
the weight of the best path between them:

* Unigram model: the sum of the pieces' log-probabilities.
* BPE model: 0 if encoding that span produces both pieces, otherwise negative infinity. Spans that overlap in a
  piece combine into a valid encoding, so exactly one path through a document is finite: the full text's encoding.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from tickframe.llm.word_cache import WordCache

SPACE_MARK = "▁"

# Protobuf fields appended to a serialised model to disable character mapping, the leading space and trimming.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

State = tuple[int, int]


class Chunk(NamedTuple):
    """Normalised ``text`` between the offsets ``left`` and ``right``, plus overlap with any adjacent chunks."""

    text: str
    left: int
    right: int


class PieceLattice:
    """Applies a SentencePiece model to chunks of normalised text."""

    def __init__(self, model_proto: bytes):
        self._normaliser = SentencePieceProcessor(model_proto=model_proto)
        self._model = processor = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        self._pieces = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in regular_ids
        }
        self._longest = max(map(len, self._pieces))
        self._scores = np.array(
            [processor.get_score(i) for i in range(processor.get_piece_size())]
        )
        # BPE models store merge ranks as their scores.
        self._is_bpe = np.array_equal(self._scores, np.floor(self._scores))
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in self._pieces
            for pair in itertools.pairwise(piece.encode())
        }:
            self._may_cut[pair] = False
        self.words = WordCache(
            functools.partial(processor.encode, num_threads=1), self._may_cut
        )

    def normalise(self, text: str) -> str:
        return self._normaliser.normalize(text).replace(SPACE_MARK, " ")

    def split(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Split normalised text evenly into chunks longer than any two pieces, ignoring word boundaries."""
        num_chunks = max(1, -(-len(text) // max(chunk_chars, 4 * self._longest + 4)))
        chunks = []
        for left, right in itertools.pairwise(
            len(text) * i // num_chunks for i in range(num_chunks + 1)
        ):
            start = max(0, left - self._longest)
            chunks.append(
                Chunk(text[start : right + self._longest], left - start, right - start)
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the path weights from each entry state to each exit state, up to a shared additive constant."""
        entries = self._states(chunk.text, chunk.left)
        exits = self._states(chunk.text, chunk.right)
        interior = range(chunk.left + self._longest, chunk.right - self._longest)
        first = self._uncrossed(chunk.text, interior)
        last = self._uncrossed(chunk.text, interior[::-1])
        if first is None:
            return self._weights(chunk.text, entries, exits)
        # Every path passes through both split points, so the span between them only adds a constant weight.
        return self._weights(chunk.text, entries, [(first, first)]) + self._weights(
            chunk.text, [(last, last)], exits
        )

    def own_text(self, chunk: Chunk, entry_index: int, exit_index: int) -> str:
        """Return the text of the pieces that start in the chunk, given its boundary states on the best path."""
        _, start = self._states(chunk.text, chunk.left)[entry_index]
        _, end = self._states(chunk.text, chunk.right)[exit_index]
        return chunk.text[start:end]

    def _states(self, text: str, boundary: int) -> list[State]:
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        spans = itertools.product(
            range(boundary - self._longest, boundary),
            range(boundary, boundary + self._longest),
        )
        return [
            (start, end)
            for start, end in spans
            if end == start + 1 or text[start:end] in self._pieces
        ]

    def _uncrossed(self, text: str, positions: range) -> int | None:
        """Return the first of ``positions`` that no piece can span, or None if there is none."""
        return next(
            (
                i
                for i in positions
                if self._may_cut[text[i - 1].encode()[-1], text[i].encode()[0]]
            ),
            None,
        )

    def _weights(
        self, text: str, entries: list[State], exits: list[State]
    ) -> np.ndarray:
        @functools.cache
        def encode_span(start: int, end: int) -> tuple[list[int], list[int], float]:
            """Return a span's leading ids, reversed trailing ids and score. One character takes up to four ids."""
            ids = self._model.encode(text[start:end])
            return ids[:4], ids[:-5:-1], self._scores[ids].sum()

        @functools.cache
        def encode_state(state: State) -> list[int]:
            piece = text[slice(*state)]
            return (
                [self._pieces[piece]]
                if piece in self._pieces
                else self._model.encode(piece)
            )

        def compute_weight(entry: State, exit_: State) -> float:
            entry_ids = encode_state(entry)
            exit_ids = encode_state(exit_)
            if not self._is_bpe:
                return encode_span(entry[1], exit_[0])[2] + self._scores[exit_ids].sum()
            head, tail, _ = encode_span(entry[0], exit_[1])
            return (
                0.0
                if head[: len(entry_ids)] == entry_ids
                and tail[: len(exit_ids)] == exit_ids[::-1]
                else -np.inf
            )

        return np.array(
            [[compute_weight(entry, exit_) for exit_ in exits] for entry in entries]
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent spans using the max-plus product, which is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary by tree-reducing the matrices, then backtracing the midpoints."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = [matrices[start : start + 2] for start in range(0, len(matrices), 2)]
    parent_states = find_best_path_states(
        [functools.reduce(max_plus, pair) for pair in pairs]
    )
    states = [0]
    for pair, (entry, exit_) in zip(pairs, itertools.pairwise(parent_states)):
        if len(pair) == 2:
            states.append(int(np.argmax(pair[0][entry] + pair[1][:, exit_])))
        states.append(exit_)
    return states
