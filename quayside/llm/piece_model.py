"""Vectorised SentencePiece BPE tokenizer with deterministic BPE-dropout.

BPE keeps a priority queue of candidate merges per word and always applies the best-ranked one.
BPE-dropout (Provilkov et al., 2020) skips each candidate with some probability. That decision is
a hash of the document key, position and merge, so a retried task produces the same token ids.
The queues of all words are processed together with array operations, one merge each per step.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quayside.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    mix64,
    sizes_to_offsets,
    pair_hashes,
    run_starts,
    segment_indices,
    to_lists,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Merges never cross word boundaries, so long texts are processed in slabs to limit queue memory.
SLAB_CHARS = 2**19

# Maximum word length of each vectorised batch; longer words fall back to a per-word heap.
_WIDTHS = (4, 8, 12, 16, 64)
# Queue entries pack the merge rank above the position in the word, so the leftmost wins ties.
_PLACE_BITS = 6
_NO_MERGE = np.iinfo(np.int32).max
_PROBE = "  Ａ ﬁne  déjà-vu,\tthe 12 interesting 仮名 \U0001d11e\n"


class PieceModel:
    """Vocabulary and merge table of a BPE model with byte fallback and no text normalisation.

    ``path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(self.size)
            if not any(check(token_id) for check in special_checks)
        }
        surfaces = {token_id: piece.encode() for piece, token_id in vocab.items()}
        surfaces |= {
            token_id: bytes([value]) for value, token_id in enumerate(self.byte_ids)
        }
        self.surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(self.size + 1)]
        )

        char_ids = {
            ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
        }
        # The vocabulary size is the sentinel id for out-of-vocabulary characters.
        self.letter_ids = np.full(max(char_ids) + 2, self.size, np.int32)
        self.letter_ids[list(char_ids)] = list(char_ids.values())

        merges = {
            self.pair_key(vocab[piece[:split]], vocab[piece[split:]]): token_id
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.merges = pd.Index(list(merges))
        self.merged_ids = np.array(list(merges.values()))
        scores = np.array([model.get_score(token_id) for token_id in merges.values()])
        self.ranks = (
            np.unique(-scores, return_inverse=True)[1].astype(np.int32) << _PLACE_BITS
        )
        self.merge_keys = mix64(np.arange(1, len(merges) + 1, dtype=np.uint64))

        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        probe_ids = self.encode(
            pa.array([_PROBE]), np.zeros(1, np.uint64), 0.0
        ).to_pylist()
        if spans_words or probe_ids != [model.encode(_PROBE)]:
            raise ValueError(f"{path} is no lossless BPE model with byte fallback.")

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text to token ids, seeding dropout with its key. Nulls are preserved."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        bounds = sizes_to_offsets(
            np.fromiter(map(len, prefixed), np.int64, len(prefixed))
        )
        symbols = self.letter_ids.take(code_points, mode="clip")

        is_space = code_points == ord(" ")
        is_unknown = symbols == self.size
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | is_unknown[1:] | is_unknown[:-1]
        )
        is_boundary[bounds] = True
        for word_bounds in _split_into_slabs(np.flatnonzero(is_boundary)):
            start, end = word_bounds[0], word_bounds[-1]
            text_idx = segment_indices(np.diff(bounds.clip(start, end)))[0]
            positions = (np.arange(start, end) - bounds[text_idx]).view(np.uint64)
            slab = symbols[start:end].astype(np.int64)
            queues = _MergeQueues(
                self, slab, pair_hashes(keys[text_idx], positions), dropout
            )
            queues.merge(word_bounds[:-1] - start, np.diff(word_bounds))
            symbols[start:end] = slab

        token_starts = np.flatnonzero(symbols >= 0)
        ids = symbols[token_starts]
        offsets = np.searchsorted(token_starts, bounds)
        if is_unknown.any():
            ids, offsets = self._fall_back_on_bytes(
                ids, offsets, code_points[is_unknown]
            )
        return pc.if_else(texts.is_valid(), to_lists(ids, offsets), None)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping control, null and out-of-vocabulary ids."""
        ids, offsets = from_lists(token_ids)
        safe_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(
            np.int32
        )
        joined = pc.binary_join(
            to_lists(self.surfaces.take(safe_ids), offsets), b""
        ).to_pylist()
        texts = [
            content.removeprefix(b" ").decode(errors="replace") for content in joined
        ]
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)

    def pair_key(self, left, right):
        """Return the ``merges`` lookup key for a pair of token ids (scalars or arrays)."""
        return left * (self.size + 1) + right

    def _fall_back_on_bytes(
        self, ids: np.ndarray, offsets: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        widths = np.ones(len(ids), np.int64)
        widths[ids == self.size] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(ids, widths)
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self.size] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, sizes_to_offsets(widths)[offsets]


def _split_into_slabs(word_bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield consecutive word boundaries in slabs of about ``SLAB_CHARS`` characters."""
    slab_starts = run_starts(word_bounds[:-1] // SLAB_CHARS)
    for first, last in pairwise([*slab_starts, len(word_bounds) - 1]):
        yield word_bounds[first : last + 1]


class _MergeQueues:
    """Merges ``symbols`` in place, storing each token id at its first character, -1 elsewhere."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.keys = keys
        self.skipped_below = np.uint64(dropout * 2**32)
        self.following = np.arange(1, len(symbols) + 1)
        self.previous = np.arange(-1, len(symbols) - 1)
        self.merge_at = np.zeros(len(symbols), np.int64)

    def merge(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            batch = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_in_step(starts[batch], lengths[batch], width)
        for word in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(int(starts[word]), int(lengths[word]))

    def _propose(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each adjacent pair, or ``_NO_MERGE`` if unknown or dropped."""
        model = self.model
        merge = model.merges.get_indexer(
            model.pair_key(self.symbols[left], self.symbols[right])
        )
        self.merge_at[left] = merge
        draw = (
            self.keys[left] ^ model.merge_keys[merge]
        ) * GOLDEN_RATIO_64 >> np.uint64(32)
        return np.where(
            (merge >= 0) & (draw >= self.skipped_below), model.ranks[merge], _NO_MERGE
        )

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        queues = np.full((width, len(starts)), _NO_MERGE, np.int32)
        entries = queues.reshape(-1)
        ends = starts + lengths

        def enqueue(word: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            position = left - starts[word]
            entries[position * len(starts) + word] = (
                self._propose(left, right) | position
            )

        word, position = segment_indices(lengths - 1)
        left = starts[word] + position
        enqueue(word, left, left + 1)
        while len(word := np.flatnonzero((best := queues.min(axis=0)) != _NO_MERGE)):
            start, position = starts[word], best[word] & 2**_PLACE_BITS - 1
            left = start + position
            right = self.following[left]
            self.following[left] = successor = self.following[right]
            self.symbols[left] = self.model.merged_ids[self.merge_at[left]]
            self.symbols[right] = -1
            entries[position * len(starts) + word] = _NO_MERGE
            entries[(right - start) * len(starts) + word] = _NO_MERGE
            interior = np.flatnonzero(successor < ends[word])
            self.previous[successor[interior]] = left[interior]
            enqueue(word[interior], left[interior], successor[interior])
            interior = np.flatnonzero(position)
            enqueue(word[interior], self.previous[left[interior]], left[interior])

    def _merge_by_heap(self, start: int, length: int) -> None:
        end, heap = start + length, []

        def enqueue(left: np.ndarray) -> None:
            ranks = self._propose(left, self.following[left])
            for entry in zip(
                ranks.tolist(), left.tolist(), self.merge_at[left].tolist()
            ):
                if entry[0] != _NO_MERGE:
                    heapq.heappush(heap, entry)

        enqueue(np.arange(start, end - 1))
        while heap:
            _, left, merge = heapq.heappop(heap)
            if self.merge_at[left] != merge:
                continue
            right = self.following[left]
            self.following[left] = successor = self.following[right]
            self.symbols[left], self.symbols[right] = self.model.merged_ids[merge], -1
            self.merge_at[left] = self.merge_at[right] = -1
            changed = [self.previous[left]] if left > start else []
            if successor < end:
                self.previous[successor] = left
                changed.append(left)
            enqueue(np.array(changed, np.int64))
