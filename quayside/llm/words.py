"""Vectorized word tokenization over UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    sizes_to_offsets,
    span_hashes,
    segment_indices,
    to_lists,
    window_hashes,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


class Words:
    """A tokenized batch of texts, where a word is a maximal run of bytes in ``word_class``.

    Words are indexed across the whole batch: word i is ``content[starts[i]:ends[i]]``. Text t has
    ``counts[t]`` words, starting at index ``offsets[t]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_class: bytes = NON_BLANK, lower: bool = False
    ):
        content, self.bounds = utf8_bytes(texts)
        self.content = content.lower() if lower else content
        self.data = np.frombuffer(self.content, np.uint8)
        in_word = self.marks(word_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the content bytes that belong to the given byte class."""
        return np.frombuffer(self.content.translate(class_table), bool)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        text_idx, position = segment_indices(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.offsets[text_idx] + position

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their offsets per text.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        hashes = self.hashes()
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx, position = segment_indices(shingle_counts)
        padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
        shingles = window_hashes(padded, width)[self.offsets[text_idx] + position]
        offsets = sizes_to_offsets(shingle_counts)
        for count in range(1, width):
            short_idx = np.flatnonzero(self.counts == count)
            short_hashes = hashes[
                self.offsets[short_idx, None] + np.arange(count)
            ].ravel()
            shingles[offsets[short_idx]] = window_hashes(short_hashes, count)[::count]
        return shingles, offsets

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        words_and_gaps = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.content),
        )
        return words_and_gaps.take(2 * indices)

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words in each segment of ``indices`` into a space-separated string."""
        return pc.binary_join(to_lists(self.take(indices), offsets), " ")

    def passages(self, first_idx: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
        """Yield the space-separated passage of ``sizes[i]`` words starting at ``first_idx[i]``."""
        count = len(self.starts)
        joined_bytes, _ = utf8_bytes(
            self.joined(np.arange(count), np.array([0, count]))
        )
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        for start, end in zip(
            offsets[first_idx].tolist(), offsets[first_idx + sizes].tolist()
        ):
            yield joined_bytes[start : end - 1]
