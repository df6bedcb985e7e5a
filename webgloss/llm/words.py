"""Vectorised word splitting for batches of texts, using arrays of offsets and hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from webgloss.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words delimited by ASCII whitespace, indexed consecutively across a batch of texts.

    Attributes:
        buffer: the concatenated texts.
        text_starts: the start offset of each text in the buffer.
        starts, ends: the start and exclusive end offset of each word in the buffer.
        firsts: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(self.buffer, np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([len(text) + 1 for text in (b"", *texts)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``length``-word window within a text."""
        return compute_windows(self.firsts, length)

    def phrases(
        self, first_word_indices: np.ndarray, lengths: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the given spans of words, with each word followed by a single space."""
        data = np.frombuffer(self.buffer, np.uint8).copy()
        data[self.ends] = ord(" ")
        # Even segments hold a word and its trailing space; odd segments hold any extra whitespace.
        boundaries = np.column_stack([self.starts, self.ends + 1]).ravel()
        selected_words = _to_binary_array(boundaries, pa.py_buffer(data)).take(
            2 * concat_ranges(first_word_indices, lengths)
        )
        _, offsets, content = selected_words.buffers()
        return _to_binary_array(
            np.frombuffer(offsets, np.int64)[np.append(0, lengths.cumsum())], content
        )

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        lengths = (self.ends - self.starts).astype(np.uint64)
        excess_bits = 8 * (8 - np.minimum(lengths, 8))
        prefix = uint64_view[self.starts] << excess_bits >> excess_bits
        suffix = uint64_view[np.maximum(self.starts, self.ends - 8)] << excess_bits
        return _mix_bits(_mix_bits(prefix) + suffix + lengths)


def compute_windows(
    first_word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Words.windows`` from the ``Words.firsts`` array alone."""
    window_counts = np.maximum(np.diff(first_word_indices) - length + 1, 0)
    return concat_ranges(first_word_indices[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


def compute_ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``length`` consecutive words."""
    ngram_count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, length):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + ngram_count]
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 31)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


def _to_binary_array(offsets: np.ndarray, content: pa.Buffer) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), content]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
