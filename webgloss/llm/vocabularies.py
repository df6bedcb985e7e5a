"""Broadcast tokenizer vocabularies to the executors and cache word encodings there."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from webgloss.sources import storage

CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 130


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, by default the local $TOKENIZER_DIR."""
    return storage.join(
        folder or "file:" + os.path.abspath(os.environ["TOKENIZER_DIR"]), name
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file, whose size is independent of the corpus size."""
    return spark.sparkContext.broadcast(storage.read_bytes(spark, path))


def build_word_boundaries(punctuation: str) -> np.ndarray:
    """Build ``WordCache`` boundaries: before whitespace, and between a letter and ``punctuation``."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(string.whitespace.encode())] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(punctuation.encode()))
    ] = True
    return is_boundary


class WordCache:
    """Encodes texts word by word, caching each word's token ids up to ``capacity`` bytes in total.

    Args:
        encode_words: returns each word's token ids as packed 32-bit integers.
        is_boundary: for each pair of bytes, whether the tokenizer always splits between them.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        is_boundary: np.ndarray,
        capacity: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._is_border = is_boundary.ravel()
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the concatenated token ids of each text's words."""
        content = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_start = np.zeros(len(content) + 1, bool)
        byte_pairs = np.ndarray(max(len(content) - 1, 0), ">u2", content, strides=(1,))
        is_start[1:-1] = self._is_border[byte_pairs]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)

        buffers = [None, pa.py_buffer(starts), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
            dict_encoded.indices
        )
        return concat_segments(ids, np.searchsorted(starts, text_starts))

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        word_ids = list(map(self._ids.get, words))
        cache_misses = [i for i, ids in enumerate(word_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_words([words[i] for i in cache_misses])
        ):
            word_ids[i] = self._ids[words[i]] = ids
            self._bytes += len(words[i]) + len(ids) + _BYTES_PER_ENTRY
        if self._bytes > self._capacity:
            self._make_room()
        return word_ids

    def _make_room(self) -> None:
        # Evict the newest entries first: words that first appear later tend to be rarer.
        while self._bytes > 0.7 * self._capacity:
            word, ids = self._ids.popitem()
            self._bytes -= len(word) + len(ids) + _BYTES_PER_ENTRY


def concat_segments(parts: pa.LargeBinaryArray, bounds: Sequence[int]) -> list[bytes]:
    """Concatenate the parts between each pair of consecutive bounds."""
    _, offsets, content = parts.buffers()
    byte_offsets = np.frombuffer(offsets, np.int64)[bounds].tolist()
    return [
        content[start:end].to_pybytes()
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
