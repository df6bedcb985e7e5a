"""Language-independent text statistics that distinguish prose from lists, noise and spam."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from webgloss.llm.words import Words, compute_ngram_hashes

# ASCII character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "<>{}[]=/\\_",
    "#$%&*+@^`~",
    "|\t",
    "\n",
)
_NGRAM_SIZES = (1, 2, 5)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 25
# Added to the denominators so that one character or word in a tiny text cannot give an extreme ratio.
_SMOOTHING_BYTES = 50
_SMOOTHING_WORDS = 8

NUM_STATISTICS = len(_CHARACTER_CLASSES) + len(_NGRAM_SIZES) + 6


def text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Return one feature row per text: ``log1p`` of its word count, then byte and word ratios."""
    words = Words(texts)
    _, text_indices = words.windows(1)
    hashes = words.hashes()
    lengths = words.ends - words.starts

    histogram = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_counts = [
        histogram[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    byte_counts.append(np.array([_count_duplicate_line_bytes(text) for text in texts]))

    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    is_short = (lengths > 1) & (lengths <= _SHORT_WORD_BYTES)
    word_masks = (lengths == 1, is_short, lengths >= _LONG_WORD_BYTES, repeats_previous)
    word_counts = [
        np.bincount(text_indices[mask], minlength=len(texts)) for mask in word_masks
    ]
    word_counts += [
        _count_duplicate_ngrams(words, hashes, ngram_size)
        for ngram_size in _NGRAM_SIZES
    ]

    ratios = [
        count / (histogram.sum(axis=1) + _SMOOTHING_BYTES) for count in byte_counts
    ]
    ratios += [count / (words.counts() + _SMOOTHING_WORDS) for count in word_counts]
    return np.column_stack([np.log1p(words.counts()), *ratios]).astype(np.float32)


def _count_duplicate_line_bytes(text: bytes) -> int:
    lines = text.split(b"\n")
    return sum(map(len, lines)) - sum(map(len, set(lines)))


def _count_duplicate_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one in the same text."""
    starts, text_indices = words.windows(ngram_size)
    keys = np.sort(
        text_indices << 40
        | (compute_ngram_hashes(hashes, ngram_size)[starts] >> 24).astype(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.counts())
    )
