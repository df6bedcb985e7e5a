"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

from tokenizers import Tokenizer

from webgloss.llm.vocabularies import WordCache, build_word_boundaries

BYTES_PER_ID = 4

_TEXT_BATCH_SIZE = 256
_PUNCTUATION = ".,;:!?"
_SEPARATOR = b" ~ "
_PROBE_TEXT = "One  two,\tTHREE's...\r\n4 5.6 Été ?!\n\n<end>; ".encode()


class TokenEncoder:
    """Encodes texts as packed little-endian uint32 token ids, without adding special tokens."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        self._cache = WordCache(self._encode_words, build_word_boundaries(_PUNCTUATION))
        self._works_by_word = self._treats_words_alone()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self._works_by_word:
            return self._encode_whole(texts)
        lowercased = [text.lower() for text in texts]
        encoded = self._cache.encode(lowercased)
        for i, text in enumerate(lowercased):
            # Added tokens are matched before the text is lower-cased or split, so bypass the cache.
            if any(token in text for token in self._added_tokens):
                (encoded[i],) = self._encode_whole([texts[i]])
        return encoded

    def _treats_words_alone(self) -> bool:
        """Return whether the tokenizer lower-cases, drops whitespace and splits on punctuation."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not pre_tokenizer or any(
            len(pre_tokenizer.pre_tokenize_str(f"a{char}")) < 2 for char in _PUNCTUATION
        ):
            return False
        normalised = b" ".join(_PROBE_TEXT.lower().split())
        return (
            len(
                {
                    *self._encode_whole([_PROBE_TEXT, normalised]),
                    *self._cache.encode([normalised]),
                }
            )
            == 1
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode each batch of words as one text for speed, then split the ids on a separator."""
        (separator_ids,) = self._encode_whole([_SEPARATOR])
        for start in range(0, len(words), _TEXT_BATCH_SIZE):
            batch = words[start : start + _TEXT_BATCH_SIZE]
            (joined_ids,) = self._encode_whole([_SEPARATOR.join(batch)])
            parts = joined_ids.split(separator_ids) if separator_ids else []
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % BYTES_PER_ID for part in parts
            )
            yield from parts if is_valid_split else self._encode_whole(batch)

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXT_BATCH_SIZE]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = (encoding.ids for encoding in encodings)
            packed += [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]
        return packed


@lru_cache(maxsize=1)
def encoder_of(definition: bytes) -> TokenEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return TokenEncoder(definition)
