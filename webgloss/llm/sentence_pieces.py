"""SentencePiece encoding and decoding of DataFrames; see :mod:`webgloss.llm.piece_transducer`.

Each Python worker compiles the model once and caches the shortest paths of frequent words.
No shuffle is required.
"""

from __future__ import annotations

from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from webgloss.llm.batches import map_batches
from webgloss.llm.corpus import select_id_and_text
from webgloss.llm.piece_models import parse_model
from webgloss.llm.piece_transducer import PieceTransducer
from webgloss.llm.vocabularies import WordCache, broadcast_vocabulary

_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
_ROUND_TRIP_SCHEMA = _ENCODED_SCHEMA.append(pa.field("is_lossless", pa.bool_()))
_DECODED_SCHEMA = pa.schema({"doc_id": "int64", "text": "string"})


def encode(docs: DataFrame, model_path: str, *, check: bool = False) -> DataFrame:
    """Encode every row as ``doc_id`` and ``ids``, including duplicates and rows with a null id.

    Null text yields null ids, and empty text yields an empty array. No BOS or EOS token is added.

    Args:
        model_path: path to the ``.model`` file of a unigram or BPE model.
        check: also decode the ids and add an ``is_lossless`` column. The round trip is lossy if the
            model normalises a character or the text contains the model's whitespace marker.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _get_codec(model_broadcast.value)
        raw_texts = batch["text"].cast(pa.binary()).to_pylist()
        texts = [
            None if text is None else text.decode(errors="replace")
            for text in raw_texts
        ]
        encoded = codec.encode(texts)
        if not check:
            return pa.record_batch([batch["doc_id"], encoded], schema=_ENCODED_SCHEMA)
        is_lossless = [codec.decode(ids) == text for ids, text in zip(encoded, texts)]
        return pa.record_batch(
            [batch["doc_id"], encoded, is_lossless], schema=_ROUND_TRIP_SCHEMA
        )

    return map_batches(
        select_id_and_text(docs),
        encode_batch,
        _ROUND_TRIP_SCHEMA if check else _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null array yields null text. A null or out-of-vocabulary id decodes as the unknown token.
    """
    model_broadcast = broadcast_vocabulary(encoded.sparkSession, model_path)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        id_arrays = (
            ids.values.fill_null(-1).to_numpy() if ids.is_valid else None
            for ids in batch["ids"]
        )
        texts = list(map(_get_codec(model_broadcast.value).decode, id_arrays))
        return pa.record_batch([batch["doc_id"], texts], schema=_DECODED_SCHEMA)

    return map_batches(encoded.select("doc_id", "ids"), decode_batch, _DECODED_SCHEMA)


class PieceCodec:
    """Converts between texts and token id arrays within a batch."""

    def __init__(self, model_file: bytes):
        self._transducer = PieceTransducer(parse_model(model_file))
        self._cache = WordCache(
            partial(map, self._packed_path), self._transducer.borders()
        )

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        packed = self._cache.encode(
            [self._transducer.input_of(text or "") for text in texts]
        )
        return [
            None if text is None else self._unpacked(ids)
            for text, ids in zip(texts, packed)
        ]

    def decode(self, ids: np.ndarray | None) -> str | None:
        return None if ids is None else self._transducer.decode(ids)

    def _packed_path(self, segment: bytes) -> bytes:
        return array("i", self._transducer.shortest_path(segment)).tobytes()

    def _unpacked(self, packed: bytes) -> np.ndarray:
        """Unpack the ids, collapsing consecutive unknown tokens into one."""
        ids = np.frombuffer(packed, np.int32)
        is_unknown = ids == self._transducer.unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))


@lru_cache(maxsize=1)
def _get_codec(model_file: bytes) -> PieceCodec:
    return PieceCodec(model_file)
