"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the available
lengths then finds the combination that best fills the remaining capacity, and those pieces are
removed (Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem",
1999).

Pieces of equal length are interchangeable, so the search needs only a histogram of lengths, and
each packing pattern is repeated while enough pieces remain. The plan therefore covers the whole
corpus, but its size depends only on the capacity. Each piece is joined to its slot in the plan by
its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webgloss.llm.batches import (
    Batches,
    rows_to_batches,
    map_partitions,
    get_text_bytes,
)
from webgloss.llm.corpus import select_id_and_text
from webgloss.llm.skew import add_salt
from webgloss.llm.token_ids import BYTES_PER_ID, encoder_of
from webgloss.llm.vocabularies import broadcast_vocabulary
from webgloss.session import materialise

MAX_SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
# Each slot assigns the pieces of length _length with rank in [_first, _end) to consecutive
# sequences starting at _sequence, with _abreast pieces per sequence placed from _offset.
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["_length", "_first", "_end", "_abreast", "_sequence", "_offset"], "int64"
    )
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    A null or empty text yields one piece containing only ``end_id``. Every row is processed
    independently, including duplicates and rows with a null ``doc_id``.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file. The tokenizer adds no special tokens.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its
        ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def generate_pieces(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            encoded = encoder_of(vocabulary_broadcast.value).encode(
                get_text_bytes(batch)
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end_id.to_bytes(BYTES_PER_ID, "little")
                for piece_index, start in enumerate(
                    range(0, len(ids) // BYTES_PER_ID, capacity)
                ):
                    piece_ids = ids[
                        start * BYTES_PER_ID : (start + capacity) * BYTES_PER_ID
                    ]
                    yield doc_id, piece_index, start, len(
                        piece_ids
                    ) // BYTES_PER_ID, piece_ids

    texts = select_id_and_text(docs)
    return map_partitions(
        texts,
        lambda batches: rows_to_batches(generate_pieces(batches), _PIECES_SCHEMA),
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, heuristically minimising sequence count.

    The input needs ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``; other
    columns are preserved. Sequences are numbered from 0 and filled contiguously from offset 0.
    Placement among pieces of equal length is determined by ``doc_id`` and ``piece``.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = [
        dict(zip(_SLOTS_SCHEMA.names, slot)) for slot in _slots(length_counts, capacity)
    ]
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(slots, _SLOTS_SCHEMA)
    )

    wrapped = pieces.select("doc_id", "piece", "length", F.struct("*").alias("own"))
    ranked = _rank_within_length(wrapped)
    join_condition = F.expr("length = _length AND rank >= _first AND rank < _end")
    return ranked.join(F.broadcast(plan), join_condition).selectExpr(
        "own.*",
        "_sequence + (rank - _first) DIV _abreast AS sequence_id",
        "_offset + (rank - _first) % _abreast * _length AS offset",
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and metadata for its ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def generate_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns and their repeat counts until the length histogram is exhausted.

    Each pattern either at least halves a count of at most ``capacity`` // length, or reduces a
    count to below that bound, so there are only a few patterns per length.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + find_best_packing_pattern(
            remaining, capacity - longest
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def find_best_packing_pattern(
    length_counts: Mapping[int, int], remaining_capacity: int
) -> Counter:
    """Return the piece counts per length with the largest total that fits ``remaining_capacity``.

    ``length_counts`` must be sorted by descending length. The search stops at the first exact fit,
    which saves short pieces for later sequences.
    """
    reachable_sums = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, remaining_capacity // length)):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> remaining_capacity:
            break

    pattern = Counter()
    total = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def _slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in generate_packing_patterns(length_counts, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count, count, sequence_id, offset
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, using salting because lengths can be skewed."""
    salted = add_salt(pieces, "doc_id", "piece")
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    joined = salted.join(salt_offsets, ["length", "salt"])
    return joined.withColumn("rank", F.col("before") + row_number - 1)
