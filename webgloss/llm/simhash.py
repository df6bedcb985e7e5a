"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most d bits, one of their halves differs in at most d // 2. Each
half is therefore used as a hash table key. A lookup probes the small Hamming ball around each half
of a fingerprint, then verifies the full distance to every candidate (Norouzi et al., "Fast Search
in Hamming Space with Multi-Index Hashing", 2012).

Only distinct fingerprints are indexed. A bucket that is still oversized, for example because of
many variants of one template, is re-indexed on the two halves of its remaining bits. No matching
pair is missed, and no lookup fetches more than ``bucket_size`` fingerprints.

Tables with rows for every document or fingerprint use sort-merge joins. Spark estimates table size
from compressed files and ignores the rows that ``explode`` adds, so without a hint it broadcasts
millions of lookups. Only the materialised list of oversized buckets may be broadcast.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from webgloss.llm.batches import map_batches
from webgloss.llm.components import connected_components
from webgloss.llm.corpus import filter_non_null_ids, utf8_bytes
from webgloss.llm.skew import replicate_per_salt, add_salt, collect_salts
from webgloss.session import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 256
HASH_SEED = 42

_SEGMENT_BITS = (32, 16, 8)
_HASH_BATCH_SIZE = 2**15
_FINGERPRINTS_SCHEMA = pa.schema({"doc_id": "int64", "fingerprint": "int64"})


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents transitively by fingerprints that differ in at most ``max_distance`` bits.

    Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows each
    produce an output row, and rows that share a ``doc_id`` may merge their groups. Rows with a null
    ``doc_id`` are dropped.

    Returns:
        ``doc_id``, the ``fingerprint`` as a signed integer, and ``component_id``, the smallest
        ``doc_id`` in the group.
    """
    texts = filter_non_null_ids(docs).select("doc_id", utf8_bytes())
    fingerprints = map_batches(
        texts,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        _FINGERPRINTS_SCHEMA,
    )
    return group_fingerprints(
        materialise(fingerprints, "fingerprints"), max_distance, bucket_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, unchanged."""
    groups = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    valid_docs = filter_non_null_ids(docs)
    representatives = valid_docs.join(
        groups.filter("doc_id = component_id").hint("merge"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = representatives.withColumn("place", row_number).filter("place = 1")
    return deduplicated.select(valid_docs.columns).toDF(*docs.columns)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with only A to Z lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    fingerprints = [
        fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
    ]
    return pa.record_batch([batch["doc_id"], fingerprints], schema=_FINGERPRINTS_SCHEMA)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame of ``doc_id`` and ``fingerprint``."""
    salted = add_salt(fingerprints.select("doc_id", "fingerprint"), "doc_id")
    nodes = salted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), collect_salts()
    )
    nodes = materialise(nodes, "distinct-fingerprints")
    components = connected_components(
        _find_neighbours(nodes, max_distance, bucket_size)
    )
    groups = replicate_per_salt(nodes.join(components.hint("merge"), "node", "left"))
    return salted.join(groups.hint("merge"), ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", F.coalesce("component", "node").alias("component_id")
    )


def _find_neighbours(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return partial adjacency lists (``node``, ``neighbours``) with every edge at least once."""
    lookups = nodes.selectExpr(
        "node", "fingerprint", "fingerprint AS probe", "0 AS open_from"
    )
    neighbour_dfs = []
    for segment_bits in _SEGMENT_BITS:
        entries = _expand_segment_probes(
            lookups.filter("probe = fingerprint"), segment_bits, max_distance=0
        )
        lookups = _expand_segment_probes(lookups, segment_bits, max_distance)
        # The last level has so few free bits that every bucket is small.
        oversized_buckets = (
            None
            if segment_bits == _SEGMENT_BITS[-1]
            else _find_oversized_buckets(entries, bucket_size)
        )
        if oversized_buckets is None:
            neighbour_dfs.append(_verify_candidates(lookups, entries, max_distance))
            break
        small_bucket_entries = entries.join(oversized_buckets, "bucket", "left_anti")
        neighbour_dfs.append(
            _verify_candidates(lookups, small_bucket_entries, max_distance)
        )
        lookups = materialise(
            lookups.join(oversized_buckets, "bucket", "left_semi"), "crowded-lookups"
        )
    return reduce(DataFrame.unionByName, neighbour_dfs)


def _expand_segment_probes(
    lookups: DataFrame, segment_bits: int, max_distance: int
) -> DataFrame:
    """Split each lookup's free bits in half and probe the Hamming ball around each half.

    A ``probe`` is the fingerprint with some of its fixed bits flipped. It identifies the ``bucket``
    of all fingerprints that match it outside the ``segment_bits`` free bits at ``open_from``.
    """
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for radius in range(max_distance // 2 + 1)
        for flipped_bits in combinations(range(segment_bits), radius)
    ]
    probe_distance = _hamming_distance(F.col("probe"), F.col("fingerprint"))
    probe = F.expr("probe ^ shiftleft(flip, open_from + half)")
    return (
        lookups.withColumn("half", F.explode(F.lit([0, segment_bits])))
        .withColumn("flip", F.explode(F.lit(flip_masks).cast("array<bigint>")))
        .filter(2 * F.bit_count("flip") <= max_distance - probe_distance)
        # Matches are symmetric, so each pair only needs to be probed in one direction.
        .filter((probe_distance > 0) | (probe <= F.col("fingerprint")))
        .withColumns(
            {
                "probe": probe,
                "open_from": F.col("open_from") + segment_bits - F.col("half"),
            }
        )
        .withColumn(
            "fixed", F.expr(f"probe | shiftleft({2**segment_bits - 1}L, open_from)")
        )
        .withColumn("bucket", F.xxhash64("open_from", "fixed"))
        .drop("half", "flip", "fixed")
    )


def _find_oversized_buckets(entries: DataFrame, bucket_size: int) -> DataFrame | None:
    bucket_counts = entries.groupBy("bucket").count()
    oversized_buckets = materialise(
        bucket_counts.filter(F.col("count") > bucket_size), "crowded-buckets"
    )
    return None if oversized_buckets.isEmpty() else oversized_buckets


def _verify_candidates(
    lookups: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    members = F.collect_list(F.struct("node", "fingerprint")).alias("members")
    # Materialising gives this side of the join its own shuffle, which lets Spark split skewed
    # partitions when many lookups hit the same bucket.
    buckets = materialise(entries.groupBy("bucket").agg(members), "segment-table")

    def is_neighbour(member: Column) -> Column:
        return _hamming_distance(member["fingerprint"], F.col("fingerprint")).between(
            1, max_distance
        )

    neighbours = F.filter("members", is_neighbour)["node"].alias("neighbours")
    return lookups.join(buckets.hint("merge"), "bucket").select("node", neighbours)


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))
