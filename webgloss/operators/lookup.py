"""Look up hosts in an index by name, domain or top-level domain."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions import keys
from webgloss.functions.text import any_of, matching_labels, let, trim_end
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import to_name_list

log = logging.getLogger(__name__)


def normalise_term(term: Column) -> Column:
    """Parse a search term into a struct of ``lookup_key``, ``tld`` and ``problem``.

    A term without ``.`` or ``/`` is treated as a host key; anything else is a domain or URL.
    ``*.kalo.test``, ``test,kalo,*`` and a bare TLD match all subdomains, so their key ends in a
    comma. A rejected term has a null key, with ``problem`` set to ``invalid`` or ``has_path``.
    """
    is_host_key = ~term.rlike("[./]")
    raw_key = F.regexp_replace(term, r",\*\z", ",")
    literal_key = F.when(
        ~raw_key.rlike(r"\*|,,|^\z"), _append_comma_if(raw_key, ~term.contains(","))
    )

    authority = keys.authority(term)
    host_key = keys.host_key(F.regexp_replace(authority, r"^\*\.", ""))
    url_key = _append_comma_if(host_key, authority.startswith("*."))
    has_path = ~is_host_key & (keys.path_and_query(term) != "/")

    def build_result(key: Column) -> Column:
        valid_key = F.when(~has_path, key)
        return F.struct(
            valid_key.alias("lookup_key"),
            keys.tld_from_host_key(valid_key).alias("tld"),
            F.when(key.isNull(), "invalid").when(has_path, "has_path").alias("problem"),
        )

    return let(F.when(is_host_key, literal_key).otherwise(url_key), build_result)


def normalise_terms(terms: DataFrame) -> DataFrame:
    """Add ``lookup_key``, ``tld`` and ``problem`` to a table with a ``term`` column."""
    return terms.select("*", F.inline(F.array(normalise_term(F.col("term")))))


def _append_comma_if(key: Column, condition: Column) -> Column:
    return F.concat(key, F.when(condition, ",").otherwise(""))


def parse_lookup_keys(spark: SparkSession, arguments: str | Sequence[str]) -> list[str]:
    """Parse a few user-supplied terms into distinct lookup keys, logging and skipping bad terms."""
    if not arguments:
        raise ValueError("this lookup needs at least one argument")
    terms = spark.createDataFrame(pa.table({"term": to_name_list(arguments)}))
    rows = (
        terms.withColumn("it", normalise_term(trim_end("term")))
        .select("term", "it.*")
        .collect()
    )
    for row in rows:
        if row.problem:
            log.warning("skipping the argument %r: %s", row.term, row.problem)
    lookup_keys = list(dict.fromkeys(row.lookup_key for row in rows if not row.problem))
    if not lookup_keys:
        raise ValueError(
            f"no argument names a host or domain: {to_name_list(arguments)}"
        )
    return lookup_keys


def key_matches(key: str, *, prefix: bool, whole_labels: bool = False) -> Column:
    """Return whether ``surt_host_name`` equals the key or, with ``prefix``, starts with it.

    Prefixes are matched literally, so ``test,kalo`` also matches ``test,kalos`` unless
    ``whole_labels`` is set.
    """
    host = F.col("surt_host_name")
    if not prefix:
        return host == key
    if whole_labels and not key.endswith(","):
        return (host == key) | host.startswith(key + ",")
    return host.startswith(key)


def find_hosts(
    index: DataFrame,
    lookup_keys: Sequence[str],
    *,
    prefix: bool = False,
    whole_labels: bool = False,
) -> DataFrame:
    """Return the index rows matching a few keys, one row per match, with ``lookup_key`` first.

    All keys share a single scan. Their predicates, plus one on ``url_host_tld`` if the index has
    that column, are pushed down to the file reader, which skips non-matching row groups.
    """
    conditions = {}
    for key in lookup_keys:
        conditions[key] = key_matches(key, prefix=prefix, whole_labels=whole_labels)
        if "url_host_tld" in index.columns:
            conditions[key] &= F.col("url_host_tld") == key.partition(",")[0]
    matched = index.filter(any_of(conditions.values()))
    return matched.select(
        F.explode(matching_labels(conditions)).alias("lookup_key"), "*"
    )


def match_hosts(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Join index rows to any number of normalised terms on an exact host match."""
    return annotate(
        index,
        terms,
        on=("surt_host_name", "url_host_tld"),
        annotation_on=("lookup_key", "tld"),
        required=True,
    )


def match_prefixes(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Join index rows to every distinct ``lookup_key`` that is a prefix of their host.

    A ``startswith`` join would compare all pairs, so this uses two equi-joins instead. A key's stem
    is its longest prefix whose length is a power of two. The first join matches each host's few
    power-of-two prefixes against the stems, which filters out most hosts and gives the candidate
    key lengths for the rest. The second matches the host's prefixes of those lengths to the keys.
    """
    key = F.col("lookup_key")
    host = F.col("surt_host_name")
    distinct_keys = (
        terms.filter(key.isNotNull())
        .select(key, F.col("tld").alias("url_host_tld"))
        .distinct()
    )
    lengths_by_stem = distinct_keys.groupBy(
        _stem(key, _floor_log2_length(key)).alias("_stem")
    ).agg(F.collect_set(F.length(key)).alias("_lengths"))

    host_stems = (
        index.filter(host != "")
        .withColumn("_power", F.explode(F.sequence(F.lit(0), _floor_log2_length(host))))
        .withColumn("_stem", _stem(host, F.col("_power")))
    )
    candidates = (
        annotate(host_stems, lengths_by_stem, "_stem", required=True)
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_length") <= F.length(host))
        .select(F.left(host, F.col("_length")).alias("lookup_key"), *index.columns)
    )
    return annotate(candidates, distinct_keys, distinct_keys.columns, required=True)


def _floor_log2_length(text: Column) -> Column:
    """Return ``floor(log2(length(text)))``."""
    return F.length(F.bin(F.length(text))) - 1


def _stem(text: Column, exponent: Column) -> Column:
    return F.left(text, F.pow(F.lit(2), exponent).cast("int"))
