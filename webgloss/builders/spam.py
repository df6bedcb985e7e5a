"""Build a host annotation from regex blocklists of link spam and URL shorteners."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders import abuse
from webgloss.builders.external_lists import EXTERNAL_LISTS, parse_list_records
from webgloss.functions import blocklist_patterns as patterns
from webgloss.functions.keys import has_host_key
from webgloss.functions.text import trim
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import with_columns_evaluated_once, with_host_key
from webgloss.operators.flags import pivot_flags
from webgloss.operators.ranking import top_rows
from webgloss.session import materialise, materialise_if_needed
from webgloss.workspace import Workspace, job

LIST_BY_FLAG = {"wiki_spam": "spam_patterns", "wiki_shortener": "shortener_patterns"}
LINE_COLUMNS = ("line_id", "list_name", "pattern")

# Number of the blocklist's most frequent suffixes to try for a name that has no suffix.
NUM_CANDIDATE_SUFFIXES = 3
# Maximum number of combinations for which a pattern's character classes are fully expanded.
MAX_EXPANSIONS = 100

_STRINGS_PER_ROW = 256
# Prefix lengths of a pattern's longest literal, used as the join key against known domains.
_BLOCKING_KEY_LENGTHS = (3, 4, 5)


def _is_domain(name: Column) -> Column:
    return name.contains(".") & has_host_key(name)


def _explode_pattern_expansions(df: DataFrame, pattern: Column) -> DataFrame:
    """Explode each row into one row per ``name`` matched by its pattern of literals and groups.

    A null pattern yields a null name. Patterns with many expansions are expanded in several
    passes, repartitioning the partial results between passes to avoid skew.
    """
    df = with_columns_evaluated_once(
        df, name=patterns.normalize_optional_groups(pattern)
    )
    max_log_expansions = (
        df.agg(F.max(patterns.estimate_log_expansion_count("name"))).first()[0] or 0
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    for _ in range(int(max_log_expansions / math.log(_STRINGS_PER_ROW))):
        partial_expansion = F.explode(
            F.coalesce(
                patterns.expand_groups("name", _STRINGS_PER_ROW), F.array("name")
            )
        )
        df = (
            df.withColumn("name", partial_expansion)
            .repartition(num_partitions, "line_id", "name")
            .distinct()
        )
    expanded_df = df.withColumn("name", F.explode_outer(patterns.expand_groups("name")))
    return expanded_df.withColumn("name", F.lower("name"))


def pattern_domains(lines_df: DataFrame) -> DataFrame:
    """Return one row per pattern and ``domain``, with null for matches that are not valid domains.

    Only patterns of literals and non-nested alternations are expanded, since only they can be
    enumerated exactly: ``\\bkalo\\.(?:test|xa)\\b`` yields ``kalo.test`` and ``kalo.xa``.
    """
    blocklist_df = lines_df.filter(F.col("list_name").isin(*LIST_BY_FLAG.values()))
    patterns_df = with_columns_evaluated_once(
        blocklist_df, pattern=trim(F.substring_index("line", "#", 1))
    ).select(*LINE_COLUMNS)
    stripped_pattern = patterns.strip_word_boundaries("pattern")
    finite_pattern = F.when(patterns.is_finite(stripped_pattern), stripped_pattern)
    expanded_df = _explode_pattern_expansions(
        patterns_df.filter(F.col("pattern") != ""), finite_pattern
    )
    return with_columns_evaluated_once(
        expanded_df, domain=F.when(_is_domain(F.col("name")), F.col("name"))
    ).drop("name")


def expanded_patterns(lines_df: DataFrame) -> DataFrame:
    """Return each pattern with its sorted ``domains``, flagged as ``rejected`` if it has none."""
    domains = F.sort_array(F.collect_set("domain")).alias("domains")
    expanded_df = pattern_domains(lines_df).groupBy(*LINE_COLUMNS).agg(domains)
    return expanded_df.withColumn("rejected", F.size("domains") == 0)


def _find_rejected_patterns(exact_df: DataFrame) -> DataFrame:
    domain_counts_df = exact_df.groupBy(*LINE_COLUMNS).agg(
        F.count("domain").alias("domains")
    )
    return domain_counts_df.filter("domains = 0").drop("domains")


def known_domains(lines_df: DataFrame) -> DataFrame:
    """Return the distinct valid domains from the rankings, registries and abuse feeds."""
    external_df = parse_list_records(lines_df, *EXTERNAL_LISTS).select(
        F.lower(trim("domain")).alias("domain")
    )
    domains_df = external_df.union(abuse.parse_feed_listings(lines_df).select("domain"))
    validated_df = with_columns_evaluated_once(
        domains_df.distinct(), valid=_is_domain(F.col("domain"))
    )
    return validated_df.filter("valid").drop("valid")


def guessed_domains(
    lines_df: DataFrame,
    exact_df: DataFrame | None = None,
    *,
    suffixes: int = NUM_CANDIDATE_SUFFIXES,
    max_readings: int = MAX_EXPANSIONS,
) -> DataFrame:
    """Guess domains for patterns that can't be expanded exactly, recording each guess's ``method``.

    ``shortest_reading``
        Apply each quantifier's minimum count, and expand character classes and nested groups.
    ``common_suffix``
        Complete a missing or wildcard suffix with the exact patterns' most frequent suffixes.
    ``known_domain``
        Match the pattern against the domains on other lists.

    Every guess matches its pattern, ignoring any path. ``known`` indicates that the domain appears
    on another list, which makes the guess far more reliable. Invalid patterns and patterns for a
    whole TLD yield no guesses. Pass the ``pattern_domains`` result as ``exact_df`` to reuse it.
    """
    exact_df = (
        materialise_if_needed(pattern_domains(lines_df), "pattern-domains")
        if exact_df is None
        else exact_df
    )
    known_df = materialise_if_needed(known_domains(lines_df), "known-domains")
    valid_patterns_df = with_columns_evaluated_once(
        _find_rejected_patterns(exact_df), host=patterns.extract_host_pattern("pattern")
    ).dropna(subset="host")
    rewritten_cols = {
        "outline": patterns.outline("host"),
        "readings": patterns.to_minimal_pattern("host", max_readings),
    }
    inexact_patterns_df = materialise(
        valid_patterns_df.withColumns(rewritten_cols), "open-patterns"
    )
    outlines_df = _explode_pattern_expansions(
        inexact_patterns_df, F.col("outline")
    ).withColumn("clue", _blocking_key("name"))
    outlines_df = materialise_if_needed(
        outlines_df.filter("clue <> ''").drop(*rewritten_cols), "pattern-outlines"
    )
    keyed_patterns_df = inexact_patterns_df.join(outlines_df, "line_id", "left_semi")

    def select_candidates(df: DataFrame, domain: Column, method: str) -> DataFrame:
        return df.select(
            *LINE_COLUMNS, "host", domain.alias("domain"), F.lit(method).alias("method")
        )

    name = F.btrim("name", F.lit("." + patterns.WILDCARD_MARKER))
    top_suffixes = F.lit(_get_top_suffixes(exact_df, suffixes)).cast("array<string>")
    suffixed_name = F.explode(
        F.transform(top_suffixes, lambda suffix: F.concat(name, suffix))
    )
    expansions_df = _explode_pattern_expansions(
        keyed_patterns_df, F.col("readings")
    ).drop(*rewritten_cols)
    missing_suffix_df = expansions_df.union(outlines_df.drop("clue")).filter(
        ~name.contains(".")
    )
    candidates_df = (
        select_candidates(
            expansions_df.filter(name.contains(".")), name, "shortest_reading"
        )
        .union(select_candidates(missing_suffix_df, suffixed_name, "common_suffix"))
        .union(
            select_candidates(
                _join_known_domains(outlines_df, known_df),
                F.col("domain"),
                "known_domain",
            )
        )
        .filter(patterns.matches_host("host", "domain"))
        .groupBy(*LINE_COLUMNS, "domain")
        .agg(F.max("method").alias("method"))
    )
    flagged_df = annotate(
        candidates_df, known_df.withColumn("known", F.lit(True)), "domain"
    )
    return with_host_key(flagged_df.fillna({"known": False})).select(
        *LINE_COLUMNS, "domain", "surt_host_name", "method", "known"
    )


def _get_top_suffixes(exact_df: DataFrame, limit: int) -> list[str]:
    suffix = F.concat(F.lit("."), F.substring_index("domain", ".", -1)).alias("suffix")
    suffix_counts_df = exact_df.groupBy(suffix).count().filter(F.col("suffix") != ".")
    return [
        row.suffix
        for row in top_rows(suffix_counts_df, limit, F.desc("count")).collect()
    ]


def _blocking_key(outline_col: str) -> Column:
    """Return a prefix of the outline's longest non-suffix literal, which every match contains."""
    name = F.regexp_replace(outline_col, r"\.[^.]*\z", "")
    literals = F.split(name, f"[.{patterns.WILDCARD_MARKER}]")
    literals_with_length = F.transform(
        literals, lambda x: F.struct(F.length(x), x.alias("text"))
    )
    longest = F.array_max(literals_with_length)
    return F.left(longest["text"], F.lit(max(_BLOCKING_KEY_LENGTHS)))


def _join_known_domains(outlines_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Join patterns to known domains containing their blocking key, via one n-gram equi-join."""

    def extract_ngrams_at(position: Column) -> Column:
        return F.array(
            *(
                F.substring("domain", position, length)
                for length in _BLOCKING_KEY_LENGTHS
            )
        )

    positions = F.sequence(F.lit(1), F.length("domain"))
    ngrams = F.array_distinct(F.flatten(F.transform(positions, extract_ngrams_at)))
    domain_ngrams_df = known_df.select("domain", F.explode(ngrams).alias("clue"))
    pattern_keys_df = (
        outlines_df.drop("name")
        .filter(F.length("clue") >= min(_BLOCKING_KEY_LENGTHS))
        .distinct()
    )
    return annotate(domain_ngrams_df, pattern_keys_df, "clue", required=True)


def spam_flags(
    lines_df: DataFrame, with_guesses: bool = False, exact_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per domain expanded from the patterns, with a flag for each blocklist."""
    exact_df = pattern_domains(lines_df) if exact_df is None else exact_df
    listed_df = exact_df.select("list_name", "domain").dropna()
    if with_guesses:
        listed_df = listed_df.union(
            guessed_domains(lines_df, exact_df).select(*listed_df.columns)
        )
    return with_host_key(pivot_flags(listed_df, "domain", "list_name", LIST_BY_FLAG))


@job
def expand_blocklist_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand blocklist patterns into domains, writing those that yield none to a rejects table."""
    workspace = Workspace(spark, data_dir, output)
    expanded_df = materialise(
        expanded_patterns(workspace.table("list_lines")), "expanded-patterns"
    )
    workspace.publish(
        "rejected_patterns", expanded_df.filter("rejected").select(*LINE_COLUMNS)
    )
    return expanded_df


@job
def guess_open_pattern_domains(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suffixes: int = NUM_CANDIDATE_SUFFIXES,
    max_readings: int = MAX_EXPANSIONS,
) -> DataFrame:
    """Guess likely domains for the patterns with wildcards, repetition, nesting or no suffix.

    Patterns that still yield no domain are written to the side table ``unguessed_patterns``.
    """
    workspace = Workspace(spark, data_dir, output)
    lines_df = workspace.table("list_lines")
    exact_df = materialise(pattern_domains(lines_df), "pattern-domains")

    def describe(published_df: DataFrame) -> dict:
        unmatched_df = _find_rejected_patterns(exact_df).join(
            published_df, "line_id", "left_anti"
        )
        return {
            "unguessed_patterns": workspace.side_table(
                "unguessed_patterns", unmatched_df
            )
        }

    guesses_df = guessed_domains(
        lines_df, exact_df, suffixes=suffixes, max_readings=max_readings
    )
    return workspace.publish("guessed_domains", guesses_df, describe=describe)


@job
def build_spam_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    with_guesses: bool = False,
) -> DataFrame:
    """Publish a host annotation of link spammers and URL shorteners, plus the rejected patterns."""
    workspace = Workspace(spark, data_dir, output)
    lines_df = workspace.table("list_lines")
    exact_df = materialise(pattern_domains(lines_df), "pattern-domains")
    workspace.publish("rejected_patterns", _find_rejected_patterns(exact_df))
    flags_df = spam_flags(lines_df, with_guesses, exact_df)
    return workspace.publish_annotation("spam_flags", flags_df, copies=copies)
