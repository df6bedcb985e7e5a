"""Build a host annotation from the reliability ratings in the English wiki's source lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders import rated_entries
from webgloss.builders.rated_entries import RatingRules
from webgloss.functions import keys
from webgloss.operators.columns import collect_distinct_labels
from webgloss.operators.flags import with_label_flags
from webgloss.workspace import Workspace, job

STATUSES = tuple(rated_entries.STATUS_BY_CODE.values())
SEPARATOR = "; "

_ATTRIBUTE_COLUMNS = ("wiki_page", "source", "status", "list_id")


def _explode_entries_by_host(pages_df: DataFrame, rules: RatingRules) -> DataFrame:
    """Return one row per entry and host. Entries without a domain get an empty host name."""
    entries_df = rated_entries.deduplicate_entries(
        rated_entries.extract_entries(pages_df, rules).drop("summary")
    )
    return entries_df.withColumn("domain", F.explode_outer("domains")).select(
        F.coalesce(keys.without_www(F.lower("domain")), F.lit("")).alias("host_name"),
        "page_ord",
        "entry_no",
        *_ATTRIBUTE_COLUMNS,
    )


def _aggregate_host_attributes(pages_df: DataFrame, rules: RatingRules) -> DataFrame:
    """Collect each host's distinct pages, names, statuses and lists in order of first occurrence.

    Values are deduplicated to their first occurrence before being collected, so the per-host
    aggregation only buffers values that appear in the output.
    """
    attribute_map = F.create_map(
        *(item for name in _ATTRIBUTE_COLUMNS for item in (F.lit(name), name))
    )
    first_occurrences_df = (
        _explode_entries_by_host(pages_df, rules)
        .select(
            "host_name",
            "page_ord",
            "entry_no",
            F.explode(attribute_map).alias("fact", "value"),
        )
        .groupBy("host_name", "fact", "value")
        .agg(F.min(F.struct("page_ord", "entry_no")).alias("place"))
    )

    def collect_ordered_values(col_name: str) -> Column:
        positioned_value = F.when(F.col("fact") == col_name, F.struct("place", "value"))
        return F.sort_array(F.collect_list(positioned_value))["value"].alias(col_name)

    return first_occurrences_df.groupBy("host_name").agg(
        *map(collect_ordered_values, _ATTRIBUTE_COLUMNS)
    )


def _host_columns() -> list[Column]:
    host = F.col("host_name")
    return [
        F.coalesce(keys.host_key(host), F.lit("")).alias("surt_host_name"),
        host,
        F.when(host == "", "")
        .otherwise(F.concat(F.lit("https://"), host))
        .alias("url"),
    ]


def _rating_columns() -> list[Column]:
    flags = [
        F.array_contains("status", status).alias(f"wiki_{status}")
        for status in STATUSES
    ]
    return [*flags, F.sort_array(F.array_compact("list_id")).alias("wiki_lists")]


def source_reliability(
    pages_df: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return one row per rated host with its citing pages, source names and a flag per status.

    Conflicting ratings are all retained.
    """
    statuses = F.sort_array(F.array_remove("status", rated_entries.UNKNOWN))
    return _aggregate_host_attributes(pages_df, rules).select(
        *_host_columns(),
        F.array_join("wiki_page", SEPARATOR).alias("wiki_source"),
        F.array_join("source", SEPARATOR).alias("wiki_source_name"),
        F.array_join(statuses, SEPARATOR).alias("wiki_status"),
        *_rating_columns(),
        F.size("wiki_page").alias("citing_pages"),
    )


def compute_host_ratings(
    pages_df: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return only the flags and lists of ``source_reliability``, skipping the name ordering."""
    agg_exprs = (F.collect_set(name).alias(name) for name in ("status", "list_id"))
    hosts_df = (
        _explode_entries_by_host(pages_df, rules).groupBy("host_name").agg(*agg_exprs)
    )
    return hosts_df.select(*_host_columns(), *_rating_columns())


@job
def build_source_reliability(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = ("json", "tsv"),
) -> DataFrame:
    """Publish a host annotation of reliability ratings, stored with an extra flag per list."""
    workspace = Workspace(spark, data_dir, output)
    pages_df = workspace.table("wiki_pages")
    annotation_df = source_reliability(pages_df)
    list_ids = collect_distinct_labels(
        rated_entries.filter_english_pages(pages_df), "list_id"
    )
    counts = {
        "with_host": F.count_if(F.col("host_name") != ""),
        "without_host": F.count_if(F.col("host_name") == ""),
        "cited_by_several_pages": F.count_if(F.col("citing_pages") > 1),
    }
    published_df = workspace.publish_annotation(
        "source_reliability",
        with_label_flags(annotation_df, "wiki_lists", list_ids, "wiki_list_"),
        counts=counts,
        omit=["citing_pages"],
        copies=copies,
    )
    return published_df.select(*annotation_df.drop("citing_pages").columns)
