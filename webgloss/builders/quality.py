"""Aggregate page-level educational quality scores into a host annotation.

Aggregation has two steps. Per-domain totals can be merged in any order, which lets the streaming
job update them incrementally. The rounded means are then derived from the final totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions.keys import extract_raw_domain
from webgloss.operators.columns import with_host_key
from webgloss.workspace import Workspace, job

# Language scores are summed as decimals, because a sum of doubles depends on row order.
_SCORE = "decimal(24, 18)"
_SUM = "decimal(38, 18)"
# Round to double precision first, so floating-point noise cannot change how ties are rounded.
_SIGNIFICANT_DECIMALS = 15

_SUM_COLUMNS = (
    "pages",
    "scores",
    "score_sum",
    "languages",
    "language_sum",
    "language_excess",
)
TOTAL_COLUMNS = ("score_max", *_SUM_COLUMNS)


def compute_page_totals(pages: DataFrame) -> DataFrame:
    """Return one row of partial aggregates for each page whose URL has a scheme."""
    url = F.col("metadata.url")
    language_score = F.col("metadata.language_score")
    decimal_score = language_score.try_cast(_SCORE)
    return pages.filter(url.contains("://")).select(
        extract_raw_domain(url).alias("domain"),
        F.lit(1).cast("bigint").alias("pages"),
        F.col("score").isNotNull().cast("bigint").alias("scores"),
        F.col("score").cast("bigint").alias("score_sum"),
        F.col("score").alias("score_max"),
        language_score.isNotNull().cast("bigint").alias("languages"),
        decimal_score.cast(_SUM).alias("language_sum"),
        # Values that cannot be cast to decimal: NaN, infinity and out-of-range numbers.
        F.when(decimal_score.isNull(), language_score).alias("language_excess"),
    )


def scores_with_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals per domain with a valid host key, and derive the annotation columns."""
    return with_host_key(_aggregate_totals(totals, "domain"))


def _aggregate_totals(
    totals: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    aggregated_df = totals.groupBy(group_key).agg(
        *extra_aggs, F.max("score_max").alias("score_max"), *sums
    )
    language_mean = F.coalesce(
        _rounded_mean(
            F.col("language_excess") + F.zeroifnull("language_sum"), "languages", 3
        ),
        _rounded_mean(F.col("language_sum"), "languages", 3),
    )
    measures = {
        "quality_pages": F.col("pages").cast("int"),
        "quality_avg_score": _rounded_mean(F.col("score_sum").cast(_SUM), "scores", 2),
        "quality_max_score": F.col("score_max"),
        "quality_avg_lang_score": language_mean,
    }
    return aggregated_df.withColumns(measures)


def _rounded_mean(total: Column, count_column: str, decimals: int) -> Column:
    mean = F.round(F.try_divide(total, count_column), _SIGNIFICANT_DECIMALS)
    return F.round(mean, decimals).cast("float")


def quality_scores(pages: DataFrame) -> DataFrame:
    """Compute page count, mean and maximum score, and mean language score per raw domain.

    Variants of one host, such as with and without ``www.``, are separate rows with the same key.
    """
    return scores_with_totals(compute_page_totals(pages)).drop(*TOTAL_COLUMNS)


def quality_scores_by_host(pages: DataFrame) -> DataFrame:
    """Compute quality scores per host key, keeping the lexicographically smallest domain."""
    by_domain = scores_with_totals(compute_page_totals(pages))
    by_host = _aggregate_totals(
        by_domain, "surt_host_name", F.min("domain").alias("domain")
    )
    return by_host.withColumn("quality_pages", F.col("pages")).drop(*TOTAL_COLUMNS)


@job
def build_quality_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    by_host: bool = False,
) -> DataFrame:
    """Publish a host annotation with each domain's rated page count and quality scores.

    With ``by_host``, the output has one row per host key, so joins never duplicate index rows.
    """
    workspace = Workspace(spark, data_dir, output)
    return workspace.publish_annotation(
        "quality_scores",
        (quality_scores_by_host if by_host else quality_scores)(
            workspace.table("scored_pages")
        ),
        counts={
            "domains": F.count("*"),
            "pages": F.coalesce(F.sum("quality_pages"), F.lit(0)),
        },
        copies=copies,
    )
