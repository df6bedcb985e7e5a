"""Index statistics for planning an extraction, each computed in one pass with a small shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.directory import extract_host_listings, aggregate_host_topics
from webgloss.operators.annotate import annotate
from webgloss.operators.captures import capture_host_key, filter_fetched_pages
from webgloss.sources.catalog import HOST_KEY, REGISTERED_DOMAIN, TOPIC_SCORE_COLUMNS
from webgloss.workspace import Workspace, job

# A sketch has 2**14 entries, which gives distinct counts a standard error below 1%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ALL_CRAWLS = "ALL"


def estimate_slice_sizes(captures: DataFrame, topics: DataFrame) -> DataFrame:
    """Estimate the distinct URL count of each topic's hosts, per crawl and across all crawls.

    Only a hash of each URL goes through the join. The per-crawl HyperLogLog sketches are then
    merged for the overall estimate.
    """
    url_hashes = captures.select(
        capture_host_key(), "crawl", F.xxhash64("url_surtkey").alias("url")
    )
    sketches = (
        annotate(url_hashes, topics, HOST_KEY, required=True)
        .withColumn("topic", F.explode("topics"))
        .groupBy("topic", "crawl")
        .agg(F.hll_sketch_agg("url", SKETCH_BITS).alias("sketch"))
    )
    return (
        sketches.withColumn("crawl", F.explode(F.array("crawl", F.lit(ALL_CRAWLS))))
        .groupBy("topic", "crawl")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("urls"))
    )


@job
def approx_slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URL count for each directory topic, per crawl and overall."""
    workspace = Workspace(spark, data_dir)
    topics = aggregate_host_topics(
        extract_host_listings(workspace.table("directory_lines"))
    )
    return estimate_slice_sizes(
        filter_fetched_pages(workspace.table("url_index")), topics
    )


def estimate_score_quantiles(scores: DataFrame) -> DataFrame:
    """Return the score count and approximate quantiles for each crawl and topic that has scores."""
    infinity = F.lit(float("inf"))

    def build_summary_struct(name: str) -> Column:
        # Spark sorts NaN above all numbers, but the sketch can't order it, so substitute infinity.
        sortable_score = F.nanvl(name, infinity)
        quantiles = F.percentile_approx(
            sortable_score, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(name.removeprefix("topic_")).alias("topic"),
            F.count(name).alias("scores"),
            F.max(name).alias("largest"),
            quantiles.alias("quantiles"),
        )

    def get_quantile(position: int) -> Column:
        value = F.col("quantiles")[position]
        return F.when(value == infinity, F.col("largest")).otherwise(value)

    thresholds = (
        get_quantile(position).alias(name) for position, name in enumerate(QUANTILES)
    )
    return (
        scores.groupBy("crawl")
        .agg(
            F.array(*map(build_summary_struct, TOPIC_SCORE_COLUMNS)).alias("summaries")
        )
        .select("crawl", F.inline("summaries"))
        .filter(F.col("scores") > 0)
        .select("crawl", "topic", "scores", *thresholds)
    )


@job
def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds that keep the top 50%, 10% and 1% of each topic's captures."""
    return estimate_score_quantiles(Workspace(spark, data_dir).table("capture_scores"))


def find_heavy_hitter_domains(url_index: DataFrame, one_in: int) -> DataFrame:
    """Return the registered domains that account for at least ``1 / one_in`` of their crawl's rows.

    The index is sorted by key, so partial aggregation reduces each domain to a few rows before
    the shuffle. That makes exact counts as cheap as a sketch would be.
    """
    valid_rows = url_index.filter(
        F.col(REGISTERED_DOMAIN).isNotNull() & F.col("crawl").isNotNull()
    )
    counts = valid_rows.groupBy("crawl", REGISTERED_DOMAIN).agg(
        F.count("*").alias("domain_rows")
    )
    totals = counts.groupBy("crawl").agg(F.sum("domain_rows").alias("crawl_rows"))
    # Use a tiny lookup map (one entry per crawl), since a join on crawl would skew the partitions.
    totals_by_crawl = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("crawl", "crawl_rows")))
    )
    with_totals = counts.withColumn(
        "crawl_rows", totals_by_crawl.scalar()[F.col("crawl")]
    )
    return with_totals.filter(F.col("domain_rows") * one_in >= F.col("crawl_rows"))


@job
def approx_heavy_domains(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find each crawl's heavy-hitter domains, where one annotation row matches many index rows."""
    return find_heavy_hitter_domains(
        Workspace(spark, data_dir).table("url_index"), one_in
    )


def estimate_crawl_overlap(captures: DataFrame) -> DataFrame:
    """Estimate the distinct URL counts and Jaccard similarity for every pair of crawls.

    The index is aggregated to one fixed-size theta sketch per crawl, and only these are compared.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("url_surtkey"), SKETCH_BITS).alias("sketch")
    sorted_sketches = F.sort_array(F.collect_list(F.struct("crawl", "sketch"))).alias(
        "crawls"
    )
    crawls = F.col("crawls")

    def compare_crawls(a: Column, b: Column) -> Column:
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(a["sketch"], b["sketch"])
        )
        union_size = F.theta_sketch_estimate(
            F.theta_union(a["sketch"], b["sketch"], SKETCH_BITS + 1)
        )
        return F.struct(
            a["crawl"].alias("crawl_a"),
            b["crawl"].alias("crawl_b"),
            F.theta_sketch_estimate(a["sketch"]).alias("urls_a"),
            F.theta_sketch_estimate(b["sketch"]).alias("urls_b"),
            F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
        )

    def compare_with_later_crawls(a: Column, position: Column) -> Column:
        return F.transform(
            F.slice(crawls, position + 2, F.size(crawls)),
            lambda b: compare_crawls(a, b),
        )

    sketches = captures.groupBy("crawl").agg(sketch).agg(sorted_sketches)
    return sketches.select(
        F.inline(F.flatten(F.transform(crawls, compare_with_later_crawls)))
    )


@job
def approx_crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the URL overlap between crawls, which shows how fast a URL annotation goes stale."""
    return estimate_crawl_overlap(
        filter_fetched_pages(Workspace(spark, data_dir).table("url_index"))
    )
