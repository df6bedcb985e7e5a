"""Entry and host counts rolled up over the web directory's category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.directory import directory
from webgloss.functions.text import dynamic_substring_index, count_occurrences
from webgloss.operators.annotate import annotate_small_table
from webgloss.sources.catalog import HOST_KEY
from webgloss.workspace import Workspace, job


def compute_category_counts(entries: DataFrame, crawled_hosts: DataFrame) -> DataFrame:
    """Count entries, hosts and crawled hosts per category, including its subcategories.

    ``crawled_hosts`` must have one row per host. Hosts are counted with a two-stage aggregation,
    first by category and host, so that no task has to hold all the hosts of a top-level category.
    """
    crawled_flags = crawled_hosts.select(*HOST_KEY, F.lit(True).alias("crawled"))
    flagged_entries = annotate_small_table(
        entries.select(*HOST_KEY, "category"), crawled_flags, HOST_KEY
    )
    depths = F.sequence(F.lit(1), count_occurrences("category", "/") + 1)
    return (
        flagged_entries.withColumn("depth", F.explode(depths))
        .withColumn(
            "category", dynamic_substring_index("category", "/", F.col("depth"))
        )
        .groupBy("category", "depth", *HOST_KEY, "crawled")
        .count()
        .groupBy("category", "depth")
        .agg(
            F.sum("count").alias("entries"),
            F.count("*").alias("hosts"),
            F.count("crawled").alias("crawled_hosts"),
        )
    )


@job
def directory_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed hosts, and those in the latest crawl, at every level of the tree."""
    workspace = Workspace(spark, data_dir)
    index = workspace.table("host_index")
    latest_crawl = index.agg(F.max("crawl")).first()[0]
    crawled_hosts = index.filter(F.col("crawl") == latest_crawl)
    return compute_category_counts(
        directory(workspace.table("directory_lines")), crawled_hosts
    )
