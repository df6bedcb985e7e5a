"""Add join keys to plain URL lists so that they can be joined to an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders import directory
from webgloss.functions import canonical, keys
from webgloss.operators.columns import with_columns_evaluated_once
from webgloss.workspace import Workspace, job


def with_url_keys(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the host key, URL key and TLD of each URL, dropping rows with a null host key."""
    host_key = F.col("surt_host_name")
    keyed = with_columns_evaluated_once(
        df, surt_host_name=keys.host_key(keys.authority(url_col))
    )
    return keyed.filter(host_key.isNotNull()).withColumns(
        {
            "url_surtkey": keys.url_key(url_col, host_key),
            "url_host_tld": keys.tld_from_host_key(host_key),
        }
    )


def with_canonical_keys(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add archive-style ``canonical_host_key`` and ``canonical_url_key``, null for invalid URLs."""
    cleaned_url = F.col("_tidy")
    keyed = with_columns_evaluated_once(
        df,
        _tidy=canonical.clean_url(url_col),
        canonical_host_key=canonical.canonical_host_key(cleaned_url),
    )
    url_key = F.concat(
        "canonical_host_key",
        F.lit(")"),
        canonical.canonical_path_and_query(cleaned_url),
    )
    return keyed.withColumn("canonical_url_key", url_key).drop("_tidy")


@job
def canonicalise_untidy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute web archive index keys for every distinct scored page or directory URL.

    ``differs`` flags URLs whose plain ``url_surtkey`` would not match in such an index.
    """
    workspace = Workspace(spark, data_dir)
    scored_urls = workspace.table("scored_pages").select("metadata.url")
    directory_urls = directory.parse_sites(workspace.table("directory_lines")).select(
        "url"
    )
    keyed = with_canonical_keys(scored_urls.union(directory_urls).dropna().distinct())
    with_both_keys = keyed.withColumn("url_surtkey", keys.url_key("url"))
    keys_differ = ~F.col("canonical_url_key").eqNullSafe(F.col("url_surtkey"))
    return with_both_keys.withColumn("differs", keys_differ)


@job
def publish_url_annotation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a list of page URLs as a keyed, sorted annotation with a join spec for each index."""
    workspace = Workspace(spark, data_dir, output)
    annotation = with_url_keys(workspace.table("pages"))
    return workspace.publish_annotation(
        "url_annotation", annotation, url_key="url_surtkey"
    )
