"""Build a URL and host annotation with category and language from a curated web directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions import keys
from webgloss.functions.delimited import Layout, has_invalid_integer, typed_columns
from webgloss.functions.text import map_lookup
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import with_columns_evaluated_once, with_host_key
from webgloss.session import run_concurrently
from webgloss.workspace import Workspace, job

SITE_FILES, CATEGORY_FILES = "-c.tsv", "-s.tsv"
SITE_LAYOUT = {
    "url": "string",
    "title": "string",
    "description": "string",
    "category_id": "bigint",
}
CATEGORY_LAYOUT = {
    "category_id": "bigint",
    "category_path": "string",
    "site_count": "int",
    "description": "string",
    "geo1": "string",
    "geo2": "string",
}

# Non-English categories are nested under "World/<language name>".
INTERNATIONAL_ROOT_TOPIC = "World"
DEFAULT_LANGUAGE = "en"
MAX_LANGUAGE_CODE_LENGTH = 4
DOMAIN_LENGTH_RANGE = (4, 253)


def _parse_typed_rows(lines: DataFrame, suffix: str, layout: Layout) -> DataFrame:
    """Parse TSV lines from files ending in ``suffix`` into typed columns.

    Missing fields become null, extra fields are ignored, and lines with invalid integers are
    dropped.
    """
    matching_lines = lines.filter(
        F.col("file_name").endswith(suffix) & (F.col("line") != "")
    )
    fields = F.col("fields")
    return (
        with_columns_evaluated_once(matching_lines, fields=F.split("line", "\t"))
        .filter(~has_invalid_integer(fields, layout))
        .select("line_id", *typed_columns(fields, layout))
    )


def parse_sites(lines: DataFrame) -> DataFrame:
    return _parse_typed_rows(lines, SITE_FILES, SITE_LAYOUT)


def categories(lines: DataFrame, languages: Mapping[str, str]) -> DataFrame:
    parsed_df = _parse_typed_rows(lines, CATEGORY_FILES, CATEGORY_LAYOUT)
    return parsed_df.withColumn(
        "lang", get_language_code(F.col("category_path"), languages)
    )


def get_language_code(path: Column, languages: Mapping[str, str]) -> Column:
    """Return a category's language code, or the language name if it is not in ``languages``."""
    language_name = F.split_part(path, F.lit("/"), F.lit(2))
    is_international = path.startswith(INTERNATIONAL_ROOT_TOPIC + "/")
    code = F.coalesce(map_lookup(language_name, languages), language_name)
    return F.when(is_international, code).otherwise(DEFAULT_LANGUAGE)


def _extract_listed_urls(lines: DataFrame) -> DataFrame:
    """Return ``(url, category)`` for each site line with an HTTP(S) URL and a known category."""
    web_sites = (
        parse_sites(lines)
        .filter(F.col("url").rlike("^https?://"))
        .select("url", "category_id")
    )
    category_paths = (
        _parse_typed_rows(lines, CATEGORY_FILES, CATEGORY_LAYOUT)
        .select("category_id", F.col("category_path").alias("category"))
        .dropna()
        .distinct()
    )
    return annotate(web_sites, category_paths, "category_id", required=True).drop(
        "category_id"
    )


def _filter_valid_hosts(listings: DataFrame) -> DataFrame:
    domain = F.col("domain")
    is_valid = (
        domain.contains(".")
        & F.length(domain).between(*DOMAIN_LENGTH_RANGE)
        & ~domain.contains("..")
        & ~domain.contains("@")
    )
    return with_host_key(
        with_columns_evaluated_once(
            listings, domain=keys.extract_raw_domain("url")
        ).filter(is_valid)
    )


def directory(
    lines: DataFrame, languages: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per HTTP(S) URL and category, dropping sites in unknown categories."""
    return _filter_valid_hosts(_extract_listed_urls(lines).distinct()).select(
        "surt_host_name",
        keys.url_key("url", host=F.col("surt_host_name")).alias("url_surtkey"),
        "domain",
        get_language_code(F.col("category"), languages or {}).alias("lang"),
        "category",
    )


def extract_host_listings(lines: DataFrame) -> DataFrame:
    """Return the same host keys and categories as ``directory``, without deduplicating."""
    return _filter_valid_hosts(_extract_listed_urls(lines)).select(
        "surt_host_name", "category"
    )


def aggregate_host_topics(listings: DataFrame) -> DataFrame:
    """Collect each host's distinct top-level categories into a ``topics`` array."""
    topic = F.substring_index("category", "/", 1)
    return listings.groupBy("surt_host_name").agg(F.collect_set(topic).alias("topics"))


def filter_unmapped_languages(df: DataFrame) -> DataFrame:
    """Return rows whose ``lang`` is too long to be a code, indicating an unmapped language name."""
    return df.filter(F.length("lang") > MAX_LANGUAGE_CODE_LENGTH)


@job
def read_directory_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory's site files into typed rows, skipping malformed lines."""
    return parse_sites(Workspace(spark, data_dir).table("directory_lines"))


@job
def read_directory_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory's category files into typed rows, with each category's language."""
    workspace = Workspace(spark, data_dir)
    return categories(workspace.table("directory_lines"), workspace.settings.languages)


@job
def audit_unmapped_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct categories for each directory language that has no code mapping."""
    return (
        filter_unmapped_languages(read_directory_categories(spark, data_dir))
        .groupBy("lang")
        .agg(F.count_distinct("category_path").alias("categories"))
    )


@job
def build_directory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Publish the directory as an annotation that can be joined to the host or URL index.

    The report counts the unmapped languages, and the side table ``unmapped_languages`` lists them.
    """

    def compute_metrics(published_df: DataFrame) -> dict:
        unmapped_df = (
            filter_unmapped_languages(published_df)
            .groupBy("lang")
            .agg(F.count("*").alias("entries"))
        )
        metric_tasks = {
            "domains": published_df.select("domain").distinct().count,
            "unmapped_languages": partial(
                workspace.side_table, "unmapped_languages", unmapped_df
            ),
        }
        return dict(zip(metric_tasks, run_concurrently(spark, metric_tasks.values())))

    workspace = Workspace(spark, data_dir, output)
    annotation = directory(
        workspace.table("directory_lines"), workspace.settings.languages
    )
    return workspace.publish_annotation(
        "directory",
        annotation,
        url_key="url_surtkey",
        copies=copies,
        describe=compute_metrics,
    )
