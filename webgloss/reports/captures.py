"""Jobs that select individual captures from the URL index by annotation, e.g. for extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webgloss.builders.directory import directory
from webgloss.builders.tags import url_tags
from webgloss.builders.universities import universities
from webgloss.functions.text import empty_to_null
from webgloss.operators.annotate import annotate
from webgloss.operators.captures import (
    HIGH_SCORE_THRESHOLD,
    capture_host_key,
    deduplicate_captures,
    deduplicate_and_score_captures,
    filter_fetched_pages,
    with_max_score,
)
from webgloss.operators.joins import prefilter_for_join
from webgloss.operators.ranges import merge_ranges
from webgloss.session import materialise_if_needed
from webgloss.sources.catalog import CAPTURE_KEY, HOST_CRAWL_KEY, TOPIC_SCORE_COLUMNS
from webgloss.workspace import Workspace, job


@job
def medical_captures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    above: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Select the captures with a high medical score, along with their WARC filenames."""
    workspace = Workspace(spark, data_dir, output)
    captures = workspace.table("url_index").select(*CAPTURE_KEY, "warc_filename")
    medical_scores = workspace.table("capture_scores").filter(
        F.col("topic_medical") > above
    )
    annotated = annotate(
        captures, medical_scores, CAPTURE_KEY, TOPIC_SCORE_COLUMNS, required=True
    )
    return workspace.export("medical_captures", annotated)


@job
def tagged_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join curated tags onto every fetched capture whose URL key exactly matches a tagged URL."""
    workspace = Workspace(spark, data_dir, output)
    annotated = annotate(
        filter_fetched_pages(workspace.table("url_index")).select("url_surtkey"),
        url_tags(workspace.table("source_documents")),
        on="url_surtkey",
        annotation_on="surt_url_key",
        columns=["url", "domain", "categories"],
        required=True,
    )
    return workspace.export("tagged_captures", annotated)


@job
def university_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select every fetched page under a university's registered domain, subdomains included."""
    workspace = Workspace(spark, data_dir, output)
    pages = filter_fetched_pages(workspace.table("url_index")).select(
        "url_surtkey",
        "url_host_registered_domain",
        "crawl",
        "fetch_time",
        "warc_filename",
    )
    annotated = annotate(
        pages,
        universities(workspace.table("source_documents")),
        on="url_host_registered_domain",
        annotation_on="domain",
        columns=["university_name", "country"],
        required=True,
    )
    return workspace.export("university_captures", annotated)


@job
def annotate_chain_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the fetched pages in the directory with their category, in-degree and education score.

    The directory supplies the host key that is then used to join the link degrees.
    """
    workspace = Workspace(spark, data_dir, output)
    captures = filter_fetched_pages(workspace.table("url_index")).select(
        *CAPTURE_KEY, "warc_filename"
    )
    entries = directory(workspace.table("directory_lines"))
    captures = annotate(
        captures, entries, "url_surtkey", ["surt_host_name", "category"], required=True
    )
    captures = materialise_if_needed(captures, "listed-captures")
    degrees = prefilter_for_join(
        workspace.table("link_degrees"), captures, HOST_CRAWL_KEY
    )
    scores = prefilter_for_join(
        workspace.table("capture_scores"), captures, CAPTURE_KEY
    )
    captures = annotate(captures, degrees, HOST_CRAWL_KEY, "webgraph_indegree")
    captures = annotate(captures, scores, CAPTURE_KEY, "topic_education")
    return workspace.export("annotate_chain_captures", captures)


def merge_byte_ranges(captures: DataFrame) -> DataFrame:
    """Return the minimal set of byte ranges per WARC file that covers exactly these captures."""
    start = F.col("warc_record_offset")
    length = F.col("warc_record_length")
    ranges = deduplicate_captures(captures.filter(length > 0), length).select(
        "warc_filename", start.alias("range_start"), (start + length).alias("range_end")
    )
    return merge_ranges(ranges, "warc_filename").withColumnRenamed(
        "members", "captures"
    )


@job
def capture_byte_ranges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "topic_medical",
    above: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """List the WARC byte ranges needed to extract only the pages about a topic."""
    workspace = Workspace(spark, data_dir, output)
    high_scores = workspace.table("capture_scores").filter(F.col(topic) > above)
    selected = with_max_score(
        filter_fetched_pages(workspace.table("url_index")),
        high_scores,
        topic,
        required=True,
    )
    return workspace.export(
        "capture_byte_ranges",
        merge_byte_ranges(selected),
        sort_by=["warc_filename", "range_start"],
    )


def count_host_languages(
    captures: DataFrame, selected_scores: DataFrame, topic: str
) -> DataFrame:
    """Count selected and total captures per host, crawl and primary language.

    Groups with no selected captures are dropped.
    """
    primary_language = empty_to_null(F.substring_index("content_languages", ",", 1))
    lang = F.coalesce(primary_language, F.lit("unknown")).alias("lang")
    language_counts = (
        deduplicate_and_score_captures(captures, selected_scores, topic, lang)
        .groupBy(capture_host_key(), "crawl", "lang")
        .agg(F.count(topic).alias("selected_captures"), F.count("*").alias("captures"))
    )
    host_total = F.sum("captures").over(Window.partitionBy(*HOST_CRAWL_KEY))
    shares = language_counts.withColumn("lang_share", F.col("captures") / host_total)
    return shares.filter(F.col("selected_captures") > 0)


@job
def annotated_host_languages(
    spark: SparkSession,
    data_dir: str,
    topic: str = "topic_education",
    above: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """List the hosts that have pages about a topic in each language, with each host's rank."""
    workspace = Workspace(spark, data_dir)
    high_scores = workspace.table("capture_scores").filter(F.col(topic) > above)
    languages = count_host_languages(
        filter_fetched_pages(workspace.table("url_index")), high_scores, topic
    )
    # Both sides are already at host and crawl level, so the join needs no preparation.
    return annotate(
        languages,
        workspace.table("host_index"),
        HOST_CRAWL_KEY,
        "hcrank10",
        prepare=False,
    )
