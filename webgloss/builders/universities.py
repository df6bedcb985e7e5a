"""Build a host-level university annotation from an institution registry and a scraped ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions import html_tables
from webgloss.functions.delimited import decimal_number, parse_integer
from webgloss.functions.json_bodies import parse_body
from webgloss.functions.keys import strip_outer_dots
from webgloss.functions.text import UNICODE_FLAGS, let, remove_literal, trim
from webgloss.operators.columns import with_columns_evaluated_once, with_host_key
from webgloss.operators.ranking import keep_last
from webgloss.workspace import Workspace, job

REGISTRY_SCHEMA = "array<struct<name: string, country: string, domains: array<string>>>"

# A link to a profile page looks like "2025/some-college.php".
PROFILE_PREFIX, PROFILE_SUFFIX = "2025/", ".php"

# Maps profile page labels to output column names.
RANK_LABELS = {
    "World Rank": "world_rank",
    "National Rank": "national_rank",
    "Education Rank": "education_rank",
    "Employability Rank": "employability_rank",
    "Faculty Rank": "faculty_rank",
    "Research Rank": "research_rank",
}
DOMAIN_LABEL, SCORE_LABEL = "Domain", "Score"


def _filter_by_kind(documents: DataFrame, kind: str) -> DataFrame:
    return documents.filter((F.col("doc_kind") == kind) & (F.col("body") != ""))


def _explode_registry_domains(documents: DataFrame) -> DataFrame:
    """Explode the registry into one row per entry and domain."""
    entries = _filter_by_kind(documents, "registry").select(
        "document_id",
        F.posexplode(parse_body("body", REGISTRY_SCHEMA)).alias("position", "entry"),
    )
    domains = entries.withColumn("claimed", F.explode("entry.domains")).select(
        strip_outer_dots(F.lower("claimed")).alias("domain"),
        F.coalesce("entry.name", F.lit("")).alias("institution_name"),
        F.coalesce("entry.country", F.lit("")).alias("country"),
        "document_id",
        "position",
    )
    return domains.filter(F.col("domain").contains("."))


def institutions(documents: DataFrame) -> DataFrame:
    """Return the name and country for each registry domain, keeping the last entry per domain."""
    order_cols = ["document_id", "position"]
    return keep_last(_explode_registry_domains(documents), ["domain"], order_cols).drop(
        *order_cols
    )


def ranking_links(documents: DataFrame, prefix: str = PROFILE_PREFIX) -> DataFrame:
    """Extract profile links from the table cells of the ranking pages, numbered per page."""
    pages = with_columns_evaluated_once(
        _filter_by_kind(documents, "ranking_list"),
        links=html_tables.extract_cell_links("body"),
    )
    decoded = pages.select(
        "document_id",
        html_tables.extract_link_texts("links").alias("text"),
        html_tables.decode_entities(
            F.transform("links", html_tables.link_target)
        ).alias("href"),
    )

    def is_profile_link(link: Column) -> Column:
        has_text = trim(link["text"]) != ""
        return (
            has_text
            & link["href"].startswith(prefix)
            & link["href"].endswith(PROFILE_SUFFIX)
        )

    profile_links = F.filter(F.arrays_zip("text", "href"), is_profile_link)
    return decoded.select(
        "document_id", F.posexplode(profile_links).alias("position", "link")
    ).select(
        "document_id",
        (F.col("position") + 1).alias("link_no"),
        trim("link.text").alias("link_name"),
        "link.href",
    )


def parse_ranking_profiles(documents: DataFrame) -> DataFrame:
    """Parse the domain, ranks and score from the latest download of each profile page.

    Pages are parsed before deduplication so that only the extracted fields are shuffled.
    """
    cells = F.transform(
        F.flatten(html_tables.extract_two_cell_rows("body")), html_tables.without_tags
    )
    pages = with_columns_evaluated_once(
        _filter_by_kind(documents, "ranking_profile"),
        encoded=cells,
        cells=F.transform(html_tables.decode_entities(F.col("encoded")), trim),
    )

    def get_value(label: Column) -> Column:
        # Cells alternate between labels and values. If a label repeats, use its last value.
        values = F.filter(
            "cells", lambda _, i: (i % 2 == 1) & (F.get("cells", i - 1) == label)
        )
        return F.try_element_at(values, F.lit(-1))

    def get_numeric_text(label: Column) -> Column:
        return remove_literal(
            F.regexp_extract(get_value(label), UNICODE_FLAGS + r"^\S*", 0), ","
        )

    rank_texts = F.transform(F.lit(list(RANK_LABELS)), get_numeric_text)
    parsed = pages.select(
        "document_id",
        "file_name",
        F.lower(get_value(F.lit(DOMAIN_LABEL))).alias("domain"),
        F.transform(rank_texts, lambda text: parse_integer(text, signed=False)).alias(
            "ranks"
        ),
        let(get_numeric_text(F.lit(SCORE_LABEL)), decimal_number).alias(
            "ranking_score"
        ),
    )
    latest = keep_last(parsed, ["file_name"], ["document_id"]).filter(
        F.col("domain") != ""
    )
    rank_exprs = (
        f"ranks[{i}] AS {name}" for i, name in enumerate(RANK_LABELS.values())
    )
    return latest.selectExpr("file_name", "domain", *rank_exprs, "ranking_score")


def get_ranked_institutions(documents: DataFrame) -> DataFrame:
    """Join ranking links to their profiles, keeping the last link per domain."""
    order_cols = ["document_id", "link_no"]
    links = ranking_links(documents).withColumnRenamed("href", "file_name")
    joined = keep_last(links, ["file_name"], order_cols).join(
        parse_ranking_profiles(documents), "file_name"
    )
    return keep_last(joined, ["domain"], order_cols).drop("file_name", *order_cols)


def universities(documents: DataFrame) -> DataFrame:
    """Return one row per domain in the registry or the ranking, preferring the ranking's name."""
    # Both sides have one row per domain, so this join cannot be skewed.
    joined = institutions(documents).join(
        get_ranked_institutions(documents), "domain", "full"
    )
    annotation = joined.select(
        "domain",
        F.lit(True).alias("is_university"),
        F.col("institution_name").isNotNull().alias("in_registry"),
        F.col("link_name").isNotNull().alias("in_ranking"),
        F.coalesce("country", F.lit("")).alias("country"),
        F.coalesce("link_name", "institution_name").alias("university_name"),
        *RANK_LABELS.values(),
        "ranking_score",
    )
    return with_host_key(annotation)


@job
def extract_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON institution registry into one row per domain."""
    return institutions(Workspace(spark, data_dir).table("source_documents"))


@job
def extract_ranking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract institution profile links from the stored ranking pages."""
    return ranking_links(Workspace(spark, data_dir).table("source_documents"))


@job
def extract_ranking_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain, six ranks and score from each stored profile page."""
    return parse_ranking_profiles(Workspace(spark, data_dir).table("source_documents"))


@job
def build_universities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    with_ranking: bool = True,
    allow_empty: bool = False,
) -> DataFrame:
    """Publish the university host annotation. Ranking columns are null if ranking is disabled."""
    workspace = Workspace(spark, data_dir, output)
    documents = workspace.table("source_documents")
    if not with_ranking:
        documents = _filter_by_kind(documents, "registry")
    annotation = universities(documents)
    if (
        not allow_empty
        and _explode_registry_domains(documents).isEmpty()
        and annotation.isEmpty()
    ):
        raise ValueError("neither the registry nor the ranking names a domain")

    counts = {"in_both": F.count_if(F.col("in_registry") & F.col("in_ranking"))}
    registries = documents.filter(F.col("doc_kind") == "registry")
    malformed = registries.filter(parse_body("body", REGISTRY_SCHEMA).isNull())
    return workspace.publish_annotation(
        "universities",
        annotation,
        counts=counts,
        copies=copies,
        describe_input=lambda: {"unreadable_bodies": malformed.count()},
    )
