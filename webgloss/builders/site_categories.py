"""Build host annotations of website types (satire, fact checking, ...) from wiki categories.

Topics propagate from each category to its articles, and from each article to the official
websites of its entity. The four jobs differ in which wikis they read and whether they traverse
subcategories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.topic_tree import TopicTree, deduplicate_article_topics
from webgloss.builders.wiki_responses import (
    extract_article_entities,
    find_malformed_responses,
    join_official_sites,
)
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import collect_distinct_labels
from webgloss.operators.flags import with_label_flags
from webgloss.session import materialise
from webgloss.workspace import Workspace, job

FLAG_PREFIX = "wiki_cat_"
SEPARATOR = ";"


def aggregate_site_categories(
    articles_df: DataFrame, responses_df: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Aggregate ``(wiki, title, topic)`` rows into one row per host, with a flag per topic.

    Each host is represented by the article with the minimum ``(wiki, title)``, so the result is
    independent of response order. Articles are pre-aggregated per entity to avoid a many-to-many
    join, since an entity can have many articles and many sites.
    """
    article_entities_df = annotate(
        extract_article_entities(responses_df),
        articles_df,
        ["wiki", "title"],
        required=True,
    )
    entities_df = article_entities_df.groupBy("entity").agg(
        F.min(F.struct("wiki", "title")).alias("article"),
        F.collect_set("wiki").alias("wikis"),
        F.collect_set("topic").alias("topics"),
    )

    def union_arrays(col_name: str) -> Column:
        distinct_arrays = F.collect_set(F.sort_array(col_name))
        return F.sort_array(F.array_distinct(F.flatten(distinct_arrays))).alias(
            col_name
        )

    sites_df = join_official_sites(entities_df, responses_df).filter(
        F.col("surt_host_name").isNotNull()
    )
    first_site = F.min(
        F.struct("article.wiki", "article.title", "claim_pos", "url", "domain")
    )
    hosts_df = sites_df.groupBy("surt_host_name").agg(
        first_site.alias("first"), union_arrays("wikis"), union_arrays("topics")
    )
    annotation_df = hosts_df.select(
        "surt_host_name",
        "first.domain",
        F.array_join("wikis", SEPARATOR).alias("wiki_langs"),
        F.col("first.title").alias("wiki_article"),
        F.array_join("topics", SEPARATOR).alias("categories"),
        "topics",
    )
    return with_label_flags(annotation_df, "topics", topics, FLAG_PREFIX).drop("topics")


def get_curated_sites(tree: TopicTree, international: bool) -> DataFrame:
    """Return hosts for the curated categories' direct articles, in English or all other wikis."""
    tree = tree if international else tree.english_part()
    articles_df = tree.curated_articles(translated=international)
    sites_df = aggregate_site_categories(
        articles_df, tree.responses, sorted(tree.curated)
    )
    return sites_df if international else sites_df.drop("wiki_langs")


def _publish(
    workspace: Workspace, name: str, sites_df: DataFrame, copies: Sequence[str]
) -> DataFrame:
    def describe_languages(published_df: DataFrame) -> dict:
        languages_df = published_df.select(
            F.explode(F.split("wiki_langs", SEPARATOR)).alias("wiki_lang")
        )
        host_counts_df = languages_df.groupBy("wiki_lang").agg(
            F.count("*").alias("hosts")
        )
        return {
            "languages": workspace.side_table(
                f"{name}_hosts_per_language", host_counts_df
            )
        }

    def count_malformed_responses() -> dict:
        return {
            "unreadable_bodies": find_malformed_responses(
                workspace.table("wiki_responses")
            ).count()
        }

    describe = describe_languages if "wiki_langs" in sites_df.columns else None
    return workspace.publish_annotation(
        name,
        sites_df,
        describe=describe,
        describe_input=count_malformed_responses,
        copies=copies,
    )


def _drop_flag_columns(sites_df: DataFrame) -> DataFrame:
    return sites_df.select(
        *(name for name in sites_df.columns if not name.startswith(FLAG_PREFIX))
    )


@job
def build_site_categories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Publish website types from the direct members of the curated English categories."""
    workspace = Workspace(spark, data_dir, output)
    sites_df = get_curated_sites(TopicTree.of(workspace), international=False)
    return _publish(workspace, "site_categories", sites_df, copies)


@job
def build_site_categories_intl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Publish website types from the curated categories' equivalents in non-English wikis."""
    workspace = Workspace(spark, data_dir, output)
    sites_df = get_curated_sites(TopicTree.of(workspace), international=True)
    return _publish(workspace, "site_categories_intl", sites_df, copies)


@job
def build_site_categories_deep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    use_skip_list: bool = True,
) -> DataFrame:
    """Publish website types from the full English topic tree and the curated categories.

    The published table also has a flag column for each topic that has articles.
    """
    workspace = Workspace(spark, data_dir, output)
    tree = TopicTree.of(workspace, use_skip_list).english_part()
    category_articles_df = tree.articles_in(tree.english_categories_with_curated())
    articles_df = materialise(
        deduplicate_article_topics(category_articles_df), "topic-articles"
    )
    sites_df = aggregate_site_categories(
        articles_df, tree.responses, collect_distinct_labels(articles_df, "topic")
    )
    return _drop_flag_columns(
        _publish(workspace, "site_categories_deep", sites_df.drop("wiki_langs"), copies)
    )


@job
def build_site_categories_intl_deep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    use_skip_list: bool = True,
) -> DataFrame:
    """Publish website types from the category trees of all topics in non-English wikis.

    The published table also has a flag column for each seed topic, including those with no hosts.
    """
    workspace = Workspace(spark, data_dir, output)
    tree = TopicTree.of(workspace, use_skip_list)
    topics = collect_distinct_labels(
        tree.curated_starts().union(tree.branches()), "topic"
    )
    articles_df = deduplicate_article_topics(
        tree.articles_in(tree.translated_categories())
    )
    sites_df = aggregate_site_categories(articles_df, tree.responses, topics)
    return _drop_flag_columns(
        _publish(workspace, "site_categories_intl_deep", sites_df, copies)
    )
