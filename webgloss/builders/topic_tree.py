"""Derive website topics from the wiki category graph.

Traversals start from two kinds of seed category: the curated English categories in the settings,
and the root's direct subcategories (branches), whose topics are derived from their titles.
Language links map both kinds of seed to their equivalents in the other wikis.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders import wiki_responses
from webgloss.builders.wiki_responses import ARTICLE, ENGLISH, SUBCATEGORY
from webgloss.functions.text import remove_literal
from webgloss.operators import graph
from webgloss.operators.annotate import annotate
from webgloss.operators.graph import NODE_KEYS
from webgloss.session import materialise, materialise_if_needed
from webgloss.workspace import Workspace, job

ROOT_CATEGORY = "Category:Websites by topic"
MAX_DEPTH = 4


def topic_label(title: Column | str) -> Column:
    """Convert a title such as ``Category:Board game websites`` to a label like ``board_game``."""
    return F.lower(
        F.translate(
            remove_literal(remove_literal(title, "Category:"), " websites"), " ", "_"
        )
    )


@dataclass
class TopicTree:
    """The category graph of all wikis, with methods to traverse it.

    Attributes:
        responses: the stored API responses.
        curated: a mapping from each curated topic to its English category.
        skipped: English categories excluded from traversal.
    """

    responses: DataFrame
    curated: Mapping[str, str]
    skipped: Collection[str] = ()
    max_depth: int = MAX_DEPTH

    @classmethod
    def of(cls, workspace: Workspace, use_skip_list: bool = True) -> TopicTree:
        skipped = workspace.settings.skipped if use_skip_list else ()
        return cls(
            workspace.table("wiki_responses"), workspace.settings.curated, skipped
        )

    def english_part(self) -> TopicTree:
        """Return a copy with only English and entity responses, to avoid parsing the rest."""
        is_needed = (F.col("wiki") == ENGLISH) | (F.col("request") == "entities")
        return replace(self, responses=self.responses.filter(is_needed))

    @cached_property
    def _members(self) -> DataFrame:
        """Category members, materialised to avoid reparsing their JSON at each traversal level."""
        return materialise(
            wiki_responses.category_members(self.responses), "category-members"
        )

    def _articles(self) -> DataFrame:
        return self._members.filter(F.col("ns") == ARTICLE).drop("ns")

    def _links(self, skipped: Collection[str]) -> DataFrame:
        return materialise_if_needed(
            _get_subcategory_edges(self._members, skipped), "category-links"
        )

    def curated_starts(self) -> DataFrame:
        """Return ``(topic, en_title)`` rows for the curated categories."""
        columns = {"topic": self.curated.keys(), "en_title": self.curated.values()}
        table = pa.table(
            {
                name: pa.array(list(values), pa.string())
                for name, values in columns.items()
            }
        )
        return self.responses.sparkSession.createDataFrame(table)

    def branches(self) -> DataFrame:
        """Return ``(topic, en_title)`` rows for the root's subcategories, including duplicates."""
        is_root = (F.col("wiki") == ENGLISH) & (F.col("category") == ROOT_CATEGORY)
        members_df = wiki_responses.category_members(self.responses.filter(is_root))
        subcategories_df = members_df.filter(
            (F.col("ns") == SUBCATEGORY) & ~F.col("title").isin(*self.skipped)
        )
        return subcategories_df.select(
            topic_label("title").alias("topic"), F.col("title").alias("en_title")
        )

    def translate(self, seeds_df: DataFrame) -> DataFrame:
        """Join English seeds to the ``(wiki, category)`` of their equivalents in other wikis."""
        language_links_df = wiki_responses.extract_language_links(self.responses)
        return annotate(seeds_df, language_links_df, "en_title", required=True)

    def translations(self) -> DataFrame:
        """Return the non-English equivalents of all seeds, each with a ``curated`` flag."""
        curated_df = self.curated_starts().withColumn("curated", F.lit(True))
        seeds_df = curated_df.union(self.branches().withColumn("curated", F.lit(False)))
        deduplicated_df = seeds_df.groupBy("topic", "en_title").agg(
            F.bool_or("curated").alias("curated")
        )
        return self.translate(deduplicated_df).select(
            "topic", "en_title", *NODE_KEYS, "curated"
        )

    def english_categories(self) -> DataFrame:
        """Return the English categories within ``max_depth``, labelled by their first branch by title."""
        seeds_df = _to_english_nodes(self.branches()).withColumn(
            "label", F.col("category")
        )
        reachable_df = graph.find_reachable_with_min_label(
            seeds_df, self._links(self.skipped), self.max_depth
        )
        return reachable_df.select(
            *NODE_KEYS, topic_label("label").alias("topic"), "depth"
        )

    def english_categories_with_curated(self) -> DataFrame:
        """Return the reachable and the curated English categories, each with its ``topic``."""
        return (
            self.english_categories()
            .drop("depth")
            .union(_to_english_nodes(self.curated_starts()))
        )

    def translated_categories(self) -> DataFrame:
        """Return the categories within ``max_depth`` of each topic's translated seeds.

        A category can belong to several topics.
        """
        seeds_df = self.translations().withColumnRenamed("topic", "label")
        reachable_df = graph.find_reachable_per_label(
            seeds_df, self._links(skipped=()), self.max_depth
        )
        return reachable_df.withColumnRenamed("label", "topic")

    def all_depths(self) -> DataFrame:
        """Return every category reachable at any depth, with the topic of its nearest seed."""
        translated_df = self.translations().select(*NODE_KEYS, "topic")
        is_skipped = (F.col("wiki") == ENGLISH) & F.col("category").isin(*self.skipped)
        seeds_df = _to_english_nodes(self.branches()).union(
            translated_df.filter(~is_skipped)
        )
        members_df = wiki_responses.category_members(self.responses)
        edges_df = materialise(
            _get_subcategory_edges(members_df, self.skipped), "category-links"
        )
        reachable_df = graph.find_reachable_from_nearest_start(
            seeds_df.withColumnRenamed("topic", "label"), edges_df
        )
        return reachable_df.withColumnRenamed("label", "topic")

    def articles_in(self, categories_df: DataFrame) -> DataFrame:
        """Join categories to the ``title`` of each article they directly contain."""
        return annotate(self._articles(), categories_df, NODE_KEYS, required=True)

    def article_counts(self) -> DataFrame:
        return (
            self._articles()
            .groupBy(*NODE_KEYS)
            .agg(F.count_distinct("title").alias("articles"))
        )

    def curated_articles(self, translated: bool) -> DataFrame:
        """Return the direct articles of the curated categories or their non-English equivalents.

        No traversal is needed, so only the responses for these few categories are parsed.
        """
        seeds_df = self.curated_starts()
        seeds_df = (
            materialise_if_needed(self.translate(seeds_df), "starts")
            if translated
            else _to_english_nodes(seeds_df)
        )
        members_df = wiki_responses.category_members(
            self.responses.join(seeds_df, NODE_KEYS, "left_semi")
        )
        articles_df = members_df.filter(F.col("ns") == ARTICLE)
        return deduplicate_article_topics(
            annotate(articles_df, seeds_df, NODE_KEYS, "topic", required=True)
        )


def _get_subcategory_edges(
    members_df: DataFrame, skipped: Collection[str]
) -> DataFrame:
    is_skipped = (F.col("wiki") == ENGLISH) & F.col("title").isin(*skipped)
    edges_df = members_df.filter((F.col("ns") == SUBCATEGORY) & ~is_skipped)
    return edges_df.select(*NODE_KEYS, F.col("title").alias("child"))


def deduplicate_article_topics(articles_df: DataFrame) -> DataFrame:
    """Return one row per article and topic, even if several of its categories share the topic."""
    return articles_df.select("wiki", "title", "topic").distinct()


def _to_english_nodes(seeds_df: DataFrame) -> DataFrame:
    return seeds_df.select(
        F.lit(ENGLISH).alias("wiki"), F.col("en_title").alias("category"), "topic"
    )


@job
def walk_topic_tree(
    spark: SparkSession, data_dir: str, use_skip_list: bool = True
) -> DataFrame:
    """Traverse the English topic tree four levels deep and assign one topic to each category."""
    tree = TopicTree.of(Workspace(spark, data_dir), use_skip_list).english_part()
    category_counts_df = tree.english_categories().join(
        tree.article_counts(), NODE_KEYS, "left"
    )
    return category_counts_df.select(
        "category", "topic", "depth", F.zeroifnull("articles").alias("articles")
    )


@job
def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the equivalents of the curated categories and topic branches in non-English wikis."""
    return TopicTree.of(Workspace(spark, data_dir)).translations()


@job
def walk_category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles up to four levels below each translated category."""
    tree = TopicTree.of(Workspace(spark, data_dir))
    articles_df = tree.articles_in(tree.translated_categories())
    return articles_df.groupBy("wiki", "topic", "title").agg(
        F.min("depth").alias("depth")
    )


@job
def category_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse every topic to full depth and flag the categories beyond the four-level limit."""
    tree = TopicTree.of(Workspace(spark, data_dir))
    exceeds_max_depth = (F.col("depth") > tree.max_depth).alias("beyond_limit")
    return tree.all_depths().select(*NODE_KEYS, "depth", "topic", exceeds_max_depth)
