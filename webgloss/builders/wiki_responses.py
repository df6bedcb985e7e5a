"""Flatten stored wiki API responses into tables.

Malformed bodies and error responses produce no rows, and duplicate responses do not affect the
results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions import keys
from webgloss.functions.json_bodies import parse_body
from webgloss.functions.text import any_of
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import with_columns_evaluated_once
from webgloss.workspace import Workspace, job

ENGLISH = "en"
ARTICLE, SUBCATEGORY = 0, 14  # namespace IDs of category members
OFFICIAL_SITE_PROPERTY = "P856"  # the Wikidata "official website" property

_PAGES_SCHEMA_TEMPLATE = "struct<query: struct<pages: map<string, struct<{}>>>>"
_CLAIM_SCHEMA = "struct<mainsnak: struct<datavalue: struct<value: string>>>"
RESPONSE_SCHEMAS = {
    "members": "struct<query: struct<categorymembers: array<struct<ns: bigint, title: string>>>>",
    "langlinks": _PAGES_SCHEMA_TEMPLATE.format(
        "langlinks: array<struct<lang: string, `*`: string>>"
    ),
    "pageprops": _PAGES_SCHEMA_TEMPLATE.format(
        "title: string, pageprops: struct<wikibase_item: string>"
    ),
    "entities": (
        f"struct<entities: map<string, struct<claims: struct<{OFFICIAL_SITE_PROPERTY}: array<{_CLAIM_SCHEMA}>>>>>"
    ),
}


def _parse_responses(
    responses: DataFrame, request_type: str
) -> tuple[DataFrame, Column]:
    """Return the responses for one request type and an expression that parses their body."""
    return responses.filter(F.col("request") == request_type), parse_body(
        "body", RESPONSE_SCHEMAS[request_type]
    )


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return responses whose body is missing, corrupt or doesn't match the expected schema."""
    malformed_conditions = (
        (F.col("request") == request_type) & parse_body("body", schema).isNull()
        for request_type, schema in RESPONSE_SCHEMAS.items()
    )
    return responses.filter(any_of(malformed_conditions))


def category_members(responses: DataFrame) -> DataFrame:
    """Return ``(wiki, category, ns, title)`` for all articles and subcategories, with duplicates."""
    filtered, body = _parse_responses(
        responses.dropna(subset=["wiki", "category"]), "members"
    )
    members = filtered.select(
        "wiki", "category", F.inline(body["query"]["categorymembers"])
    )
    is_valid_member = (
        F.col("ns").isin(ARTICLE, SUBCATEGORY) & F.col("title").isNotNull()
    )
    return members.filter(is_valid_member).withColumn("ns", F.col("ns").try_cast("int"))


def extract_language_links(responses: DataFrame) -> DataFrame:
    """Return the distinct ``(en_title, wiki, category)`` language links of English categories."""
    filtered, body = _parse_responses(
        responses.filter(F.col("wiki") == ENGLISH), "langlinks"
    )
    pages = filtered.select(
        "category", F.explode(body["query"]["pages"]).alias("id", "page")
    )
    links = pages.select("category", F.inline("page.langlinks"))
    return links.toDF("en_title", "wiki", "category").dropna().distinct()


def extract_article_entities(responses: DataFrame) -> DataFrame:
    """Return the distinct ``(wiki, title, entity)`` rows for articles linked to an entity."""
    filtered, body = _parse_responses(responses, "pageprops")
    pages = filtered.select(
        "wiki", F.explode(body["query"]["pages"]).alias("id", "page")
    )
    entity = F.col("page.pageprops.wikibase_item").alias("entity")
    articles = pages.select("wiki", "page.title", entity)
    return articles.dropna().filter(F.col("entity") != "").distinct()


def extract_entity_sites(responses: DataFrame) -> DataFrame:
    """Return the distinct ``(entity, claim_pos, url)`` rows for all official websites."""
    filtered, body = _parse_responses(responses, "entities")
    entities = filtered.select(F.explode(body["entities"]).alias("entity", "facts"))
    claims = entities.select(
        "entity",
        F.posexplode(f"facts.claims.{OFFICIAL_SITE_PROPERTY}").alias(
            "position", "claim"
        ),
    )
    sites = claims.select(
        "entity",
        (F.col("position") + 1).alias("claim_pos"),
        F.col("claim.mainsnak.datavalue.value").alias("url"),
    )
    return sites.dropna().distinct()


def join_official_sites(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """Join articles to official websites on ``entity``, adding each site's domain and host key."""
    joined = annotate(
        extract_entity_sites(responses), articles, "entity", required=True
    )
    sites = joined.select(*articles.columns, "claim_pos", "url")
    host = F.col("host")
    return with_columns_evaluated_once(
        sites.withColumn(
            "host", keys.without_www(keys.host_name(keys.authority("url")))
        ),
        domain=F.when(host.contains("."), host),
        surt_host_name=keys.host_key("domain"),
    ).drop("host")


@job
def extract_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored member lists into the edge table of the category graph."""
    return category_members(
        Workspace(spark, data_dir).table("wiki_responses")
    ).distinct()


@job
def resolve_official_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map articles through their entities to official websites and host keys."""
    responses = Workspace(spark, data_dir).table("wiki_responses")
    return join_official_sites(extract_article_entities(responses), responses)
