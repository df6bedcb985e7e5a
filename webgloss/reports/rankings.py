"""Top-k reports on crawled hosts. The remaining columns break ties for deterministic results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.external_lists import (
    EXTERNAL_LISTS,
    parse_list_records,
    popularity_ranks,
    select_typed_records,
)
from webgloss.builders.quality import quality_scores
from webgloss.builders.universities import universities
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import column
from webgloss.operators.measuring import stored_and_measured
from webgloss.operators.ranking import top_rows
from webgloss.operators.top_pairs import top_joined_rows
from webgloss.reports.hosts import DEFAULT_CRAWL, crawled_hosts, get_annotated_hosts
from webgloss.session import BROADCAST_BYTES, get_threshold
from webgloss.sources.catalog import HOST_CRAWL_KEY, HOST_KEY, REGISTERED_DOMAIN
from webgloss.workspace import Workspace, job

# Source-to-output column mapping for each optional list.
RANK_LIST_COLUMNS = {
    "backlinks": {
        "GlobalRank": "backlinks_global_rank",
        "TldRank": "backlinks_tld_rank",
        "RefSubNets": "backlinks_ref_subnets",
        "RefIPs": "backlinks_ref_ips",
    },
    "gov_registry": {
        "Domain type": "gov_domain_type",
        "Organization name": "gov_organization_name",
        "City": "gov_city",
        "State": "gov_state",
    },
    "federal_sites": {
        "Federal Agency": "federal_agency",
        "Level of Government": "federal_level",
    },
    "fact_checkers": {"domain": "fact_checker_domain"},
    "misinformation": {
        "label": "misinfo_label",
        "source": "misinfo_source",
        "type": "misinfo_type",
    },
}


@job
def top_educational_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 1000
) -> DataFrame:
    """Rank the hosts of all crawls by the mean educational score of their pages."""
    workspace = Workspace(spark, data_dir, output)
    scores = quality_scores(workspace.table("scored_pages")).drop("domain")
    scored_hosts = get_annotated_hosts(
        workspace, scores.filter(F.col("quality_avg_score").isNotNull())
    )
    top_hosts = top_rows(scored_hosts, limit, F.desc("quality_avg_score"))
    return workspace.export("top_educational_hosts", top_hosts)


@job
def top_ranked_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 100
) -> DataFrame:
    """List the crawled hosts of the most popular registered domains."""
    workspace = Workspace(spark, data_dir, output)
    ranks = popularity_ranks(workspace.table("list_lines")).dropna()
    hosts = crawled_hosts(workspace).select(*HOST_CRAWL_KEY, REGISTERED_DOMAIN)
    top_hosts = top_joined_rows(
        hosts, ranks, REGISTERED_DOMAIN, "popularity_rank", limit
    )
    return workspace.export("top_ranked_hosts", top_hosts.drop(REGISTERED_DOMAIN))


@job
def top_universities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = DEFAULT_CRAWL,
    limit: int = 25,
) -> DataFrame:
    """List the top-ranked universities whose host appears in the given crawl."""
    workspace = Workspace(spark, data_dir, output)
    ranked = universities(workspace.table("source_documents")).filter(
        F.col("world_rank").isNotNull()
    )
    details = ranked.select(
        *HOST_KEY, "university_name", "country", "world_rank", "ranking_score"
    )
    university_hosts = get_annotated_hosts(workspace, details, crawl)
    return workspace.export(
        "top_universities", top_rows(university_hosts, limit, F.asc("world_rank"))
    )


def join_rank_lists(index: DataFrame, lines: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the largest ``popularity_rank``, joined to all six lists."""

    def join_optional_lists(ranked: DataFrame, top_domains: DataFrame) -> DataFrame:
        # In one pass, filter all five lists to the top domains (at most ``limit``) and size them.
        domains = F.broadcast(
            top_domains.select(F.col(REGISTERED_DOMAIN).alias("domain"))
        )
        records = parse_list_records(lines, *RANK_LIST_COLUMNS).join(
            domains, "domain", "left_semi"
        )
        projected = records.select("domain", "list_name", "fields", "problem")
        records, stats = stored_and_measured(projected, ["domain"])
        broadcast_threshold = get_threshold(lines.sparkSession, BROADCAST_BYTES)
        can_broadcast = stats.hot_keys is None and stats.bytes <= broadcast_threshold
        for list_name, column_mapping in RANK_LIST_COLUMNS.items():
            list_df = select_typed_records(records, list_name).select(
                column(EXTERNAL_LISTS[list_name].domain_column).alias(
                    REGISTERED_DOMAIN
                ),
                *(
                    column(source).alias(target)
                    for source, target in column_mapping.items()
                ),
            )
            if can_broadcast:
                ranked = ranked.join(F.broadcast(list_df), REGISTERED_DOMAIN, "left")
            else:
                ranked = annotate(ranked, list_df, REGISTERED_DOMAIN)
        return ranked

    rank_column = "popularity_rank"
    ranks = popularity_ranks(lines).filter(F.col(rank_column) > 0)
    return top_joined_rows(
        index,
        ranks,
        REGISTERED_DOMAIN,
        rank_column,
        limit,
        descending=True,
        with_details=join_optional_lists,
    )


@job
def stack_external_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = "CRAWL-2023-23",
    limit: int = 10_000,
) -> DataFrame:
    """Join six third-party lists to one crawl and show the long tail of the popularity list."""
    workspace = Workspace(spark, data_dir, output)
    joined = join_rank_lists(
        crawled_hosts(workspace, crawl), workspace.table("list_lines"), limit
    )
    return workspace.export("stack_external_lists", joined)
