"""Combine malware, phishing and other abuse feeds into one host annotation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions import keys
from webgloss.functions.delimited import csv_fields
from webgloss.functions.text import trim
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import (
    with_columns_evaluated_once,
    collect_distinct_labels,
    with_host_key,
)
from webgloss.operators.flags import pivot_flags
from webgloss.workspace import Workspace, job

URL_FEEDS = ("malware_urls", "phishing_urls")
DOMAIN_FEEDS = (
    "cryptojacking_domains",
    "ddos_domains",
    "malware_domains",
    "phishing_domains",
)
FEEDS = tuple(sorted(URL_FEEDS + DOMAIN_FEEDS))
FEED_BY_FLAG = {f"abuse_{feed}": feed for feed in FEEDS}


def parse_feed_listings(lines: DataFrame) -> DataFrame:
    """Return one ``(feed, domain)`` row per feed line that lists a host, including duplicates.

    ``malware_urls`` is CSV with ``#`` comments and the URL in the third field. ``phishing_urls``
    is CSV with a header and the URL in the second. The other feeds have one host per line.
    """
    feed, fields = F.col("list_name"), F.col("fields")
    entry, domain = F.col("entry"), F.col("domain")
    is_url_feed = feed.isin(*URL_FEEDS)
    parsed_df = with_columns_evaluated_once(
        lines.filter(feed.isin(*FEEDS)),
        fields=F.when(is_url_feed, csv_fields(F.col("line"))),
        entry=F.when(~is_url_feed, trim("line"))
        .when(
            (feed == "malware_urls") & ~F.get(fields, 0).startswith("#"),
            F.get(fields, 2),
        )
        .when((feed == "phishing_urls") & (F.col("line_no") != 1), F.get(fields, 1)),
        domain=keys.strip_outer_dots(
            F.when(is_url_feed, keys.host_name(keys.authority(entry))).otherwise(
                F.lower(entry)
            )
        ),
    )
    has_host = F.when(is_url_feed, entry.contains("://") & (domain != "")).otherwise(
        ~entry.startswith("#") & domain.contains(".")
    )
    return parsed_df.filter(has_host).select(feed.alias("feed"), domain)


def with_url_column(lines: DataFrame, column_name: str) -> DataFrame:
    """Rewrite ``phishing_urls`` lines so that ``column_name`` is the second CSV field.

    The column is located from each file's header. A header without it raises an error, since the
    file would otherwise silently produce no hosts.
    """
    is_phishing = F.col("list_name") == "phishing_urls"
    fields = csv_fields(F.col("line"))
    position = F.array_position(F.transform(fields, trim), column_name).cast("int")
    missing_column_error = F.raise_error(
        F.concat("file_name", F.lit(f" has no column {column_name}"))
    )
    headers_df = lines.filter(is_phishing & (F.col("line_no") == 1)).select(
        "file_name",
        F.when(position > 0, position)
        .otherwise(missing_column_error)
        .alias("url_place"),
    )
    escaped_url = F.replace(
        F.try_element_at(fields, "url_place"), F.lit('"'), F.lit('""')
    )
    joined_df = annotate(
        lines.filter(is_phishing), headers_df.distinct(), "file_name", required=True
    )
    rewritten_df = joined_df.withColumn(
        "line", F.concat_ws("", F.lit(',"'), escaped_url, F.lit('"'))
    )
    return lines.filter(~is_phishing).unionByName(rewritten_df.drop("url_place"))


def abuse_flags(lines: DataFrame) -> DataFrame:
    """Return one row per listed domain with a flag per feed. Subdomains do not inherit flags."""
    return with_host_key(
        pivot_flags(parse_feed_listings(lines), "domain", "feed", FEED_BY_FLAG)
    )


def listed_hosts(lines: DataFrame) -> DataFrame:
    """Return the distinct host keys across all feeds, with ``abuse_listed`` set to true."""
    host_keys = (
        with_host_key(parse_feed_listings(lines)).select("surt_host_name").distinct()
    )
    return host_keys.withColumn("abuse_listed", F.lit(True))


@job
def extract_feed_domains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the distinct hosts listed in each abuse feed."""
    workspace = Workspace(spark, data_dir, output)
    return workspace.publish(
        "feed_domains",
        parse_feed_listings(workspace.table("list_lines")).distinct(),
        counts={feed: F.count_if(F.col("feed") == feed) for feed in FEEDS},
    )


@job
def build_abuse_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    allow_empty: bool = False,
    phishing_url_column: str | None = None,
) -> DataFrame:
    """Publish a host annotation that flags which abuse feeds list each domain.

    Flags for feeds that weren't downloaded are omitted from the written table, so missing data
    isn't mistaken for "not listed". The returned DataFrame always has all six flags. If
    ``phishing_url_column`` is set, the phishing feed's URL column is located by that header name
    instead of by position.
    """
    workspace = Workspace(spark, data_dir, output)
    lines = workspace.table("list_lines").filter(F.col("list_name").isin(*FEEDS))
    available_feeds = collect_distinct_labels(lines, "list_name")
    if not available_feeds and not allow_empty:
        raise ValueError(f"none of the abuse feeds is present: {', '.join(FEEDS)}")
    missing_flags = [
        flag for flag, feed in FEED_BY_FLAG.items() if feed not in available_feeds
    ]
    if phishing_url_column:
        lines = with_url_column(lines, phishing_url_column)

    published_df = workspace.publish_annotation(
        "abuse_flags", abuse_flags(lines).drop(*missing_flags), copies=copies
    )
    filled_df = published_df.withColumns(dict.fromkeys(missing_flags, F.lit(False)))
    return filled_df.select("surt_host_name", "domain", *FEED_BY_FLAG)
