"""Host and domain lookup reports, driven by a few arguments or a batch list of terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.external_lists import popularity_ranks
from webgloss.builders.quality import quality_scores
from webgloss.builders.universities import universities
from webgloss.functions.text import any_of, trim_end
from webgloss.operators import lookup
from webgloss.operators.annotate import annotate, annotate_small_table
from webgloss.operators.columns import with_columns_evaluated_once
from webgloss.operators.ranking import ascending, top_rows_per_key
from webgloss.session import materialise_if_needed
from webgloss.sources.catalog import DEGREE_COLUMNS, HOST_CRAWL_KEY, HOST_KEY
from webgloss.sources.sinks import SortOrder
from webgloss.workspace import Workspace, job

EXAMPLE_HOSTS = ("quillnest.example", "https://www.tarnwick.ac.xa/")
EXAMPLE_PREFIXES = ("quillnest.example", "*.ac.xa", "zz")

LINK_HISTORY_COLUMNS = ("surt_host_name", "crawl", "hcrank10", *DEGREE_COLUMNS)


class _Lookup:
    """Finds the index rows matching a few lookup arguments and exports one CSV per argument."""

    def __init__(
        self, workspace: Workspace, arguments: Sequence[str], **match_options: bool
    ):
        self._work = workspace
        self._keys = lookup.parse_lookup_keys(workspace.spark, arguments)
        self._is_wanted = any_of(
            lookup.key_matches(key, **match_options) for key in self._keys
        )
        self.rows = lookup.find_hosts(
            workspace.table("host_index"), self._keys, **match_options
        )

    def with_annotation(self, annotation: DataFrame, on: Sequence[str]) -> DataFrame:
        """Join a host annotation, reading only the key ranges that match the lookup."""
        return annotate(self.rows, annotation.filter(self._is_wanted), on)

    def export(
        self, name: str, df: DataFrame, *columns: str, sort_by: SortOrder = ()
    ) -> DataFrame:
        selected = df.select("lookup_key", *columns)
        if sort_by:
            # Materialise first: a sort samples its input, which would run the lookup twice.
            selected = materialise_if_needed(selected, "found-hosts")
        return self._work.export(
            name, selected, split_by="lookup_key", expected=self._keys, sort_by=sort_by
        )


@job
def host_link_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = (*EXAMPLE_HOSTS, "www.test"),
) -> DataFrame:
    """Show the rank and link degrees of the given hosts in every crawl."""
    workspace = Workspace(spark, data_dir, output)
    host_lookup = _Lookup(workspace, arguments, prefix=False)
    annotated = host_lookup.with_annotation(
        workspace.table("link_degrees"), HOST_CRAWL_KEY
    )
    history = host_lookup.export(
        "host_link_history", annotated, *LINK_HISTORY_COLUMNS, sort_by=["crawl"]
    )
    return history.drop("lookup_key")


@job
def university_host_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = EXAMPLE_HOSTS,
) -> DataFrame:
    """Show the given hosts in every crawl with their university details (null if unmatched)."""
    workspace = Workspace(spark, data_dir, output)
    host_lookup = _Lookup(workspace, arguments, prefix=False)
    annotated = host_lookup.with_annotation(
        universities(workspace.table("source_documents")), HOST_KEY
    )
    columns = (
        *HOST_CRAWL_KEY,
        "university_name",
        "country",
        "is_university",
        "in_registry",
    )
    history = host_lookup.export(
        "university_host_history", annotated, *columns, sort_by=["crawl"]
    )
    return history.drop("lookup_key")


@job
def hosts_under_prefix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = EXAMPLE_PREFIXES,
    whole_labels: bool = False,
) -> DataFrame:
    """List the hosts under each domain or TLD with rank and link degrees, highest ranked first."""
    workspace = Workspace(spark, data_dir, output)
    host_lookup = _Lookup(workspace, arguments, prefix=True, whole_labels=whole_labels)
    annotated = host_lookup.with_annotation(
        workspace.table("link_degrees"), HOST_CRAWL_KEY
    )
    return host_lookup.export(
        "hosts_under_prefix",
        annotated,
        *LINK_HISTORY_COLUMNS,
        sort_by=[F.desc("hcrank10")],
    )


@job
def quality_under_prefix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = EXAMPLE_PREFIXES,
    whole_labels: bool = False,
) -> DataFrame:
    """Show the page-quality metrics of the hosts under each domain or TLD."""
    workspace = Workspace(spark, data_dir, output)
    host_lookup = _Lookup(workspace, arguments, prefix=True, whole_labels=whole_labels)
    annotated = host_lookup.with_annotation(
        quality_scores(workspace.table("scored_pages")), HOST_KEY
    )
    metric_columns = ("quality_pages", "quality_avg_score", "quality_max_score")
    return host_lookup.export(
        "quality_under_prefix", annotated, *HOST_CRAWL_KEY, *metric_columns
    )


@job
def ranks_under_prefix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = EXAMPLE_PREFIXES,
    whole_labels: bool = False,
) -> DataFrame:
    """Show the hosts under each domain or TLD with their registered domain's popularity rank."""
    workspace = Workspace(spark, data_dir, output)
    host_lookup = _Lookup(workspace, arguments, prefix=True, whole_labels=whole_labels)
    ranks = popularity_ranks(workspace.table("list_lines"))
    annotated = annotate(host_lookup.rows, ranks, "url_host_registered_domain")
    columns = (*HOST_CRAWL_KEY, "popularity_rank")
    return host_lookup.export(
        "ranks_under_prefix", annotated, *columns, sort_by=["crawl"]
    )


def lookup_terms(lines: DataFrame) -> DataFrame:
    """Return the normalised terms of the ``lookup_terms`` list."""
    term_lines = lines.filter(F.col("list_name") == "lookup_terms")
    terms = with_columns_evaluated_once(term_lines, term=trim_end("line")).filter(
        F.col("term") != ""
    )
    return lookup.normalise_terms(terms.select("line_id", "term"))


def get_top_hosts_per_prefix(
    index: DataFrame, degrees: DataFrame, terms: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` highest-ranked rows per distinct lookup key, with link degrees.

    The leading sort columns come from the index and the join preserves every index row, so the
    limit can be applied before the join to keep its input small.
    """
    order = [F.desc("hcrank10"), *ascending(*HOST_CRAWL_KEY)]
    hosts = index.select(*HOST_CRAWL_KEY, "url_host_tld", "hcrank10")
    matches = lookup.match_prefixes(hosts, terms)
    top_hosts = top_rows_per_key(matches, "lookup_key", limit, order).drop("place")
    with_degrees = annotate_small_table(top_hosts, degrees, HOST_CRAWL_KEY)
    ranked = top_rows_per_key(
        with_degrees, "lookup_key", limit, order + ascending(*DEGREE_COLUMNS)
    )
    return ranked.select("lookup_key", "place", *LINK_HISTORY_COLUMNS)


def _validate_terms(workspace: Workspace, report_name: str) -> DataFrame:
    """Return the valid terms. Invalid terms are exported with a reason and do not fail the job."""
    terms = lookup_terms(workspace.table("list_lines"))
    invalid_terms = terms.filter(F.col("problem").isNotNull()).select(
        "line_id", "term", "problem"
    )
    workspace.export(f"{report_name}_bad_terms", invalid_terms)
    return terms.filter(F.col("problem").isNull()).select(
        "line_id", "lookup_key", "tld"
    )


@job
def normalise_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise domains, URLs, keys and wildcards to host keys, with a reason for invalid terms."""
    return lookup_terms(Workspace(spark, data_dir).table("list_lines"))


@job
def batch_host_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up a batch of hosts in one pass, returning the rank and link history for each term."""
    workspace = Workspace(spark, data_dir, output)
    report_name = "batch_host_lookup"
    matches = lookup.match_hosts(
        workspace.table("host_index"), _validate_terms(workspace, report_name)
    )
    annotated = annotate_small_table(
        matches, workspace.table("link_degrees"), HOST_CRAWL_KEY
    )
    return workspace.export(
        report_name, annotated.select("line_id", *LINK_HISTORY_COLUMNS)
    )


@job
def batch_prefix_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 100
) -> DataFrame:
    """Find the highest-ranked hosts under each domain or TLD in a batch, in one pass."""
    workspace = Workspace(spark, data_dir, output)
    report_name = "batch_prefix_lookup"
    index = workspace.table("host_index")
    degrees = workspace.table("link_degrees")
    return workspace.export(
        report_name,
        get_top_hosts_per_prefix(
            index, degrees, _validate_terms(workspace, report_name), limit
        ),
    )
