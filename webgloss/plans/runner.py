"""Execute query specs: open the tables, chain the joins, run the action and write CSV.

The action's predicates and column list determine which partitions, row groups and columns are read
from each table. For a plain select, this pruning also applies when profiling an annotation, and the
tables are read and joined only once, regardless of the number of arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.operators.annotate import annotate
from webgloss.operators.columns import to_name_list, column, make_names_unique
from webgloss.operators.lookup import parse_lookup_keys
from webgloss.plans.actions import run_action
from webgloss.plans.narrowing import RowFilter
from webgloss.plans.specs import ActionSpec, JoinSpec, SpecError, TableSpec, load_spec
from webgloss.session import materialise, run_concurrently
from webgloss.sources import manifests, remote, shards, sinks, storage, upserts
from webgloss.sources.catalog import HOST_CRAWL_KEY
from webgloss.sources.formats import read_source, to_spark_path
from webgloss.workspace import Workspace, job

EXAMPLES_DIR = Path(__file__).with_name("examples")
SELECT_ALL_ACTION = ActionSpec("SELECT * FROM joined")

PushdownFilter = Callable[[DataFrame], DataFrame]


def open_table(
    spark: SparkSession,
    spec: TableSpec,
    columns: Iterable[str] | None = None,
    prefixes: remote.Prefixes | None = None,
    narrow: PushdownFilter | None = None,
) -> DataFrame:
    """Open the table described by ``spec``.

    ``columns``, ``prefixes`` and ``narrow`` reduce the data fetched for a ``web_prefix`` table.
    """
    location = spec.locations[0]

    def apply_file_limits(paths: Sequence[str]) -> Sequence[str]:
        if not spec.grep and spec.count is None:
            return paths
        return manifests.select_files(
            manifests.create_manifest(spark, paths), spec.grep, spec.count
        )

    if spec.kind == "source":
        return read_source(
            spark, apply_file_limits(spec.locations), spec.file_format, spec.options
        )
    if spec.kind == "latest":
        version_paths = upserts.list_active_version_paths(
            spark, to_spark_path(location)
        )
        if not version_paths:
            raise FileNotFoundError(f"{location} holds no finished snapshot")
        return spark.read.parquet(storage.literal(version_paths[0]))
    if spec.kind == "local" and (spec.manifest is None or "*" in spec.manifest):
        shard_paths = shards.find_shards(
            spark, to_spark_path(spec.manifest or location)
        )
        return shards.read_shards(spark, apply_file_limits(shard_paths))

    manifest = manifests.read_manifest(spark, to_spark_path(spec.manifest))
    paths = manifests.select_files(manifest, spec.grep, spec.count)
    if spec.kind == "web_prefix":
        urls = [remote.build_file_url(location, path) for path in paths]
        urls = _prune_partitions(spark, urls, narrow) if narrow else urls
        return remote.read_parquet_urls(spark, urls, columns, prefixes)
    prefix = to_spark_path(location)
    allow_absolute = spec.kind == "local"
    files = (
        p if allow_absolute and p.startswith("/") else storage.join(prefix, p)
        for p in paths
    )
    return shards.read_shards(spark, files)


def _prune_partitions(
    spark: SparkSession, urls: list[str], narrow: PushdownFilter
) -> list[str]:
    """Filter URLs by their partition values. If none match, keep one to provide the schema."""
    partitions = list(map(remote.folder_values, urls))
    partition_cols = set(partitions[0]).intersection(*partitions)
    values = {
        name: pa.array([p[name] for p in partitions], pa.string())
        for name in partition_cols
    }
    matching_df = narrow(spark.createDataFrame(pa.table({"_url": urls, **values})))
    return [row[0] for row in matching_df.select("_url").collect()] or urls[:1]


class _QueryInput:
    """An input table of a query. ``prefixes`` restricts it to the given hosts and crawls."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        columns: Iterable[str] | None,
        prefixes: remote.Prefixes,
        key_mapping: Mapping[str, str],
    ):
        table_prefixes = {
            key_mapping[key]: prefixes[key]
            for key in prefixes.keys() & key_mapping.keys()
        }
        self._open = partial(open_table, spark, spec, columns, table_prefixes)
        self._is_remote = spec.kind == "web_prefix"
        crawl_col = key_mapping.get("crawl")
        self._in_crawls = (
            column(crawl_col).isin(*prefixes["crawl"])
            if crawl_col in table_prefixes
            else None
        )
        self.whole = self._open()

    def part(self, narrow: PushdownFilter) -> DataFrame:
        df = narrow(self._open(narrow) if self._is_remote else self.whole)
        return df if self._in_crawls is None else df.filter(self._in_crawls)


def join_annotations(
    spark: SparkSession,
    index: TableSpec,
    joins: Sequence[JoinSpec],
    action: ActionSpec = SELECT_ALL_ACTION,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Join each annotation onto the index in order, pushing down the action's filters."""
    crawls = action.crawls_for(arguments)
    hosts = parse_lookup_keys(spark, arguments) if action.is_host_lookup else []
    prefixes = {
        key: values for key, values in zip(HOST_CRAWL_KEY, (hosts, crawls)) if values
    }
    index_input = _QueryInput(
        spark,
        index,
        _required_index_columns(action, joins),
        prefixes,
        {k: k for k in prefixes},
    )

    # schema_df is never executed. It only resolves which columns each table contributes.
    schema_df, steps = index_input.whole, []
    for join in joins:
        columns = [*join.annotation_keys, *join.columns]
        annotation = _QueryInput(spark, join.table, columns, prefixes, join.own_keys)
        left_df = schema_df
        schema_df = _join_annotation(schema_df, annotation.whole, join, prepare=False)
        added_df = schema_df.select(
            *map(column, schema_df.columns[len(left_df.columns) :])
        )
        steps.append(
            (
                join,
                annotation,
                _get_same_type_keys(left_df, annotation.whole, join),
                added_df,
            )
        )

    row_filter = RowFilter(schema_df, action, arguments)
    # Even without pushdown here, a lookup reads little data, while profiling needs a full scan.
    prepare = action.is_plain_select or not action.keys_arguments
    joined = index_input.part(row_filter.narrow)
    for join, annotation, keys, added_df in steps:
        join = replace(
            join, required=join.required or row_filter.drops_unmatched(added_df)
        )
        column_mapping = keys | (
            dict(zip(added_df.columns, join.columns)) if join.required else {}
        )
        filtered_df = annotation.part(
            partial(row_filter.narrow, own_names=column_mapping)
        )
        joined = _join_annotation(joined, filtered_df, join, prepare)
    return row_filter.narrow(joined)


def _join_annotation(
    index: DataFrame, annotation: DataFrame, join: JoinSpec, prepare: bool
) -> DataFrame:
    return annotate(
        index,
        annotation,
        join.index_keys,
        join.columns,
        annotation_on=join.annotation_keys,
        prefix=join.prefix,
        required=join.required,
        prepare=prepare,
    )


def _get_same_type_keys(
    index: DataFrame, annotation: DataFrame, join: JoinSpec
) -> dict[str, str]:
    """Return the join keys with matching types, whose predicates can be pushed to either side."""
    left_types, right_types = (
        {n.lower(): t for n, t in df.dtypes} for df in (index, annotation)
    )
    key_pairs = join.own_keys.items()
    return {
        left: right
        for left, right in key_pairs
        if left_types[left.lower()] == right_types[right.lower()]
    }


def _required_index_columns(
    action: ActionSpec, joins: Iterable[JoinSpec]
) -> set[str] | None:
    """Return the index columns that the query may use or that added columns may collide with."""
    names = action.possible_columns()
    if names is None:
        return None
    for join in joins:
        names |= {*join.index_keys, *(join.prefix + name for name in join.columns)}
    return names | {"crawl", "url_host_tld"}


def run_query(
    spark: SparkSession,
    index: str,
    joins: Sequence[str],
    action: str | None,
    arguments: Sequence[str] = (),
    *,
    output: str,
    base: str | None = None,
) -> DataFrame:
    """Run the given YAML specs, write CSV under ``output`` and return all result rows.

    The action runs once per argument and writes ``<argument>.csv``, and an ``argument`` column is
    prepended to the returned rows. Without arguments it runs once and writes ``output.csv``.
    Relative paths in a spec are resolved against ``base``, which defaults to the spec's directory.
    """
    if not action:
        raise SpecError("a query needs an action")
    action_spec = load_spec(spark, ActionSpec, action)
    index_spec = load_spec(spark, TableSpec, index, base)
    join_specs = [load_spec(spark, JoinSpec, path, base) for path in joins]
    arguments = to_name_list(arguments)
    action_spec.check_arguments(arguments)

    joined = join_annotations(spark, index_spec, join_specs, action_spec, arguments)
    if len(set(arguments)) > 1 and action_spec.is_plain_select:
        joined = materialise(_prune_columns(joined, action_spec), "wanted-rows")
    results = run_action(joined, action_spec, arguments)
    write_tasks = [
        partial(_write_result, df, argument, output) for argument, df in results.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, write_tasks))


def _prune_columns(joined: DataFrame, action: ActionSpec) -> DataFrame:
    required = {
        name.lower() for name in _required_index_columns(action, ()) or joined.columns
    }
    selected = [
        name for name in joined.columns if name.lower() in required
    ] or joined.columns[:1]
    return joined.select(*map(column, selected))


def _write_result(rows: DataFrame, argument: str | None, output: str) -> DataFrame:
    if argument is None:
        return sinks.write_csv(rows, storage.join(output, "output.csv"))
    written_df = sinks.write_csv(
        rows, storage.join(output, storage.sanitise_file_name(argument + ".csv"))
    )
    argument_col = make_names_unique([*written_df.columns, "argument"])[-1]
    return written_df.select(F.lit(argument).alias(argument_col), "*")


@job
def run_annotation_spec(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arguments: Sequence[str] = ("CRAWL-2023-23", "CRAWL-2024-33"),
) -> DataFrame:
    """List each given crawl's scored hosts with their link degrees, using the example specs."""
    return run_query(
        spark,
        EXAMPLES_DIR / "index_hosts.yaml",
        [
            EXAMPLES_DIR / "join_link_degrees.yaml",
            EXAMPLES_DIR / "join_science_scores.yaml",
        ],
        EXAMPLES_DIR / "action_one_crawl.yaml",
        arguments,
        output=Workspace(spark, data_dir, output).output,
        base=data_dir,
    )


@job
def run_free_form_action(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str = "index_captures.yaml",
    joins: Sequence[str] = ("join_capture_scores.yaml",),
    action: str = "action_science_by_domain.yaml",
    arguments: Sequence[str] = ("0.5", "0.8"),
) -> DataFrame:
    """Run any SQL template over any index and chain of annotations, and write CSV.

    Each spec is an absolute path or the name of an example, and its relative paths are resolved
    against ``data_dir``. The default action groups, aggregates and filters the groups: for each
    threshold, it finds the domains with captures whose science score exceeds it.
    """

    def resolve_spec_path(spec: str) -> str:
        return str(EXAMPLES_DIR / spec) if "/" not in str(spec) else spec

    return run_query(
        spark,
        resolve_spec_path(index),
        [resolve_spec_path(join) for join in to_name_list(joins)],
        resolve_spec_path(action),
        arguments,
        output=Workspace(spark, data_dir, output).output,
        base=data_dir,
    )
