"""Job registration and shared I/O for input tables, output directories and reports.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files
also take ``output``, the directory in which they create ``<name>.parquet``, ``<name>.csv`` or
``<name>.report.json``. If ``output`` is omitted, they use a temporary directory under
``spark.checkpoint.dir``, which is removed when the application ends.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from webgloss.operators.columns import to_name_list
from webgloss.operators.flags import count_true_flags
from webgloss.plans.specs import render_join_spec
from webgloss.session import apply_defaults, run_concurrently, create_temp_dir
from webgloss.sources import catalog, sinks, storage
from webgloss.sources.settings import BuilderSettings

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function


class Workspace:
    """The input and output directories for a single job run."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._output = output

    @cached_property
    def output(self) -> str:
        return self._output or create_temp_dir(self.spark, "output")

    @cached_property
    def settings(self) -> BuilderSettings:
        if storage.exists(
            self.spark, catalog.table_path(self.data_dir, "builder_settings")
        ):
            return BuilderSettings.from_table(self.table("builder_settings"))
        log.warning(
            "%s has no builder_settings; using the example settings", self.data_dir
        )
        return BuilderSettings.example()

    def table(self, name: str) -> DataFrame:
        return catalog.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return catalog.stream_table(self.spark, self.data_dir, name, files_per_batch)

    def path(self, name: str) -> str:
        return storage.join(self.output, name)

    def publish(
        self,
        name: str,
        table: DataFrame,
        *,
        copies: str | Sequence[str] = (),
        describe: Callable[[DataFrame], Mapping[str, Any]] | None = None,
        describe_input: Callable[[], Mapping[str, Any]] = dict,
        **write_options: Any,
    ) -> DataFrame:
        """Write ``<name>.parquet``, then its report, and return the table read back from storage.

        For a partitioned table, also write a file manifest, ``<name>.paths.gz``.

        Args:
            copies: additional formats to export: ``csv``, ``tsv`` or ``json``.
            describe: computes additional report metrics from the stored table.
            describe_input: computes metrics that don't depend on the table, concurrently with
                the write.
            write_options: passed to :func:`webgloss.sources.sinks.write_parquet`.
        """
        unsupported_formats = set(to_name_list(copies)) - set(sinks.TEXT_FORMATS)
        if unsupported_formats:
            raise ValueError(
                f"cannot write a copy as {', '.join(sorted(unsupported_formats))}"
            )
        path = self.path(f"{name}.parquet")
        write_task = partial(sinks.write_parquet, table, path, **write_options)
        (stored_df, write_metrics), input_metrics = run_concurrently(
            self.spark, [write_task, describe_input]
        )
        log.info("wrote %s", path)
        if partition_columns := write_options.get("partition_by"):
            relative_paths = sinks.list_relative_paths(stored_df, partition_columns)
            sinks.write_manifest(
                self.spark, relative_paths, self.path(f"{name}.paths.gz")
            )
        self.copy(name, stored_df, to_name_list(copies))
        self.report(
            name,
            {
                **write_metrics,
                **input_metrics,
                **(describe(stored_df) if describe else {}),
            },
        )
        return stored_df

    def publish_annotation(
        self,
        name: str,
        table: DataFrame,
        *,
        url_key: str | None = None,
        sort_by: Sequence[str] = (),
        counts: Mapping[str, Column] | None = None,
        **options: Any,
    ) -> DataFrame:
        """Publish a crawl-independent annotation table along with its join specs.

        The table is sorted by its join keys by default, and its report counts the rows where each
        flag is true. The join spec for the host index is written to ``join_<name>_by_host.yaml``.
        If ``url_key`` is given, ``join_<name>_by_url.yaml`` is also written for the URL index.
        """
        join_keys_by_level = {"host": ("surt_host_name", "surt_host_name")}
        if url_key:
            join_keys_by_level["url"] = ("url_surtkey", url_key)
        key_columns = [
            annotation_key for _, annotation_key in join_keys_by_level.values()
        ]
        counts = {**count_true_flags(table), **(counts or {})}
        stored_df = self.publish(
            name, table, sort_by=sort_by or key_columns, counts=counts, **options
        )

        annotation_columns = stored_df.drop(*key_columns, "url_host_tld").columns
        for level, (index_key, annotation_key) in join_keys_by_level.items():
            spec = render_join_spec(
                f"{name}.parquet", index_key, annotation_key, annotation_columns
            )
            storage.write_text(
                self.spark, self.path(f"join_{name}_by_{level}.yaml"), spec
            )
        return stored_df

    def side_table(self, name: str, table: DataFrame) -> int:
        """Write rows that may be too numerous for a report to Parquet and return the row count."""
        return sinks.write_parquet(table, self.path(f"{name}.parquet")).figures["rows"]

    def copy(
        self, name: str, table: DataFrame, formats: Sequence[str]
    ) -> list[DataFrame]:
        """Write ``<name>.<format>`` for each text format and return each read back from storage."""
        write_tasks = [
            partial(sinks.write_copy, table, self.path(f"{name}.{fmt}"), fmt)
            for fmt in formats
        ]
        return run_concurrently(self.spark, write_tasks)

    def export(self, name: str, table: DataFrame, **write_options: Any) -> DataFrame:
        """Write ``<name>.csv`` using :func:`webgloss.sources.sinks.write_csv`."""
        path = self.path(f"{name}.csv")
        exported_df = sinks.write_csv(table, path, **write_options)
        log.info("wrote %s", path)
        return exported_df

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log the figures of a run and keep them as ``<name>.report.json``."""
        log.info("%s: %s", name, metrics)
        report_json = json.dumps(metrics, indent=2, ensure_ascii=False) + "\n"
        storage.write_text(self.spark, self.report_path(name), report_json)

    def report_path(self, name: str) -> str:
        return self.path(f"{name}.report.json")
