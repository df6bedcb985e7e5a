"""Build all annotations in a single resumable run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders import (
    abuse,
    directory,
    quality,
    reliability,
    site_categories,
    source_lists,
    spam,
    tags,
    universities,
)
from webgloss.operators.columns import to_name_list
from webgloss.session import run_concurrently
from webgloss.sources import storage
from webgloss.workspace import Job, Workspace, job

log = logging.getLogger(__name__)

# Set allow_empty so that one missing download does not block the other annotations in a full build.
BUILDERS: dict[str, Job] = {
    "directory": directory.build_directory,
    "quality_scores": quality.build_quality_scores,
    "url_tags": tags.build_url_tags,
    "host_tags": partial(tags.build_host_tags, with_urls=False),
    "abuse_flags": partial(abuse.build_abuse_flags, allow_empty=True),
    "universities": partial(universities.build_universities, allow_empty=True),
    "site_categories": site_categories.build_site_categories,
    "site_categories_intl": site_categories.build_site_categories_intl,
    "source_reliability": reliability.build_source_reliability,
    "source_lists_intl": source_lists.build_source_lists_intl,
    "spam_flags": spam.build_spam_flags,
}


def profile_host_keys(annotations: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct and duplicate host keys, and rows missing a host key per annotation."""
    spark = next(iter(annotations.values())).sparkSession
    host_key = F.col("surt_host_name")
    row_count = F.col("rows")
    # Add a zero-count placeholder row per annotation so that empty ones still appear in the result.
    placeholders = spark.range(1).select(
        F.explode(F.lit(list(annotations))).alias("annotation"),
        F.lit("").alias("surt_host_name"),
        F.lit(0).alias("rows"),
    )
    labelled_dfs = (
        df.select(F.lit(name), host_key, F.lit(1)) for name, df in annotations.items()
    )
    has_host = F.coalesce(host_key != "", F.lit(False))
    return (
        reduce(DataFrame.union, labelled_dfs, placeholders)
        .groupBy("annotation", host_key)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("annotation")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.count_if(has_host).alias("host_keys"),
            F.count_if(has_host & (row_count > 1)).alias("repeated_keys"),
            F.sum(F.when(has_host, 0).otherwise(row_count)).alias("hostless_rows"),
        )
    )


def _ensure_built(work: Workspace, name: str) -> DataFrame:
    """Build an annotation in its own folder unless already complete, and return its host keys."""
    spark, output_dir = work.spark, work.path(name)
    success_marker = storage.join(output_dir, storage.SUCCESS_MARKER)
    if storage.exists(spark, success_marker):
        log.info("%s is complete already", name)
    else:
        storage.quarantine_incomplete_output(spark, work.output, name)
        BUILDERS[name](spark, work.data_dir, output_dir)
        storage.write_text(spark, success_marker, "")
    table_path = storage.literal(storage.join(output_dir, f"{name}.parquet"))
    return spark.read.schema("surt_host_name string").parquet(table_path)


@job
def build_all_annotations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    annotations: Sequence[str] = (),
) -> DataFrame:
    """Build the given annotations (all by default) and profile their host keys.

    Each annotation is written to ``<output>/<name>/`` with its report and side tables, followed by
    a success marker. A rerun with the same ``output`` skips completed annotations and rebuilds the
    rest.
    """
    names = list(dict.fromkeys(to_name_list(annotations))) or list(BUILDERS)
    unknown_names = [name for name in names if name not in BUILDERS]
    if unknown_names:
        raise ValueError(
            f"unknown annotation {unknown_names[0]}; choose from {', '.join(BUILDERS)}"
        )
    work = Workspace(spark, data_dir, output)
    log.info("building %s in %s", ", ".join(names), work.output)
    host_key_dfs = run_concurrently(
        spark, [partial(_ensure_built, work, name) for name in names]
    )
    return profile_host_keys(dict(zip(names, host_key_dfs)))
