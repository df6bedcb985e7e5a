"""Export an annotation to text formats for consumers that don't use Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.tags import url_tags
from webgloss.operators.columns import to_name_list
from webgloss.session import materialise
from webgloss.sources.sinks import TEXT_FORMATS, stringify_complex_columns
from webgloss.workspace import Workspace, job


@job
def export_annotation_formats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = TEXT_FORMATS,
) -> DataFrame:
    """Export the URL tags as CSV, TSV and JSON, then read the exports back and return their union.

    JSON keeps the tag list as an array. CSV, TSV and the returned rows render it as ``[a, b]``.
    """
    workspace, formats = Workspace(spark, data_dir, output), to_name_list(formats)
    annotation = materialise(url_tags(workspace.table("source_documents")), "url-tags")
    export_dfs = (
        stringify_complex_columns(df).select(
            F.lit(file_format).alias("export_format"), "*"
        )
        for file_format, df in zip(
            formats, workspace.copy("url_tags", annotation, formats)
        )
    )
    return reduce(DataFrame.union, export_dfs)
