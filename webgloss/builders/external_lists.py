"""Parse third-party CSV lists of registered domains for joining without building an annotation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions.delimited import (
    Layout,
    csv_fields,
    has_invalid_integer,
    typed_columns,
)
from webgloss.functions.text import any_of, empty_to_null
from webgloss.operators.columns import with_columns_evaluated_once
from webgloss.sources.catalog import REGISTERED_DOMAIN
from webgloss.workspace import Workspace, job


@dataclass(frozen=True)
class ExternalList:
    layout: Layout
    domain_column: str
    has_header: bool = True

    def domain(self, fields: Column) -> Column:
        return empty_to_null(F.get(fields, list(self.layout).index(self.domain_column)))

    def problem(self, fields: Column) -> Column:
        """Return the record's validation error code, or null if it matches the schema."""
        has_wrong_field_count = F.size(fields) != len(self.layout)
        return F.when(has_wrong_field_count, "field_count").when(
            has_invalid_integer(fields, self.layout), "bad_number"
        )


def _string_layout(*column_names: str) -> Layout:
    return dict.fromkeys(column_names, "string")


# The schema of each list, using the publisher's column names.
EXTERNAL_LISTS = {
    "popularity": ExternalList(
        {"rank": "int", "domain": "string"}, "domain", has_header=False
    ),
    "backlinks": ExternalList(
        {
            "GlobalRank": "bigint",
            "TldRank": "bigint",
            "Domain": "string",
            "TLD": "string",
            "RefSubNets": "bigint",
            "RefIPs": "bigint",
        },
        "Domain",
    ),
    "gov_registry": ExternalList(
        _string_layout(
            "Domain name", "Domain type", "Organization name", "City", "State"
        ),
        "Domain name",
    ),
    "federal_sites": ExternalList(
        _string_layout("Domain", "Federal Agency", "Level of Government"), "Domain"
    ),
    "fact_checkers": ExternalList(_string_layout("domain"), "domain", has_header=False),
    "misinformation": ExternalList(
        _string_layout("url", "label", "source", "type"), "url"
    ),
}


def parse_list_records(lines: DataFrame, *list_names: str) -> DataFrame:
    """Parse the given lists' data lines into ``fields``, with a ``domain`` or a ``problem``."""
    list_name = F.col("list_name")
    fields = F.col("fields")
    has_header = any_of(
        list_name == name for name in list_names if EXTERNAL_LISTS[name].has_header
    )
    is_header = has_header & (F.col("line_no") == 1)
    errors = (
        F.when(list_name == name, EXTERNAL_LISTS[name].problem(fields))
        for name in list_names
    )
    domains = (
        F.when(list_name == name, EXTERNAL_LISTS[name].domain(fields))
        for name in list_names
    )
    data_lines = lines.filter(
        list_name.isin(*list_names) & (F.col("line") != "") & ~is_header
    )
    return (
        with_columns_evaluated_once(data_lines, fields=csv_fields(F.col("line")))
        .withColumn("problem", F.coalesce(*errors))
        .withColumn("domain", F.when(F.col("problem").isNull(), F.coalesce(*domains)))
    )


def select_typed_records(records: DataFrame, list_name: str) -> DataFrame:
    """Return the valid records of one list, cast to its declared schema."""
    valid_df = records.filter(
        (F.col("list_name") == list_name) & F.col("problem").isNull()
    )
    return valid_df.select(
        *typed_columns(F.col("fields"), EXTERNAL_LISTS[list_name].layout)
    )


def popularity_ranks(lines: DataFrame) -> DataFrame:
    """Return popularity ranks, renaming ``domain`` to the index's registered domain column."""
    return select_typed_records(
        parse_list_records(lines, "popularity"), "popularity"
    ).select(
        F.col("domain").alias(REGISTERED_DOMAIN), F.col("rank").alias("popularity_rank")
    )


@job
def read_external_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the six external lists against their schemas and quarantine invalid lines."""
    workspace = Workspace(spark, data_dir, output)
    records = parse_list_records(workspace.table("list_lines"), *EXTERNAL_LISTS)
    workspace.publish(
        "quarantined_lines",
        records.filter(F.col("problem").isNotNull()).drop("fields", "domain"),
        counts={
            name: F.count_if(F.col("list_name") == name) for name in EXTERNAL_LISTS
        },
    )
    values = F.when(F.col("problem").isNull(), F.transform("fields", empty_to_null))
    return records.select(
        "line_id", "list_name", "domain", values.alias("field_values"), "problem"
    )
