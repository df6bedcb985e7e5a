"""Parse stored CSV and TSV lines into typed fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions.text import all_matches, any_of, empty_to_null

# Maps column names to types (``string``, ``int`` or ``bigint``), in field order.
Layout = Mapping[str, str]

_CSV_FIELD = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, using a plain split for lines without quotes."""

    def unquote(field: Column) -> Column:
        return F.when(
            field.startswith('"'), F.regexp_replace(field, '^"|"("?)', "$1")
        ).otherwise(field)

    unquoted_fields = F.transform(
        all_matches(F.concat(line, F.lit(",")), _CSV_FIELD), unquote
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def parse_integer(
    text: Column, data_type: str = "bigint", *, signed: bool = True
) -> Column:
    """Parse ASCII digits as an integer; null if the text is invalid or overflows the type."""
    pattern = r"^[+-]?[0-9]++\z" if signed else r"^[0-9]++\z"
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and decimal point as a double; null otherwise."""
    is_decimal = text.rlike(r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z")
    return F.when(is_decimal, text.try_cast("double"))


def typed_columns(fields: Column, schema: Layout) -> list[Column]:
    """Return one named, typed column per schema field. Empty and missing fields are null."""

    def cast_field(text: Column, data_type: str) -> Column:
        return (
            empty_to_null(text)
            if data_type == "string"
            else parse_integer(text, data_type)
        )

    return [
        cast_field(F.get(fields, position), data_type).alias(name)
        for position, (name, data_type) in enumerate(schema.items())
    ]


def has_invalid_integer(fields: Column, schema: Layout) -> Column:
    """Check whether any non-empty numeric field fails to parse as its type. Never null."""

    def is_invalid(text: Column, data_type: str) -> Column:
        return (F.coalesce(text, F.lit("")) != "") & parse_integer(
            text, data_type
        ).isNull()

    return any_of(
        is_invalid(F.get(fields, position), data_type)
        for position, data_type in enumerate(schema.values())
        if data_type != "string"
    )
