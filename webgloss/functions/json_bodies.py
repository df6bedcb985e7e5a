"""Parse stored JSON responses, which may be truncated or contain an error page instead."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions.text import Text, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_body(body: Text, schema: str) -> Column:
    """Parse the body with a DDL schema, returning null unless all of it is valid, matching JSON.

    Fields missing from the schema are ignored. On its own, ``from_json`` would return partial
    results for a malformed body and ignore trailing text. The body is therefore wrapped in an
    object ending in a sentinel field, which is only reached if everything before it parses.
    """
    wrapped = F.concat(F.lit('{"value":'), body, F.lit(',"whole":true}'))
    parsed = F.from_json(
        wrapped, f"value {schema}, whole boolean, damaged string", _STRICT_JSON_OPTIONS
    )
    return let(
        parsed,
        lambda record: F.when(
            record["whole"] & record["damaged"].isNull(), record["value"]
        ),
    )
