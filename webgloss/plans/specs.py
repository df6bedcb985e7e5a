"""Table, join and action specs, parsed from YAML and validated before any data is read."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import yaml
from pyspark.sql import SparkSession

from webgloss.plans.clauses import strip_comments
from webgloss.sources import storage

LOCATION_KINDS = ("local", "s3_prefix", "web_prefix", "source", "latest")
JOIN_TYPES = ("INNER", "OUTER")

# The standard host lookup predicate, which alone determines the rows to read.
_HOST_CONDITION = re.compile(
    r"\s*surt_host_name\s*(=\s*'{argv}'|LIKE\s*'{argv}%')({and_tld})?\s*"
)
_FILTERED_SOURCE = re.compile(
    r"\bFROM\s+joined\s+WHERE\s+{where}\s*(?:(?:GROUP|HAVING|ORDER|LIMIT|WINDOW)\b|[);]|\Z)",
    re.IGNORECASE,
)

Config = Mapping[str, Any]


class SpecError(ValueError):
    """Raised when a spec is incomplete or inconsistent."""


@dataclass(frozen=True)
class TableSpec:
    """The location of a table's files and which of them to read.

    Attributes:
        kind: ``local`` (a file, directory or glob on any file system), ``s3_prefix`` or
            ``web_prefix`` (a prefix for the paths in a manifest), ``source`` (explicitly listed
            files of any format) or ``latest`` (the latest snapshot of an upserted table).
        locations: a single location or prefix, or the URLs of a ``source``.
        manifest: a file listing relative paths; with ``local``, it may be a glob pattern instead.
        grep: read only files whose path contains one of these substrings.
        count: the maximum number of files to read, applied after ``grep``.
    """

    kind: str
    locations: Sequence[str]
    manifest: str | None = None
    grep: Sequence[str] = ()
    count: int | None = None
    file_format: str | None = None
    options: Config = field(default_factory=dict)

    @classmethod
    def parse(cls, config: Config, base: str) -> TableSpec:
        table = _get_section(config, "table")
        kinds = [kind for kind in LOCATION_KINDS if table.get(kind)]
        if len(kinds) != 1:
            raise SpecError(f"a table needs exactly one of {', '.join(LOCATION_KINDS)}")
        (kind,) = kinds
        if kind.endswith("_prefix") and not table.get("paths"):
            raise SpecError(
                f"{kind} needs paths, the file that lists the table's files"
            )

        source = _get_section(table, "source")
        locations = _to_string_list(
            source.get("urls") or source.get("url") if source else table[kind]
        )
        if not locations or (kind != "source" and len(locations) > 1):
            raise SpecError(
                "a source needs url or urls; the other locations take one path"
            )
        limits = _get_section(config, "limits")
        return cls(
            kind=kind,
            locations=[_resolve(location, base) for location in locations],
            manifest=_resolve(table["paths"], base) if table.get("paths") else None,
            grep=_to_string_list(limits.get("grep")),
            count=_parse_count_limit(limits),
            file_format=source.get("format"),
            options=_get_section(source, "options"),
        )


@dataclass(frozen=True)
class JoinSpec:
    """An annotation table and how to join it. The default type, ``OUTER``, is a left outer join."""

    table: TableSpec
    index_keys: Sequence[str]
    annotation_keys: Sequence[str]
    columns: Sequence[str]
    prefix: str = ""
    required: bool = False

    @classmethod
    def parse(cls, config: Config, base: str) -> JoinSpec:
        keys = config.get("join_columns")
        sides = (
            (keys.get("left"), keys.get("right"))
            if isinstance(keys, Mapping)
            else (keys, keys)
        )
        left, right = map(_to_string_list, sides)
        if not left or len(left) != len(right):
            raise SpecError(
                f"join_columns needs equally many keys on both sides: {left}, {right}"
            )
        columns = _to_string_list(config.get("right_columns"))
        if not columns:
            raise SpecError("a join needs right_columns, the columns that it adds")
        join_type = str(config.get("join_type") or "OUTER").upper()
        if join_type not in JOIN_TYPES:
            raise SpecError(
                f"join_type must be INNER or OUTER, not {config['join_type']!r}"
            )
        table = TableSpec.parse(config, base)
        prefix = str(config.get("prefix") or "")
        return cls(table, left, right, columns, prefix, required=join_type == "INNER")

    @property
    def own_keys(self) -> dict[str, str]:
        """A mapping from each index join key to the corresponding annotation join key."""
        return dict(zip(self.index_keys, self.annotation_keys, strict=True))


@dataclass(frozen=True)
class ActionSpec:
    """A query template over the table ``joined``; see :mod:`webgloss.plans.actions`.

    Attributes:
        sql: Spark SQL with the placeholders ``{columns}`` and ``{where}``.
        where: a predicate that may use ``{argv}``, ``{and_tld}`` and ``{arg1}``, ``{arg2}``, ...
        row_limit: the maximum number of rows per argument; overrides a trailing ``LIMIT``.
        crawls: restricts every table to these crawls; ``{argv}`` expands to all the arguments.
        needs_argument: whether at least one argument is required.
        keys_arguments: whether each argument is first converted to a host key.
    """

    sql: str
    columns: str = "*"
    where: str = "true"
    row_limit: int | None = None
    crawls: Sequence[str] = ()
    needs_argument: bool = False
    keys_arguments: bool = False

    @classmethod
    def parse(cls, config: Config, base: str = "") -> ActionSpec:
        if not isinstance(config.get("sql"), str):
            raise SpecError("an action needs sql, the query to run")
        limits = _get_section(config, "limits")
        return cls(
            sql=config["sql"],
            columns=", ".join(_to_string_list(config.get("columns"))) or "*",
            where=str(config.get("where", "true")),
            row_limit=_parse_count_limit(limits) or None,
            crawls=_to_string_list(limits.get("crawls")),
            needs_argument="argv" in config,
            keys_arguments=bool(_get_section(config, "argv").get("surt_host_name")),
        )

    def check_arguments(self, arguments: Sequence[str]) -> None:
        if self.needs_argument and not arguments:
            raise SpecError("this action needs at least one argument")

    def adds_tld_to(self, columns: Sequence[str]) -> bool:
        """Return whether ``{and_tld}`` expands to a predicate for a table with these columns."""
        return self.keys_arguments and "url_host_tld" in columns

    @property
    def is_plain_select(self) -> bool:
        """Whether the query is guaranteed to need only rows matching ``where``."""
        references = re.findall(
            r"(?i)\bjoined\b", f"{self.sql} {self.columns} {self.where}"
        )
        return len(references) == 1 and bool(
            _FILTERED_SOURCE.search(strip_comments(self.sql))
        )

    @property
    def is_host_lookup(self) -> bool:
        """Whether the query is guaranteed to need only hosts prefixed by an argument's key."""
        filters_by_host = self.keys_arguments and bool(
            _HOST_CONDITION.fullmatch(self.where)
        )
        return filters_by_host and self.is_plain_select

    def possible_columns(self) -> set[str] | None:
        """Return a superset of the columns the query references, or ``None`` if it uses ``*``."""
        sql = re.sub(r"(?i)count\(\*\)", "", f"{self.sql} {self.columns} {self.where}")
        return (
            None if "*" in sql else {*re.findall(r"\w+", sql), *re.split('[`"]', sql)}
        )

    def crawls_for(self, arguments: Sequence[str]) -> list[str]:
        """Return the crawls to read for these arguments. An empty list means all crawls."""
        return [
            crawl
            for entry in self.crawls
            for crawl in (arguments if entry == "{argv}" else [entry])
        ]


def load_spec(spark: SparkSession, spec_type: type, path: str, base: str | None = None):
    """Load a spec, resolving relative paths against ``base`` (default: the spec's directory)."""
    path = _resolve(str(path), os.getcwd())
    if "://" in path or path.startswith("file:") or not os.path.isfile(path):
        if not storage.is_file(spark, path):
            raise FileNotFoundError(f"the spec {path} does not exist")
        text = storage.read_text(spark, path)
    else:
        with open(path, encoding="utf-8") as file:
            text = file.read()
    config = yaml.safe_load(text)
    try:
        if not isinstance(config, Mapping):
            raise SpecError("a spec must be a YAML mapping")
        return spec_type.parse(config, base or path.rpartition("/")[0])
    except SpecError as error:
        raise SpecError(f"{path}: {error}") from None


def render_join_spec(
    location: str, index_key: str, annotation_key: str, columns: Sequence[str]
) -> str:
    """Render the YAML join spec to distribute with the annotation stored at ``location``."""
    spec = {
        "table": {"local": location},
        "join_columns": {"left": index_key, "right": annotation_key},
        "right_columns": list(columns),
    }
    return yaml.safe_dump(spec, sort_keys=False, allow_unicode=True)


def _get_section(config: Config, name: str) -> Config:
    section = config.get(name) or {}
    if not isinstance(section, Mapping):
        raise SpecError(f"{name} must be a mapping")
    return section


def _to_string_list(value: Any) -> list[str]:
    if value is None:
        return []
    return [
        str(item) for item in (value if isinstance(value, (list, tuple)) else [value])
    ]


def _parse_count_limit(limits: Config) -> int | None:
    count = limits.get("count")
    if count is not None and not str(count).isdecimal():
        raise SpecError(f"limits.count must be a whole number, not {count!r}")
    return None if count is None else int(count)


def _resolve(location: str, base: str) -> str:
    if re.match(r"/|[A-Za-z][\w+.-]*:/", location):
        return location
    return storage.join(base, location.removeprefix("./"))
