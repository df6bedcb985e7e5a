"""Load the small, manually maintained table that configures the annotation builders."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame

from webgloss.operators.columns import collect_bounded
from webgloss.session import MAX_SETTINGS

# Example settings, used as defaults when a data directory does not provide its own.
EXAMPLE_SETTINGS_PATH = Path(__file__).with_name("examples") / "builder_settings.csv"


@dataclass(frozen=True)
class BuilderSettings:
    """The ``builder_settings`` rows, grouped into one mapping per setting kind.

    Attributes:
        languages: maps the web directory's language names to language codes.
        curated: maps each website topic to the English category that defines it.
        skipped: maps categories excluded from the topic traversal to the reason for exclusion.
        extractors: maps wiki languages to the layout of their source lists.
        domain_patterns: maps wiki languages whose templates use a custom domain format to a
            regular expression that captures the domain.
    """

    languages: dict[str, str] = field(default_factory=dict)
    curated: dict[str, str] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)
    extractors: dict[str, str] = field(default_factory=dict)
    domain_patterns: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame) -> BuilderSettings:
        settings_df = df.select("setting_kind", "setting_name", "setting_value")
        return cls._from_rows(
            collect_bounded(settings_df, MAX_SETTINGS, "builder settings")
        )

    @classmethod
    def example(cls) -> BuilderSettings:
        _, *rows = csv.reader(
            EXAMPLE_SETTINGS_PATH.read_text(encoding="utf-8").splitlines()
        )
        return cls._from_rows(rows)

    @classmethod
    def _from_rows(cls, rows: Iterable[Sequence[str]]) -> BuilderSettings:
        rows = sorted(rows)

        def get_settings(setting_kind: str) -> dict[str, str]:
            return {name: value for kind, name, value in rows if kind == setting_kind}

        return cls(
            languages=get_settings("language"),
            curated=get_settings("curated"),
            skipped=get_settings("skip"),
            extractors=get_settings("extractor"),
            domain_patterns=get_settings("domain_pattern"),
        )
