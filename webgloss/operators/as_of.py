"""As-of (point-in-time) join for values that are valid until superseded by a newer version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webgloss.operators.annotate import annotate


def annotate_as_of(
    index: DataFrame, versions: DataFrame, on: str, at: str, since: str
) -> DataFrame:
    """Join each index row to the latest version of its key with ``since`` at or before ``at``.

    ``versions`` must have one row per key and ``since``, and few versions per key, such as one per
    release. Each key's versions are collected into an array, so the join does not duplicate index
    rows and needs no window or aggregation over the index. Rows that predate their key's first
    version are dropped.
    """
    version = F.struct(since, *versions.drop(on, since).columns)
    versions_desc = F.sort_array(F.collect_list(version), asc=False).alias("_versions")
    joined = annotate(index, versions.groupBy(on).agg(versions_desc), on, required=True)
    eligible_versions = F.filter("_versions", lambda v: v[since] <= F.col(at))
    return joined.select("*", F.inline(F.slice(eligible_versions, 1, 1))).drop(
        "_versions"
    )
