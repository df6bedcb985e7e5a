"""Tests for incremental table updates and recovery from interrupted writes."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal
from webgloss.plans.runner import open_table
from webgloss.plans.specs import TableSpec
from webgloss.publishing.incremental import append_crawls, update_latest_degrees
from webgloss.sources.catalog import read_table
from webgloss.sources.upserts import UpsertTable
from webgloss.statements import build_statement

SCHEMA = "key string, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_append_processes_only_new_and_incomplete_crawls(spark, tiny, tmp_path):
    index_df, *annotation_dfs = (
        read_table(spark, tiny, name)
        for name in ("host_index", "link_degrees", "topic_scores")
    )

    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in tmp_path.glob("crawl=*/*")}

    append_crawls(
        index_df.filter("crawl < 'CRAWL-2024'"), *annotation_dfs, str(tmp_path)
    )
    initial_mtimes = get_file_mtimes()
    incomplete_partition = tmp_path / "crawl=CRAWL-2024-18"
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.parquet").write_text("cut off on purpose")

    append_crawls(index_df, *annotation_dfs, str(tmp_path))
    final_mtimes = get_file_mtimes()
    stored_df = append_crawls(index_df, *annotation_dfs, str(tmp_path))
    assert (
        initial_mtimes.items() < final_mtimes.items()
        and get_file_mtimes() == final_mtimes
    )
    assert_matches_sql(stored_df, tiny, build_statement("update_annotated_hosts"))
    assert spark.read.parquet(str(tmp_path)).count() == stored_df.count()


def test_empty_index_returns_empty_table(frame, tmp_path):
    inputs = (
        frame([], name) for name in ("host_index", "link_degrees", "topic_scores")
    )
    assert append_crawls(*inputs, str(tmp_path / "new")).count() == 0


def test_release_updates_are_order_independent_and_idempotent(spark, tiny, tmp_path):
    update_latest_degrees(
        spark, tiny, str(tmp_path), ["CRAWL-2025-18", "CRAWL-2021-49"]
    )
    stored_df = update_latest_degrees(spark, tiny, str(tmp_path))
    assert_matches_sql(stored_df, tiny, build_statement("update_latest_degrees"))
    spec = TableSpec.parse({"table": {"latest": "latest_degrees"}}, str(tmp_path))
    assert_rows_equal(open_table(spark, spec), stored_df)


def test_upserts_store_changes_between_snapshots(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), add_up, snapshot_every=3)
    assert table.read(SCHEMA).count() == 0
    for version in (0, 1, 1, 2, 0, 3, 4):
        table.upsert(frame([("a", 1), (f"new{version}", 1)], SCHEMA), version)
    commit_types = [
        commit_dir.name.split("-")[1] for commit_dir in sorted(tmp_path.iterdir())
    ]
    assert commit_types == ["snapshot", "changes", "changes", "snapshot", "changes"]
    assert_rows_equal(
        table.read(SCHEMA), [("a", 5)] + [(f"new{version}", 1) for version in range(5)]
    )


def test_failed_upsert_preserves_previous_version(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), add_up, snapshot_every=1)
    table.upsert(frame([("a", 1)], SCHEMA))
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), F.raise_error("stop").cast("bigint").alias("total")
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df)
    uncommitted_dir = tmp_path / "000000000001-snapshot-stopped"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off on purpose")
    assert_rows_equal(table.read(SCHEMA), [("a", 1)])
    table.upsert(frame([("a", 2)], SCHEMA))
    assert_rows_equal(table.read(SCHEMA), [("a", 3)])
