"""Tests for the table writers."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_csv_rows, read_parquet_column
from webgloss.session import REPARTITION_BYTES
from webgloss.sources import sinks

EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    'a""b',
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    "\t",
    "#",
    "é😀",
]


@pytest.mark.parametrize("text_format", sinks.TEXT_FORMATS)
def test_text_formats_round_trip_all_values(frame, tmp_path, text_format):
    timestamp = datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(text, 0.1 + 0.2, True, timestamp) for text in EDGE_CASE_TEXTS]
    rows += [
        (None, None, None, None),
        ("x", float("nan"), False, None),
        ("y", float("-inf"), None, None),
    ]
    df = frame(rows, "text string, number double, flag boolean, moment timestamp_ntz")
    stored_df = sinks.write_copy(df, str(tmp_path / "copy"), text_format)
    assert stored_df.inputFiles()
    assert_rows_equal(stored_df, rows)


def test_csv_is_standard_and_serialises_arrays_as_strings(frame, tmp_path):
    df = frame(
        [(text, ["a", "b c"]) for text in EDGE_CASE_TEXTS],
        "text string, tags array<string>",
    )
    assert_rows_equal(sinks.write_csv(df, str(tmp_path / "out")), df)
    expected = [(text or "", "[a, b c]") for text in EDGE_CASE_TEXTS]
    assert_rows_equal(
        [row.values() for row in read_csv_rows(tmp_path / "out")], expected
    )


def test_empty_expected_partition_gets_header_only_csv(frame, tmp_path):
    df = frame([("test,a:81", 1, 2)], "key string, a int, b int")
    keys = ["test,a:81", "test,b:81"]
    assert_rows_equal(
        sinks.write_csv(df, str(tmp_path / "out"), split_by="key", expected=keys), df
    )
    assert len(read_csv_rows(tmp_path / "out" / "key=test,a%3A81")) == 1
    assert (
        tmp_path / "out" / "key=test,b%3A81" / "part-00000.csv"
    ).read_text() == "a,b\n"


def test_sorted_write_splits_hot_key_across_files(spark, settings, tmp_path):
    key = F.when(F.col("id") % 2 == 0, 4000).otherwise(F.col("id")).alias("key")
    df = spark.range(8000, numPartitions=16).select(key)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        stored_df, metrics = sinks.write_parquet(
            df, str(tmp_path / "out"), sort_by=["key"]
        )
    keys = read_parquet_column(tmp_path / "out", "key")
    assert keys == sorted(keys) and metrics == {"rows": 8000}
    assert (
        stored_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_partitioned_write_repartitions_only_large_inputs(spark, settings, tmp_path):
    df = spark.range(100, numPartitions=10).withColumn("crawl", F.col("id") % 2)
    sinks.write_parquet(df, str(tmp_path / "direct"), partition_by=["crawl"])
    with settings({REPARTITION_BYTES: 0}):
        sinks.write_parquet(df, str(tmp_path / "regrouped"), partition_by=["crawl"])
    assert len(list(tmp_path.glob("direct/*/*.parquet"))) == 20
    assert len(list(tmp_path.glob("regrouped/*/*.parquet"))) == 2


def test_append_does_not_commit_leftover_files_from_killed_write(spark, tmp_path):
    df = spark.range(3, numPartitions=1)
    sinks.append_parquet(df, str(tmp_path))
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("*.parquet")), stale_task_dir / "part-left-over.parquet"
    )
    sinks.append_parquet(df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 6


def test_empty_table_round_trips(frame, tmp_path):
    empty_df = frame([], "crawl string, a int, b int")
    stored_df, metrics = sinks.write_parquet(
        empty_df, str(tmp_path / "p"), partition_by=["crawl"]
    )
    assert (stored_df.columns, stored_df.count(), metrics) == (
        empty_df.columns,
        0,
        {"rows": 0},
    )
    assert sinks.write_csv(empty_df, str(tmp_path / "c"), split_by="crawl").count() == 0


def test_writers_do_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    for write in (sinks.write_parquet, sinks.write_csv, sinks.write_json):
        with pytest.raises(AnalysisException, match="already exists"):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep me"
