"""Tests for annotate and merge: join semantics and handling of large or skewed inputs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan
from webgloss import MergeInput, annotate, merge, session
from webgloss.builders.external_lists import popularity_ranks
from webgloss.operators.annotate import annotate_small_table
from webgloss.operators.as_of import annotate_as_of
from webgloss.operators.captures import deduplicate_and_score_captures
from webgloss.operators.joins import equi_join
from webgloss.operators.measuring import measure_table
from webgloss.publishing.capture_tables import joined_url_index
from webgloss.sources import storage
from webgloss.sources.catalog import read_table


@pytest.fixture
def index(frame):
    return frame([(1, "a"), (2, "b"), (3, None)], "id int, host string")


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Round-trip a DataFrame through Parquet so it has size statistics like a real input."""

    def round_trip(df):
        path = str(tmp_path_factory.mktemp("table") / "rows")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return round_trip


def test_annotate_keeps_index_rows_and_fans_out_on_duplicate_keys(frame, index):
    annotation_df = frame(
        [("a", 1), ("a", 2), (None, 3), ("c", 4)], "host string, score int"
    )
    expected = [(1, "a", 1), (1, "a", 2)]
    assert_rows_equal(annotate(index, annotation_df, "host", required=True), expected)
    assert_rows_equal(
        annotate(index, annotation_df, "host"),
        expected + [(2, "b", None), (3, None, None)],
    )


def test_annotate_supports_arbitrary_column_names(frame, index):
    annotation_df = frame(
        [("a", 7, "x")], "`Domain name` string, ID int, `a.b``c` string"
    )
    columns = ["Domain name", "a.b`c"]
    first_df = annotate(
        index, annotation_df, "host", columns, annotation_on="Domain name", prefix="p_"
    )
    second_df = annotate(
        first_df, annotation_df, "p_Domain name", "ID", annotation_on="domain NAME"
    )
    assert second_df.columns == ["id", "host", "p_Domain name", "p_a.b`c", "ID_1"]
    assert_rows_equal(second_df.filter("id = 1"), [(1, "a", "a", "x", 7)])


def test_annotate_rejects_invalid_keys_and_columns(index):
    with pytest.raises(ValueError, match="equally many"):
        annotate(index, index, ["host", "id"], annotation_on="host")
    with pytest.raises(ValueError, match="the annotation has no column score"):
        annotate(index, index, "host", "score")


def test_outer_merge_matches_keys_missing_from_first_input(frame):
    inputs = [
        frame([("a", 1), (None, 2)], "key string, value int"),
        frame([("b", 3), (None, 4)], "key string, value int"),
        MergeInput(
            frame([(5, "b", 0)], "value int, key string, extra int"),
            "c_",
            exclude=["extra"],
        ),
    ]
    merged_df = merge(inputs, "key", "outer")
    assert merged_df.columns == ["key", "value", "value_1", "c_value"]
    expected = [
        ("a", 1, None, None),
        ("b", None, 3, 5),
        (None, 2, None, None),
        (None, None, 4, None),
    ]
    assert_rows_equal(merged_df, expected)


def test_merge_rejects_invalid_arguments(frame, index):
    other_df = frame([("a", "x")], "host string, crawl string")
    for inputs, keys, how, message in [
        ([index], "host", "inner", "at least two"),
        ([index, other_df], (), "inner", "no merge keys"),
        ([index, other_df], "host", "sideways", "unknown merge kind"),
        (
            [index, MergeInput(other_df, keys=["crawl"])],
            "host",
            "left",
            "input 1 has no column crawl",
        ),
    ]:
        with pytest.raises(ValueError, match=message):
            merge(inputs, keys, how)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_cross_merge_returns_cartesian_product(spark, index, settings, broadcast_bytes):
    with settings({session.BROADCAST_BYTES: broadcast_bytes}):
        merged_df = merge([index.select("host"), spark.range(2)], how="cross")
        assert_rows_equal(
            merged_df,
            [(host, number) for host in ("a", "b", None) for number in (0, 1)],
        )
        assert ("Broadcast" in get_executed_plan(merged_df)) == bool(broadcast_bytes)
        assert merge([index, spark.range(0)], how="cross").count() == 0
        assert (
            merge([index, spark.range(150_001)], how="cross").distinct().count()
            == 450_003
        )


def test_highly_compressed_duplicates_are_salted_not_broadcast(spark, stored, index):
    df = spark.range(2_000_000, numPartitions=2)
    duplicates_df = stored(df.selectExpr("'a' AS host", "'x' AS text"))
    assert storage.estimate_input_bytes(
        duplicates_df
    ) < 100_000 and not session.is_small(duplicates_df)
    for required in (False, True):
        count_df = annotate(index, duplicates_df, "host", required=required).agg(
            F.count("text")
        )
        assert re.search(r"SortMergeJoin.*_right_share", get_executed_plan(count_df))
        assert count_df.collect()[0][0] == 2_000_000


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (20_000, False)])
def test_small_file_broadcast_depends_on_decoded_size(
    spark, stored, index, length, is_broadcast
):
    df = spark.range(10_000, numPartitions=1)
    duplicates_df = stored(
        df.selectExpr("'z' AS host", f"repeat('x', {length}) AS text")
    )
    assert session.is_small(duplicates_df)
    assert (
        "Broadcast" in get_executed_plan(annotate(index, duplicates_df, "host"))
    ) == is_broadcast
    assert "Broadcast" not in get_executed_plan(
        annotate(index, duplicates_df.distinct(), "host")
    )


def nested_loop_join(left, right, how):
    def keys_match(a, b):
        return None not in a[:2] and a[:2] == b[:2]

    rows = [a + b for a in left for b in right if keys_match(a, b)]
    if how in ("left", "full"):
        rows += [
            a + (None,) * 3 for a in left if not any(keys_match(a, b) for b in right)
        ]
    if how in ("right", "full"):
        rows += [
            (None,) * 3 + b for b in right if not any(keys_match(a, b) for a in left)
        ]
    return rows


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_salting_preserves_join_results(
    frame, settings, as_if_large, how, broadcast_bytes
):
    rng = random.Random(5)

    def make_rows(*hot_keys):
        rows = [
            (rng.choice("abcdefLR"), rng.choice([1, 2, None]), n) for n in range(40)
        ]
        for key in hot_keys:
            rows += [(key, 1, n) for n in range(12)] + [(key, 1, 0)] * 20
        return rows

    left = make_rows("both", "L", "only-left", None)
    right = make_rows("both", "R", "only-right", None)
    dfs = frame(left, "a string, b int, x int"), frame(right, "c string, d int, y int")
    with settings({session.BROADCAST_BYTES: broadcast_bytes}):
        joined_df = equi_join(*dfs, ["a", "b"], ["c", "d"], how)
    assert "_right_share" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, nested_loop_join(left, right, how))


def make_skewed_df(spark, num_rows):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(num_rows, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string")).alias("text")
    )


def max_partition_fraction(df):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count("text")).collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_annotation_key_is_spread_across_partitions(
    spark, stored, settings, as_if_large
):
    index_df = stored(spark.range(30_000).toDF("key"))
    conf = {
        session.ROWS_PER_TASK: 200,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(conf):
        annotation_df = stored(make_skewed_df(spark, 30_000))
        assert (
            max_partition_fraction(
                annotate(index_df, annotation_df, "key", prepare=False)
            )
            > 0.33
        )
        assert max_partition_fraction(annotate(index_df, annotation_df, "key")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "outer"])
def test_merge_spreads_duplicate_rows_across_partitions(
    spark, stored, settings, as_if_large, how
):
    duplicates_df = stored(
        make_skewed_df(spark, 30_000).withColumn("text", F.lit("same")).coalesce(1)
    )
    other_df = stored(spark.range(30_000).toDF("key"))
    conf = {
        session.ROWS_PER_TASK: 200,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(conf):
        assert (
            max_partition_fraction(merge([duplicates_df, other_df], "key", how)) < 0.2
        )


def test_hot_index_key_uses_skew_join_against_aggregate(
    spark, stored, settings, as_if_large
):
    conf = {
        session.BROADCAST_BYTES: 0,
        session.ROWS_PER_TASK: 100_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with settings(conf):
        annotation_df = (
            spark.range(30_000).groupBy((F.col("id") % 20_000).alias("key")).count()
        )
        joined_df = annotate(
            stored(make_skewed_df(spark, 30_000)), annotation_df, "key"
        )
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.fixture
def without_broadcasts(settings, as_if_large):
    conf = {
        session.BROADCAST_BYTES: 0,
        session.ROWS_PER_TASK: 200,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(conf):
        yield


def test_duplicate_index_rows_stay_balanced_in_chained_joins(
    spark, stored, without_broadcasts
):
    df = stored(
        make_skewed_df(spark, 30_000).withColumn("text", F.lit("same")).coalesce(1)
    )
    annotation_df = stored(spark.range(30_000).selectExpr("id AS key", "id AS value"))
    for _ in range(2):
        df = annotate(df, annotation_df, "key")
        assert max_partition_fraction(df) < 0.1
    assert df.filter("value = key AND value_1 = key").count() == 30_000


def count_index_shuffles(df):
    """Count the Exchange nodes above the index scan that reads ``warc_filename``."""
    lines = get_executed_plan(df).splitlines()
    (scan_idx,) = (
        n for n, line in enumerate(lines) if re.search("FileScan.*warc_filename#", line)
    )
    depth, shuffles = len(lines[scan_idx]), 0
    for line in reversed(lines[: scan_idx + 1]):
        if (indent := re.match(r"[ :+-]*", line).end()) < depth:
            depth = indent
            shuffles = shuffles + line.startswith("Exchange", indent)
    return shuffles


def test_index_is_shuffled_once_per_join_key(spark, tiny, settings, without_broadcasts):
    index_df, scores_df = (
        read_table(spark, tiny, name) for name in ("url_index", "capture_scores")
    )
    ranks_df = popularity_ranks(read_table(spark, tiny, "list_lines"))
    with settings({session.ROWS_PER_TASK: 100_000}):
        joined_df = joined_url_index(
            index_df, ranks_df, read_table(spark, tiny, "link_degrees"), scores_df
        )
        assert count_index_shuffles(joined_df) == 2
        assert (
            count_index_shuffles(
                deduplicate_and_score_captures(index_df, scores_df, "topic_science")
            )
            == 1
        )


def test_warns_on_too_many_hot_keys(spark, settings, caplog):
    with settings({session.ROWS_PER_TASK: 2, session.MAX_HOT_KEYS: 3}):
        measure_table(spark.range(100).selectExpr("id % 10 AS key"), ["key"])
    assert session.MAX_HOT_KEYS in caplog.text


def test_annotation_broadcast_depends_on_measured_size(
    spark, stored, settings, as_if_large
):
    index_df = stored(make_skewed_df(spark, 30_000))
    small_df = spark.range(10, numPartitions=1).select(
        F.col("id").alias("key"), F.lit("x").alias("note")
    )
    broadcast_pattern = re.compile(r"BroadcastHashJoin \[key#\w+\], \[_annotation_key0")
    assert broadcast_pattern.search(
        get_executed_plan(annotate(index_df, stored(small_df), "key"))
    )
    # These rows compress to a small file but are too large to broadcast once decoded.
    large_df = spark.range(500, numPartitions=1).select(
        F.col("id").alias("key"), F.lit("x" * 400)
    )
    joined_df = annotate(index_df, stored(large_df.toDF("key", "note")), "key")
    assert not broadcast_pattern.search(get_executed_plan(joined_df))


def test_measure_table_returns_exact_size_and_hot_keys(spark, settings):
    with settings({session.ROWS_PER_TASK: 2000}):
        stats = measure_table(make_skewed_df(spark, 30_000), ["key"])
        assert measure_table(make_skewed_df(spark, 0), ["key"]) == (0, 0, None)
    assert (stats.rows, stats.bytes) == (30_000, 30_000 * (16 + 16 + 32))
    ((key, salt_buckets),) = stats.hot_keys.collect()
    assert tuple(key) == (0,) and 4 <= salt_buckets <= 7


@pytest.mark.parametrize("key_type", ["timestamp", "timestamp_ntz", "date"])
def test_salting_supports_date_and_timestamp_keys(spark, as_if_large, key_type):
    key = F.lit("2024-03-31 02:30:00.000001").cast(key_type).alias("key")
    annotation_df = spark.range(20).select(key, "id")
    joined_df = annotate(spark.range(1).select(key), annotation_df, "key")
    assert "_right_share" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, annotation_df)


@pytest.mark.parametrize(
    ("key_type", "is_filtered"), [("bigint", True), ("int", False)]
)
def test_large_annotation_prefilters_index_with_semi_join(
    spark, stored, as_if_large, key_type, is_filtered
):
    index_df = stored(make_skewed_df(spark, 30_000))
    key = F.col("id").cast(key_type).alias("key")
    note = F.lit("x" * 400).alias("note")
    large_df = stored(spark.range(1, 500, numPartitions=1).select(key, note))
    joined_df = annotate(index_df, large_df, "key", required=True)
    assert ("LeftSemi" in get_executed_plan(joined_df)) == is_filtered
    assert_rows_equal(joined_df, index_df.join(large_df, "key"))


def test_annotate_small_table_does_not_shuffle_large_annotation(
    spark, stored, settings
):
    annotation_df = stored(make_skewed_df(spark, 30_000))
    keys_df = spark.range(4, 7, numPartitions=1).toDF("key").distinct()
    with settings(
        {session.SMALL_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": "50k"}
    ):
        joined_df = annotate_small_table(keys_df, annotation_df, ["key"])
        assert "SortMergeJoin" not in get_executed_plan(joined_df)
        assert_rows_equal(joined_df, keys_df.join(annotation_df, "key", "left"))


def test_as_of_join_uses_latest_effective_version(frame):
    index_df = frame(
        [("a", at) for at in "12345"] + [("b", "3"), (None, "3")],
        "key string, at string",
    )
    versions_df = frame(
        [("a", "2", 20), ("a", "4", 40), ("b", "9", 90)],
        "key string, since string, v int",
    )
    joined_df = annotate_as_of(index_df, versions_df, "key", "at", "since").select(
        "at", "v"
    )
    assert_rows_equal(joined_df, [("2", 20), ("3", 20), ("4", 40), ("5", 40)])
