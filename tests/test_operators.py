"""Tests for lookups, ranking, graph traversal and range merging against brute-force references."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan
from webgloss.operators import graph, lookup
from webgloss.operators.columns import (
    collect_bounded,
    with_columns_evaluated_once,
    make_names_unique,
)
from webgloss.operators.ranges import merge_ranges
from webgloss.operators.ranking import (
    ascending,
    keep_first,
    keep_last,
    top_rows,
    top_rows_per_key,
)
from webgloss.operators.top_pairs import top_joined_rows
from webgloss.sources.catalog import read_table

TERMS = {
    "zz": ("zz,", "zz", None),
    "Test,Kalo": ("Test,Kalo", "Test", None),
    "test,kalo,*": ("test,kalo,", "test", None),
    "*.kalo.test": ("test,kalo,", "test", None),
    ".kalo.test": ("test,kalo", "test", None),
    "https://WWW.kalo.test:443/#top": ("test,kalo", "test", None),
    "kalo.test/about": (None, None, "has_path"),
    "kalo.test?a": (None, None, "has_path"),
    "kalo..test/about": (None, None, "invalid"),
    "t*st": (None, None, "invalid"),
    "test,,a": (None, None, "invalid"),
    "": (None, None, "invalid"),
}


def test_normalise_terms_returns_keys_or_error_codes(frame):
    rows = lookup.normalise_terms(
        frame([(term,) for term in TERMS], "term string")
    ).collect()
    assert {row[0]: row[1:] for row in rows} == TERMS


def test_parse_lookup_keys_skips_invalid_terms_and_raises_if_none_remain(spark):
    assert lookup.parse_lookup_keys(spark, ["kalo.test ", "a/b", "www.kalo.test"]) == [
        "test,kalo"
    ]
    for arguments in ([], ["a/b"]):
        with pytest.raises(ValueError):
            lookup.parse_lookup_keys(spark, arguments)


def test_prefix_lookup_can_match_whole_labels_only(frame):
    hosts = ["test,kalo", "test,kalo,blog", "test,kalos", "test,k_lo"]
    index_df = frame([(host,) for host in hosts], "surt_host_name string")

    def find_by_prefix(key, **options):
        return [
            row[1]
            for row in lookup.find_hosts(
                index_df, [key], prefix=True, **options
            ).collect()
        ]

    assert find_by_prefix("test,kalo") == hosts[:3]
    assert find_by_prefix("test,kalo", whole_labels=True) == hosts[:2]
    assert find_by_prefix("test,k_") == hosts[3:]


def test_lookup_filters_are_pushed_down(spark, tiny, settings):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        index_df = read_table(spark, tiny, "host_index")
        plan = get_executed_plan(lookup.find_hosts(index_df, ["zz,"], prefix=True))
    assert (
        "StringStartsWith(surt_host_name,zz,)" in plan
        and "EqualTo(url_host_tld,zz)" in plan
    )


def test_prefix_matching_avoids_cartesian_product(frame):
    rng = random.Random(6)

    def random_names(count, max_length):
        return {
            "".join(rng.choices("a,😀", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    hosts = [
        (host, rng.choice([host.split(",")[0]] * 9 + [None]))
        for host in random_names(400, 20)
    ]
    keys = random_names(200, 6) | {
        host[: rng.randint(1, 20)] for host, _ in hosts[:100]
    }
    terms = [(key, key.split(",")[0]) for key in keys]
    matches_df = lookup.match_prefixes(
        frame(hosts + [("", "")], "surt_host_name string, url_host_tld string"),
        frame(terms * 2 + [(None, None)], "lookup_key string, tld string"),
    )
    expected = [
        (k, h, t) for k, tld in terms for h, t in hosts if t == tld and h.startswith(k)
    ]
    assert_rows_equal(matches_df, expected)
    assert "NestedLoop" not in get_executed_plan(
        matches_df
    ) and "Cartesian" not in get_executed_plan(matches_df)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_rows_per_key(spark, count):
    df = spark.range(4000, numPartitions=5).withColumn("key", F.col("id") % 3 == 0)
    top_df = top_rows_per_key(df, "key", count, [F.desc("id")])
    expected = []
    for key in (True, False):
        numbers = [number for number in range(3999, -1, -1) if (number % 3 == 0) == key]
        expected += [
            (number, key, rank) for rank, number in enumerate(numbers[:count], 1)
        ]
    assert_rows_equal(top_df, expected)
    assert "Partial" in get_executed_plan(top_df) or "_share" in get_executed_plan(
        top_df
    )


def test_ties_and_nulls_sort_deterministically(frame):
    df = frame(
        [(None, 1), ("b", 1), ("a", 1), ("a", 1), ("c", 2)], "name string, score int"
    )
    assert [tuple(row) for row in top_rows(df, 4, F.desc("score")).collect()] == [
        ("c", 2),
        ("a", 1),
        ("a", 1),
        ("b", 1),
    ]
    assert df.orderBy(*ascending("name")).collect()[-1].name is None


@pytest.mark.parametrize(
    ("count", "sign"), [(1, 1), (7, -1), (60, 1), (400, -1), (5000, 1)]
)
def test_top_joined_rows_matches_join_then_limit(frame, count, sign):
    rng = random.Random(count)
    index_rows = [
        (rng.randrange(30), key) for key in rng.choices([*"aaabcd", None], k=80)
    ]
    keys = rng.choices([*"aaabce", None], k=50)
    ranked_rows = [(key, rng.randrange(5), rng.randrange(3)) for key in keys]
    joined_rows = [
        (host, *match)
        for host, key in index_rows
        for match in ranked_rows
        if key and key == match[0]
    ]
    top_df = top_joined_rows(
        frame(index_rows, "host int, key string"),
        frame(ranked_rows, "key string, rank int, note int"),
        "key",
        "rank",
        count,
        descending=sign < 0,
    )
    assert (
        top_df.collect()
        == sorted(joined_rows, key=lambda row: (sign * row[2], row))[:count]
    )


def test_top_joined_rows_with_hot_key_on_both_sides(spark):
    df = spark.range(300_000).withColumn("key", F.col("id") % 2)
    top_df = top_joined_rows(df, df.toDF("rank", "key"), "key", "rank", 3)
    assert top_df.collect() == [(0, 0, 0), (2, 0, 0), (4, 0, 0)]


def test_keep_first_and_keep_last_preserve_whole_rows(frame):
    df = frame(
        [("a", 1, None), ("a", 2, "x"), (None, 4, None), (None, 3, "y")],
        "k string, n int, v string",
    )
    assert_rows_equal(keep_first(df, ["k"], ["n"]), [("a", 1, None), (None, 3, "y")])
    assert_rows_equal(
        keep_last(df, ["k"], ["n"], rows=F.count("*")),
        [("a", 2, "x", 2), (None, 4, None, 2)],
    )


@pytest.fixture(scope="module")
def walks(frame):
    """Build a random graph with cycles and a long chain.

    Return its start nodes, edges and every reachable ``(wiki, category, label, depth)``.
    """
    rng = random.Random(7)
    edges = [
        (rng.choice("xy"), f"c{rng.randrange(60)}", f"c{rng.randrange(60)}")
        for _ in range(170)
    ]
    edges += [("x", "c0", "d0"), ("x", "c0", "c0")] + [
        ("x", f"d{n}", f"d{n + 1}") for n in range(12)
    ]
    starts = [
        (wiki, f"c{n}", label) for wiki in "xy" for n, label in enumerate("dbcab")
    ]
    starts += [("x", "c0", "c"), ("x", "isolated", "e")]

    min_depths = {}
    for wiki, category, label in starts:
        frontier = {category}
        for depth in range(1, 80):
            for node in frontier:
                min_depths[wiki, node, label] = min(
                    depth, min_depths.get((wiki, node, label), depth)
                )
            frontier = {
                child for w, parent, child in edges if w == wiki and parent in frontier
            }
    return (
        frame(starts, "wiki string, category string, label string"),
        frame(edges * 2, "wiki string, category string, child string"),
        [(*key, depth) for key, depth in min_depths.items()],
    )


def reference_top_per_category(rows, sort_key):
    by_category = defaultdict(list)
    for row in rows:
        by_category[row[:2]].append(row)
    return [min(candidates, key=sort_key) for candidates in by_category.values()]


def test_graph_traversal_with_depth_limit(walks):
    starts_df, edges_df, reachable = walks
    within_limit = [row for row in reachable if row[3] <= 4]
    assert_rows_equal(
        graph.find_reachable_per_label(starts_df, edges_df, 4), within_limit
    )
    min_label_rows = reference_top_per_category(within_limit, lambda row: row[2])
    assert_rows_equal(
        graph.find_reachable_with_min_label(starts_df, edges_df, 4), min_label_rows
    )


def test_graph_traversal_without_depth_limit(walks):
    starts_df, edges_df, reachable = walks
    nearest = reference_top_per_category(reachable, lambda row: (row[3], row[2]))
    assert_rows_equal(
        graph.find_reachable_from_nearest_start(starts_df, edges_df), nearest
    )


@pytest.mark.parametrize("block_bits", [2, 5, 24])
def test_merge_ranges_preserves_byte_coverage(frame, block_bits):
    rng = random.Random(8)
    ranges = [
        (file, start, start + rng.choice([1, 2, 3, 4, 8, 70]))
        for file in "ab"
        for start in rng.sample(range(-20, 2000), 150)
    ]
    expected = []
    for file in "ab":
        covered = {
            byte
            for name, start, end in ranges
            if name == file
            for byte in range(start, end)
        }
        starts = sorted(byte for byte in covered if byte - 1 not in covered)
        ends = sorted(byte + 1 for byte in covered if byte + 1 not in covered)
        for start, end in zip(starts, ends):
            range_count = sum(
                name == file and start <= offset < end for name, offset, _ in ranges
            )
            expected.append((file, start, end, range_count))
    df = frame(ranges, "file string, range_start bigint, range_end bigint")
    assert_rows_equal(merge_ranges(df, "file", block_bits), expected)


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(5), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_executed_plan(df.filter("digest > 'a' AND digest < 'f'")).count("md5(") == 1
    )


def test_duplicate_names_get_numeric_suffixes():
    assert make_names_unique(["a", "A", "a_1", "a"]) == ["a", "A_1", "a_1_1", "a_2"]


def test_collect_bounded_raises_above_configured_limit(spark, settings):
    conf_key = "spark.webgloss.maxLabels"
    with settings({conf_key: 3}):
        assert len(collect_bounded(spark.range(3), conf_key, "numbers")) == 3
        with pytest.raises(ValueError, match=f"at most 3 numbers; raise {conf_key}"):
            collect_bounded(spark.range(4), conf_key, "numbers")
