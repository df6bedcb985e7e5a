"""Tests that approximate results are within their stated error bounds of the exact values."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql
from webgloss.reports import estimates
from webgloss.statements import build_statement


def close(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def assert_quantile_thresholds(row, scores):
    sorted_scores = sorted(
        math.inf if math.isnan(x) else x for x in scores if x is not None
    )
    assert row.scores == len(sorted_scores) > 0
    for name, quantile in estimates.QUANTILES.items():
        value = math.inf if math.isnan(row[name]) else row[name]
        min_rank = bisect_left(sorted_scores, value) + 1
        max_rank = bisect_right(sorted_scores, value)
        tolerance = 0.001 * len(sorted_scores) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_scores)
            <= max_rank + tolerance
        )


def test_slice_sizes_on_sample_data(runs, untidy):
    _, exact = run_sql(untidy, build_statement("exact_slice_sizes"))
    estimated = {
        (topic, crawl): urls for topic, crawl, urls in runs["approx_slice_sizes"].rows
    }
    assert estimated == {(topic, crawl): close(urls) for topic, crawl, urls in exact}


def test_crawl_overlap_on_sample_data(runs, untidy):
    _, exact = run_sql(untidy, build_statement("exact_crawl_overlap"))
    expected = [
        (a, b, close(m), close(n), pytest.approx(j, abs=0.03))
        for a, b, m, n, j in sorted(exact)
    ]
    assert sorted(map(tuple, runs["approx_crawl_overlap"].rows)) == expected


def test_score_thresholds_on_sample_data(runs, untidy):
    sql = """SELECT crawl, name[7:], list(value)
        FROM (UNPIVOT capture_scores ON COLUMNS('topic_')) GROUP BY ALL"""
    scores = {
        (crawl, topic): values for crawl, topic, values in run_sql(untidy, sql)[1]
    }
    rows = runs["approx_score_thresholds"].rows
    assert sorted((row.crawl, row.topic) for row in rows) == sorted(scores)
    for row in rows:
        assert_quantile_thresholds(row, scores[row.crawl, row.topic])


@pytest.fixture(scope="module")
def many_urls(spark):
    """Return URLs far exceeding sketch capacity. Crawls a and b overlap by half; c is disjoint."""

    def make_crawl_df(name, start, end):
        key = F.format_string("test,host%d)/%d", F.col("id") % 2, "id").alias(
            "url_surtkey"
        )
        return spark.range(start, end).select(key, F.lit(name).alias("crawl"))

    with_duplicates_df = make_crawl_df("a", 0, 200_000).union(
        make_crawl_df("a", 0, 50_000)
    )
    return with_duplicates_df.union(make_crawl_df("b", 100_000, 300_000)).union(
        make_crawl_df("c", 400_000, 400_001)
    )


def test_crawl_overlap_above_sketch_capacity(many_urls):
    assert sorted(
        map(tuple, estimates.estimate_crawl_overlap(many_urls).collect())
    ) == [
        ("a", "b", close(200_000), close(200_000), pytest.approx(1 / 3, abs=0.03)),
        ("a", "c", close(200_000), 1, 0),
        ("b", "c", close(200_000), 1, 0),
    ]
    assert (
        estimates.estimate_crawl_overlap(many_urls.filter("crawl = 'c'")).count() == 0
    )


def test_slice_sizes_above_sketch_capacity(frame, many_urls):
    topics = [
        ("test,host0", ["Even", "Any"]),
        ("test,host1", ["Any"]),
        ("test,unseen", ["None"]),
    ]
    sizes_df = estimates.estimate_slice_sizes(
        many_urls, frame(topics, "surt_host_name string, topics array<string>")
    )
    totals = {row.topic: row.urls for row in sizes_df.collect() if row.crawl == "ALL"}
    assert totals == {"Even": close(150_001), "Any": close(300_001)}


def test_thresholds_with_ties_nulls_and_nan(frame):
    rng = random.Random(9)
    columns = {
        "technology": [rng.random() ** 4 for _ in range(40_000)],
        "science": [rng.choice([0.5, 0.5, None, rng.random()]) for _ in range(40_000)],
        "education": [
            math.nan if rng.random() < 0.05 else rng.random() for _ in range(40_000)
        ],
    }
    rows = [(None, None, *scores, None, "a") for scores in zip(*columns.values())]
    thresholds = estimates.estimate_score_quantiles(
        frame(rows, "capture_scores")
    ).collect()
    assert sorted(row.topic for row in thresholds) == sorted(columns)
    for row in thresholds:
        assert_quantile_thresholds(row, columns[row.topic])
