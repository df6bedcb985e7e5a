"""Tests for job output files: directory layout, sort order, side tables and reports."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    report,
    run_sql,
    read_parquet_column,
)
from webgloss.plans.runner import EXAMPLES_DIR, open_table, run_query
from webgloss.plans.specs import TableSpec
from webgloss.statements import build_statement


def read_parquet_column_names(folder):
    return pq.read_schema(next(folder.glob("*.parquet"))).names


def folders(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


@pytest.mark.parametrize(
    "name",
    [
        "abuse_flags",
        "directory",
        "host_tags",
        "quality_scores",
        "site_categories",
        "site_categories_deep",
        "site_categories_intl",
        "site_categories_intl_deep",
        "source_reliability",
        "spam_flags",
        "universities",
        "url_tags",
    ],
)
def test_annotations_are_sorted_by_host_key_and_report_row_count(runs, name):
    run = runs[f"build_{name}"]
    keys = read_parquet_column(run.output / f"{name}.parquet", "surt_host_name")
    assert keys == sorted(row.surt_host_name for row in run.rows)
    assert report(run.output, name)["rows"] == len(run.rows)


def test_directory_reports_domains_and_unmapped_languages(runs):
    run = runs["build_directory"]
    metrics = report(run.output, "directory")
    assert metrics["domains"] == len({row.domain for row in run.rows})
    unmapped = sorted({row.lang for row in run.rows if len(row.lang) > 4})
    assert (
        sorted(read_parquet_column(run.output / "unmapped_languages.parquet", "lang"))
        == unmapped
    )
    assert metrics["unmapped_languages"] == len(unmapped) > 0


def test_build_host_tags_also_publishes_url_tags(runs):
    metrics = report(runs["build_host_tags"].output, "url_tags")
    assert metrics["rows"] == len(runs["build_url_tags"].rows)
    assert metrics["wildcard_urls_skipped"] > 0


def test_reports_include_flag_counts(runs):
    run = runs["build_abuse_flags"]
    metrics = report(run.output, "abuse_flags")
    assert metrics["abuse_ddos_domains"] == sum(
        row.abuse_ddos_domains for row in run.rows
    )
    run = runs["build_universities"]
    in_both = sum(row.in_registry and row.in_ranking for row in run.rows)
    assert report(run.output, "universities")["in_both"] == in_both


def test_reliability_is_written_with_list_flags_and_tsv_and_json_copies(runs):
    run = runs["build_source_reliability"]
    written = pq.read_table(run.output / "source_reliability.parquet").to_pylist()
    assert all(
        row["wiki_list_regional"] == ("regional" in row["wiki_lists"])
        for row in written
    )
    assert len(read_csv_rows(run.output / "source_reliability.tsv", "\t")) == len(
        written
    )
    parts = sorted((run.output / "source_reliability.json").glob("part-*"))
    assert [
        json.loads(line) for part in parts for line in part.open(encoding="utf-8")
    ] == written
    metrics = report(run.output, "source_reliability")
    assert (metrics["with_host"], metrics["without_host"]) == (len(written) - 1, 1)
    assert metrics["cited_by_several_pages"] == sum(
        "; " in row["wiki_source"] for row in written
    )


def test_entries_are_counted_before_and_after_deduplication(runs):
    metrics = report(runs["collect_reliability_entries"].output, "reliability_entries")
    assert metrics["entries_with_repeats"] > metrics["rows"] > 0


def test_source_lists_are_sorted_by_language_and_report_skipped_languages(runs):
    run = runs["build_source_lists_intl"]
    folder = run.output / "source_lists_intl.parquet"
    keys = list(
        zip(
            read_parquet_column(folder, "wiki_lang"),
            read_parquet_column(folder, "surt_host_name"),
        )
    )
    assert keys == sorted(keys)
    skipped = read_parquet_column(run.output / "skipped_languages.parquet", "wiki_lang")
    assert "en" in skipped
    assert report(run.output, "source_lists_intl")["skipped_languages"] == len(skipped)
    counts = pq.read_table(run.output / "hosts_per_language.parquet").to_pydict()
    assert dict(zip(*counts.values())) == Counter(row.wiki_lang for row in run.rows)


@pytest.mark.parametrize("name", ["site_categories_deep", "site_categories_intl_deep"])
def test_deep_categories_are_written_with_a_flag_per_topic(runs, name):
    run = runs[f"build_{name}"]
    topic_counts = Counter(
        topic for row in run.rows for topic in row.categories.split(";")
    )
    metrics = report(run.output, name)
    for topic, host_count in topic_counts.items():
        assert f"wiki_cat_{topic}" in read_parquet_column_names(
            run.output / f"{name}.parquet"
        )
        assert metrics[f"wiki_cat_{topic}"] == host_count


def test_invalid_input_is_written_to_side_tables(runs):
    rejected_ids = [
        row.line_id for row in runs["expand_blocklist_patterns"].rows if row.rejected
    ]
    rejected_path = runs["build_spam_flags"].output / "rejected_patterns.parquet"
    assert sorted(read_parquet_column(rejected_path, "line_id")) == sorted(rejected_ids)

    run = runs["read_external_lists"]
    quarantined_ids = read_parquet_column(
        run.output / "quarantined_lines.parquet", "line_id"
    )
    assert sorted(quarantined_ids) == sorted(
        row.line_id for row in run.rows if row.problem
    )

    bad_terms = read_csv_rows(
        runs["batch_host_lookup"].output / "batch_host_lookup_bad_terms.csv"
    )
    expected = {
        (row.term, row.problem) for row in runs["normalise_lookups"].rows if row.problem
    }
    assert {(row["term"], row["problem"]) for row in bad_terms} == expected


def test_lookups_write_one_sorted_csv_per_lookup_key(runs):
    root = runs["host_link_history"].output / "host_link_history.csv"
    keys = ["example,quillnest", "test,www", "xa,ac,tarnwick"]
    assert folders(root) == [f"lookup_key={key}" for key in keys]
    crawls = [
        row["crawl"] for row in read_csv_rows(root / "lookup_key=example,quillnest")
    ]
    assert len(crawls) > 1 and crawls == sorted(crawls)

    rows = read_csv_rows(
        runs["hosts_under_prefix"].output / "hosts_under_prefix.csv" / "lookup_key=zz,"
    )
    ranks = [float(row["hcrank10"] or "-1") for row in rows]
    assert ranks[-1] == -1 and ranks == sorted(ranks, reverse=True)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("abusive_hosts", ["threat=malware", "threat=phishing"]),
        ("blocklisted_hosts", ["blocklist=shortener", "blocklist=spam"]),
        ("categorised_hosts", ["edition=en", "edition=intl"]),
        ("tagged_hosts", ["selection=any", "selection=news", "selection=several"]),
    ],
)
def test_csv_output_is_partitioned_by_selection(runs, name, expected):
    assert folders(runs[name].output / f"{name}.csv") == expected


def test_host_on_both_blocklists_is_written_to_both_partitions(runs):
    run = runs["blocklisted_hosts"]
    written = read_csv_rows(
        run.output / "blocklisted_hosts.csv" / "blocklist=shortener"
    )
    assert len(written) == sum(row.wiki_shortener for row in run.rows)
    assert any(row["wiki_spam"] == "true" for row in written)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("top_educational_hosts", "quality_avg_score", True),
        ("top_ranked_hosts", "popularity_rank", False),
        ("top_universities", "world_rank", False),
        ("stack_external_lists", "popularity_rank", True),
    ],
)
def test_rankings_are_written_in_sorted_order(runs, name, column, descending):
    values = [
        float(row[column]) for row in read_csv_rows(runs[name].output / f"{name}.csv")
    ]
    assert values == sorted(values, reverse=descending)


def test_byte_ranges_are_sorted_by_file_and_offset(runs):
    rows = read_csv_rows(runs["capture_byte_ranges"].output / "capture_byte_ranges.csv")
    sort_keys = [(row["warc_filename"], int(row["range_start"])) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_capture_tables_are_partitioned_by_crawl(runs):
    index_path = runs["publish_joined_url_index"].output / "joined_url_index.parquet"
    assert "subset=warc" in folders(index_path / "crawl=CRAWL-2024-33")
    partition_path = (
        runs["date_url_scores"].output
        / "dated_url_scores.parquet"
        / "crawl=CRAWL-2024-33"
    )
    keys = read_parquet_column(partition_path, "url_surtkey")
    assert keys and keys == sorted(keys)


def test_partitioned_table_is_readable_from_manifest(spark, runs):
    run = runs["publish_joined_url_index"]
    config = {
        "table": {
            "local": "joined_url_index.parquet",
            "paths": "joined_url_index.paths.gz",
        },
        "limits": {"grep": "subset=robotstxt"},
    }
    df = open_table(spark, TableSpec.parse(config, str(run.output))).select(run.columns)
    assert_rows_equal(df, [row for row in run.rows if row.subset == "robotstxt"])


def test_merge_reports_row_and_column_counts(runs):
    run = runs["merge_across_crawls"]
    metrics = report(run.output, "quality_scores_per_crawl")
    assert metrics == {"rows": len(run.rows), "columns": len(run.columns)}


def test_preview_is_subset_of_full_join(runs, untidy):
    run = runs["preview_directory_hosts"]
    columns, rows = run_sql(untidy, build_statement("directory_hosts"))
    assert run.columns == columns and len(run.rows) == 100
    assert Counter(repr(tuple(row)) for row in run.rows) <= Counter(map(repr, rows))


def test_published_url_annotation_includes_valid_join_spec(spark, runs, tmp_path):
    run = runs["publish_url_annotation"]
    index_spec = tmp_path / "index.yaml"
    index_spec.write_text(f"table:\n  local: {run.output}/url_annotation.parquet\n")
    join_spec = run.output / "join_url_annotation_by_url.yaml"
    df = run_query(
        spark,
        index_spec,
        [join_spec],
        EXAMPLES_DIR / "action_everything.yaml",
        output=tmp_path,
    )
    assert df.filter("page_id = page_id_1").count() == len(run.rows)
