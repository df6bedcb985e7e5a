"""Tests for reading tables from directories, manifests, external formats, URLs and downloads."""

import bz2
import gzip
import io
import json
import os
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.support import assert_rows_equal, get_executed_plan
from webgloss.builders import abuse, directory
from webgloss.plans.runner import open_table
from webgloss.plans.specs import TableSpec
from webgloss.session import is_small
from webgloss.sources import downloads, remote
from webgloss.sources.formats import detect_format, read_source, to_spark_path
from webgloss.sources.shards import read_with_merged_schema, read_shards

PARTITION_FILES = [
    "crawl=A/subset=warc/0.parquet",
    "crawl=A/subset=robots/1.parquet",
    "crawl=B/subset=warc/2.parquet",
]
ROWS = [(0, "A", "warc"), (1, "A", "robots"), (2, "B", "warc")]


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def index(tmp_path):
    """Write a partitioned table with special characters in its path, plus its manifests."""
    root = tmp_path / "in dex[1]+%"
    for i, partition_file in enumerate(PARTITION_FILES):
        write_parquet(root / partition_file, n=[i])
    (root / "notes.yaml").write_text("not: data\n")
    manifest_text = f"{PARTITION_FILES[2]}  \n\n{PARTITION_FILES[0]}\t\n{PARTITION_FILES[1]}\n{PARTITION_FILES[1]}\n"
    (tmp_path / "paths.txt").write_text(manifest_text)
    (tmp_path / "paths.gz").write_bytes(gzip.compress(manifest_text.encode()))
    return root


@pytest.fixture
def table(spark, tmp_path):
    def load_table(limits=None, **location):
        return open_table(
            spark, TableSpec.parse({"table": location, "limits": limits}, str(tmp_path))
        )

    return load_table


def test_location_accepts_directory_file_or_glob(table, index):
    assert_rows_equal(table(local=index.name), ROWS)
    assert_rows_equal(table(local=str(index / PARTITION_FILES[2])), ROWS[2:])
    assert_rows_equal(table(local="in*/crawl=A/*/?.parquet"), ROWS[:2])
    assert_rows_equal(table(local="in*/crawl=*/"), ROWS)
    assert_rows_equal(table(local=".", paths="in*/crawl=B/*/*.parquet"), ROWS[2:])


def test_missing_or_empty_location_raises(table, tmp_path):
    (tmp_path / "empty").mkdir()
    for location in ("missing", "missing/*.parquet", "empty"):
        with pytest.raises(FileNotFoundError):
            table(local=location)


@pytest.mark.parametrize("manifest", ["paths.txt", "paths.gz"])
def test_manifest_paths_are_deduplicated(table, index, manifest):
    assert_rows_equal(table(s3_prefix=f"{index}/", paths=manifest), ROWS)


def test_pruned_files_are_never_opened(table, index):
    (index / PARTITION_FILES[1]).write_text("damaged on purpose")
    limits = {"grep": ["warc", "crawl=B"]}
    assert_rows_equal(
        table(limits, s3_prefix=str(index), paths="paths.gz"), [ROWS[0], ROWS[2]]
    )
    assert_rows_equal(table({"grep": "=warc", "count": 1}, local=str(index)), ROWS[:1])
    with pytest.raises(FileNotFoundError, match="no file is left"):
        table({"grep": ["WARC"]}, s3_prefix=str(index), paths="paths.gz")


def test_partition_filters_prune_scan(table, index):
    df = table(s3_prefix=str(index), paths="paths.txt").filter("crawl = 'B'")
    assert "PartitionFilters: [isnotnull(crawl" in get_executed_plan(df)


def test_schema_merge_matches_columns_by_name_and_widens_types(spark, tmp_path):
    int32_values = pa.array([1], pa.int32())
    write_parquet(tmp_path / "a/deep/0.parquet", degree=int32_values, host=["old"])
    write_parquet(tmp_path / "b.parquet", host=["new"], degree=[2**40], extra=[True])
    write_parquet(tmp_path / "c.parquet", degree=int32_values)
    write_parquet(tmp_path / "crawl=X/d.parquet", host=["dated"])
    df = read_with_merged_schema(spark, str(tmp_path)).select(
        "host", "degree", "extra", "crawl"
    )
    expected = [
        ("old", 1, None, None),
        ("new", 2**40, True, None),
        (None, 1, None, None),
        ("dated", None, None, "X"),
    ]
    assert_rows_equal(df, expected)


def test_detects_format_from_file_extension():
    cases = {
        "a.CSV": "csv",
        "https://lists.test/a.tsv.gz?raw=true&as=x.json": "tsv",
        "part-?.ndjson.bz2": "jsonl",
        "a.csv/part.json": "json",
        "https://lists.test/download": "parquet",
    }
    assert {path: detect_format(path) for path in cases} == cases
    assert to_spark_path("s3://bucket/key") == "s3a://bucket/key"


def test_reads_csv_with_header_or_explicit_schema(table, tmp_path):
    (tmp_path / "a.csv").write_text('Domain name,Rank\n"a, ""b""",1\n')
    (tmp_path / "b.CSV.GZ").write_bytes(gzip.compress(b'Domain name,Rank\n c\\,""\n'))
    df = table(source={"urls": [(tmp_path / "a.csv").as_uri() + "?raw=1", "b.CSV.GZ"]})
    assert df.dtypes == [("Domain name", "string"), ("Rank", "int")]
    assert_rows_equal(df, [('a, "b"', 1), (" c\\", None)])

    (tmp_path / "list").write_text('1;é\n2;""\n;\n')
    options = {
        "header": False,
        "delim": ";",
        "columns": {"rank": "INTEGER", "domain": "VARCHAR"},
    }
    df = table(source={"url": "list", "format": "csv", "options": options})
    assert_rows_equal(df, [(1, "é"), (2, ""), (None, None)])


def test_malformed_records_raise_unless_ignored(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("rank\tdomain\n1\ta.test\nmany\tb.test\n")
    urls = [str(tmp_path / "a.tsv")]
    options = {"columns": {"rank": "BIGINT", "domain": "TEXT"}}
    assert_rows_equal(
        read_source(spark, urls, options=options | {"ignore_errors": True}),
        [(1, "a.test")],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_source(spark, urls, options=options).collect()


def test_reads_json_array_and_json_lines(table, tmp_path):
    records = [{"host": "a", "tags": ["x"]}, {"host": "", "tags": None}]
    (tmp_path / "array.json").write_text("\n" + json.dumps(records, indent=1))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records)))
    options = {"columns": {"host": "VARCHAR", "tags": "VARCHAR[]"}}
    for source in ({"url": "array.json"}, {"url": "lines.json", "options": options}):
        assert_rows_equal(table(source=source), [("a", ["x"]), ("", None)])


def test_unknown_format_unknown_option_or_missing_file_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        read_source(spark, ["a"], "xml")
    with pytest.raises(ValueError, match="unknown csv option heder"):
        read_source(spark, ["a.csv"], options={"heder": True})
    with pytest.raises(AnalysisException):
        read_source(spark, [str(tmp_path / "missing.csv")])


def test_fetches_manifest_files_by_url(table, index):
    write_parquet(index / "crawl=C/subset=warc/unlisted.parquet", n=[9])
    for slash in ("", "/"):
        assert_rows_equal(
            table(web_prefix=index.as_uri() + slash, paths="paths.txt"), ROWS
        )


def test_remote_table_size_is_not_estimated_from_url_list(table, index):
    assert not is_small(table(web_prefix=index.as_uri(), paths="paths.txt"))


def test_missing_url_raises(table, index, tmp_path):
    (tmp_path / "more.txt").write_text(
        f"{PARTITION_FILES[0]}\ncrawl=Z/subset=warc/missing.parquet\n"
    )
    with pytest.raises(PythonException, match="missing.parquet"):
        table(web_prefix=index.as_uri(), paths="more.txt").collect()


@pytest.mark.parametrize("serves_ranges", [True, False])
def test_http_read_prunes_columns_when_range_requests_are_supported(
    monkeypatch, serves_ranges
):
    buffer, response_sizes = io.BytesIO(), []
    pq.write_table(
        pa.table({"n": [1, 2], "bulk": [os.urandom(500_000) for _ in range(2)]}), buffer
    )
    content = buffer.getvalue()

    def fake_urlopen(request, timeout):
        start, end = map(
            int, request.headers["Range"].removeprefix("bytes=").split("-")
        )
        response = io.BytesIO(content[start : end + 1] if serves_ranges else content)
        response.status = 206 if serves_ranges else 200
        response.headers = {"Content-Range": f"bytes {start}-{end}/{len(content)}"}
        response_sizes.append(len(response.getvalue()))
        return response

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    schema = pa.schema({"n": pa.int64(), "crawl": pa.string()})
    (batch,) = remote.iter_parquet_batches(
        "https://data.test/crawl=A/0.parquet", schema
    )
    assert batch.to_pydict() == {"n": [1, 2], "crawl": ["A", "A"]}
    assert (sum(response_sizes) < len(content) / 10) == serves_ranges


def test_prefix_filter_prunes_files_and_row_groups(tmp_path):
    path = tmp_path / "hosts.parquet"
    schema = pa.schema({"host": pa.string()})
    hosts = ["a", "ab", "abc", "ac", "b", "é", None, None]
    pq.write_table(pa.table({"host": hosts}), path, row_group_size=2)

    def fetch_hosts(url, **prefixes):
        batches = remote.iter_parquet_batches(url, schema, prefixes)
        return [
            host for batch in batches for host in batch["host"].drop_null().to_pylist()
        ]

    assert fetch_hosts(path.as_uri(), host=["ab"]) == hosts[:4]
    assert fetch_hosts(path.as_uri(), host=["abd", "z"]) == hosts[2:6]
    assert fetch_hosts(path.as_uri(), host=["A"]) == []
    assert fetch_hosts("file:///missing/crawl=A/0.parquet", crawl=["B"]) == []


def test_retries_transient_http_errors_with_backoff(monkeypatch):
    statuses, delays = [503, 429, 404, 200], []

    def fake_urlopen(request, timeout):
        raise HTTPError(
            request.full_url, statuses.pop(0), "made up for the test", {}, None
        )

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    monkeypatch.setattr(remote, "sleep", delays.append)
    with pytest.raises(HTTPError, match="404"):
        next(remote.iter_parquet_batches("https://data.test/0.parquet", pa.schema({})))
    assert delays == [2, 4]


def test_copies_each_text_url_to_separate_part_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffdomain,rank\r\né.test,1\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"domain,rank\nb.test,2"))
    urls = [(tmp_path / name).as_uri() for name in ("a.csv", "b.csv.gz")]
    remote.copy_text_urls(spark, urls, str(tmp_path / "copy"), "utf-8-sig")
    assert_rows_equal(
        read_source(spark, [str(tmp_path / "copy")], "csv"),
        [("é.test", 1), ("b.test", 2)],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    (tmp_path / "long list.txt").write_text(
        "".join(f"{n}.test\n" for n in range(1, 3001))
    )
    (tmp_path / "feed.csv.bz2").write_bytes(
        bz2.compress(b"id,http://head.test\n1,http://7.test/\n")
    )
    list_paths = {
        "ddos_domains": str(tmp_path / "long*"),
        "phishing_urls": str(tmp_path / "feed.csv.bz2"),
    }
    with settings({"spark.sql.files.maxPartitionBytes": 4000}):
        lines_df = downloads.read_list_lines(spark, list_paths)
        numbered_df = lines_df.filter("file_name = 'long list.txt'").select(
            "line_no", "line"
        )
        assert_rows_equal(numbered_df, [(n, f"{n}.test") for n in range(1, 3001)])
        phishing_df = abuse.abuse_flags(lines_df).filter("abuse_phishing_urls")
        assert_rows_equal(
            phishing_df.select("domain", "abuse_ddos_domains"), [("7.test", True)]
        )


def test_builds_annotation_from_directory_shards(spark, tmp_path):
    (tmp_path / "a-c.tsv.gz").write_bytes(
        gzip.compress(b"https://kalo.test/\tKalo\t\t1\nshort\n")
    )
    (tmp_path / "a-s.tsv").write_text("1\tWorld/Velmic/News\n")
    (tmp_path / "LICENCE").write_text("1\tNot a category\n")
    lines_df = downloads.read_directory_lines(spark, str(tmp_path))
    expected = [("test,kalo", "test,kalo)/", "kalo.test", "qaa", "World/Velmic/News")]
    assert_rows_equal(directory.directory(lines_df, {"Velmic": "qaa"}), expected)


def test_document_ids_follow_download_order(spark, tmp_path):
    site_dir = tmp_path / "my site"
    (site_dir / "2025").mkdir(parents=True)
    for name, mtime in (("z&é.php", 100), ("b.php", 200), ("a+b.php", 200)):
        (site_dir / "2025" / name).write_text(f"page\n{name}")
        os.utime(site_dir / "2025" / name, (mtime, mtime))
    documents_df = downloads.read_source_documents(
        spark, {"ranking_profile": str(site_dir)}
    )
    rows = documents_df.orderBy("document_id").collect()
    assert [row.file_name for row in rows] == [
        "2025/z&é.php",
        "2025/a+b.php",
        "2025/b.php",
    ]
    assert (
        rows[0].body == "page\nz&é.php" and len({row.document_id for row in rows}) == 3
    )


@pytest.mark.parametrize("by_name", [False, True])
def test_partition_values_are_read_as_strings(spark, tmp_path, by_name):
    path = tmp_path / "crawl=007" / "day=2024-01-02" / "0.parquet"
    write_parquet(path, n=[1])
    assert_rows_equal(
        read_shards(spark, [str(path)], by_name=by_name), [(1, "007", "2024-01-02")]
    )
