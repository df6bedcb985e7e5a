"""Tests for WARC archives: file format, record index and round-trip reads."""

import gzip
import hashlib
import random
from email import message_from_bytes

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from webgloss.llm import queries, warc

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string, salt string"
DUPLICATE_TEXT = "é" * 50
# Page 12 is synthetic: its body mimics a WARC record and its URL mimics a WARC header.
ROWS = [
    (5, "http://kalo.test/5", DUPLICATE_TEXT),
    (3, "http://kalo.test/3", DUPLICATE_TEXT),
    (9, None, DUPLICATE_TEXT),
    (9, None, DUPLICATE_TEXT),
    (None, "http://kalo.test/nameless", DUPLICATE_TEXT),
    (10, "http://kalo.test/10", "x" * 99),
    (11, "http://kalo.test/11", "x" * 99),
    (
        12,
        "http://kalo.test/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    ),
    (13, "", None),
    (14, "http://kalo.test/14", random.Random(1).randbytes(2_000_000).hex()),
]


@pytest.fixture(scope="module")
def archive(frame, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl 1"
    pages_df = frame([(*row, "clashes", "too") for row in ROWS], PAGES_SCHEMA).coalesce(
        2
    )
    return archive_dir, warc.write_archives(pages_df, str(archive_dir), file_bytes=1200)


def parse_warc_records(content):
    """Yield (headers, block) for each record, using only Content-Length to find where it ends."""
    while content:
        raw_header, _, rest = content.partition(b"\r\n\r\n")
        version, _, fields = raw_header.partition(b"\r\n")
        headers = message_from_bytes(fields)
        length = int(headers["Content-Length"])
        assert version == b"WARC/1.1" and rest[length : length + 4] == b"\r\n\r\n"
        yield headers, rest[:length]
        content = rest[length + 4 :]


def test_archived_pages_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.archived_pages(spark, corpus), corpus, queries.ARCHIVED_PAGES_SQL
    )


def test_all_pages_round_trip(archive):
    archive_dir, index_df = archive
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    assert_rows_equal(
        warc.read_pages(index_df, str(archive_dir)).select("page_id", "payload"),
        payloads,
    )

    def expected_record(page_id, payload):
        is_duplicate = page_id in (5, 9)
        record_type, original_id, stored_payload = (
            ("revisit", 3, None) if is_duplicate else ("response", None, payload)
        )
        return (
            page_id,
            record_type,
            original_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        )

    assert_rows_equal(
        warc.read_records(index_df, str(archive_dir)).drop("url"),
        [expected_record(*pair) for pair in payloads],
    )


def test_files_are_valid_warc_and_index_offsets_match_records(archive):
    archive_dir, index_df = archive
    files = {
        file.name: file.read_bytes() for file in (archive_dir / "archives").iterdir()
    }
    records_per_file = [
        [headers for headers, _ in parse_warc_records(gzip.decompress(data))]
        for data in files.values()
    ]
    assert len(files) > 2 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in records_per_file
    )
    records_by_id = {
        record["WARC-Record-ID"]: record
        for records in records_per_file
        for record in records[1:]
    }
    assert sum(map(len, records_per_file)) == len(files) + len(ROWS)

    for row in index_df.collect():
        gzip_member = files[row.file][row.offset : row.offset + row.length]
        ((headers, block),) = parse_warc_records(gzip.decompress(gzip_member))
        assert headers.get_all("WARC-Type") == [row.record_type]
        assert headers["WARC-Payload-Digest"] == f"sha256:{row.payload_digest}"
        if row.record_type == "revisit":
            assert (
                records_by_id[headers["WARC-Refers-To"]]["WARC-Target-URI"]
                == "http://kalo.test/3"
            )
            assert block.endswith(b"\r\n\r\n")


def test_reads_only_selected_records(frame, tmp_path):
    pages_df = frame(
        [(n, f"http://kalo.test/{n}", f"page {n}", "", "") for n in range(9)],
        PAGES_SCHEMA,
    )
    index_df = warc.write_archives(pages_df.coalesce(1), str(tmp_path))
    # Simulate a partial file left by a lost executor, and corrupt the unselected records.
    (tmp_path / "archives" / "unfinished.warc.gz").write_bytes(b"\x1f\x8b")
    for row in index_df.filter("page_id % 2 = 1").collect():
        with open(tmp_path / "archives" / row.file, "r+b") as file:
            file.seek(row.offset)
            file.write(b"?" * row.length)
    records_df = warc.read_records(index_df.filter("page_id % 2 = 0"), str(tmp_path))
    assert_rows_equal(
        records_df.select("url"), [(f"http://kalo.test/{n}",) for n in range(0, 9, 2)]
    )
    with pytest.raises(Exception, match="BadGzipFile"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_byte_ranges_up_to_max_range():
    rows = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 50, 60, 60, 70, 80)
    ]
    groups = warc.coalesce_byte_ranges(rows, max_gap=5, max_range=40)
    assert [[row["offset"] for row in group] for group in groups] == [
        [0, 10, 25],
        [50, 60, 60, 70],
        [80],
    ]


def test_handles_empty_input(frame, tmp_path):
    index_df = warc.write_archives(frame([], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).collect() == []
