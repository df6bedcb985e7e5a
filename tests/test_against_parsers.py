"""Cross-check the extractors against Python's HTML, JSON and CSV parsers on the sample downloads.

The reference SQL and the jobs both parse documents with regexes, so they could share the same bugs.
"""

import csv
import json
import re
from collections import defaultdict
from html.parser import HTMLParser

import pytest

from tests.support import assert_rows_equal, run_sql
from webgloss.builders.external_lists import EXTERNAL_LISTS


class ReferenceTableParser(HTMLParser):
    """Collect table rows (as lists of cell text) and cell links, ignoring unclosed elements."""

    def __init__(self, html):
        super().__init__()
        self.rows, self.links = [], []
        self._row = []
        self._text = None
        self._links = []
        self._href = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._row = []
        elif tag == "td":
            self._text, self._links = "", []
        elif tag == "a":
            self._href = dict(attrs).get("href")

    def handle_data(self, data):
        if self._text is not None:
            self._text += data
            if self._href and data.strip():
                self._links.append((data.strip(), self._href))
                self._href = None

    def handle_endtag(self, tag):
        if tag == "tr":
            self.rows.append(self._row)
        elif tag == "td" and self._text is not None:
            self._row.append(self._text.strip())
            self.links += self._links
            self._text = None
        elif tag == "a":
            self._href = None


@pytest.fixture(scope="module")
def documents(untidy):
    def load_documents(doc_kind):
        sql = f"""SELECT document_id, file_name, body FROM source_documents
            WHERE doc_kind = '{doc_kind}' AND body <> '' ORDER BY document_id"""
        return run_sql(untidy, sql)[1]

    return load_documents


def parse_valid_bodies(rows, expected_type):
    for *_, body in rows:
        try:
            value = json.loads(body)
        except json.JSONDecodeError:
            continue
        if isinstance(value, expected_type):
            yield value


def test_ranking_links_match_html_parser(runs, documents):
    expected = []
    for document_id, _, body in documents("ranking_list"):
        links = [
            link
            for link in ReferenceTableParser(body).links
            if re.fullmatch(r"2025/.*\.php", link[1])
        ]
        expected += [
            (document_id, position, *link)
            for position, link in enumerate(links, start=1)
        ]
    assert_rows_equal(runs["extract_ranking_links"].rows, expected)


def test_ranking_profiles_match_html_parser(runs, documents):
    def parse_rank(text):
        digits = "".join(text.split()[:1]).replace(",", "")
        return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None

    expected = []
    for file_name, body in {
        file_name: body for _, file_name, body in documents("ranking_profile")
    }.items():
        fields = dict(row for row in ReferenceTableParser(body).rows if len(row) == 2)
        if fields.get("Domain"):
            ranks = (
                parse_rank(fields.get(label, ""))
                for label in ("World Rank", "National Rank")
            )
            expected.append((file_name, fields["Domain"].lower(), *ranks))
    assert_rows_equal(
        [row[:4] for row in runs["extract_ranking_profiles"].rows], expected
    )


def test_institutions_match_json_parser(runs, documents):
    institution_by_domain = {}
    for entries in parse_valid_bodies(documents("registry"), list):
        for entry in filter(None, entries):
            for domain in filter(None, entry.get("domains") or []):
                institution_by_domain[domain.lower().strip(".")] = entry.get(
                    "name"
                ), entry.get("country")
    expected = [
        (domain, name or "", country or "")
        for domain, (name, country) in institution_by_domain.items()
        if "." in domain
    ]
    assert_rows_equal(runs["extract_institutions"].rows, expected)


def test_url_tags_match_json_parser(runs, documents):
    expected_tags = defaultdict(set)
    for dump in parse_valid_bodies(documents("tag_dump"), dict):
        for tag, entry in dump.items():
            for url in filter(None, (entry or {}).get("urls") or []):
                expected_tags[url].add(tag.rpartition("/")[2])
    actual_tags = {row.url: set(row.categories) for row in runs["build_url_tags"].rows}
    assert actual_tags.items() <= expected_tags.items()
    simple_url_pattern = re.compile(r"https?://[a-z0-9]+(\.[a-z0-9]+){2,}/[^*]*")
    assert (
        set(filter(simple_url_pattern.fullmatch, expected_tags)) <= actual_tags.keys()
    )


def test_external_lists_match_csv_parser(runs, untidy):
    lines_by_id = dict(run_sql(untidy, "SELECT line_id, line FROM list_lines")[1])
    for row in runs["read_external_lists"].rows:
        (fields,) = csv.reader([lines_by_id[row.line_id]])
        field_count_matches = len(fields) == len(EXTERNAL_LISTS[row.list_name].layout)
        assert field_count_matches == (row.problem != "field_count"), row
        assert row.problem or row.field_values == [
            field or None for field in fields
        ], row
