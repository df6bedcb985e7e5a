"""CSV lines, numbers, JSON bodies and HTML tables. Damaged samples are made up for the test."""

import csv
import io
import random
import time

from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from webgloss.builders import universities
from webgloss.functions.delimited import csv_fields, decimal_number, parse_integer
from webgloss.functions.json_bodies import parse_body


def evaluate(frame, texts, column_fn):
    df = frame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_csv_fields_round_trips_csv_writer_output(frame):
    rng, cases = random.Random(2), {}
    for _ in range(1000):
        fields = [
            "".join(rng.choices('a ,"\\é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    cases['"' + 'a""' * 50_000 + '",b'] = ['a"' * 50_000, "b"]
    assert evaluate(frame, cases, csv_fields) == cases


def test_parse_integer_returns_null_on_invalid_input_or_overflow(frame):
    cases = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        ["2147483648", " 7", "7\n", "7.0", "1e3", "٧", "-", "", None]
    )
    assert evaluate(frame, cases, lambda text: parse_integer(text, "int")) == cases


def test_parses_decimal_numbers(frame):
    cases = {"-1.5": -1.5, "7.": 7.0, ".5": 0.5} | dict.fromkeys(
        ["NaN", "1e3", "1d", ".", "1.2.3"]
    )
    assert evaluate(frame, cases, decimal_number) == cases


def test_parse_body_returns_null_instead_of_partial_results(frame):
    valid = {'{"a": [1, null], "other": {"x": []}}': [1, None], ' {"a": []}\n': []}
    invalid = ['{"a": [1]', '{"a": [1]} x', '{"a": [1]}}', '[{"a": [1]}]', "{'a': [1]}"]
    cases = valid | dict.fromkeys([*invalid, '{"a": [1, {}]}', "", None])
    schema = "struct<a: array<int>>"
    assert evaluate(frame, cases, lambda text: parse_body(text, schema)["a"]) == cases


def test_extracts_ranking_links(frame):
    page = """<a href="2025/outside.php">Outside</a>
        <TD class=n><A title='a > b href="2025/no.php"'
            HREF = '2025/a&amp;b.php'>&Eacute;cole</A></TD>
        <td><a data-href="2025/no.php" href=2025/bare.php><b>&nbsp;Bold </b> rest</a>
            <a href="2025/empty.php"><img src="x"></a> <a name="x">No target</a>
            <a href="2024/old.php">Old</a> <a href="&#50;025/coded.php">O&#39;Neil</a></td>
        <!-- <td><a href="2025/comment.php">Comment</a></td> -->
        <script>"<td><a href='2025/script.php'>Script</a></td>"</script>
        <td><abbr href="2025/abbr.php">Not a link</abbr></td>
        <td><a href="2025/open.php">Cut off</a>"""
    documents_df = frame(
        [(1, "ranking_list", "a", page), (2, "ranking_list", "b", None)],
        "source_documents",
    )
    expected = [
        (1, 1, "École", "2025/a&b.php"),
        (1, 2, "Bold", "2025/bare.php"),
        (1, 3, "O'Neil", "2025/coded.php"),
    ]
    assert_rows_equal(universities.ranking_links(documents_df), expected)


def test_parses_ranking_profiles(frame):
    def make_page(*rows):
        return "".join(
            "<TR>" + "".join(f"<td>{cell}</td>\n" for cell in row) + "</TR>"
            for row in rows
        )

    current_page = make_page(
        ("<b> Domain </b>", "&nbsp;Kalo.<i>TEST</i>"),
        ("World Rank", "1,234 (tied)"),
        ("World Rank", "7", "earlier"),
        ("National Rank", "3"),
        ("National Rank", "-"),
        ("Education Rank", "12+"),
        ("Faculty Rank", "9" * 20),
        ("Note", "Research Rank"),
        ("5", "Research Rank"),
        ("Score", "+71.5 points"),
    )
    documents = [
        ("a", make_page(("Domain", "old.test"))),
        ("a", current_page + "<tr><td>Employability Rank</td><td>4</td>"),
        ("a", ""),
        ("b", make_page(("Domain", "replaced.test"))),
        ("b", make_page(("Score", "1"))),
    ]
    rows = [(doc_id, "ranking_profile", *doc) for doc_id, doc in enumerate(documents)]
    profiles_df = universities.parse_ranking_profiles(frame(rows, "source_documents"))
    assert_rows_equal(
        profiles_df, [("a", "kalo.test", 1234, None, None, None, None, None, 71.5)]
    )


def test_ranking_links_handles_nested_tables_and_leading_nbsp(frame):
    def make_link(name):
        return f'<a href="2025/{name}.php">{name}</a>'

    def make_table(content):
        return f"<table><tr><td>{content}</td></tr></table>"

    nested_tables = (
        make_table(make_table(make_link("A")) + make_link("B"))
        + make_link("C")
        + make_table("")
        + make_link("D")
    )
    nbsp_link = '<a href="2025/E.php">&nbsp;<b>E</b></a>'
    unclosed_table = "<table><td>" + make_table(make_link("F")) + make_link("open")
    page = make_table(nested_tables + nbsp_link) + make_link("outside") + unclosed_table
    links_df = universities.ranking_links(
        frame([(1, "ranking_list", "a", page)], "source_documents")
    )
    assert [row.link_name for row in links_df.orderBy("link_no").collect()] == list(
        "ABCDEF"
    )


def test_parses_unclosed_cells_in_linear_time(frame):
    page = (
        "<tr><td>Domain</td><td>kalo.test</td></tr><tr>"
        + "<td>never closed" * 130_000
        + "</tr>"
    )
    rows = [(1, "ranking_list", "a", page), (2, "ranking_profile", "b", page)]
    documents_df = frame(rows, "source_documents")
    start_time = time.monotonic()
    assert universities.ranking_links(documents_df).count() == 0
    assert (
        universities.parse_ranking_profiles(documents_df).first().domain == "kalo.test"
    )
    assert time.monotonic() - start_time < 120
