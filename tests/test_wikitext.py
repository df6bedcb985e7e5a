"""Entries from wiki markup. The pages are made up for the test, and the random ones are broken."""

import random
import time

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, write_table
from webgloss.builders import rated_entries, reliability, source_lists
from webgloss.cli import discover_jobs
from webgloss.functions.name_lists import join_new_names
from webgloss.functions.wikitext import (
    extract_long_domains,
    plain_text,
    extract_short_domains,
)
from webgloss.sources.settings import BuilderSettings
from webgloss.statements import build_statement

EXTRACTORS = {"qaa": "sections", "qab": "template"}
MARKUP_FRAGMENTS = [
    *[
        "\n",
        "\n",
        " ",
        "\xa0",
        "\r",
        "{|",
        "\n|}",
        "\n|-",
        "\n|-\n| ",
        "\n| ",
        "\n! ",
        " || ",
    ],
    *[
        "\n* ",
        "\n**",
        " – ",
        "'''",
        "''",
        "[[",
        "]]",
        "[https://",
        "]",
        "{{",
        "}}",
        "<ref>",
    ],
    *["</ref>", "<ref a/>", "<b>", ' class="s-gr" ', ' class="x s-b" ', ' id="An_Id" '],
    *[
        'data-sort-value="k" | ',
        "{{WP:RSPSTATUS|nc}}",
        "{{rspstatus|D}}",
        "\n== ",
        " ==\n",
        "=",
    ],
    *[
        "{{Source ODS",
        " |nom = ",
        "{{Utilisations domaine|",
        "/",
        "Kalo",
        "Kalo Courier",
        "é",
    ],
    *[
        "kalo.test",
        "WWW.Kalo.co.xa",
        "www.",
        "a-1.b2.cd.ef",
        ".",
        "-",
        "9",
        "x",
        "Unreliable",
    ],
    *["reliable", "deprecated", "no consensus", "situational", "usable", "blacklist"],
]


@pytest.fixture(scope="module")
def random_pages(spark, tmp_path_factory):
    rng = random.Random(3)
    data_dir = tmp_path_factory.mktemp("random-pages")
    page_types = [
        ("en", "rsp"),
        ("en", "regional"),
        ("en", None),
        ("qaa", None),
        ("qab", None),
    ]
    pages = [
        (
            i,
            *rng.choice(page_types),
            f"Page {i % 7}",
            "".join(rng.choices(MARKUP_FRAGMENTS, k=70)),
        )
        for i in range(1500)
    ]
    write_table(data_dir, "wiki_pages", pages)
    write_table(
        data_dir,
        "builder_settings",
        [("extractor", *item) for item in EXTRACTORS.items()],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "strip_markup",
        "extract_domain_mentions",
        "extract_rated_rows",
        "extract_table_rows",
        "extract_bullets",
        "extract_template_entries",
        "extract_section_domains",
        "build_source_reliability",
        "build_source_lists_intl",
    ],
)
def test_job_matches_reference_sql_on_random_markup(spark, random_pages, name):
    assert_matches_sql(
        discover_jobs()[name](spark, random_pages), random_pages, build_statement(name)
    )


def test_plain_text_strips_markup(frame):
    markup = "'''[[A|B]]''' [https://a.test C]<ref>x\ny</ref>\xa0<br/>{{t}} {{a{{b}}}} &amp; "
    assert (
        frame([(markup,)], "text string").select(plain_text("text")).first()[0]
        == "B C }} &amp;"
    )


def test_extracts_domains_after_very_long_tokens(frame):
    text = "a" * 300_000 + " " + "b-" * 150_000 + " " + "1." * 20_000 + " Last.Example"
    domains_df = frame([(text,)], "text string").select(
        extract_short_domains("text"), extract_long_domains("text")
    )
    short_domains, long_domains = domains_df.first()
    assert short_domains == ["Last.Example"] and long_domains[-1] == "last.example"


def test_extracts_bullets_only_from_pages_without_table_entries(frame):
    table_markup = "{|\n|-\n| Kalo || not reliable || See kalo.test\n|}\n"
    pages = [
        (1, "en", "a", "One", table_markup + "* Ignored – reliable"),
        (
            2,
            "en",
            "a",
            "Two",
            "{|\n! No rows\n|}\n* Mira – reliable\n* KALO – reliable",
        ),
        (3, "en", None, "Three", "* kalo — deprecated"),
    ]
    entries_df = rated_entries.deduplicate_entries(
        rated_entries.extract_entries(frame(pages, "wiki_pages"))
    )
    expected = [
        (1, "Kalo", "generally_unreliable", 2),
        (2, "Mira", "generally_reliable", 1),
        (3, "kalo", "deprecated", 1),
    ]
    assert_rows_equal(
        entries_df.select("page_ord", "source", "status", "mentions"), expected
    )


def test_conflicting_ratings_are_concatenated(frame):
    pages = [
        (2, "en", "b", "Later", "* Alpha – reliable WWW.kalo.test"),
        (1, "en", "a", "Sooner", "* Zeta – deprecated kalo.test\n* Mid – kalo.test"),
    ]
    (row,) = reliability.source_reliability(frame(pages, "wiki_pages")).collect()
    assert (row.wiki_source, row.wiki_source_name) == (
        "Sooner; Later",
        "Zeta; Mid; Alpha",
    )
    assert row.wiki_status == "deprecated; generally_reliable"


def test_skips_name_that_is_substring_of_earlier_name(frame):
    def make_entry(name, domain):
        return f"{{{{Source ODS|nom={name}|{{{{Utilisations domaine|{domain}}}}}}}}}"

    text = make_entry("Kalo Courier", "a.test") + make_entry("Kalo", "a.test")
    text += make_entry("Kalo", "b.test") + make_entry("Kalo Courier", "b.test")
    pages_df = frame([(1, "qab", None, "P", text)], "wiki_pages")
    hosts_df = source_lists.aggregate_source_lists(
        pages_df, BuilderSettings(extractors=EXTRACTORS)
    )
    expected = [("a.test", "Kalo Courier"), ("b.test", "Kalo; Kalo Courier")]
    assert_rows_equal(hosts_df.select("domain", "source_name"), expected)


def test_domain_pattern_can_be_overridden_per_language(frame):
    rows = [("extractor", language, "template") for language in ("qab", "qaf")]
    rows += [("domain_pattern", "qaf", r"site=([^|}]+)")]
    settings = BuilderSettings.from_table(frame(rows, "builder_settings"))
    text = "{{Source ODS|nom=Kalo|site=own.test|{{Utilisations domaine|usual.test}}}}"
    pages_df = frame(
        [(1, "qab", None, "P", text), (2, "qaf", None, "P", text)], "wiki_pages"
    )
    sources_df = source_lists.extract_listed_sources(
        pages_df, settings, "template"
    ).select("wiki_lang", "domain")
    assert_rows_equal(sources_df, [("qab", "usual.test"), ("qaf", "own.test")])


def test_join_new_names_matches_naive_substring_search(frame):
    rng = random.Random(11)

    def random_name():
        return "".join(rng.choices("ab; é😀ル\0", k=rng.randint(0, 4)))

    def naive_join(text, *remaining_names):
        for name in remaining_names:
            text = text if name in text else f"{text}; {name}"
        return text

    name_lists = [
        [random_name() for _ in range(rng.randint(1, 20))] for _ in range(5000)
    ]
    name_lists += [[random_name() for _ in range(300)] for _ in range(50)]
    df = frame([(names,) for names in name_lists], "names array<string>")
    result_df = df.select("names", join_new_names("names", "; "))
    assert_rows_equal(result_df, [(names, naive_join(*names)) for names in name_lists])


def test_join_new_names_handles_very_large_arrays(frame):
    unique_names = [f"Name {i}." for i in range(150_000)]
    df = frame([([*unique_names, "7.; Name 8", "Name 149"],)], "names array<string>")
    assert df.select(join_new_names("names", "; ")).first()[0] == "; ".join(
        unique_names
    )


@pytest.mark.parametrize(
    "opening", ["<ref name=a/>", "<ref ", "{| ", "{{ ", "[[ ", "[http://a "]
)
def test_parses_unclosed_markup_in_linear_time(frame, opening):
    page_df = frame([(opening * (2**21 // len(opening)),)], "text string")
    start_time = time.monotonic()
    text, entries = page_df.select(
        plain_text("text"), rated_entries.parse_table_entries(page_df.text)
    ).first()
    assert entries == [] and (text == "") == opening.endswith(">")
    assert time.monotonic() - start_time < 60


def test_source_reliability_with_skewed_empty_host_and_custom_rules(frame):
    bullets = "".join(f"* Source {i % 3} – dubious\n" for i in range(300))
    rows = [(i, "en", f"list{i}", f"Page {i % 2}", bullets) for i in range(50)]
    rows.append((50, "en", "x", "Page 2", "* Kalo – fine, see (kalo dot test)"))
    pages_df = frame(rows, "wiki_pages")
    rules = rated_entries.RatingRules(
        bullet_keywords={"deprecated": ["dubious"]}, domain_pattern=r"\((\w+) dot"
    )
    ratings_df = reliability.source_reliability(pages_df, rules)
    assert_rows_equal(
        ratings_df.select(
            "host_name", "wiki_source", "wiki_source_name", "wiki_status"
        ),
        [
            ("", "Page 0; Page 1", "Source 0; Source 1; Source 2", "deprecated"),
            ("kalo", "Page 2", "Kalo", ""),
        ],
    )
