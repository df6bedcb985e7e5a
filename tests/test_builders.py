"""Tests for builder options, input validation and resuming interrupted builds."""

import json

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    report,
    run_sql,
    read_parquet_column,
    write_table,
)
from webgloss.builders import (
    abuse,
    directory,
    everything,
    quality,
    site_categories,
    source_lists,
    topic_tree,
    universities,
)
from webgloss.reports.hosts import cooking_hosts
from webgloss.sources.catalog import SCHEMAS
from webgloss.statements import build_statement


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


def test_averages_use_exact_round_half_away_from_zero(frame):
    def make_page_rows(domain, scores, language_scores):
        metadata = (
            {"url": f"https://{domain}/", "language_score": score}
            for score in language_scores
        )
        return list(zip(scores, metadata, strict=True))

    # As a double, 57 / 200 is slightly less than 0.285.
    rows = make_page_rows("a.test", [1] * 57 + [0] * 143, [0.8125] * 200)
    rows += make_page_rows(
        "b.test", [-1] + [0] * 7, [0.9375 + 2**-24, 0.9375 - 2**-24] + [None] * 6
    )
    rows += make_page_rows("c.test", [None], [None])
    scores_df = quality.quality_scores(frame(rows, "scored_pages").repartition(5))
    averages = {
        row.domain: (row.quality_avg_score, row.quality_avg_lang_score)
        for row in scores_df.collect()
    }
    assert averages["a.test"] == pytest.approx((0.29, 0.813))
    assert averages["b.test"] == pytest.approx((-0.13, 0.938))
    assert averages["c.test"] == (None, None)


def test_missing_feed_column_is_returned_as_false_but_not_written(spark, tmp_path):
    lines = [
        (1, "ddos_domains", "a", 1, "kalo.test"),
        (2, "malware_urls", "b", 1, "# nothing today"),
    ]
    write_table(tmp_path, "list_lines", lines)
    flags_df = abuse.build_abuse_flags(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(
        flags_df, [("test,kalo", "kalo.test", False, True, False, False, False, False)]
    )
    written_df = spark.read.parquet(str(tmp_path / "out" / "abuse_flags.parquet"))
    assert written_df.columns == [
        "surt_host_name",
        "domain",
        "abuse_ddos_domains",
        "abuse_malware_urls",
    ]


def test_builders_raise_and_write_nothing_when_all_sources_are_empty(
    spark, empty, tmp_path
):
    for builder in (abuse.build_abuse_flags, universities.build_universities):
        with pytest.raises(ValueError):
            builder(spark, empty, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_universities_keep_ranking_columns_when_ranking_is_disabled(spark, tiny):
    rows = universities.build_universities(spark, tiny, with_ranking=False).collect()
    assert len(rows) == len(run_sql(tiny, build_statement("extract_institutions"))[1])
    assert {(row.in_ranking, row.world_rank, row.ranking_score) for row in rows} == {
        (False, None, None)
    }


def test_source_lists_filter_by_language(spark, tiny):
    sql = build_statement("build_source_lists_intl") + " WHERE wiki_lang = 'qaa'"
    assert_matches_sql(
        source_lists.build_source_lists_intl(spark, tiny, language="qaa"), tiny, sql
    )


def test_topic_tree_skip_list_can_be_disabled(spark, tiny):
    sql = build_statement("walk_topic_tree").replace("NOT is_skipped", "true")
    assert len(run_sql(tiny, sql)[1]) > len(
        run_sql(tiny, build_statement("walk_topic_tree"))[1]
    )
    assert_matches_sql(
        topic_tree.walk_topic_tree(spark, tiny, use_skip_list=False), tiny, sql
    )


def test_directory_hosts_filter_by_path_prefix_and_language(spark, untidy):
    sql = f"""SELECT DISTINCT surt_host_name, domain, lang, category
        FROM ({build_statement("directory_hosts")})
        WHERE starts_with(category, 'World/Velmic') AND lang = 'qaa'"""
    hosts_df = cooking_hosts(
        spark, untidy, words=(), path_prefix="World/Velmic", language="qaa"
    )
    assert hosts_df.count() > 0
    assert_matches_sql(hosts_df, untidy, sql)


def test_profile_reports_zeros_for_empty_annotations(spark, empty):
    expected = [(name, 0, 0, 0, 0) for name in everything.BUILDERS]
    assert_rows_equal(everything.build_all_annotations(spark, empty), expected)


def test_resumed_build_skips_completed_annotations(spark, tiny, tmp_path, monkeypatch):
    annotation_names = ["quality_scores", "spam_flags"]
    build_spam_flags = everything.BUILDERS["spam_flags"]

    def fail_after_write(*args):
        build_spam_flags(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(everything.BUILDERS, "spam_flags", fail_after_write)
        everything.build_all_annotations(spark, tiny, str(tmp_path), annotation_names)

    monkeypatch.setitem(everything.BUILDERS, "quality_scores", None)
    profile_df = everything.build_all_annotations(
        spark, tiny, str(tmp_path), annotation_names
    )
    sql = (
        build_statement("build_all_annotations")
        + f" WHERE annotation IN {tuple(annotation_names)}"
    )
    assert_matches_sql(profile_df, tiny, sql)
    assert [path.name for path in tmp_path.glob("_incomplete/*/*")] == ["spam_flags"]


def test_reports_all_unmapped_languages(spark, tmp_path):
    languages = ["Deutsch", *(f"Language{n}" for n in range(1200))]
    lines = [
        ("a-s.tsv", f"{n}\tWorld/{language}/Arts")
        for n, language in enumerate(languages)
    ]
    lines += [("a-c.tsv", f"http://kalo.test/\t\t\t{n}") for n in range(len(languages))]
    write_table(
        tmp_path, "directory_lines", [(n, *line) for n, line in enumerate(lines)]
    )
    # The data directory has no settings, so the example settings apply and map the first language.
    directory.build_directory(spark, str(tmp_path), str(tmp_path / "out"))
    assert report(tmp_path / "out", "directory")["unmapped_languages"] == 1200
    unmapped_languages = read_parquet_column(
        tmp_path / "out" / "unmapped_languages.parquet", "lang"
    )
    assert sorted(unmapped_languages) == sorted(languages[1:])


def test_reports_unreadable_body_count(spark, tmp_path):
    bodies_by_kind = {
        "tag_dump": ['{"/a/b": {"urls": ["http://kalo.test/"]}}', '{"/a/b": 7}', None],
        "registry": ['[{"domains": ["kalo.test"]}]', '[{"domains": ["cut.off'],
    }
    rows = [
        (doc_kind, "file", body)
        for doc_kind, bodies in bodies_by_kind.items()
        for body in bodies
    ]
    write_table(tmp_path, "source_documents", [(n, *row) for n, row in enumerate(rows)])
    write_table(
        tmp_path, "wiki_responses", [(1, "en", "members", "Category:A", "<html>")]
    )
    for name, expected_count in {
        "url_tags": 2,
        "universities": 1,
        "site_categories": 1,
    }.items():
        everything.BUILDERS[name](spark, str(tmp_path), str(tmp_path / "out"))
        assert report(tmp_path / "out", name)["unreadable_bodies"] == expected_count


def test_resolves_phishing_feed_url_column_by_header(frame):
    lines_by_file = {
        "a": ["target,id,url", 'Bank,1,"http://one.test/a,b"'],
        "b": ["url,id", "http://two.test/,2"],
    }
    rows = [
        (0, "phishing_urls", file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    lines_df = frame([*rows, (0, "ddos_domains", "c", 1, "three.test")], "list_lines")
    listings_df = abuse.parse_feed_listings(abuse.with_url_column(lines_df, "url"))
    assert {row.domain for row in listings_df.collect()} == {
        "one.test",
        "two.test",
        "three.test",
    }
    with pytest.raises(Exception, match="b has no column target"):
        abuse.with_url_column(lines_df, "target").collect()


def test_quality_scores_aggregate_by_normalized_host(frame):
    pages = [(1, "www.kalo.test"), (2, "kalo.test"), (2, "kalo.test"), (5, "mira.test")]
    pages_df = frame(
        [(score, {"url": f"http://{host}/"}) for score, host in pages], "scored_pages"
    )
    expected = [("test,kalo", "kalo.test", 3, 167), ("test,mira", "mira.test", 1, 500)]
    rows = quality.quality_scores_by_host(pages_df).collect()
    assert (
        sorted((*row[:3], round(100 * row.quality_avg_score)) for row in rows)
        == expected
    )


def test_handles_entity_with_many_articles_and_sites(frame):
    count = 20_000
    pages = {
        n: {"title": f"A{n:05}", "pageprops": {"wikibase_item": "Q1"}}
        for n in range(count)
    }
    claims = [
        {"mainsnak": {"datavalue": {"value": f"http://s{n}.test/"}}}
        for n in range(count)
    ]
    responses = [
        (1, "en", "pageprops", None, json.dumps({"query": {"pages": pages}})),
        (
            2,
            None,
            "entities",
            None,
            json.dumps({"entities": {"Q1": {"claims": {"P856": claims}}}}),
        ),
    ]
    article_rows = [("en", f"A{n:05}", "xy"[n % 2]) for n in range(count)]
    articles_df = frame(article_rows, "wiki string, title string, topic string")
    sites_df = site_categories.aggregate_site_categories(
        articles_df, frame(responses, "wiki_responses"), ["x"]
    )
    assert_rows_equal(
        sites_df.groupBy("wiki_article", "categories").count(),
        [("A00000", "x;y", count)],
    )
