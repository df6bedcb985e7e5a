"""End-to-end CLI tests, from ingesting downloaded files to writing query results as CSV."""

import json
import re
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, read_csv_rows, report, run_sql
from webgloss import cli
from webgloss.plans.runner import EXAMPLES_DIR
from webgloss.statements import build_statement


@pytest.fixture
def webgloss(spark):
    """Return a function that runs a CLI command in the test SparkSession and returns its exit code."""
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def merge_inputs(tiny):
    return [
        *(
            "--input",
            f"{tiny}/link_degrees.parquet",
            "prefix=ld_",
            "exclude=webgraph_outdegree",
        ),
        *("--input", f"{tiny}/topic_scores.parquet"),
        *("--keys", "surt_host_name,crawl"),
    ]


def test_query_argument_is_escaped_to_prevent_path_traversal(webgloss, tiny, tmp_path):
    index_spec = EXAMPLES_DIR / "index_hosts.yaml"
    action_spec = EXAMPLES_DIR / "action_one_crawl.yaml"
    spec_args = ["--index", index_spec, "--action", action_spec, "--base", tiny]
    assert webgloss("query", *spec_args, "--output", tmp_path / "out", "../up") == 0
    assert [path.name for path in tmp_path.glob("*/*")] == ["%2E.%2Fup.csv"]


def test_merge_left_joins_inputs(spark, webgloss, tiny, merge_inputs, tmp_path, capsys):
    assert (
        webgloss("merge", *merge_inputs, "--how", "left", "--output", tmp_path / "out")
        == 0
    )
    sql = """SELECT webgraph_indegree
        FROM link_degrees LEFT JOIN topic_scores USING (surt_host_name, crawl)"""
    _, expected = run_sql(tiny, sql)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("ld_webgraph_indegree"),
        expected,
    )
    assert f"{len(expected)} rows, 8 columns" in capsys.readouterr().out


def test_merge_inspect_prints_schema(webgloss, merge_inputs, capsys):
    assert webgloss("merge", *merge_inputs, "--inspect") == 0
    assert "ld_webgraph_indegree: long" in capsys.readouterr().out


def test_builds_annotation_from_ingested_list(webgloss, tmp_path):
    (tmp_path / "ddos.txt").write_text("# made up for the test\nKalo.test\n")
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    assert (
        webgloss(
            "ingest", "--data", data_dir, "--list", f"ddos_domains={tmp_path}/ddos.txt"
        )
        == 0
    )
    options = ["--set", "copies=tsv", "--set", "allow_empty=false"]
    assert (
        webgloss(
            "run",
            "build_abuse_flags",
            "--data",
            data_dir,
            "--output",
            output_dir,
            *options,
        )
        == 0
    )
    expected = {
        "surt_host_name": "test,kalo",
        "domain": "kalo.test",
        "abuse_ddos_domains": "true",
    }
    assert read_csv_rows(output_dir / "abuse_flags.tsv", "\t") == [expected]


def test_builds_annotation_from_ingested_pages_and_settings(spark, webgloss, tmp_path):
    pages_path = tmp_path / "pages.jsonl"
    settings_path = tmp_path / "settings.csv"
    page = {
        "page_ord": 1,
        "wiki_lang": "qaa",
        "wiki_page": "P",
        "wikitext": "== News ==\nkalo.xa",
    }
    pages_path.write_text(json.dumps(page))
    settings_path.write_text("kind,name,value\nextractor,qaa,sections\n")
    table_args = [
        "--table",
        f"wiki_pages={pages_path}",
        "--table",
        f"builder_settings={settings_path}",
    ]
    assert webgloss("ingest", "--data", tmp_path, *table_args) == 0
    assert (
        webgloss("build", "--data", tmp_path, "--output", tmp_path, "source_lists_intl")
        == 0
    )
    written_df = spark.read.parquet(
        f"{tmp_path}/source_lists_intl/source_lists_intl.parquet"
    )
    assert_rows_equal(written_df, [("xa,kalo", "kalo.xa", "qaa", "P", "News")])


def test_queries_built_annotation_with_generated_join_spec(webgloss, tiny, tmp_path):
    assert webgloss("build", "--data", tiny, "--output", tmp_path, "url_tags") == 0
    index_spec = tmp_path / "index.yaml"
    action_spec = tmp_path / "action.yaml"
    index_spec.write_text(f"table:\n  local: {tiny}/url_index.parquet\n")
    action_spec.write_text(
        "sql: SELECT url_surtkey, url FROM joined WHERE subset = 'warc' AND url > ''"
    )
    join_spec = tmp_path / "url_tags" / "join_url_tags_by_url.yaml"
    spec_args = ["--index", index_spec, "--join", join_spec, "--action", action_spec]
    assert webgloss("query", *spec_args, "--output", tmp_path) == 0
    _, expected = run_sql(
        tiny, f"SELECT url_surtkey, url FROM ({build_statement('tagged_captures')})"
    )
    assert expected
    assert_rows_equal(
        [row.values() for row in read_csv_rows(tmp_path / "output.csv")], expected
    )


def test_run_saves_result_when_job_writes_no_output(webgloss, tiny, tmp_path):
    dir_args = ["--data", tiny, "--output", tmp_path]
    assert webgloss("run", "prune_manifest", *dir_args, "--set", "count=2") == 0
    assert report(tmp_path, "prune_manifest") == {"rows": 2}


def test_run_does_not_overwrite_existing_output(webgloss, tiny, tmp_path, capsys):
    (tmp_path / "medical_hosts.csv").mkdir()
    assert webgloss("run", "medical_hosts", "--data", tiny, "--output", tmp_path) == 2
    assert "medical_hosts.csv exists already" in capsys.readouterr().err


def test_invalid_arguments_print_single_line_error(webgloss, tiny, tmp_path, capsys):
    dir_args = ["--data", tiny, "--output", tmp_path]
    assert webgloss("run", "no_such_job", *dir_args) == 2
    assert webgloss("run", "medical_hosts", *dir_args, "--set", "colour=red") == 2
    assert webgloss("build", *dir_args, "no_such_annotation") == 2
    assert len(capsys.readouterr().err.splitlines()) == 3


def test_jobs_command_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == 0
    job_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    ]
    assert len(job_lines) == len(cli.discover_jobs()) and all(
        line.endswith(".") for line in job_lines
    )


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)`", docs_text)) == list(
        cli.discover_jobs()
    )
