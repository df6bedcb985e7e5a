"""Tests for queries defined by YAML specs."""

import pyarrow.parquet as pq
import pytest
import yaml

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_rows,
    get_executed_plan,
    executed_plans,
    run_sql,
)
from webgloss.operators import joins
from webgloss.plans.actions import run_action
from webgloss.plans.clauses import split_conjuncts
from webgloss.plans.runner import (
    EXAMPLES_DIR,
    join_annotations,
    run_free_form_action,
    run_query,
)
from webgloss.plans.specs import ActionSpec, JoinSpec, SpecError, TableSpec, load_spec

JOIN_SPEC = {"table": {"local": "a"}, "join_columns": ["k"], "right_columns": ["v"]}
SELECT = "SELECT {columns} FROM joined WHERE {where}"


@pytest.fixture
def act(frame):
    joined_df = frame(
        [
            ("test,kalo", "test", 1, True, ["a", "b"]),
            ("test,kalo,blog", "test", 2, False, ["a"]),
            ("test,k_lo", "test", 3, None, None),
            ("it's {x}", None, 4, None, []),
        ],
        "surt_host_name string, url_host_tld string, n int, spam boolean, tags array<string>",
    )

    def run(*arguments, **config):
        action = ActionSpec.parse({"sql": SELECT, "columns": "n"} | config)
        results = run_action(joined_df, action, arguments)
        return {
            argument: [row[0] for row in df.collect()]
            for argument, df in results.items()
        }

    return run


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"table": {}}, "exactly one"),
        ({"table": {"local": "a", "source": {"url": "b"}}}, "exactly one"),
        ({"table": {"s3_prefix": "s3://bucket/"}}, "needs paths"),
        ({"table": {"source": {"format": "csv"}}}, "url or urls"),
        ({"limits": {"count": -1}}, "whole number"),
        ({"join_type": "FULL"}, "INNER or OUTER"),
        ({"join_columns": {"left": ["a", "b"], "right": "c"}}, "equally many"),
        ({"join_columns": None}, "equally many"),
        ({"right_columns": None}, "right_columns"),
    ],
)
def test_rejects_invalid_join_specs(change, message):
    with pytest.raises(SpecError, match=message):
        JoinSpec.parse(JOIN_SPEC | change, "/specs")


def test_parses_valid_join_specs():
    spec = JoinSpec.parse(JOIN_SPEC | {"limits": None}, "/specs")
    assert (spec.table.locations, spec.required) == (["/specs/a"], False)
    overrides = {"join_type": "Inner", "join_columns": {"left": "a", "right": "b"}}
    spec = JoinSpec.parse(JOIN_SPEC | overrides, "")
    assert (spec.index_keys, spec.annotation_keys, spec.required) == (
        ["a"],
        ["b"],
        True,
    )


def test_arguments_cannot_inject_sql(act):
    # These injection payloads are synthetic test data.
    arguments = ["it's {x}", "' OR '1'='1", "\\", "{where}"]
    results = act(*arguments, where="surt_host_name = '{argv}'")
    assert results == dict.fromkeys(arguments, []) | {"it's {x}": [4]}
    assert act("x OR true", where="surt_host_name = {argv}") == {"x OR true": []}


def test_binds_positional_and_numeric_arguments(act):
    results = act("2", "3.5", where="n BETWEEN {arg1} AND {arg2} AND n <> {argv}")
    assert results == {"2": [3], "3.5": [2, 3]}


def test_converts_arguments_to_surt_host_keys(act):
    config = {
        "where": "surt_host_name LIKE '{argv}%'{and_tld}",
        "argv": {"surt_host_name": True},
    }
    results = act(
        "www.kalo.test", "*.kalo.test", "k_lo.test", "kalo.test/path", **config
    )
    assert results == {"test,kalo": [1, 2], "test,kalo,": [2], "test,k_lo": [3]}
    assert act("test,kalo,", **config | {"argv": {"surt_host_name": False}}) == {
        "test,kalo,": [2]
    }


def test_missing_argument_or_action_raises(spark, act, tmp_path):
    with pytest.raises(SpecError, match="needs at least one argument"):
        act(argv={"surt_host_name": True})
    with pytest.raises(SpecError, match="arg2"):
        act("1", where="n = {arg2}")
    with pytest.raises(SpecError, match="needs an action"):
        run_query(spark, EXAMPLES_DIR / "index_hosts.yaml", [], None, output=tmp_path)
    with pytest.raises(FileNotFoundError):
        run_query(
            spark,
            EXAMPLES_DIR / "index_hosts.yaml",
            [],
            tmp_path / "no.yaml",
            output=tmp_path,
        )


def test_row_limit_overrides_trailing_limit_clause(act):
    sql = SELECT + " ORDER BY n DESC limit 1 ;\n"
    assert act(sql=sql) == act(sql=sql, limits={"count": 0}) == {None: [4]}
    assert act(sql=sql, limits={"count": 3}) == {None: [4, 3, 2]}
    for suffix in ("LIMIT 1 -- preview", "LIMIT 1; /* a\nfew */\n-- it's short"):
        assert act(sql=f"{SELECT} ORDER BY n {suffix}", limits={"count": 3}) == {
            None: [1, 2, 3]
        }


def test_supports_boolean_and_array_shorthands(act):
    assert act(where="spam = 1") == act(where="len(tags) > 1") == {None: [1]}
    assert (
        act(where="SPAM=0 OR n = 1")
        == act(where="list_contains(tags, 'a')")
        == {None: [1, 2]}
    )
    assert act(columns="'spam = 1'", where="n = 1") == {None: ["spam = 1"]}


def test_supports_double_quoted_column_names(act):
    assert act(columns='"N"', where='"url_host_tld" = "test" AND n < 2') == {None: [1]}


def test_ascending_sort_defaults_to_nulls_last(act):
    for order_by in (
        "spam asc, n",
        "spam, n LIMIT 9",
        "coalesce(spam, NULL), 'a, DESC', n -- DESC",
    ):
        assert act(sql=f"{SELECT} ORDER BY {order_by}") == {None: [2, 1, 3, 4]}
    window_expr = "first(n) OVER (ORDER BY spam ROWS UNBOUNDED PRECEDING)"
    assert act(columns=window_expr) == {None: [2, 2, 2, 2]}
    assert act(sql=SELECT + " ORDER BY spam ASC NULLS FIRST, n") == {None: [3, 4, 2, 1]}


def test_action_crawl_filter_applies_to_all_tables(spark, tiny, as_if_large):
    index_spec = load_spec(spark, TableSpec, EXAMPLES_DIR / "index_hosts.yaml", tiny)
    join_spec = load_spec(
        spark, JoinSpec, EXAMPLES_DIR / "join_link_degrees.yaml", tiny
    )
    action = ActionSpec.parse(
        {"sql": SELECT, "limits": {"crawls": ["CRAWL-2020-05", "{argv}"]}}
    )
    crawls = action.crawls_for(["CRAWL-2023-23"])
    assert crawls == ["CRAWL-2020-05", "CRAWL-2023-23"]
    sql = f"""SELECT * FROM host_index LEFT JOIN link_degrees USING (surt_host_name, crawl)
        WHERE crawl IN {tuple(crawls)}"""
    assert_matches_sql(
        join_annotations(spark, index_spec, [join_spec], action, ["CRAWL-2023-23"]),
        tiny,
        sql,
    )


@pytest.mark.parametrize(
    ("condition", "parts"),
    [
        (
            "a AND (b OR c) and d BETWEEN 1 AND 2",
            ["a", "(b OR c)", "d BETWEEN 1 AND 2"],
        ),
        ("a AND b OR c", ["a AND b OR c"]),
        (
            "' AND ' AND CASE WHEN b AND c THEN d END",
            ["' AND '", "CASE WHEN b AND c THEN d END"],
        ),
    ],
)
def test_splits_condition_into_top_level_conjuncts(condition, parts):
    assert [part.strip() for part in split_conjuncts(condition)] == parts


@pytest.fixture
def scored_hosts(spark, tiny):
    """Return the specs for the host index and its left outer join to the topic scores."""
    join_config = {
        "table": {"local": "topic_scores.parquet"},
        "join_columns": ["surt_host_name", "crawl"],
        "right_columns": ["topic_medical", "in_corpus"],
        "prefix": "t_",
    }
    index_spec = load_spec(spark, TableSpec, EXAMPLES_DIR / "index_hosts.yaml", tiny)
    return index_spec, [JoinSpec.parse(join_config, tiny)]


def test_annotation_is_filtered_before_size_is_measured(
    spark, tiny, scored_hosts, as_if_large, monkeypatch
):
    measured_dfs = []
    original_fn = joins.stored_and_measured
    monkeypatch.setattr(
        joins,
        "stored_and_measured",
        lambda df, keys: measured_dfs.append(df) or original_fn(df, keys),
    )
    action = ActionSpec(SELECT, where="t_topic_medical > 0.2 AND crawl = '{argv}'")
    joined_df = join_annotations(spark, *scored_hosts, action, ["CRAWL-2021-49"])
    sql = """SELECT count(surt_host_name) FROM topic_scores
        WHERE topic_medical > 0.2 AND crawl = 'CRAWL-2021-49'"""
    assert [(df.count(),) for df in measured_dfs] == run_sql(tiny, sql)[1]
    assert "LeftOuter" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "where",
    [
        "t_in_corpus = 1 AND hcrank10 > {argv}",
        "t_topic_medical IS NULL AND crawl LIKE '%{argv}%'",
        "coalesce(t_topic_medical, 9) > {argv} AND `crawl` BETWEEN 'CRAWL-2021' AND 'CRAWL-2025'",
        "(t_in_corpus OR crawl LIKE '%-202{argv}-%') AND \"hcrank10\" < 9",
        "t_topic_medical * 10 > hcrank10 OR {argv} = 3",
    ],
)
def test_predicate_pushdown_preserves_results(spark, scored_hosts, where):
    action = ActionSpec(SELECT, where=where)
    arguments = ["0", "3"]
    expected = run_action(join_annotations(spark, *scored_hosts), action, arguments)
    filtered_df = join_annotations(spark, *scored_hosts, action, arguments)
    for argument, df in run_action(filtered_df, action, arguments).items():
        assert_rows_equal(df, expected[argument])


def test_multi_argument_query_fetches_only_matching_file_once(spark, tiny, tmp_path):
    hosts = pq.read_table(f"{tiny}/host_index.parquet")
    pq.write_to_dataset(hosts, tmp_path, ["crawl"], basename_template="{i}.parquet")
    paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*.parquet")
    )
    # The last manifest entry does not exist, so the query fails unless it is pruned.
    (tmp_path / "paths.txt").write_text(
        "\n".join([*paths, "crawl=CRAWL-2099-01/0.parquet"])
    )
    index_config = {"table": {"web_prefix": tmp_path.as_uri(), "paths": "paths.txt"}}
    (tmp_path / "index.yaml").write_text(yaml.safe_dump(index_config))
    where = "crawl = 'CRAWL-2023-23' AND surt_host_name = '{argv}'"
    (tmp_path / "action.yaml").write_text(
        yaml.safe_dump({"sql": SELECT, "where": where})
    )
    sql = "SELECT surt_host_name FROM host_index WHERE crawl = 'CRAWL-2023-23' ORDER BY 1 LIMIT 20"
    arguments = [host for (host,) in run_sql(tiny, sql)[1]]

    with executed_plans(spark) as plans:
        specs = tmp_path / "index.yaml", [], tmp_path / "action.yaml"
        rows = run_query(
            spark, *specs, arguments, output=str(tmp_path / "out")
        ).collect()
    assert sorted(row.surt_host_name for row in rows) == arguments
    assert sum("MapInArrow" in plan for plan in plans) == 1


def test_runs_arbitrary_spark_sql_without_leaking_temp_views(spark, act):
    sql = """-- the last row of each TLD
        WITH ranked AS (
            SELECT *, rank() OVER (PARTITION BY url_host_tld ORDER BY n DESC) r FROM joined
        )
        SELECT {columns} FROM ranked WHERE r = 1 AND {where} ORDER BY 1"""
    assert act(sql=sql, columns="n, n", where="surt_host_name RLIKE '^.{2,}$'") == {
        None: [3, 4]
    }
    assert not [
        view
        for view in spark.sql("SHOW VIEWS").collect()
        if view.viewName.startswith("joined")
    ]


def test_action_pushes_filters_and_projection_to_all_scans(spark, tiny, settings):
    index_spec = load_spec(spark, TableSpec, EXAMPLES_DIR / "index_hosts.yaml", tiny)
    join_spec = load_spec(
        spark, JoinSpec, EXAMPLES_DIR / "join_link_degrees.yaml", tiny
    )
    action = ActionSpec(SELECT, "surt_host_name, webgraph_indegree", "crawl = '{argv}'")
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        (df,) = run_action(
            join_annotations(spark, index_spec, [join_spec]), action, ["CRAWL-2023-23"]
        ).values()
        plan = get_executed_plan(df)
    assert plan.count("EqualTo(crawl,CRAWL-2023-23)") == 2
    assert "webgraph_outdegree" not in plan and "hcrank" not in plan


@pytest.mark.parametrize(
    ("sql", "where", "is_lookup"),
    [
        (
            SELECT + "\n ORDER BY crawl ASC\n;",
            "surt_host_name = '{argv}'{and_tld}",
            True,
        ),
        (SELECT, "surt_host_name LIKE '{argv}%'", True),
        (SELECT, "surt_host_name = '{argv}' OR n = 1", False),
        (SELECT + " OR n = 1", "surt_host_name = '{argv}'", False),
        (
            SELECT + " UNION SELECT {columns} FROM joined",
            "surt_host_name = '{argv}'",
            False,
        ),
    ],
)
def test_is_host_lookup_matches_only_standard_query_form(sql, where, is_lookup):
    assert ActionSpec(sql, "n", where, keys_arguments=True).is_host_lookup == is_lookup


def test_host_lookup_prunes_remote_columns_and_row_groups(spark, tiny, tmp_path):
    def publish_table(name):
        sorted_table = pq.read_table(f"{tiny}/{name}.parquet").sort_by("surt_host_name")
        pq.write_table(sorted_table, tmp_path / f"{name}.parquet", row_group_size=20)
        (tmp_path / f"{name}.txt").write_text(f"{name}.parquet")
        return {"table": {"web_prefix": tmp_path.as_uri(), "paths": f"{name}.txt"}}

    join_config = {
        "join_columns": ["surt_host_name", "crawl"],
        "right_columns": "webgraph_indegree",
    }
    index_spec = TableSpec.parse(publish_table("host_index"), str(tmp_path))
    join_specs = [
        JoinSpec.parse(publish_table("link_degrees") | join_config, str(tmp_path))
    ]
    where = "surt_host_name LIKE '{argv}%'{and_tld}"
    action = ActionSpec(
        SELECT, "surt_host_name, webgraph_indegree", where, keys_arguments=True
    )
    arguments = ["quillnest.example", "zz", "198"]

    full_df = join_annotations(spark, index_spec, join_specs)
    pruned_df = join_annotations(spark, index_spec, join_specs, action, arguments)
    assert (
        "hcrank" not in pruned_df.columns
        and 0 < pruned_df.count() < full_df.count() / 2
    )
    expected = run_action(full_df, action, arguments)
    assert "url_host_tld" in pruned_df.columns
    for key, df in run_action(pruned_df, action, arguments).items():
        assert_rows_equal(df, expected[key])


def test_example_lookups_write_sorted_csv_per_argument(spark, tiny, tmp_path):
    def run_example(action_file, argument):
        specs = ("index_hosts.yaml", ["join_link_degrees.yaml"], action_file)
        run_free_form_action(spark, tiny, str(tmp_path), *specs, [argument])

    run_example("action_host_history.yaml", "quillnest.example")
    crawls = [row["crawl"] for row in read_csv_rows(tmp_path / "example,quillnest.csv")]
    assert len(crawls) > 1 and crawls == sorted(crawls)

    run_example("action_best_hosts_below.yaml", "example")
    ranks = [float(row["hcrank10"]) for row in read_csv_rows(tmp_path / "example,.csv")]
    assert len(ranks) == 20 and ranks == sorted(ranks, reverse=True)
