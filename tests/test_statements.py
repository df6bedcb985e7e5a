"""Tests that each job with an exact result returns the same rows as its reference SQL."""

import pytest

from tests.support import assert_rows_equal, run_sql
from webgloss.cli import discover_jobs
from webgloss.statements import STATEMENT_FILES, build_statement

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENT_FILES]


@pytest.fixture(scope="module")
def selected_runs(request, runs):
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    runs.run_side_by_side(
        spec.params["job"] for spec in callspecs if spec and "job" in spec.params
    )
    return runs


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(selected_runs, untidy, job):
    expected_columns, expected_rows = run_sql(untidy, build_statement(job))
    assert expected_rows, "the sample tables should give this job something to find"
    assert selected_runs[job].columns == expected_columns
    assert_rows_equal(selected_runs[job].rows, expected_rows)


@pytest.mark.parametrize(
    "name",
    [
        "annotate_chain_captures",
        "batch_prefix_lookup",
        "merge_annotations_outer",
        "publish_joined_url_index",
        "walk_topic_tree",
    ],
)
@pytest.mark.parametrize("every_key_is_hot", [False, True])
def test_small_input_and_skew_optimizations_preserve_results(
    request, spark, untidy, name, every_key_is_hot
):
    if every_key_is_hot:
        request.getfixturevalue("as_if_large")
    assert_rows_equal(
        JOBS[name](spark, untidy), run_sql(untidy, build_statement(name))[1]
    )
