"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, write_table
from webgloss.cli import discover_jobs
from webgloss.sources import sinks
from webgloss.sources.upserts import UpsertTable
from webgloss.statements import build_statement
from webgloss.streaming.batches import MicroBatchTable

STATIC_TABLES = ("host_index", "list_lines")
NUM_BATCHES = 3


class StreamingHarness:
    """Write input rows in randomly ordered batches and run a streaming job over them."""

    def __init__(self, spark, sample_dir, work_dir, name, streamed_tables):
        self._spark = spark
        self._data = work_dir / "data"
        self._name = name
        self.output, self._rows = work_dir / "out", {}
        for seed, table in enumerate((*streamed_tables, *STATIC_TABLES)):
            records = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
            rows = [tuple(record.values()) for record in records]
            if table in streamed_tables:
                rows += rows[:200]
                random.Random(seed).shuffle(rows)
                self._rows[table] = rows
            else:
                write_table(self._data, table, rows)

    def deliver(self, *batch_ids):
        for table, rows in self._rows.items():
            for batch_id in batch_ids:
                write_table(
                    self._data, table, rows[batch_id::NUM_BATCHES], f"part-{batch_id}"
                )

    def run(self):
        job = discover_jobs()[self._name]
        return job(self._spark, str(self._data), str(self.output), files_per_batch=1)

    def check(self):
        assert_matches_sql(self.run(), self._data, build_statement(self._name))


def run_until_crash(harness, target, name, fail_after_calls):
    """Run the job, injecting a failure once `target.name` completes `fail_after_calls` calls."""
    original_fn = getattr(target, name)
    completed_calls = []

    def failing_wrapper(*args, **kwargs):
        result = original_fn(*args, **kwargs)
        completed_calls.append(name)
        if len(completed_calls) == fail_after_calls:
            raise InterruptedError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, name, failing_wrapper)
        with pytest.raises(StreamingQueryException, match="stopped for"):
            harness.run()


@pytest.mark.parametrize(
    ("name", "streamed", "owner", "step", "calls"),
    [
        ("stream_quality_scores", ["scored_pages"], UpsertTable, "upsert", 1),
        ("stream_abuse_flags", ["list_lines"], UpsertTable, "upsert", 1),
        ("stream_annotate_captures", ["url_index"], sinks, "append_parquet", 1),
        ("stream_flagged_daily", ["url_index"], MicroBatchTable, "append", 1),
        ("stream_flagged_daily", ["url_index"], UpsertTable, "upsert", 1),
        (
            "stream_match_capture_scores",
            ["url_index", "capture_scores"],
            MicroBatchTable,
            "append",
            1,
        ),
        (
            "stream_match_capture_scores",
            ["url_index", "capture_scores"],
            MicroBatchTable,
            "append",
            3,
        ),
    ],
)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, tiny, tmp_path, name, streamed, owner, step, calls
):
    harness = StreamingHarness(spark, tiny, tmp_path, name, streamed)
    harness.deliver(0)
    harness.check()

    harness.deliver(1, 2)
    run_until_crash(harness, owner, step, calls)
    harness.check()


@pytest.mark.parametrize(
    ("name", "owner", "step"),
    [
        ("stream_annotate_captures", sinks, "append_parquet"),
        ("stream_flagged_daily", MicroBatchTable, "append"),
    ],
)
def test_recovers_from_partially_committed_batch(
    spark, tiny, tmp_path, name, owner, step
):
    harness = StreamingHarness(spark, tiny, tmp_path, name, ["url_index"])
    harness.deliver(0)
    run_until_crash(harness, owner, step, 1)
    # Simulate a partial commit: part files are moved one at a time and _SUCCESS is written last.
    part_files = sorted(harness.output.rglob("part-*.parquet"))
    assert len(part_files) > 2
    for path in [*part_files[2:], *harness.output.rglob("_SUCCESS")]:
        path.unlink()
    harness.check()
