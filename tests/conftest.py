"""Shared fixtures: the Spark session, the sample tables and cached job results."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_table
from webgloss import session
from webgloss.cli import discover_jobs
from webgloss.sources.catalog import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # Tests run many short queries, so favour fast JIT compilation over full optimisation.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = session.build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def untidy(spark, samples, tmp_path_factory) -> str:
    """Return a directory of the sf0.01 tables, each with an extra file of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("untidy")
    for name in SCHEMAS:
        write_table(data_dir, name, EDGE_CASE_ROWS.get(name, []), part="odd")
        sample_bytes = (samples / "sf0.01" / f"{name}.parquet").read_bytes()
        (data_dir / f"{name}.parquet" / "sample.parquet").write_bytes(sample_bytes)
    return str(data_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema or input table name."""

    def create_df(rows, schema):
        struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark config values."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Treat every table as large, and every key with more than five rows as a hot key."""
    overrides = {
        session.SMALL_BYTES: 0,
        session.ROWS_PER_TASK: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(overrides):
        yield


class JobResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    output: Path


class JobResultCache:
    """Cache of job results. Each job runs once, on first access, with its default options."""

    def __init__(self, spark, data_dir: str, output: Path):
        self._spark = spark
        self._data_dir = data_dir
        self._output = output
        self._jobs, self._outcomes = discover_jobs(), {}

    def __getitem__(self, name: str) -> JobResult:
        self.run_side_by_side([name])
        return self._outcomes[name].result()

    def run_side_by_side(self, job_names) -> None:
        with ThreadPoolExecutor(4) as pool:
            for name in job_names:
                if name not in self._outcomes:
                    self._outcomes[name] = pool.submit(self._run, name)
            wait(self._outcomes.values())

    def _run(self, name: str) -> JobResult:
        job = self._jobs[name]
        output = self._output / name
        writes_output = "output" in inspect.signature(job).parameters
        result = job(
            self._spark, self._data_dir, *([str(output)] if writes_output else [])
        )
        return JobResult(result.columns, result.collect(), output)


@pytest.fixture(scope="session")
def runs(spark, untidy, tmp_path_factory) -> JobResultCache:
    """Cache job results, with thresholds lowered so the samples take the large-input code paths."""
    scaled_session = spark.newSession()
    scaled_session.conf.set(session.SMALL_BYTES, 0)
    scaled_session.conf.set(session.ROWS_PER_TASK, 100)
    scaled_session.conf.set(session.BROADCAST_BYTES, 100_000)
    return JobResultCache(scaled_session, untidy, tmp_path_factory.mktemp("runs"))
