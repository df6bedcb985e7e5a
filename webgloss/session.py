"""Spark session configuration, the shared scratch directory and concurrent job submission."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from webgloss.sources import storage

Result = TypeVar("Result")

# A web index is inherently skewed: one blog platform can account for a large share of all rows.
# These settings let AQE split skewed partitions, even in the middle of a chain of joins.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
}

# Local mode handles small data, where a file or partition becomes a straggler well below the usual
# size thresholds. Partitions this small also allow shuffled hash joins, which avoid a sort.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32MB",
}

# Settings that only take effect when the application starts.
STARTUP_DEFAULTS = {
    # Beyond 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # These two features target interactive, shared sessions and slow down all query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Package-specific config keys, read from the Spark session config.
SMALL_BYTES = "spark.webgloss.smallBytes"
SMALL_ROWS = "spark.webgloss.smallRows"
ROWS_PER_TASK = "spark.webgloss.rowsPerTask"
BROADCAST_BYTES = "spark.webgloss.broadcastBytes"
REPARTITION_BYTES = "spark.webgloss.regroupBytes"
MAX_HOT_KEYS = "spark.webgloss.maxHotKeys"
MAX_LABELS = "spark.webgloss.maxLabels"
MAX_SETTINGS = "spark.webgloss.maxSettings"
MAX_FILES = "spark.webgloss.maxFiles"
DEFAULT_THRESHOLDS = {
    SMALL_BYTES: 16 * 2**20,  # inputs below both this on-disk size ...
    SMALL_ROWS: 500_000,  # ... and this row count fit in one task, regardless of skew
    ROWS_PER_TASK: 200_000,  # a join key with more rows than this is a hot key
    BROADCAST_BYTES: 128 * 2**20,  # max uncompressed size to broadcast in a join
    REPARTITION_BYTES: 8
    * 2**30,  # larger inputs are repartitioned by output directory on write
    MAX_HOT_KEYS: 100_000,  # max hot keys to salt per join, most frequent first
    MAX_LABELS: 100_000,  # max crawls, topics or lists, which become directories or columns
    MAX_SETTINGS: 100_000,  # max rows of builder settings
    MAX_FILES: 2_000_000,  # max files per scan, since Spark plans from the full file list
}

_applications_with_package: set[str] = set()
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("webgloss").config(
        map=STARTUP_DEFAULTS | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for config keys that are not already set on the session.

    Fails fast on a cluster with no scratch directory, rather than on the first large input.
    """
    get_scratch_root(spark)
    defaults = RUNTIME_DEFAULTS | (
        SINGLE_MACHINE_DEFAULTS if is_single_machine(spark) else {}
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_threshold(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, None) or DEFAULT_THRESHOLDS[key])


def is_small(df: DataFrame) -> bool:
    """Return whether all inputs fit in one task. Checks rows too, as small files can hold many."""
    spark = df.sparkSession
    has_small_files = storage.estimate_input_bytes(df) < get_threshold(
        spark, SMALL_BYTES
    )
    return has_small_files and storage.estimate_size(df).rows < get_threshold(
        spark, SMALL_ROWS
    )


def get_scratch_root(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="webgloss-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return storage.join(get_scratch_root(spark), f"webgloss-{label}-{uuid.uuid4().hex}")


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    path = new_scratch_path(spark, label)
    storage.make_dir(spark, path)
    storage.remove_on_exit(spark, path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can run without it installed."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _applications_with_package:
            return
        path = new_scratch_path(spark, "code") + ".zip"
        storage.write_bytes(spark, path, _zip_package(Path(__file__).parent))
        storage.remove_on_exit(spark, path)
        sc.addPyFile(storage.qualify_path(spark, path))
        _applications_with_package.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual size for choosing a join strategy. The files are deleted on application exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    storage.remove_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(storage.literal(path))


def materialise_if_needed(df: DataFrame, label: str) -> DataFrame:
    """Materialise a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialise(df, label)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
