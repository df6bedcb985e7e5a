"""Tests for session configuration and the shared scratch directory."""

import zipfile
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from webgloss.session import apply_defaults, materialise, get_scratch_root, ship_package
from webgloss.sources import storage, task_files


def test_cluster_requires_shared_scratch_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))


def test_materialise_writes_to_scratch_dir(spark):
    (file,) = materialise(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert get_scratch_root(spark).removeprefix("file:").lstrip("/") in file


def test_defaults_do_not_override_user_settings(spark, settings):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings({key: "7.0"}):
        apply_defaults(spark)
        assert spark.conf.get(key) == "7.0"


def test_ship_package_is_idempotent(spark):
    ship_package(spark)
    ship_package(spark)
    (uri,) = (file for file in spark.sparkContext.listFiles if "webgloss-code-" in file)
    with zipfile.ZipFile(SparkFiles.get(uri.rpartition("/")[2])) as archive:
        assert "webgloss/sources/remote.py" in archive.namelist()


def test_tasks_can_read_files_written_by_spark(spark, tmp_path):
    path = str(tmp_path / "a b%20#c" / "note.txt")
    storage.write_text(spark, path, "shared")
    filesystem, fs_path = task_files.locate(storage.qualify_path(spark, path))
    with filesystem.open_input_stream(fs_path) as stream:
        assert stream.read() == b"shared"
