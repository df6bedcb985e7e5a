"""Salting and hot-key detection for skewed data, such as a heavily duplicated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOT_KEY_SAMPLE_ROWS = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_salt(df: DataFrame, *id_cols: str) -> DataFrame:
    """Add a ``salt`` that spreads rows over all partitions and is stable across task retries."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*id_cols), F.lit(get_shuffle_partitions(df)))
    )


def collect_salts() -> Column:
    """Collect a group's salts for ``replicate_per_salt``, at most one per shuffle partition."""
    return F.collect_set("salt").alias("salts")


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each group once per salt so it can be joined back to its rows on key and salt."""
    return groups.withColumn("salt", F.explode("salts")).drop("salts")


def hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the keys that would fill over half an average partition, estimated from a sample.

    Only about two keys per partition can be that frequent, which bounds the size of the result.
    """
    half_partition_rows = df.count() / (2 * get_shuffle_partitions(df))
    sample_fraction = _HOT_KEY_SAMPLE_ROWS / max(
        half_partition_rows, _HOT_KEY_SAMPLE_ROWS
    )
    counts = df.sample(sample_fraction, seed=0).groupBy(key).count()
    return [
        row[0] for row in counts.filter(F.col("count") > _HOT_KEY_SAMPLE_ROWS).collect()
    ]
