"""Merge adjacent or overlapping byte ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges are first merged within blocks of 2**24 bytes (16 MiB) of a file.
BLOCK_BITS = 24


def merge_ranges(
    ranges: DataFrame, key: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Merge the ``[range_start, range_end)`` rows of each key, counting them in ``members``.

    Merging takes two passes so that no task has to process all the ranges of one key. Each range is
    first assigned to every block it touches and merged within that block. A merged range strictly
    inside its block is final. Only those that touch a block boundary, at most two per block, are
    merged again across the key's blocks.
    """
    start = F.col("range_start")
    end = F.col("range_end")
    block = F.col("_block")
    first_block = F.shiftright(start, block_bits)
    last_block = F.shiftright(end, block_bits)
    block_ranges = ranges.select(
        key, start, end, F.explode(F.sequence(first_block, last_block)).alias("_block")
    ).withColumn("members", (block == first_block).cast("bigint"))

    is_interior = (start > F.shiftleft(block, block_bits)) & (last_block == block)
    # Group each key's boundary ranges under a null block; interior ranges keep their own block.
    regrouped = _merge_within_blocks(block_ranges, key).withColumn(
        "_block", F.when(is_interior, block)
    )
    return _merge_within_blocks(regrouped, key).drop("_block")


def _merge_within_blocks(ranges: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key, "_block").orderBy("range_start")
    prev_max_end = F.max("range_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = F.coalesce(F.col("range_start") > prev_max_end, F.lit(True))
    return (
        ranges.withColumn("_opens", starts_new_run)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(key, "_block", "_run")
        .agg(
            F.min("range_start").alias("range_start"),
            F.max("range_end").alias("range_end"),
            F.sum("members").alias("members"),
        )
        .drop("_run")
    )
