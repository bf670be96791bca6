"""Gapless numbers within groups, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.llm import blocks

BROADCAST_ROWS = 1_000_000   # of about 40 bytes each


def number_rows(rows: DataFrame, group: str, order: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``position``, from 0 within ``group``, and ``group_size``.

    Rows keep the partitions they are in and are sorted there by ``group`` and
    ``order``; the parts of a group follow each other by partition. So a group
    of any size is numbered in place, and only one count for each group and
    partition is shuffled. To number a group in a total order, range-partition
    ``rows`` by it first. ``group`` must not be null.

    The sorted rows are written to the folder for checkpoints. Numbers are
    taken from there, so a lost executor cannot change them.
    """
    blocks.allow_checkpoints(rows.sparkSession)
    fixed = (rows.sortWithinPartitions(group, *order)
             .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint())
    parts = fixed.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(whole).alias("group_size")).checkpoint()
    if parts.count() <= BROADCAST_ROWS:
        parts = F.broadcast(parts)
    return (fixed.join(parts, [group, "_part"]).withColumn("position", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_shift"))
