"""Places of rows in a global order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.store import stored


def ranked(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with rank (from 0), n and tree: place in the group, its size, and the group's place among the groups.

    Spark sorts the rows over all tasks by group, null first, and ``order``; equal rows
    are placed one after the other.  The result is written, so ranks stay as they are.
    Only a count for each task and group is compared afterwards.
    """
    placed = stored(rows.orderBy(F.col(group).asc_nulls_first(), *order).withColumn("_place", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_place", 33)
    whole = Window.partitionBy("_group")
    runs = stored(
        placed.groupBy(F.col(group).alias("_group"), part.alias("_part"))
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_count"))
        .withColumn("n", F.sum("_count").over(whole))
        .withColumn("_start", F.sum("_count").over(whole.orderBy("_part")) - F.col("_count"))
        .withColumn("tree", F.dense_rank().over(Window.orderBy(F.col("_group").asc_nulls_first())) - 1),
        "sorted-runs",
    )
    rank = F.col("_start") + F.col("_place") - F.col("_first")
    return placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))).select(
        "tree", rank.alias("rank"), "n", *rows.columns
    )
