"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.steps import stored


def ranked(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 and without gaps, as column ``name``.

    Rows are cut into ranges of ``order``, one for each task, and numbered within them; the
    sizes of the ranges before (one row for each range) are added.  Rows that ``order`` does
    not tell apart may come in any order.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A task numbers its rows in the order in which it sorted them: the upper bits of the number name the task.
    placed = df.repartitionByRange(slices, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed, "ranked")
    task = F.shiftright("_place", 33)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_task", before.alias("_before")))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return placed.withColumn("_task", task).join(starts, "_task").select(*df.columns, place.alias(name))
