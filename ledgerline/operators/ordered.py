"""Per-key sequence operators that stay balanced when one key is very hot.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key changed a billion times would make that task the whole job.
:func:`next_in_order` range-partitions on (key, order) instead, so a hot key
is cut into many bounded slices, computes ``lead`` inside each slice, and
patches the last row of a slice with the first row of the key's next slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sinks.paths import shared_root


def stable_slices(ranged: DataFrame) -> DataFrame:
    """Tag each row with its range partition and checkpoint the result.

    Range bounds come from sampling the input, and the input's order after a
    shuffle is not fixed, so recomputing the partitioning could put a row in
    another slice.  Both branches of the operators below must agree on the
    slices, so they are computed once and checkpointed to the shared
    checkpoint folder (which also survives the loss of executors).
    """
    shared_root(ranged.sparkSession)
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "next_",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` = value ``v`` of the next row of the same key in ``order``.

    The last row of a key gets NULLs.  ``order`` must be unique within a key.
    """
    keys, order, values = list(keys), list(order), list(values)
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = stable_slices(df.repartitionByRange(n, *keys, *order))
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = sliced.select(
        "*",
        *[F.lead(v).over(w).alias(prefix + v) for v in values],
        F.lead(F.lit(True)).over(w).isNull().alias("_slice_last"),
    )
    # First row of each (key, slice); then, per key, the first row of the following slice.
    firsts = local.groupBy(*keys, "_slice").agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    )
    per_key = Window.partitionBy(*keys).orderBy("_slice")
    following = firsts.select(*keys, "_slice", F.lead("_first").over(per_key).alias("_following"))
    joined = local.join(following, on=[*keys, "_slice"], how="left")
    patched = [
        F.when(F.col("_slice_last"), F.col("_following")[v]).otherwise(F.col(prefix + v)).alias(prefix + v)
        for v in values
    ]
    return joined.select(*df.columns, *patched)


def max_before(df: DataFrame, order: Sequence[str], value: str, out: str, num_slices: int | None = None) -> DataFrame:
    """Add ``out`` = greatest ``value`` over all rows strictly earlier in ``order`` (global).

    A global running maximum without a single-task window: rows are
    range-partitioned on ``order`` into slices, each slice computes its own
    running maximum, and the maxima of earlier slices (one row per slice) are
    combined and broadcast back.  ``order`` must be unique.
    """
    order = list(order)
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = stable_slices(df.repartitionByRange(n, *order))
    local = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("_local", F.max(value).over(local))
    per_slice = sliced.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    # One row per slice: a single small window is enough.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_earlier"))
    return (
        sliced.join(F.broadcast(prefix), on="_slice", how="left")
        .withColumn(out, F.greatest("_local", "_earlier"))
        .drop("_slice", "_local", "_earlier")
    )


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Column], number: str) -> DataFrame:
    """Add the last non-NULL value of each expression in the key's earlier rows, and the row's number.

    Rows are numbered from 1 within their key.  As in :func:`next_in_order`, a hot key
    is cut into range slices; what a slice needs to know of the key's earlier slices
    (their number of rows and last values) is one row for each slice of a key.
    """
    keys, order = list(keys), list(order)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stable_slices(df.repartitionByRange(n, *keys, *order))
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(
        "*", F.row_number().over(within).cast("bigint").alias("_no"), *[F.last(v, ignorenulls=True).over(earlier).alias(f"_in_{name}") for name, v in values.items()]
    )
    lasts = [F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"_last_{name}") for name, v in values.items()]
    per_slice = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_rows"), *lasts)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(
        *keys, "_slice", F.sum("_rows").over(before).alias("_rows_before"), *[F.last(f"_last_{name}", ignorenulls=True).over(before).alias(f"_from_{name}") for name in values]
    )
    return local.join(carried, [*keys, "_slice"]).select(
        *df.columns,
        (F.col("_no") + F.coalesce("_rows_before", F.lit(0))).alias(number),
        *[F.coalesce(f"_in_{name}", f"_from_{name}").alias(name) for name in values],
    )
