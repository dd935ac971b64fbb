"""Last-write-wins merge of row images into a keyed table.

Rows of the warehouse table and row images of the feed are brought to one
shape, *replica rows*: the declared columns, ``dbId``, undeclared columns
that are being accepted, and hidden metadata:

``_order``
    Where the row stands in log order: ``tier`` 0 for rows that were in the
    table before any change was applied, 1 for feed images; then file
    number, position, row and image (before 0, after 1); then, among
    deliveries of the same change, the earliest landing first.
``_kind``
    ``+I``, ``-U``, ``+U``, ``-D`` of the image, NULL for pre-loaded rows.
``_op``, ``_commit_ms``
    Operation and commit time of the change that left the row.

Merging keeps, per key, the row with the greatest ``_order``.  The result
depends neither on arrival order nor on batching, and merging the same images
again changes nothing, which is what makes replays harmless.  A row whose
last image is a before image (a delete, or an update that moved the row to
another key) is a tombstone: kept by the default ``deletes="retain"`` policy,
hidden under ``deletes="apply"``, and still stored so that an older insert
delivered again cannot bring the row back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.changes import DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE
from ledgerline.tables import TableSpec

META = ["_order", "_kind", "_op", "_commit_ms"]
RETAIN, APPLY = "retain", "apply"

ORDER_TYPE = T.StructType(
    [
        T.StructField("tier", T.IntegerType()),
        T.StructField("log_file", T.LongType()),
        T.StructField("log_pos", T.LongType()),
        T.StructField("log_row", T.IntegerType()),
        T.StructField("image_sub", T.IntegerType()),
        T.StructField("land_us", T.LongType()),
        T.StructField("land_part", T.IntegerType()),
        T.StructField("land_off", T.LongType()),
    ]
)


def base_order() -> Column:
    """``_order`` of a row that was in the table before any change: below every image."""
    return F.struct(
        *[(F.lit(0) if f.name == "tier" else F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDER_TYPE]
    )


def key_columns(spec: TableSpec) -> list[str]:
    return [spec.key, "dbId"]


def data_columns(spec: TableSpec, extra: Sequence[tuple[str, str]] = ()) -> list[str]:
    return [*spec.column_names, "dbId", *[n for n, _ in extra]]


def image_rows(images: DataFrame, spec: TableSpec, extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Row images (from :func:`~ledgerline.operators.changes.row_images`) as replica rows.

    ``images`` must carry ``landed_at``, ``feed_partition`` and ``feed_offset``
    of the delivery; they only break ties between deliveries of one change.
    """
    has_landing = "landed_at" in images.columns
    order = F.struct(
        F.lit(1).alias("tier"),
        F.col("log_file").cast("bigint").alias("log_file"),
        F.col("log_pos").cast("bigint").alias("log_pos"),
        F.col("log_row").cast("int").alias("log_row"),
        F.col("image_sub").cast("int").alias("image_sub"),
        (-F.unix_micros("landed_at") if has_landing else F.lit(None)).cast("bigint").alias("land_us"),
        (-F.col("feed_partition") if has_landing else F.lit(None)).cast("int").alias("land_part"),
        (-F.col("feed_offset") if has_landing else F.lit(None)).cast("bigint").alias("land_off"),
    )
    return images.select(
        *data_columns(spec, extra),
        order.alias("_order"),
        F.col("kind").alias("_kind"),
        F.col("op").alias("_op"),
        F.col("commit_ms").cast("bigint").alias("_commit_ms"),
    )


def base_rows(table: DataFrame, spec: TableSpec, extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Rows of a warehouse table as replica rows that any feed image supersedes."""
    cols: list[Column] = [F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns]
    cols.append(F.col("dbId").cast("int").alias("dbId"))
    for name, type_name in extra:
        cols.append((F.col(name) if name in table.columns else F.lit(None)).cast(type_name).alias(name))
    return table.select(
        *cols,
        base_order().alias("_order"),
        F.lit(None).cast("string").alias("_kind"),
        F.lit(None).cast("string").alias("_op"),
        F.lit(None).cast("bigint").alias("_commit_ms"),
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``_order``.

    Columns that a reader of the result does not use are pruned down to the
    scan.  Spark keeps the first row per key of each map task before the
    shuffle, so a key changed millions of times sends one row per task.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("_order"))
    return rows.withColumn("_rank", F.row_number().over(latest_first)).where("_rank = 1").select(*rows.columns)


def is_tombstone(kind: Column) -> Column:
    """A row whose last image is a before image no longer exists at the source."""
    return kind.isin(DELETE, UPDATE_BEFORE)


def visible(rows: DataFrame, deletes: str = RETAIN) -> DataFrame:
    """Rows a reader sees under a delete policy."""
    if deletes == RETAIN:
        return rows
    if deletes == APPLY:
        return rows.where(F.col("_kind").isNull() | ~is_tombstone(F.col("_kind")))
    raise ValueError(f"deletes must be {RETAIN!r} or {APPLY!r}, not {deletes!r}")


def upsert(target_rows: DataFrame, change_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge replica rows of changes into replica rows of a table: one shuffle on the key.

    Keys the changes do not touch keep their row; touched keys hold the row
    with the greatest log order, NULLs overwriting values, whatever the kind.
    """
    return latest_per_key(target_rows.unionByName(change_rows), keys)


AFTER_KINDS = (INSERT, UPDATE_AFTER)
