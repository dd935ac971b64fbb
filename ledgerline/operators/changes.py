"""From raw change records to typed row images.

A change record is one message of a change feed: ``op``, ``before`` and
``after`` row images and a ``source`` block naming the database, table and
binlog position.  The steps here are narrow (no shuffle) except the explicit
de-duplication in :func:`distinct_changes`:

* :func:`table_records` keeps the records of one source table and names their
  log position (file number as an integer, pos, row) and commit time;
* :func:`tag_source` joins the registry of source databases, giving ``dbId``
  and the server time zone;
* :func:`reject_reason` says why a record cannot be applied, if it cannot;
* :func:`distinct_changes` folds repeated deliveries of one change into one
  row (at-least-once delivery gives exact copies and later replays);
* :func:`row_images` turns changes into row images: ``+I`` for the after image
  of an insert or snapshot read, ``-U`` and ``+U`` for the before and after
  images of an update, ``-D`` for the before image of a delete, each typed to
  the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decode import (
    decimal_text_ok,
    decode_decimal,
    decode_timestamp,
    log_file_number,
    timestamp_text_ok,
)
from ledgerline.tables import ColumnSpec, TableSpec

OPS = ("c", "u", "d", "r")
# Change kinds of row images.
INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"
# Columns that identify one change within one source database.
CHANGE_ID = ["dbId", "log_file_text", "log_pos", "log_row"]
# Log order: file number as an integer, then position, then row.
LOG_ORDER = ["log_file", "log_pos", "log_row"]


def with_position(records: DataFrame) -> DataFrame:
    """Name the log position, origin and commit time of each record."""
    return records.select(
        "*",
        F.col("source.db").alias("db_name"),
        F.col("source.table").alias("table_name"),
        F.col("source.file").alias("log_file_text"),
        log_file_number(F.col("source.file")).alias("log_file"),
        F.col("source.pos").alias("log_pos"),
        F.col("source.row").alias("log_row"),
        F.col("source.ts_ms").alias("commit_ms"),
    )


def table_records(feed: DataFrame, table: str) -> DataFrame:
    """Records of ``table`` only (shadow tables of online schema changes share the feed)."""
    return with_position(feed.where(F.col("source.table") == F.lit(table)))


def tag_source(records: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join the source registry on ``db_name``: adds ``dbId`` and ``server_time_zone``.

    ``sources`` is the registry frame of :class:`~ledgerline.sources.catalog.Catalog`,
    already marked for broadcast after a size check.
    """
    return records.join(sources, on="db_name", how=how)


def _image_has(image_type: T.DataType, field: str) -> bool:
    return isinstance(image_type, T.StructType) and field in image_type.fieldNames()


def _needed(op: Column) -> tuple[tuple[str, Column], ...]:
    """The images of a record, each with whether its op needs it."""
    return ("after", op.isin("c", "r", "u")), ("before", op.isin("u", "d"))


def _unfit_values(records: DataFrame, columns: Sequence[ColumnSpec], fits: Callable[[Column, ColumnSpec], Column]) -> list[Column]:
    """For each image and column of ``columns``: the op needs the image, and its text does not fit."""
    return _unfit_columns(records.schema["before"].dataType, records.schema["after"].dataType, tuple(columns), fits)


# Wide tables take thousands of expressions, which cost more to build than a small batch to run,
# so they are kept for the next batch.
@lru_cache(maxsize=64)
def _unfit_columns(before: T.DataType, after: T.DataType, columns: tuple[ColumnSpec, ...], fits: Callable[[Column, ColumnSpec], Column]) -> list[Column]:
    found = []
    for c in columns:
        for image, needed in _needed(F.col("op")):
            image_type = after if image == "after" else before
            # Only text values are judged; a typed field needs no decoding.
            if _image_has(image_type, c.name) and isinstance(image_type[c.name].dataType, T.StringType):
                found.append(F.coalesce(needed & ~fits(F.col(image)[c.name], c), F.lit(False)))
    return found


def _fits_decimal(value: Column, column: ColumnSpec) -> Column:
    return decimal_text_ok(value, column.spark_type.precision, column.spark_type.scale)


def _fits_timestamp(value: Column, column: ColumnSpec) -> Column:
    return timestamp_text_ok(value)


def reject_reason(spec: TableSpec, records: DataFrame, *, include_timestamps: bool = True) -> Column:
    """Why a record cannot be applied, or NULL when it can.

    Reasons in order of precedence: ``unknown_source`` (needs a ``dbId``
    column from a left join with the registry), ``bad_op``, ``missing_image``,
    ``null_key``, ``bad_decimal`` and ``bad_timestamp``.  Only the images a
    change needs are judged: the after image of ``c``, ``r`` and ``u``, the
    before image of ``u`` and ``d``.
    """
    op = F.col("op")

    def either(conditions: list[Column]) -> Column:
        return reduce(or_, conditions, F.lit(False))

    checks = [
        ("bad_op", op.isNull() | ~op.isin(*OPS)),
        ("missing_image", either([needed & F.col(image).isNull() for image, needed in _needed(op)])),
        ("null_key", either([needed & F.col(image)[spec.key].isNull() for image, needed in _needed(op)])),
        ("bad_decimal", either(_unfit_values(records, spec.decimal_columns, _fits_decimal))),
    ]
    if "dbId" in records.columns:
        checks.insert(0, ("unknown_source", F.col("dbId").isNull()))
    if include_timestamps:
        checks.append(("bad_timestamp", either(_unfit_values(records, spec.timestamp_columns, _fits_timestamp))))
    return F.coalesce(*[F.when(condition, reason) for reason, condition in checks])


def can_apply(spec: TableSpec, records: DataFrame) -> Column:
    """Whether a record has no :func:`reject_reason`, timestamps aside.

    A conjunction of conditions on single fields: what Spark infers from a filter grows fast
    with the fields in one condition.  A missing image shows as a missing key.
    """
    op = F.col("op")
    keys = [~(needed & F.col(image)[spec.key].isNull()) for image, needed in _needed(op)]
    source = [F.col("dbId").isNotNull()] if "dbId" in records.columns else []
    unfit = _unfit_values(records, spec.decimal_columns, _fits_decimal)
    return reduce(and_, [*source, op.isNotNull(), op.isin(*OPS), *keys, *[~u for u in unfit]])


def applicable_records(feed: DataFrame, spec: TableSpec, sources: DataFrame) -> DataFrame:
    """Records of ``spec``'s table from registered databases that can be applied.

    A record is bad when its op is not c, u, d or r, an image the op needs is
    absent or has a NULL key, or a decimal text does not fit the declared
    precision.  Bad records change nothing.
    """
    recs = tag_source(table_records(feed, spec.name), sources)
    return recs.where(can_apply(spec, recs))


def landing_order(prefix: str = "") -> Column:
    """Ordering that ranks the earliest delivery of a change highest.

    Used as a tie-breaker between deliveries of the same change, so a result
    never depends on which copy a task happens to see first.
    """
    return F.struct(
        (-F.unix_micros(F.col(prefix + "landed_at"))).alias("land_us"),
        (-F.col(prefix + "feed_partition")).alias("land_part"),
        (-F.col(prefix + "feed_offset")).alias("land_off"),
    )


def distinct_changes(records: DataFrame, valid: Column | None = None) -> DataFrame:
    """One row per change: (dbId, file, pos, row), with its earliest valid delivery.

    ``deliveries`` counts every record of the change, exact copies and
    replays included; ``first_landed``/``last_landed`` span all of them.
    When ``valid`` is given, the change's content comes from its earliest
    valid record and changes with no valid record are dropped.  One shuffle
    on the change id, which is near-unique, so no key is hot.
    """
    payload_cols = [c for c in records.columns if c not in CHANGE_ID]
    rank = landing_order()
    if valid is not None:
        rank = F.when(valid, rank)
    grouped = records.groupBy(*CHANGE_ID).agg(
        F.max_by(F.struct(*payload_cols), rank).alias("_rec"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        (F.count_if(valid) if valid is not None else F.count(F.lit(1))).alias("_valid_records"),
    )
    out = grouped.where(F.col("_valid_records") > 0) if valid is not None else grouped
    return out.select(*CHANGE_ID, "_rec.*", "deliveries", "first_landed", "last_landed")


def _typed(value: Column, source: T.DataType, target: T.DataType, zone: Column) -> Column:
    if isinstance(target, T.DecimalType) and isinstance(source, T.StringType):
        return decode_decimal(value, target.precision, target.scale)
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.StringType):
        return decode_timestamp(value, zone)
    return value if source == target else value.try_cast(target)


def row_images(
    changes: DataFrame,
    spec: TableSpec,
    carry: Sequence[str] = (),
    extra: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Expand changes into typed row images.

    Output columns: declared columns, ``dbId``, ``log_file``, ``log_pos``,
    ``log_row``, ``image_sub`` (0 before image, 1 after image), ``kind``,
    ``op``, ``commit_ms``, then ``carry`` columns of the change, then
    ``extra`` undeclared fields.  Narrow: one pass, no shuffle.
    """
    op = F.col("op")
    before_kind = F.when(op == "u", F.lit(UPDATE_BEFORE)).when(op == "d", F.lit(DELETE))
    after_kind = F.when(op.isin("c", "r"), F.lit(INSERT)).when(op == "u", F.lit(UPDATE_AFTER))
    slots = F.array(
        F.struct(F.lit(0).alias("image_sub"), before_kind.alias("kind")),
        F.struct(F.lit(1).alias("image_sub"), after_kind.alias("kind")),
    )
    fields, typed = _image_columns(changes.schema["before"].dataType, changes.schema["after"].dataType, spec, tuple(map(tuple, extra)))
    place = ["dbId", "log_file", "log_pos", "log_row"]
    flat = changes.select(*place, "op", "commit_ms", "server_time_zone", *carry, *fields)
    exploded = flat.select("*", F.explode(F.filter(slots, lambda s: s["kind"].isNotNull())).alias("_img"))
    exploded = exploded.select(*flat.columns, "_img.image_sub", "_img.kind")
    return exploded.select(*typed, *place, "image_sub", "kind", "op", "commit_ms", *carry)


@lru_cache(maxsize=64)
def _image_columns(before: T.DataType, after: T.DataType, spec: TableSpec, extra: tuple[tuple[str, str], ...]) -> tuple[list[Column], list[Column]]:
    """The fields of both images as columns of their own, and from these the typed columns of one image.

    Being separate columns, fields that nobody uses are not read.
    """
    zone, is_before = F.col("server_time_zone"), F.col("image_sub") == 0
    fields, typed = [], []
    for name, target in [(c.name, c.spark_type) for c in spec.columns] + [(n, T.DataType.fromDDL(t)) for n, t in extra]:
        sides = []
        for image, image_type, side in (("before", before, f"_before_{name}"), ("after", after, f"_after_{name}")):
            known = _image_has(image_type, name)
            fields.append((F.col(image)[name] if known else F.lit(None).cast(target)).alias(side))
            sides.append((F.col(side), image_type[name].dataType if known else target))
        if sides[0][1] == sides[1][1]:
            # The image's text is picked first, so it is decoded once.
            value = _typed(F.when(is_before, sides[0][0]).otherwise(sides[1][0]), sides[0][1], target, zone)
        else:
            value = F.when(is_before, _typed(*sides[0], target, zone)).otherwise(_typed(*sides[1], target, zone))
        typed.append(value.alias(name))
    return fields, typed


def change_key(spec: TableSpec) -> Column:
    """Primary key a change is about: the after image's, or the before image's for deletes."""
    return F.when(F.col("op") == "d", F.col("before")[spec.key]).otherwise(F.col("after")[spec.key])
