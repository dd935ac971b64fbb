"""Replication as one batch job: the warehouse table after a whole feed.

This is the declarative form of the streaming pipeline in
:mod:`ledgerline.streaming.replicate`; both merge with the same operators, so
the table a stream leaves behind equals the one computed here.  Analytics over
replicated tables read this form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changes import applicable_records, row_images
from ledgerline.operators.merge import (
    APPLY,
    META,
    RETAIN,
    base_rows,
    data_columns,
    image_rows,
    key_columns,
    latest_per_key,
    upsert,
    visible,
)
from ledgerline.sources.catalog import Catalog
from ledgerline.tables import TableSpec

LANDING = ["landed_at", "feed_partition", "feed_offset"]


def start_positions(records: DataFrame, start_ms: int) -> DataFrame:
    """Per source database, the log position of the first change committed at or after ``start_ms``.

    One row per database, so the result is tiny; it is computed with a
    partial aggregation and broadcast back.
    """
    pos = F.struct("log_file", "log_pos", "log_row")
    return (
        records.where(F.col("commit_ms") >= F.lit(start_ms))
        .groupBy("dbId")
        .agg(F.min(pos).alias("_start"))
    )


def from_start(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep records at or after their database's start position.

    Databases without a start position (nothing committed after the start)
    keep nothing.  ``starts`` has one row per source database.
    """
    pos = F.struct("log_file", "log_pos", "log_row")
    return records.join(F.broadcast(starts), on="dbId", how="inner").where(pos >= F.col("_start")).drop("_start")


def change_rows(
    catalog: Catalog,
    spec: TableSpec,
    *,
    feed: DataFrame | None = None,
    start_ms: int | None = None,
    committed_before_ms: int | None = None,
    extra: Sequence[tuple[str, str]] = (),
    where: Column | None = None,
) -> DataFrame:
    """Replica rows of every image of every applicable record of the feed."""
    feed = catalog.feed(spec.name) if feed is None else feed
    recs = applicable_records(feed, spec, catalog.sources)
    if committed_before_ms is not None:
        recs = recs.where(F.col("commit_ms") < F.lit(committed_before_ms))
    if where is not None:
        recs = recs.where(where)
    if start_ms is not None:
        recs = from_start(recs, start_positions(recs, start_ms))
    images = row_images(recs, spec, carry=LANDING, extra=extra)
    return image_rows(images, spec, extra)


def replicated_rows(
    catalog: Catalog,
    table: str,
    *,
    deletes: str = RETAIN,
    preload: bool = True,
    start_ms: int | None = None,
    committed_before_ms: int | None = None,
    extra: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Replica rows (data and metadata) of ``table`` after its whole feed."""
    spec = catalog.spec(table)
    changes = change_rows(
        catalog, spec, start_ms=start_ms, committed_before_ms=committed_before_ms, extra=extra
    )
    keys = key_columns(spec)
    if preload:
        merged = upsert(base_rows(catalog.warehouse(table), spec, extra), changes, keys)
    else:
        merged = latest_per_key(changes, keys)
    return visible(merged, deletes)


def replicated_table(
    catalog: Catalog,
    table: str,
    *,
    deletes: str = RETAIN,
    start_ms: int | None = None,
    committed_before_ms: int | None = None,
    extra: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """The warehouse table after its whole feed: declared columns, ``dbId``, then ``extra``."""
    spec = catalog.spec(table)
    rows = replicated_rows(
        catalog,
        table,
        deletes=deletes,
        start_ms=start_ms,
        committed_before_ms=committed_before_ms,
        extra=extra,
    )
    return rows.select(*data_columns(spec, extra))


def latest_images(catalog: Catalog, table: str = "transaction") -> DataFrame:
    """The table rebuilt from its feed alone, with the kind of change that left each row."""
    spec = catalog.spec(table)
    rows = replicated_rows(catalog, table, preload=False)
    return rows.select(*data_columns(spec), F.col("_kind").alias("last_kind"))


__all__ = [
    "APPLY",
    "META",
    "RETAIN",
    "change_rows",
    "from_start",
    "latest_images",
    "replicated_rows",
    "replicated_table",
    "start_positions",
]
