"""Building blocks shared by the report and history jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import (
    CHANGE_ID,
    can_apply,
    distinct_changes,
    tag_source,
    table_records,
    with_position,
)
from ledgerline.sinks.paths import shared_root
from ledgerline.sources.catalog import Catalog, broadcast_checked
from ledgerline.tables import FEED_OF_TABLE, TABLE_NAMES

# Groups (table, database, day and the like) are few: at most one per
# table, source database and calendar day.  Lists of groups are broadcast
# behind this bound.
MAX_BROADCAST_GROUPS = 1_000_000


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(spark, data_dir)


def declared_tables(cat: Catalog) -> list[str]:
    """The replicated tables whose schema ``column_specs`` declares, in report order."""
    return [t for t in TABLE_NAMES if t in cat.specs]


def valid_changes(
    cat: Catalog, table: str, where: Column | None = None, keep: Sequence[Column | str] | None = None
) -> DataFrame:
    """Distinct valid changes of ``table`` from registered databases.

    Each change (database, file, pos, row) appears once, with the content of
    its earliest valid delivery, ``deliveries`` (all its records) and
    ``first_landed``/``last_landed``.  With ``keep``, only those columns
    (besides the change id and landing order) travel through the
    de-duplication shuffle, instead of whole row images.  With ``where``, only
    changes of which some record satisfies it are taken, with all their records.
    """
    spec = cat.spec(table)
    recs = tag_source(table_records(cat.feed(table), table), cat.sources)
    if where is not None:
        recs = recs.join(recs.where(where).select(*CHANGE_ID).distinct(), list(CHANGE_ID), "left_semi")
    recs = recs.withColumn("_ok", can_apply(spec, recs))
    if keep is not None:
        recs = recs.select(*CHANGE_ID, "landed_at", "feed_partition", "feed_offset", "_ok", *keep)
    return distinct_changes(recs, valid=F.col("_ok")).drop("_ok")


def envelope(cat: Catalog, tables: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """The envelope columns of all records of the given tables' feeds, unioned.

    Images are left out, so feeds of different tables stack.  ``feed_name``
    is the table name a feed is meant for.
    """
    frames = []
    for t in tables:
        feed = cat.read(FEED_OF_TABLE[t]).select(
            "feed_partition", "feed_offset", "landed_at", "op", "ts_ms", "source"
        )
        frames.append(with_position(feed).withColumn("feed_name", F.lit(t)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_distinct_exact_when_small(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    *,
    lg_k: int = 14,
    exact_below: int = 1000,
    out: str = "approx",
    row_count: str | None = None,
) -> DataFrame:
    """Distinct count per group: HyperLogLog estimate, exact where the estimate is small.

    With ``row_count``, the group's number of rows is returned in that column too.

    The estimate is a DataSketches HLL sketch (``2**lg_k`` registers,
    relative standard error about 1.04 / 2**(lg_k/2), 0.8% at the default),
    merged across tasks before the shuffle; small groups keep a sparse
    sketch.  A sketch can still be off by one for small groups, so groups
    whose estimate is below ``exact_below`` are counted exactly: they hold
    few values by construction, so the exact count is cheap, and the list of
    such groups is size-checked before it is broadcast.  NULL values are not
    counted.
    """
    groups = list(groups)
    spark = df.sparkSession
    # The pairs feed two passes (estimates, exact count of small groups):
    # materialise them once in the shared checkpoint folder.
    shared_root(spark)
    df = df.select(*groups, value).checkpoint(eager=True)
    estimates = (
        df.groupBy(*groups)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("_est"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .checkpoint(eager=True)
    )
    small = broadcast_checked(estimates.where(F.col("_est") < exact_below).select(*groups), MAX_BROADCAST_GROUPS)
    exact = (
        df.join(small, on=groups, how="left_semi")
        .where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    rows = [F.col("_rows").alias(row_count)] if row_count else []
    return estimates.join(exact, on=groups, how="left").select(
        *groups, *rows, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out)
    )

