"""Each replication step on its own, as a job over the payment feed.

The replication jobs chain these steps; running one alone shows what it does
to the feed: reading the change stream, selecting a table and database,
starting from a log position, tagging the source, typing images to the
declared schema, converting instants to server wall clock, expanding changes
into row images, and merging them into the warehouse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import applicable_records, row_images, table_records, tag_source
from ledgerline.operators.merge import key_columns
from ledgerline.plans.common import catalog, valid_changes
from ledgerline.plans.history import epoch_ms
from ledgerline.plans.replication import from_start, replicated_table, start_positions
from ledgerline.sinks.paths import run_dir
from ledgerline.sources.streams import file_stream

ENVELOPE = ["feed_partition", "feed_offset", "landed_at", "op", "ts_ms", "source"]


def cdc_source(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Read a table's change feed as a stream and land what the stream delivers.

    A Structured Streaming file source drains the landed feed
    (``availableNow``) into a Parquet sink with its own checkpoint; the
    landed records, row images included, are returned.
    """
    cat = catalog(spark, data_dir)
    path = cat.path(cat.spec(table).feed)
    stream = file_stream(spark, path)
    root = run_dir(spark, "cdc_source")
    q = (
        stream.select(*ENVELOPE, "before", "after")
        .writeStream.format("parquet")
        .option("path", f"{root}/landed")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(stream.select(*ENVELOPE, "before", "after").schema).parquet(f"{root}/landed")


def table_select(
    spark: SparkSession, data_dir: str, db: str = "payments_primary", table: str = "transaction"
) -> DataFrame:
    """Records of one source database and table, with their log position."""
    cat = catalog(spark, data_dir)
    recs = table_records(cat.feed(table), table).where(F.col("db_name") == db)
    return recs.select(*ENVELOPE, "log_file", "log_pos", "log_row", "commit_ms")


def source_tag(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Records of registered databases tagged with their ``dbId``."""
    cat = catalog(spark, data_dir)
    recs = tag_source(table_records(cat.feed(table), table), cat.sources)
    return recs.select("feed_partition", "feed_offset", "db_name", "dbId", "op", "log_file", "log_pos", "log_row")


def start_offset(
    spark: SparkSession, data_dir: str, start: str = "2026-03-01T00:00:00Z", table: str = "transaction"
) -> DataFrame:
    """Applicable records at or after each database's start position.

    The start of a database is the log position of its first change
    committed at or after ``start``; earlier positions are skipped even when
    they land later.
    """
    cat = catalog(spark, data_dir)
    recs = applicable_records(cat.feed(table), cat.spec(table), cat.sources)
    kept = from_start(recs, start_positions(recs, epoch_ms(start)))
    return kept.select("feed_partition", "feed_offset", "dbId", "op", "log_file", "log_pos", "log_row", "commit_ms")


def typed_schema(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Row images of the distinct valid changes, typed to the declared schema."""
    cat = catalog(spark, data_dir)
    return row_images(valid_changes(cat, table), cat.spec(table))


def project_columns(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Every declared column, by name and in declared order, then ``dbId``, of each new image."""
    cat = catalog(spark, data_dir)
    spec = cat.spec(table)
    imgs = row_images(valid_changes(cat, table), spec)
    return imgs.where(F.col("image_sub") == 1).select(*spec.column_names, "dbId")


def server_time_zone(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Timestamp columns as written and as server wall clock, per image."""
    cat = catalog(spark, data_dir)
    spec = cat.spec(table)
    changes = valid_changes(cat, table)
    raw = changes.select(
        "dbId",
        "log_file",
        "log_pos",
        "log_row",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("image_sub"), F.col("before").alias("img")),
                F.struct(F.lit(1).alias("image_sub"), F.col("after").alias("img")),
            )
        ).alias("_i"),
        "server_time_zone",
        "op",
        "commit_ms",
    ).where(F.col("_i.img").isNotNull())
    typed = row_images(changes, spec)
    keys = ["dbId", "log_file", "log_pos", "log_row", "image_sub"]
    stamps = [c.name for c in spec.timestamp_columns]
    raw_cols = raw.select(
        *keys[:4], F.col("_i.image_sub").alias("image_sub"), *[F.col("_i.img")[c].alias(c + "_text") for c in stamps]
    )
    return typed.select(*keys, spec.key, *stamps).join(raw_cols, on=keys, how="inner")


def changelog_rows(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Changes as row images: ``+I``; ``-U`` then ``+U``; ``-D``; with log position and sub-order."""
    cat = catalog(spark, data_dir)
    imgs = row_images(valid_changes(cat, table), cat.spec(table))
    return imgs.withColumnRenamed("kind", "_kind").withColumnRenamed("image_sub", "_sub").withColumn(
        "_seq", F.struct("log_file", "log_pos", "log_row")
    )


def upsert_merge(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """The warehouse table after merging the feed's last images per key: the batch upsert."""
    return replicated_table(catalog(spark, data_dir), table)


def multi_source_merge(spark: SparkSession, data_dir: str, table: str = "transaction") -> DataFrame:
    """Rows of keys held by more than one source database after the merge.

    Equal keys from different databases are different rows; this lists them
    side by side.
    """
    cat = catalog(spark, data_dir)
    spec = cat.spec(table)
    merged = replicated_table(cat, table)
    shared = merged.groupBy(spec.key).agg(F.count_distinct("dbId").alias("_sources")).where(F.col("_sources") > 1)
    return merged.join(shared.select(spec.key), on=spec.key, how="left_semi").select(*key_columns(spec), *[
        c for c in spec.column_names if c != spec.key
    ])


__all__ = [
    "cdc_source",
    "changelog_rows",
    "multi_source_merge",
    "project_columns",
    "server_time_zone",
    "source_tag",
    "start_offset",
    "table_select",
    "typed_schema",
    "upsert_merge",
]
