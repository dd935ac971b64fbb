"""Change rates per commit-time window, as a continuously running stream.

The four feeds are read as one stream.  A watermark three days behind the
greatest commit time seen bounds how late a change may land: later ones are
dropped, and so is the state kept for de-duplicating repeated deliveries.
Each ten-minute window is written once, when the watermark has passed its
end (append mode), so downstream readers never see a window change.

Spark advances the watermark between micro-batches, so within one batch no
record is judged against another; the batch job
:func:`ledgerline.plans.feed_reports.change_rate_windows` applies the
lateness rule record by record over a whole landed feed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.changes import reject_reason, tag_source, table_records
from ledgerline.plans.common import catalog
from ledgerline.sources.streams import file_stream
from ledgerline.tables import TABLE_NAMES

CHANGE_ID = ["table_name", "dbId", "log_file_text", "log_pos", "log_row"]


def start_change_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    feed_paths: Mapping[str, str] | None = None,
    window: str = "10 minutes",
    max_delay: str = "3 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the windowed change-count stream; completed windows are appended to ``out_dir``."""
    cat = catalog(spark, data_dir)
    parts = []
    for t in [t for t in TABLE_NAMES if t in cat.specs]:
        spec = cat.spec(t)
        path = (feed_paths or {}).get(t) or cat.path(spec.feed)
        recs = tag_source(
            table_records(file_stream(spark, path, max_files_per_trigger=max_files_per_trigger), t), cat.sources
        )
        valid = recs.where(reject_reason(spec, recs, include_timestamps=False).isNull())
        parts.append(valid.select(*CHANGE_ID, F.timestamp_millis("commit_ms").alias("commit_time")))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    counts = (
        events.withWatermark("commit_time", max_delay)
        .dropDuplicatesWithinWatermark(CHANGE_ID)
        .groupBy("table_name", "dbId", F.window("commit_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            "table_name",
            "dbId",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "changes",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
