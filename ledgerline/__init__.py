"""Change-data-capture replication and audit jobs on Spark.

The library reads row-level change feeds of operational tables (inserts,
updates, deletes and snapshot reads in a binlog-style envelope), types them
against declared schemas, reduces them to the latest row image per key and
source database, and merges them into warehouse tables, in batch or as a
Structured Streaming job.  Around that core it provides feed-quality reports,
history reconstruction and warehouse analytics.
"""

__all__ = ["tables"]
