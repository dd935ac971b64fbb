"""A SparkSession configured for the replication and report jobs.

The jobs themselves take whatever session they are given; this builder only
gathers settings that suit them on a cluster:

* adaptive execution, so shuffle partitions are coalesced to the data and
  skewed join partitions are split at run time;
* the FAIR scheduler, so concurrent table streams share the cluster;
* a UTC session time zone (the jobs do not depend on it, but logs and ad-hoc
  queries read more easily);
* shuffle partitions and input split sizes derived from the expected input,
  so that a task handles about ``target_partition_bytes``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """Shuffle partitions so each holds about ``target_partition_bytes`` of shuffled data."""
    return max(minimum, -(-input_bytes // target_partition_bytes))


def builder(
    app_name: str = "ledgerline",
    *,
    input_bytes: int | None = None,
    target_partition_bytes: int = 256 << 20,
    checkpoint_dir: str | None = None,
) -> SparkSession.Builder:
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
        .config("spark.sql.files.maxPartitionBytes", str(min(target_partition_bytes, 512 << 20)))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if input_bytes is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes, target_partition_bytes)))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b
