"""SparkSession creation and configuration for the jobs.

The library works with any session, regardless of its time zone. These settings only improve
performance or reliability, and values set by ``spark-submit`` or the cluster take precedence.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type keeps the min/max statistics needed for data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Event data is highly compressible, so the default minimum partition size produces long-running tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# On a cluster, keep streaming state on disk in RocksDB so it is not limited by executor heap size.
CLUSTER_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Hadoop already writes its own checksums, and its default rename spawns several subprocesses.
LOCAL_DISK_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "shoptrail", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``config``, applying the default settings to any unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    for key, value in _filter_unset_settings(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_stream_settings(spark: SparkSession, on_local_disk: bool) -> dict[str, str]:
    """Return the Spark settings to apply when starting a streaming query."""
    local_settings = LOCAL_DISK_STREAM_SETTINGS if on_local_disk else {}
    defaults = local_settings if is_local_mode(spark) else CLUSTER_STREAM_SETTINGS
    return _filter_unset_settings(spark, defaults) | {
        SHUFFLE_PARTITIONS_KEY: str(shuffle_width(spark))
    }


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution (AQE) cannot resize.

    Uses the configured shuffle partition count, capped at two per core in local mode, where more gives no benefit.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        min(num_partitions, 2 * num_cores) if is_local_mode(spark) else num_partitions
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
