"""Build Spark sessions tuned for this package's jobs."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import SparkSession

from landfall.settings import Settings

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only when not set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses 10x in a shuffle, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep batches small: one page or file can reach 1 MB, and gzip data expands 30x.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# Store streaming state on disk and checkpoint only each micro-batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark sizes partitions by compressed bytes. To sort records, a task needs about 20x their
# Parquet size in memory, or 5x their shuffle size.
_SORTED_FILE_BYTES = 8 * 1024**2
_SORT_PARTITION_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _SORTED_FILE_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _SORTED_FILE_BYTES,
}


def build_session(
    name: str = "landfall",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    Jobs return the same results in any session; these settings only reduce runtime and memory use.
    """
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.host", "127.0.0.1")
    spark = builder.config(map={**STARTUP_CONFIG, **(config or {})}).getOrCreate()
    for option, value in SQL_DEFAULTS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Clone a session with the given config overrides, leaving the original unchanged."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in options.items():
        cloned.conf.set(name, value)
    return cloned


def create_sort_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Create a session for sorts and joins that scales partition count, not size, with the input."""
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    options = {
        name: str(min(to_bytes(spark.conf.get(name)), max_bytes))
        for name, max_bytes in _SORT_PARTITION_BYTE_LIMITS.items()
    }
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = ceil(input_bytes / _SORTED_FILE_BYTES)
    options["spark.sql.shuffle.partitions"] = str(max(num_partitions, min_partitions))
    return clone_session(spark, options)


def create_stream_session(spark: SparkSession, settings: Settings) -> SparkSession:
    """Create a dedicated session for a stream, since state store options are session-scoped."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.sparkContext.master.startswith("local"):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    options = {
        name: spark.conf.get(name, value) for name, value in STATE_DEFAULTS.items()
    }
    options["spark.sql.shuffle.partitions"] = str(
        settings.state_partitions or num_partitions
    )
    return clone_session(spark, options)
