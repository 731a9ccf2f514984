"""SparkSession builders with configuration tuned for these jobs.

Results never depend on these settings, so any existing session can be used instead.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gaugewell.sources.shared import is_local

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A pipeline with several streams generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skip the sort in tasks that write to only a few partitions, such as the two outbox partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_LARGE_STATE_CONF = {
    # The open-window state of a large fleet does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Without Hadoop's native library, checksum files and the default rename implementation each
    # spawn a subprocess for every file written.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_job_session(app_name: str) -> SparkSession:
    """Return the active session, or create one where `spark-submit` SQL settings take precedence."""
    if (active_session := SparkSession.getActiveSession()) is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name).config(map=_STARTUP_CONF).getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in (_SQL_CONF | _LARGE_STATE_CONF).items():
        spark.conf.set(key, submit_conf.get(key, value))
    return spark


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development and tests."""
    defaults = (
        _STARTUP_CONF | _SQL_CONF | _LOCAL_CONF | {_SHUFFLE_PARTITIONS_KEY: str(cores)}
    )
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gaugewell")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def state_sized_to_machine(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in a local session, unless already configured.

    AQE cannot coalesce state store partitions, so each micro-batch would otherwise write 200 files.
    """
    should_override = (
        is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    if should_override:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
