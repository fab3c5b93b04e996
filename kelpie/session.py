"""Session construction and the shared folder for durable intermediate data."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (running counts, seen visitor pairs) lives in RocksDB,
    # so state larger than memory spills to local disk and is checkpointed
    # incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A JSON object repeating a key is still an object: the last value wins
    # (as in Spark's JSON reader) instead of the payload counting as corrupt.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "kelpie",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged outputs and lineage cuts live below it so
    that they survive the loss of any executor.  The setting is read from
    the session; a job never invents a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an HDFS or object-store path) before running this job"
    )


def has_shared_dir(spark: SparkSession) -> bool:
    try:
        shared_dir(spark)
        return True
    except RuntimeError:
        return False
