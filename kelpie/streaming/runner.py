"""Starting streaming queries and reading the batch-keyed tables they write.

Every job writes through ``foreachBatch`` into a *batch table*: one folder
per micro-batch, ``<path>/batch_id=<n>``, written with overwrite.  A batch
replayed after a failure rewrites its own folder, so the output is
idempotent per batch id and nothing is counted twice.  The checkpoint
(offsets, commits and operator state) is the source of truth for where a
restarted query resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchFn = Callable[[DataFrame, int], None]

DEFAULT_TRIGGER = "5 seconds"


def write_batch(df: DataFrame, path: str, batch_id: int, files: int | None = None) -> None:
    """Replace the folder of one batch with ``df``.

    ``files`` spreads the rows over that many files with a shuffle of the
    batch's output only (a coalesce would also shrink the parallelism of
    the stateful stage that produced it); by default each output partition
    writes one file.
    """
    if files:
        df = df.repartition(files)
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = False,
          trigger: str = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``: continuous with a processing-time trigger,
    or ``available_now`` to process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available, then stop; a failure is raised."""
    query = start(writer, checkpoint, available_now=True, name=name)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def foreach_batch(stream: DataFrame, fn: BatchFn, output_mode: str = "append") -> DataStreamWriter:
    return stream.writeStream.outputMode(output_mode).foreachBatch(fn)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; failures other than its absence are raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a batch table, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, its values from the last batch that wrote it.

    ``max_by`` over a struct is a hash aggregate with partial aggregation,
    so a hot key is combined in every task rather than sorted in one.
    """
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def last_batch(batches: DataFrame) -> DataFrame:
    """Rows of the batch with the largest id (the full state of a complete-mode job)."""
    # Known before the rows are read, the id prunes the folders of all other batches.
    top = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(top))


