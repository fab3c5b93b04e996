"""Per-batch and running counts over text-line and access-log streams.

* Per-batch counts (``PerBatchWordCounts``) aggregate inside
  ``foreachBatch``: counts start afresh every batch and an idle interval
  emits nothing.
* Running counts are streaming aggregations whose state lives in the
  checkpoint (RocksDB by default): ``complete`` mode emits the full state
  after every batch, ``update`` mode only the keys that changed.  At scale
  prefer ``update``: the state grows with the vocabulary, the output only
  with the batch.
* Distinct visitors keep the seen (app, ip) pairs as de-duplication state,
  so a repeated or replayed line never raises a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelpie.operators.aggregates import tokenize, word_count
from kelpie.plans.weblog import merge_visitor_sketches, split_access_log, visitor_sketches
from kelpie.streaming.runner import (
    foreach_batch,
    last_batch,
    latest_per_key,
    read_batches,
    run_available,
    start,
    write_batch,
)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP socket (not replayable: no recovery after a restart)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: str = "value STRING", fmt: str = "parquet") -> DataFrame:
    """Lines arriving as new files in a folder; each new file is new input."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


class PerBatchWordCounts:
    """``foreachBatch`` body: word counts of one batch, written under its batch id."""

    def __init__(self, output: str, sep: str = " ", column: str = "value", show: bool = False):
        self.output, self.sep, self.column, self.show = output, sep, column, show

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch, self.sep, self.column)
        write_batch(counts, self.output, batch_id)
        if self.show:
            print(f"batch {batch_id}")
            batch.sparkSession.read.parquet(f"{self.output}/batch_id={batch_id}").show(truncate=False)


def per_batch_word_counts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                          sep: str = " ", show: bool = False) -> StreamingQuery:
    writer = foreach_batch(stream, PerBatchWordCounts(output, sep, show=show))
    if available_now:
        return run_available(writer, checkpoint)
    return start(writer, checkpoint)


def read_per_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "word STRING, cnt BIGINT").select("batch_id", "word", "cnt")


def _state_writer(output: str, files: int | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id, files)
    return write


def running_word_counts(stream: DataFrame, output: str, checkpoint: str, mode: str = "complete",
                        sep: str = " ", column: str = "value", available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Running ``word, cnt`` state; ``mode`` is 'complete' (full state) or 'update' (changed words).

    ``files_per_batch`` bounds the files each batch writes (see ``write_batch``).
    """
    counts = tokenize(stream, sep, column).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = foreach_batch(counts, _state_writer(output, files_per_batch), mode)
    return run_available(writer, checkpoint) if available_now else start(writer, checkpoint)


def final_running_counts(spark: SparkSession, output: str, mode: str = "complete") -> DataFrame:
    """The running state after the last batch."""
    batches = read_batches(spark, output, "word STRING, cnt BIGINT")
    if mode == "complete":
        return last_batch(batches).select("word", "cnt")
    return latest_per_key(batches, ["word"], ["cnt"])


def running_page_views(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                       column: str = "value", files_per_batch: int | None = None) -> StreamingQuery:
    """Page views per (app, page) kept in checkpointed state; changed groups per batch."""
    parsed, _ = split_access_log(stream, column)
    views = parsed.groupBy("app", "page").agg(F.count(F.lit(1)).alias("pv"))
    writer = foreach_batch(views, _state_writer(output, files_per_batch), "update")
    return run_available(writer, checkpoint) if available_now else start(writer, checkpoint)


def final_page_views(spark: SparkSession, output: str) -> DataFrame:
    batches = read_batches(spark, output, "app STRING, page STRING, pv BIGINT")
    return latest_per_key(batches, ["app", "page"], ["pv"])


def running_distinct_visitors(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                              column: str = "value", files_per_batch: int | None = None) -> StreamingQuery:
    """Exact distinct visitor IPs per app; seen (app, ip) pairs are checkpointed state."""
    parsed, _ = split_access_log(stream, column)
    visitors = parsed.select("app", "ip").dropDuplicates(["app", "ip"]).groupBy("app").agg(
        F.count(F.lit(1)).alias("iv"))
    writer = foreach_batch(visitors, _state_writer(output, files_per_batch), "update")
    return run_available(writer, checkpoint) if available_now else start(writer, checkpoint)


def final_distinct_visitors(spark: SparkSession, output: str) -> DataFrame:
    batches = read_batches(spark, output, "app STRING, iv BIGINT")
    return latest_per_key(batches, ["app"], ["iv"])


class VisitorSketchBatches:
    """``foreachBatch`` body: per-app HyperLogLog sketches of one batch's visitors.

    The estimate-only counterpart of the exact running count: no per-visitor
    state is kept, each batch writes one small sketch per app under its
    batch id (a replay rewrites it), and the running estimate merges them.
    """

    def __init__(self, output: str, column: str = "value"):
        self.output, self.column = output, column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed, _ = split_access_log(batch, self.column)
        write_batch(visitor_sketches(parsed), self.output, batch_id)


def running_visitor_estimates(stream: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = foreach_batch(stream, VisitorSketchBatches(output))
    return run_available(writer, checkpoint) if available_now else start(writer, checkpoint)


def current_visitor_estimates(spark: SparkSession, output: str) -> DataFrame:
    """``app, iv_est`` over every batch written so far."""
    return merge_visitor_sketches(read_batches(spark, output, "app STRING, sketch BINARY"))
