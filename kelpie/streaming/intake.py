"""Scheduled reading of a message log from positions in a ledger that consumer groups share.

The ledger holds every position that any group saved, one row per group,
topic partition, run and batch.  A run starts where its group's last save
of each partition ends, writes the messages, then adds its positions.  A run
that fails in between leaves the ledger as it was, so the next one has the
same number and start and replaces the unfinished output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.operators.offsets import batch_ranges, last_saves, unread
from kelpie.sources.messages import MESSAGE_COLUMNS
from kelpie.streaming.runner import table_exists

SAVES_SCHEMA = ("group_id STRING, topic STRING, part_id BIGINT, run_no BIGINT, batch_id BIGINT, "
                "until_offset BIGINT, saved_at TIMESTAMP")


def read_new(log: DataFrame, ledger: str, group: str, output: str) -> int:
    """Write what ``group`` has not read yet to ``<output>/run_no=<n>``, save its positions and return ``n``.

    Partitions that the group never saved are read from their first message.
    """
    spark = log.sparkSession
    known = table_exists(spark, ledger)
    saves = spark.read.schema(SAVES_SCHEMA).parquet(ledger) if known else spark.createDataFrame([], SAVES_SCHEMA)
    last_run = saves.where(F.col("group_id") == group).agg(F.max("run_no")).first()[0]
    run_no = 0 if last_run is None else last_run + 1
    folder = f"{output.rstrip('/')}/run_no={run_no}"
    starts = last_saves(saves, group).withColumnRenamed("saved_offset", "start_offset")
    unread(log, starts).select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(folder)
    read = batch_ranges(spark.read.schema(log.select(*MESSAGE_COLUMNS).schema).parquet(folder))
    positions = read.select(
        F.lit(group).alias("group_id"), "topic", F.col("part_id").cast("bigint"), F.lit(run_no).cast("bigint").alias("run_no"),
        F.lit(0).cast("bigint").alias("batch_id"), "until_offset", F.current_timestamp().alias("saved_at"),
    )
    positions.write.mode("append").parquet(ledger)
    return run_no


def read_runs(spark: SparkSession, output: str) -> DataFrame:
    """The messages of all runs, with their ``run_no``."""
    schema = "topic STRING, part_id BIGINT, msg_offset BIGINT, msg_key STRING, value STRING, run_no BIGINT"
    return spark.read.schema(schema).parquet(output)
