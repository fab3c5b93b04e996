"""Distinct visitors per app and hour from a topic of visits, with late messages counted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelpie.functions.text import nth_piece
from kelpie.streaming.runner import foreach_batch, latest_per_key, read_batches, run_available, start, write_batch

GRACE_MINUTES = 10


def hourly_visits(messages: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """``app, ip, hour, msg_ts, late`` for each message ``IP /APP/PAGE`` with all of these pieces.

    A message belongs to the hour of its producer time and is late if it
    arrived ``grace_minutes`` or more after that hour's end.  How many messages
    were left out is reported with every batch (the observed metrics ``visits``).
    """
    path = nth_piece("value", " ", 2)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("msg_ts") / 3600) * 3600)
    closed = hour + F.expr(f"INTERVAL '{60 + grace_minutes}' MINUTE")
    parts = messages.select(
        nth_piece("value", " ", 1).alias("ip"), nth_piece(path, "/", 2).alias("app"), nth_piece(path, "/", 3).alias("page"),
        hour.alias("hour"), "msg_ts", (F.col("arrived_at") >= closed).alias("late"))
    counted = parts.observe("visits", F.count(F.lit(1)).alias("messages"), F.count_if(F.col("page").isNull()).alias("left_out"))
    return counted.where("page IS NOT NULL").drop("page")


def hourly_visitors(messages: DataFrame, output: str, checkpoint: str, grace_minutes: int = GRACE_MINUTES,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Keep visitors and late messages per app and hour up to date below ``output``; returns the two queries.

    ``messages (value, msg_ts, arrived_at)`` come in order of arrival.  An
    hour's visitors are forgotten once the stream is ``grace_minutes`` past its
    end, as no message can be on time for it then.  Late messages need no
    memory: each batch adds its own number.
    """
    visits = hourly_visits(messages, grace_minutes)
    on_time = visits.where(~F.col("late")).withWatermark("msg_ts", f"{grace_minutes} minutes")
    window = F.window("msg_ts", "1 hour")
    seen = on_time.select("app", "ip", window.alias("window")).dropDuplicates(["app", "ip", "window"])
    visitors = seen.groupBy("app", "window").agg(F.count(F.lit(1)).alias("visitors")).select("app", F.col("window.start").alias("hour"), "visitors")

    def write_late(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("app", "hour").agg(F.count(F.lit(1)).alias("late")), f"{output}/late", batch_id)

    writers = {
        "visitors": foreach_batch(visitors, lambda batch, batch_id: write_batch(batch, f"{output}/visitors", batch_id), "update"),
        "late": foreach_batch(visits.where("late"), write_late),
    }
    run = run_available if available_now else start
    return [run(writer, f"{checkpoint}/{name}") for name, writer in writers.items()]


def read_hourly_visitors(spark: SparkSession, output: str) -> DataFrame:
    """``app, hour, visitors, late`` as of the last batch."""
    visitors = latest_per_key(read_batches(spark, f"{output}/visitors", "app STRING, hour TIMESTAMP, visitors BIGINT"), ["app", "hour"], ["visitors"])
    late = read_batches(spark, f"{output}/late", "app STRING, hour TIMESTAMP, late BIGINT").groupBy("app", "hour").agg(F.sum("late").alias("late"))
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("visitors", "late"))
    return visitors.join(late, ["app", "hour"], "full").select("app", "hour", *counts)
