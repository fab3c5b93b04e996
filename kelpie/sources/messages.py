"""Message sources and sinks: Kafka topics and stored message logs.

Every message source is projected to one layout, ``topic, part_id,
msg_offset, msg_key, value, msg_ts`` (key and value as UTF-8 text), so the
consuming jobs run unchanged on a live topic or on a stored log.  The
Kafka connector jar must be on the classpath for the ``kafka`` format;
stored logs are read as Parquet folders, in batch or as a file stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelpie.functions.json import with_json_fields

MESSAGE_SCHEMA = "topic STRING, part_id INT, msg_offset BIGINT, msg_key STRING, value STRING, msg_ts TIMESTAMP"
MESSAGE_COLUMNS = ["topic", "part_id", "msg_offset", "msg_key", "value"]


def message_project(kafka_rows: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the message layout."""
    return kafka_rows.select(
        F.col("topic"),
        F.col("partition").alias("part_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )


def starting_offsets_json(starts: Iterable[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` naming every partition: ``{"t": {"0": 42}}``."""
    spec: dict[str, dict[str, int]] = {}
    for topic, part, offset in starts:
        spec.setdefault(topic, {})[str(part)] = int(offset)
    return json.dumps(spec, sort_keys=True)


def kafka_subscribe(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
                    stream: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """All partitions of ``topics``; ``starting`` is earliest, latest or an offsets JSON."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribe", ",".join(topics)).option("startingOffsets", starting)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return message_project(reader.load())


def kafka_assign(spark: SparkSession, servers: str, partitions: list[tuple[str, int]], starting: str = "earliest",
                 stream: bool = True) -> DataFrame:
    """Only the listed topic partitions."""
    spec: dict[str, list[int]] = {}
    for topic, part in partitions:
        spec.setdefault(topic, []).append(int(part))
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("assign", json.dumps(spec)).option("startingOffsets", starting)
    return message_project(reader.load())


def kafka_rows(df: DataFrame, topic: str | None = None, value: str = "value", key: str | None = None,
               partition: str | None = None) -> DataFrame:
    """Project rows to the Kafka sink layout ``topic, key, value[, partition]``."""
    cols = [F.lit(topic).alias("topic") if topic else F.col("topic")]
    cols.append(F.col(key).cast("string").alias("key") if key else F.lit(None).cast("string").alias("key"))
    cols.append(F.col(value).cast("string").alias("value"))
    if partition:
        cols.append(F.col(partition).cast("int").alias("partition"))
    return df.select(*cols)


def kafka_sink(df: DataFrame, servers: str) -> None:
    """Publish rows already in the Kafka sink layout (a batch write)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def kafka_stream_sink(df: DataFrame, servers: str, checkpoint: str):
    """Publish a stream already in the Kafka sink layout; returns the running query."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).start())


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored message log (Parquet) in the message layout."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS, "msg_ts")


def stream_message_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored message log folder as a stream; new files become new batches."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def payload_encode(df: DataFrame, cols: list[str], name: str = "payload") -> DataFrame:
    """Encode the ``cols`` of each row as one JSON object (null fields omitted)."""
    return df.withColumn(name, F.to_json(F.struct(*cols)))


def payload_decode(df: DataFrame, schema: StructType | str, column: str = "value",
                   keep: list[str] | None = None, strict_text: bool = False) -> DataFrame:
    """Decode JSON payloads into ``schema`` fields plus ``corrupt``.

    A null payload gives null fields and ``corrupt = false``; a payload that
    is not a JSON object gives null fields and ``corrupt = true``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    decoded = with_json_fields(df, column, schema, keep, strict_text=strict_text)
    corrupt = F.col(column).isNotNull() & ~F.col("_is_object")
    return decoded.select(*(keep or []), *[f.name for f in schema.fields], corrupt.alias("corrupt"))
