"""Batch jobs over the stored message log and saved consumer positions.

The log holds two topics: ``words`` (space-separated text) and ``records``
(JSON payloads ``{"data": "NAME_N"}``).  A record routes to topic partition
0 or 1 by the parity of the number after the first underscore of ``data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions.text import nth_piece, strict_int
from kelpie.operators import offsets
from kelpie.operators.joins import keep_listed
from kelpie.plans.duck import UNDERSCORE, signed_digits_sql, split_sql
from kelpie.report import JobReport, observe_into
from kelpie.sources.files import print_rows
from kelpie.sources.messages import (
    MESSAGE_COLUMNS,
    kafka_rows,
    kafka_sink,
    kafka_stream_sink,
    payload_decode,
    payload_encode,
    read_message_log,
)
from kelpie.tables import read_table, table_path

RECORD_PAYLOAD = "data STRING"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(data_dir, "messages"))


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_offsets")


def parity_route(data: F.Column) -> F.Column:
    """0 for an even number after the first '_', 1 for odd, null when unroutable.

    The number is piece 2 of ``data`` split on '_' and must be an optional
    sign and digits within 32 bits; negative numbers route by parity too.
    """
    n = strict_int(nth_piece(data, "_", 2))
    return F.pmod(n, F.lit(2)).cast("int")


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _log(spark, data_dir).where(F.col("topic") == "records")
    # A number or a list in place of the text is no data.
    return payload_decode(records, RECORD_PAYLOAD, "value", strict_text=True, keep=["topic", "part_id", "msg_offset"])


# ---------------------------------------------------------------- jobs


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: retained range, message count, gaps and time span."""
    return offsets.partition_summary(_log(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and log partition: where the group resumes and how much remains."""
    return offsets.consumer_lag(_log(spark, data_dir), _saved(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group was behind on each topic partition at every save in the shared ledger."""
    log = spark.read.parquet(table_path(data_dir, "visit_messages"))
    return offsets.lag_history(log, read_table(spark, data_dir, "offset_saves"))


def reconcile_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved positions raised past expired offsets, plus never-saved partitions."""
    return offsets.reconcile(_saved(spark, data_dir), offsets.partition_summary(_log(spark, data_dir)))


def consume_typed_records(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """Each records-topic message with its decoded ``data`` and a ``corrupt`` flag.

    Corrupt payloads never stop the job; the tasks that decode them print where they are, and
    ``report`` observes how many there were (``payloads.corrupt``).
    """
    decoded = print_rows(decoded_records(spark, data_dir), "corrupt", "corrupt payload: {topic}-{part_id} at {msg_offset}")
    return observe_into(decoded, report, "payloads", F.count(F.lit(1)).alias("messages"),
                        F.count_if("corrupt").alias("corrupt"))


def typed_record_parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records routed to partition 0, to 1, or unroutable (null)."""
    routed = decoded_records(spark, data_dir).select(parity_route(F.col("data")).alias("target_partition"))
    return routed.groupBy("target_partition").agg(F.count(F.lit(1)).alias("records"))


def republish_typed_records(spark: SparkSession, data_dir: str, servers: str | None = None,
                            topic: str = "records_out", report: JobReport | None = None) -> DataFrame:
    """Routable records as JSON payloads with their target partition.

    With ``servers`` the payloads are published to ``topic``, each to its
    target partition.  Unroutable records go to ``report.frames['unroutable']``.
    """
    decoded = decoded_records(spark, data_dir).where(F.col("data").isNotNull())
    routed = decoded.select("topic", "part_id", "msg_offset", "data", parity_route(F.col("data")).alias("target_partition"))
    if report is not None:
        report.frame("unroutable", routed.where(F.col("target_partition").isNull()))
    out = payload_encode(routed.where(F.col("target_partition").isNotNull()), ["data"])
    out = out.select("data", "target_partition", "payload")
    if servers:
        kafka_sink(kafka_rows(out, topic, value="payload", partition="target_partition"), servers)
    return out


def assigned_partitions_read(spark: SparkSession, data_dir: str,
                             assignments: list[tuple[str, int]] | None = None) -> DataFrame:
    """Messages of the assigned (topic, part_id) list only; default: every records partition."""
    log = _log(spark, data_dir)
    if assignments is None:
        return log.where(F.col("topic") == "records").select(*MESSAGE_COLUMNS)
    listed = spark.createDataFrame(assignments, "topic STRING, part_id INT")
    # The scan skips the other topics.
    log = log.where(F.col("topic").isin(sorted({topic for topic, _ in assignments})))
    return keep_listed(log, listed, ["topic", "part_id"]).select(*MESSAGE_COLUMNS)


def keyless_messages(lines: DataFrame, topic: str, column: str = "value") -> DataFrame:
    """``topic, msg_key, value``: one keyless message per line, the line unchanged."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"),
                        F.col(column).alias("value"))


def publish_word_messages(spark: SparkSession, data_dir: str, topic: str = "words_out",
                          servers: str | None = None) -> DataFrame:
    """Every text line as a keyless message for ``topic`` (published when ``servers`` is given)."""
    out = keyless_messages(read_table(spark, data_dir, "word_lines"), topic)
    if servers:
        kafka_sink(kafka_rows(out, value="value"), servers)
    return out


def publish_line_stream(stream: DataFrame, topic: str, servers: str, checkpoint: str):
    """Publish a stream of lines as keyless messages; returns the running query."""
    return kafka_stream_sink(kafka_rows(keyless_messages(stream, topic), value="value"), servers, checkpoint)


# ------------------------------------------------------- DuckDB statements

PARTITION_SUMMARY_SQL = """
SELECT topic, part_id, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS end_offset,
       CAST(count(*) AS BIGINT) AS messages, max(msg_offset) + 1 - min(msg_offset) - count(*) AS gaps,
       timezone('UTC', min(msg_ts)) AS first_ts, timezone('UTC', max(msg_ts)) AS last_ts
FROM messages GROUP BY topic, part_id"""

CONSUMER_LAG_SQL = """
WITH parts AS (
    SELECT topic, part_id, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS end_offset
    FROM messages GROUP BY topic, part_id
), groups AS (SELECT DISTINCT group_id FROM saved_offsets),
rows AS (
    SELECT g.group_id, p.topic, p.part_id, s.until_offset AS saved_offset, p.earliest_offset, p.end_offset,
           greatest(coalesce(s.until_offset, p.earliest_offset), p.earliest_offset) AS start_offset
    FROM groups g CROSS JOIN parts p
    LEFT JOIN saved_offsets s ON s.group_id = g.group_id AND s.topic = p.topic AND s.part_id = p.part_id
)
SELECT r.group_id, r.topic, r.part_id, r.saved_offset, r.earliest_offset, r.end_offset, r.start_offset,
       CAST((SELECT count(*) FROM messages m WHERE m.topic = r.topic AND m.part_id = r.part_id
              AND m.msg_offset >= r.start_offset) AS BIGINT) AS pending,
       CASE WHEN r.saved_offset IS NULL THEN NULL
            WHEN r.saved_offset < r.earliest_offset THEN r.earliest_offset - r.saved_offset ELSE 0 END AS skipped
FROM rows r"""

LAG_HISTORY_SQL = """
WITH log AS (
    SELECT topic, part_id, msg_offset, max(msg_ts) OVER (PARTITION BY topic, part_id ORDER BY msg_offset) AS arrived_at
    FROM visit_messages
)
SELECT s.group_id, s.topic, s.part_id, s.run_no, s.batch_id, s.until_offset, timezone('UTC', s.saved_at) AS saved_at,
       max(l.msg_offset) FILTER (WHERE l.arrived_at <= s.saved_at) + 1 AS end_offset,
       CASE WHEN count(l.msg_offset) > 0 THEN
            CAST(count(*) FILTER (WHERE l.arrived_at <= s.saved_at AND l.msg_offset >= s.until_offset) AS BIGINT) END AS lag
FROM offset_saves s LEFT JOIN log l ON l.topic = s.topic AND l.part_id = s.part_id GROUP BY ALL"""

RECONCILED_OFFSETS_SQL = """
WITH parts AS (SELECT topic, part_id, min(msg_offset) AS earliest_offset FROM messages GROUP BY topic, part_id),
scope AS (SELECT DISTINCT group_id, topic FROM saved_offsets WHERE topic IN (SELECT topic FROM parts)),
saved AS (SELECT s.group_id, s.topic, s.part_id, s.until_offset AS saved_offset
          FROM saved_offsets s JOIN scope USING (group_id, topic)),
log_rows AS (SELECT scope.group_id, parts.topic, parts.part_id, parts.earliest_offset FROM scope JOIN parts USING (topic)),
rows AS (
    SELECT coalesce(s.group_id, l.group_id) AS group_id, coalesce(s.topic, l.topic) AS topic,
           coalesce(s.part_id, l.part_id) AS part_id, s.saved_offset, l.earliest_offset
    FROM saved s FULL JOIN log_rows l ON s.group_id = l.group_id AND s.topic = l.topic AND s.part_id = l.part_id
)
SELECT group_id, topic, part_id, saved_offset, earliest_offset,
       CASE WHEN saved_offset IS NULL THEN earliest_offset WHEN earliest_offset IS NULL THEN saved_offset
            ELSE greatest(saved_offset, earliest_offset) END AS start_offset,
       CASE WHEN saved_offset IS NULL THEN NULL
            WHEN saved_offset < earliest_offset THEN earliest_offset - saved_offset ELSE 0 END AS skipped
FROM rows"""

_DECODED_CTE = """
WITH valid AS (
    SELECT topic, part_id, msg_offset, value, CASE WHEN json_valid(value) THEN value END AS j
    FROM messages WHERE topic = 'records'
), decoded AS (
    SELECT topic, part_id, msg_offset, value,
           CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj
    FROM valid
), typed AS (
    SELECT topic, part_id, msg_offset, json_extract_string(obj, '$.data') AS data,
           value IS NOT NULL AND obj IS NULL AS corrupt
    FROM decoded
)"""

TYPED_RECORDS_SQL = _DECODED_CTE + "\nSELECT topic, part_id, msg_offset, data, corrupt FROM typed"

_ROUTED_CTE = _DECODED_CTE + f""", routed AS (
    SELECT data, CASE WHEN {signed_digits_sql('p[2]')} AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
                      THEN CAST(((TRY_CAST(p[2] AS INTEGER) % 2) + 2) % 2 AS INTEGER) END AS target_partition
    FROM (SELECT data, {split_sql('data', UNDERSCORE)} AS p FROM typed)
)"""

PARITY_COUNTS_SQL = _ROUTED_CTE + """
SELECT target_partition, CAST(count(*) AS BIGINT) AS records FROM routed GROUP BY target_partition"""

REPUBLISHED_RECORDS_SQL = _ROUTED_CTE + """
SELECT data, target_partition, json_object('data', data)::VARCHAR AS payload
FROM routed WHERE data IS NOT NULL AND target_partition IS NOT NULL"""

ASSIGNED_RECORDS_SQL = "SELECT topic, part_id, msg_offset, msg_key, value FROM messages WHERE topic = 'records'"

PUBLISHED_WORDS_SQL = "SELECT 'words_out' AS topic, CAST(NULL AS VARCHAR) AS msg_key, value FROM word_lines"
