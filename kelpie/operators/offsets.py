"""Consumer positions over a message log: ranges, reconciliation, start offsets.

Positions are *next offsets to read* (exclusive ends).  All tables here
hold one row per topic partition (or per group and partition), so they are
small next to the log.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.operators.ordering import running

PARTITION = ["topic", "part_id"]
#: Offsets of a partition that are put in order together.
SPAN = 100_000


def partition_summary(log: DataFrame) -> DataFrame:
    """Per (topic, part_id): earliest offset, end (largest + 1), messages, gaps, time span."""
    agg = log.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("earliest_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    gaps = F.col("end_offset") - F.col("earliest_offset") - F.col("messages")
    return agg.select("topic", "part_id", "earliest_offset", "end_offset", "messages",
                      gaps.alias("gaps"), "first_ts", "last_ts")


def batch_ranges(batch: DataFrame) -> DataFrame:
    """Per (topic, part_id) of one batch: inclusive from, exclusive until, message count."""
    return batch.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("msg_count"),
    )


def _skipped(saved: F.Column, earliest: F.Column) -> F.Column:
    return F.when(saved.isNull(), F.lit(None).cast("bigint")).when(saved < earliest, earliest - saved).otherwise(F.lit(0).cast("bigint"))


def reconcile(saved: DataFrame, summary: DataFrame) -> DataFrame:
    """Repair saved positions and add never-saved partitions.

    For each group and each log topic the group has saved: rows for the
    group's saved partitions of the topic and for every log partition of
    the topic.  ``start_offset`` is the larger of saved and earliest, saved
    for a partition missing from the log, earliest when nothing is saved.
    """
    saved = saved.select("group_id", "topic", "part_id", F.col("until_offset").alias("saved_offset"))
    earliest = summary.select("topic", "part_id", "earliest_offset")
    log_topics = earliest.select("topic").distinct()
    group_topics = saved.select("group_id", "topic").distinct().join(log_topics, "topic", "left_semi")
    in_scope = saved.join(group_topics, ["group_id", "topic"], "left_semi")
    log_rows = group_topics.join(earliest, "topic")
    rows = in_scope.join(log_rows, ["group_id", "topic", "part_id"], "full")
    start = F.greatest("saved_offset", "earliest_offset")
    return rows.select(
        "group_id", "topic", "part_id", "saved_offset", "earliest_offset",
        start.alias("start_offset"), _skipped(F.col("saved_offset"), F.col("earliest_offset")).alias("skipped"),
    )


def consumer_lag(log: DataFrame, saved: DataFrame) -> DataFrame:
    """Per group and log partition: saved, earliest, end and start offsets, pending and skipped.

    ``pending`` counts retained messages, so compaction gaps don't matter.
    The groups' start offsets take their place among a partition's messages,
    which are counted up to there once for all groups.
    """
    summary = partition_summary(log).select(*PARTITION, "earliest_offset", "end_offset", "messages")
    positions = saved.select("group_id", *PARTITION, F.col("until_offset").alias("saved_offset"))
    # Every group reports on every partition.
    rows = summary.crossJoin(saved.select("group_id").distinct()).join(positions, ["group_id", *PARTITION], "left")
    rows = rows.withColumn("start_offset", F.greatest("saved_offset", "earliest_offset"))
    messages = log.select(*PARTITION, F.col("msg_offset").alias("place"), F.lit(1).alias("message"), F.lit(None).cast("string").alias("group_id"))
    marks = rows.select(*PARTITION, F.col("start_offset").alias("place"), F.lit(0).alias("message"), "group_id")
    placed = running(messages.unionByName(marks), PARTITION, F.floor(F.col("place") / SPAN), ["place", "message"], {"passed": (F.sum, "message")})
    passed = placed.where("message = 0").select("group_id", *PARTITION, "passed")
    out = rows.join(passed, ["group_id", *PARTITION])
    return out.select(
        "group_id", "topic", "part_id", "saved_offset", "earliest_offset", "end_offset", "start_offset",
        (F.col("messages") - F.col("passed")).cast("bigint").alias("pending"),
        _skipped(F.col("saved_offset"), F.col("earliest_offset")).alias("skipped"),
    )


def arrivals(log: DataFrame) -> DataFrame:
    """``log`` with ``arrived_at``: the latest producer time up to and including each message of its partition."""
    return running(log, PARTITION, F.floor(F.col("msg_offset") / SPAN), ["msg_offset"], {"arrived_at": (F.max, "msg_ts")})


def lag_history(log: DataFrame, saves: DataFrame) -> DataFrame:
    """``saves`` with ``end_offset`` and ``lag`` of the partition as it was at ``saved_at``.

    Saves take their place among the messages twice: by offset, to count the
    messages before the position, and by time, to find how many had arrived.
    ``lag`` is null where the log holds no message of the partition.
    """
    save = F.struct(*saves.columns)
    messages = log.select(*PARTITION, F.col("msg_offset").alias("place"), "msg_ts", F.lit(1).alias("message"),
                          F.lit(None).cast(saves.select(save).schema[0].dataType).alias("save"))
    marks = saves.select(*PARTITION, F.col("until_offset").alias("place"), F.lit(None).cast("timestamp").alias("msg_ts"),
                         F.lit(0).alias("message"), save.alias("save"))
    counted = running(messages.unionByName(marks), PARTITION, F.floor(F.col("place") / SPAN), ["place", "message"],
                      {"arrived_at": (F.max, "msg_ts"), "passed": (F.sum, "message")})
    # A late message holds back all that follow it: they arrive at one time and count as one event.
    time = F.coalesce("save.saved_at", "arrived_at").alias("time")
    events = counted.groupBy(*PARTITION, time, "save").agg(F.max("place").alias("place"), F.max("passed").alias("passed"))
    events = events.withColumn("is_save", F.col("save").isNotNull())
    seen = running(events, PARTITION, F.date_trunc("hour", "time"), ["time", "is_save"], {
        "last": (F.max, F.when(~F.col("is_save"), F.col("place"))),
        "arrived": (F.max, F.when(~F.col("is_save"), F.col("passed"))),
    })
    held = log.select(*PARTITION).distinct().withColumn("held", F.lit(True))
    behind = F.greatest(F.coalesce("arrived", F.lit(0)) - F.col("passed"), F.lit(0)).cast("bigint")
    return seen.where("is_save").join(held, PARTITION, "left").select(
        "save.*", (F.col("last") + 1).alias("end_offset"), F.when(F.col("held"), behind).alias("lag"))


def last_saves(saved: DataFrame, group: str) -> DataFrame:
    """``topic, part_id, saved_offset``: the group's latest save of each partition.

    ``saved`` has one row per partition or, with ``run_no`` or ``batch_id``,
    is a history, where an earlier save may lie further on than the latest.
    """
    order = [c for c in ("run_no", "batch_id") if c in saved.columns]
    latest = F.max_by("until_offset", F.struct(*order)) if order else F.max("until_offset")
    return saved.where(F.col("group_id") == group).groupBy(*PARTITION).agg(latest.alias("saved_offset"))


def topic_positions(saved: DataFrame, group: str, topic: str) -> DataFrame:
    return last_saves(saved.where(F.col("topic") == topic), group)


def resume_starts(summary: DataFrame, saved: DataFrame, group: str, topic: str) -> DataFrame:
    """Start of every log partition of ``topic``: the saved position, else the earliest.

    No repair: a start below the earliest retained offset simply yields
    what is retained.
    """
    parts = summary.where(F.col("topic") == topic).select("topic", "part_id", "earliest_offset", "end_offset")
    rows = parts.join(topic_positions(saved, group, topic), ["topic", "part_id"], "left")
    return rows.select("topic", "part_id", F.coalesce("saved_offset", "earliest_offset").alias("start_offset"),
                       "saved_offset", "earliest_offset", "end_offset")


def reconciled_starts(summary: DataFrame, saved: DataFrame, group: str, topic: str) -> DataFrame:
    """Repaired starts: max(saved, earliest), earliest when unsaved.

    A group with no saved row for the topic starts every partition at its
    end, reading nothing that already exists.
    """
    rows = resume_starts(summary, saved, group, topic)
    has_saved = topic_positions(saved, group, topic).limit(1).count() > 0
    start = F.greatest("saved_offset", "earliest_offset") if has_saved else F.col("end_offset")
    return rows.select("topic", "part_id", start.alias("start_offset"), "saved_offset", "earliest_offset",
                       "end_offset", _skipped(F.col("saved_offset"), F.col("earliest_offset")).alias("skipped"))


def expired_positions(starts: DataFrame) -> DataFrame:
    """Rows of a start table whose saved position lies below the earliest retained offset.

    ``skipped`` is the number of offsets the group can no longer read there.
    """
    return starts.where(F.col("saved_offset") < F.col("earliest_offset")).select(
        "topic", "part_id", "saved_offset", "earliest_offset",
        (F.col("earliest_offset") - F.col("saved_offset")).alias("skipped"))


def vanished_partitions(summary: DataFrame, saved: DataFrame, group: str, topic: str) -> DataFrame:
    """Saved partitions of the group and topic that the log no longer holds."""
    return topic_positions(saved, group, topic).join(summary.select("topic", "part_id"), ["topic", "part_id"], "left_anti")


def checked_starts(summary: DataFrame, saved: DataFrame, group: str, topic: str) -> DataFrame:
    """Starts raised to the earliest retained offset; refuses vanished saved partitions."""
    missing = vanished_partitions(summary, saved, group, topic).collect()
    if missing:
        names = ", ".join(f"{r.topic}-{r.part_id}" for r in missing)
        raise RuntimeError(f"saved partitions missing from the log for group {group}: {names}")
    rows = resume_starts(summary, saved, group, topic)
    return rows.select("topic", "part_id", F.greatest("saved_offset", "earliest_offset").alias("start_offset"),
                       "saved_offset", "earliest_offset", "end_offset")


def unread(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start in ``starts``; all of a partition without one.

    The positions, one row a partition, become a condition on ``part_id`` and
    ``msg_offset`` that the scan can check, so that it passes over what was read before.
    """
    known = defaultdict(dict)
    for r in starts.select(*PARTITION, "start_offset").where("start_offset IS NOT NULL").collect():
        known[r.topic][r.part_id] = r.start_offset
    if not known:
        return log
    part, later = F.col("part_id"), [~F.col("topic").isin(*known)]
    for topic, parts in known.items():
        of_topic = F.col("topic") == topic
        later.append(of_topic & ~part.isin(*parts))
        later += [of_topic & (part == p) & (F.col("msg_offset") >= start) for p, start in parts.items()]
    # Joined in pairs, so that many partitions don't make a deep expression.
    while len(later) > 1:
        later = [reduce(or_, later[i : i + 2]) for i in range(0, len(later), 2)]
    return log.where(later[0])
