"""Reading from shared ledgers, and the lag at every save."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kelpie.operators import offsets
from kelpie.plans import messages
from kelpie.streaming import intake
from tests.conftest import assert_same_bag, duck, rows

LOG = "topic string, part_id long, msg_offset long, msg_key string, value string"


@pytest.mark.parametrize("span", [7, offsets.SPAN])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_lag_history(spark, request, monkeypatch, folder, span):
    monkeypatch.setattr(offsets, "SPAN", span)
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(rows(messages.consumer_lag_history(spark, data_dir)), duck(data_dir, messages.LAG_HISTORY_SQL))


def test_runs_read_each_message_once(spark, scratch_dir):
    # Made-up messages.
    def log(**parts):
        return spark.createDataFrame([("t", int(p[1:]), o, None, None) for p, ends in parts.items() for o in range(*ends)], LOG)

    ledger, out = f"{scratch_dir}/ledger", f"{scratch_dir}/out"
    assert intake.read_new(log(p0=(5, 8)), ledger, "a", out) == 0
    assert intake.read_new(log(p0=(5, 10), p1=(0, 2)), ledger, "a", out) == 1  # a partition was added
    intake.read_new(log(p0=(5, 10), p1=(0, 2)), ledger, "b", f"{scratch_dir}/other")  # groups don't disturb each other
    assert intake.read_new(log(p0=(5, 10), p1=(0, 2)), ledger, "a", out) == 2  # nothing new
    got = sorted((r.run_no, r.part_id, r.msg_offset) for r in intake.read_runs(spark, out).collect())
    assert got == [(0, 0, 5), (0, 0, 6), (0, 0, 7), (1, 0, 8), (1, 0, 9), (1, 1, 0), (1, 1, 1)]


def test_last_save_counts(spark):
    # Made-up saves: the group went back in its last run.
    saves = spark.createDataFrame(
        [("g", "t", 0, 0, 5, 90), ("g", "t", 0, 1, 0, 10), ("g", "t", 0, 1, 1, 20), ("h", "t", 0, 2, 0, 70)],
        "group_id string, topic string, part_id long, run_no long, batch_id long, until_offset long")
    assert rows(offsets.last_saves(saves, "g")) == [("t", 0, 20)]


def test_scan_passes_over_what_was_read(spark, sf_mid, capsys):
    log = spark.read.parquet(f"{sf_mid}/visit_messages.parquet")
    starts = offsets.last_saves(spark.read.parquet(f"{sf_mid}/offset_saves.parquet"), "grp_trial").withColumnRenamed("saved_offset", "start_offset")
    unread = offsets.unread(log, starts)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    unread.explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = capsys.readouterr().out.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(msg_offset," in pushed and "EqualTo(part_id," in pushed
    known = {(r.topic, r.part_id): r.start_offset for r in starts.collect()}
    expected = [r for r in log.select("topic", "part_id", "msg_offset").collect() if r.msg_offset >= known.get((r.topic, r.part_id), 0)]
    assert sorted(unread.select("topic", "part_id", "msg_offset").collect()) == sorted(expected)
    many = spark.createDataFrame([("visits", p, 10) for p in range(3000)], "topic string, part_id int, start_offset long")
    assert offsets.unread(log, many).count() == log.where("msg_offset >= 10").count()


def test_lag_of_groups_with_equal_and_distant_starts(spark, monkeypatch):
    # Made-up positions below, inside and beyond a log with a gap.
    monkeypatch.setattr(offsets, "SPAN", 3)
    log = spark.createDataFrame([("t", 0, o) for o in (5, 6, 9, 10)], "topic string, part_id int, msg_offset long").withColumn("msg_ts", F.current_timestamp())
    saved = [("a", 0), ("b", 7), ("c", 9), ("d", 9), ("e", 50), ("f", None)]
    table = spark.createDataFrame([(g, "t" if o is not None else "u", 0, o or 0) for g, o in saved], "group_id string, topic string, part_id int, until_offset long")
    got = {r.group_id: (r.start_offset, r.pending) for r in offsets.consumer_lag(log, table).collect()}
    assert got == {"a": (5, 4), "b": (7, 2), "c": (9, 2), "d": (9, 2), "e": (50, 0), "f": (5, 4)}
