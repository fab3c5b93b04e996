"""Streaming jobs on small file drops built by the tests."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from kelpie.operators.offsets import partition_summary, resume_starts
from kelpie.sources.messages import MESSAGE_SCHEMA
from kelpie.streaming import counts


def _drop_lines(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.02)


def _stream(spark, folder):
    return counts.line_stream(spark, folder, max_files_per_trigger=1)


def test_per_batch_counts_reset(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _drop_lines(spark, src, ["a b a"])
    _drop_lines(spark, src, ["b c"])
    counts.per_batch_word_counts(_stream(spark, src), f"{scratch_dir}/out", f"{scratch_dir}/cp")
    got = {(r.batch_id, r.word): r.cnt for r in counts.read_per_batch_counts(spark, f"{scratch_dir}/out").collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "c"): 1}


def test_running_counts_survive_restart(spark, scratch_dir):
    src, out, cp = (os.path.join(scratch_dir, x) for x in ("src", "out", "cp"))
    _drop_lines(spark, src, ["a b a"])
    counts.running_word_counts(_stream(spark, src), out, cp, "complete")
    _drop_lines(spark, src, ["b c"])
    counts.running_word_counts(_stream(spark, src), out, cp, "complete")
    batches = counts.read_batches(spark, out, "word STRING, cnt BIGINT")
    last = {r.word: r.cnt for r in batches.where("batch_id = 1").collect()}
    assert last == {"a": 2, "b": 2, "c": 1}
    final = {r.word: r.cnt for r in counts.final_running_counts(spark, out, "complete").collect()}
    assert final == last


def test_changed_counts_only(spark, scratch_dir):
    src, out, cp = (os.path.join(scratch_dir, x) for x in ("src", "out", "cp"))
    _drop_lines(spark, src, ["a b a"])
    _drop_lines(spark, src, ["b c"])
    counts.running_word_counts(_stream(spark, src), out, cp, "update")
    batch1 = {r.word: r.cnt for r in counts.read_batches(spark, out, "word STRING, cnt BIGINT").where("batch_id = 1").collect()}
    assert batch1 == {"b": 2, "c": 1}
    final = {r.word: r.cnt for r in counts.final_running_counts(spark, out, "update").collect()}
    assert final == {"a": 2, "b": 2, "c": 1}


def test_running_visitors_and_page_views(spark, scratch_dir):
    src, cp1, cp2 = (os.path.join(scratch_dir, x) for x in ("src", "cp1", "cp2"))
    # Made-up log lines.
    _drop_lines(spark, src, ["1.1.1.1 /shop/a 200", "1.1.1.1 /shop/a 200", "2.2.2.2 /shop/b", "bad"])
    counts.running_distinct_visitors(_stream(spark, src), f"{scratch_dir}/iv", cp1)
    counts.running_page_views(_stream(spark, src), f"{scratch_dir}/pv", cp2)
    _drop_lines(spark, src, ["1.1.1.1 /shop/c", "3.3.3.3 /mail/x"])
    counts.running_distinct_visitors(_stream(spark, src), f"{scratch_dir}/iv", cp1)
    counts.running_page_views(_stream(spark, src), f"{scratch_dir}/pv", cp2)
    iv = {r.app: r.iv for r in counts.final_distinct_visitors(spark, f"{scratch_dir}/iv").collect()}
    assert iv == {"shop": 2, "mail": 1}
    pv = {(r.app, r.page): r.pv for r in counts.final_page_views(spark, f"{scratch_dir}/pv").collect()}
    assert pv == {("shop", "a"): 2, ("shop", "b"): 1, ("shop", "c"): 1, ("mail", "x"): 1}


def _drop_messages(spark, folder, rows):
    df = spark.createDataFrame(rows, "topic string, part_id int, msg_offset long, msg_key string, value string")
    df.withColumn("msg_ts", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.02)


def _messages(part, lo, hi):
    # Made-up messages of one topic partition.
    return [("t", part, o, None, f"w{o % 3} x") for o in range(lo, hi)]


class Boom(RuntimeError):
    pass


def test_message_schema_names():
    assert MESSAGE_SCHEMA.split(",")[0] == "topic STRING"


def test_files_per_batch(spark, scratch_dir):
    import glob

    src, out, cp = (os.path.join(scratch_dir, x) for x in ("src", "out", "cp"))
    _drop_lines(spark, src, ["a b c d e f g h", "i j k l"])
    counts.running_word_counts(_stream(spark, src), out, cp, "update", files_per_batch=1)
    assert len(glob.glob(f"{out}/batch_id=0/part-*")) == 1
    assert {r.word for r in counts.final_running_counts(spark, out, "update").collect()} == set("abcdefghijkl")


def test_running_visitor_estimates(spark, scratch_dir):
    src, out, cp = (os.path.join(scratch_dir, x) for x in ("src", "out", "cp"))
    # Made-up log lines: 300 visitors of one app over two drops, with repeats across drops.
    _drop_lines(spark, src, [f"10.0.0.{i % 200} /shop/a 200" for i in range(400)])
    counts.running_visitor_estimates(_stream(spark, src), out, cp)
    _drop_lines(spark, src, [f"10.0.1.{i} /shop/b 200" for i in range(100)] + ["10.0.0.1 /shop/a"])
    counts.running_visitor_estimates(_stream(spark, src), out, cp)
    est = {r.app: r.iv_est for r in counts.current_visitor_estimates(spark, out).collect()}
    assert abs(est["shop"] - 300) <= 15
