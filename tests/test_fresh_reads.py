"""Jobs called again in one session see what was added to their tables meanwhile."""

import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from kelpie.operators import offsets
from kelpie.plans import enrichment, keyed, messages, weblog


def _grow(folder: str, table: str, rows: list[dict]) -> None:
    """Add a file to a table from outside Spark."""
    path = os.path.join(folder, f"{table}.parquet")
    schema = pq.read_schema(os.path.join(path, "part-0.parquet"))
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(path, f"part-{len(os.listdir(path))}.parquet"))


def _copy(sf_dir: str, folder: str, *tables: str) -> None:
    for table in tables:
        os.makedirs(os.path.join(folder, f"{table}.parquet"))
        shutil.copy(os.path.join(sf_dir, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet", "part-0.parquet"))


def test_second_call_reads_new_rows(spark, sf_small, scratch_dir):
    _copy(sf_small, scratch_dir, "app_facts", "country_codes", "key_names", "key_counts", "messages", "saved_offsets")
    before = enrichment.join_audit(spark, scratch_dir).first()
    listed = keyed.listed_key_filter(spark, scratch_dir).count()
    lag = messages.consumer_lag(spark, scratch_dir).collect()
    _grow(scratch_dir, "country_codes", [{"line_no": 10_000, "value": "Q9\tNew"}])
    _grow(scratch_dir, "app_facts", [{"aid": "a", "uptime": 1, "country": "Q9"}])
    _grow(scratch_dir, "key_names", [{"k": "new", "v": "x"}])
    _grow(scratch_dir, "key_counts", [{"k": "new", "v": 1}])
    last = max(lag, key=lambda r: r.end_offset)
    stamp = pq.read_table(os.path.join(scratch_dir, "messages.parquet", "part-0.parquet"))["msg_ts"][0].as_py()
    _grow(scratch_dir, "messages", [{"topic": last.topic, "part_id": last.part_id, "msg_offset": last.end_offset + 5, "msg_ts": stamp}])
    assert enrichment.join_audit(spark, scratch_dir).first().matched == before.matched + 1
    assert keyed.listed_key_filter(spark, scratch_dir).count() == listed + 1
    ends = {r.end_offset for r in messages.consumer_lag(spark, scratch_dir).collect() if (r.topic, r.part_id) == (last.topic, last.part_id)}
    assert ends == {last.end_offset + 6}


def test_pending_counts_with_many_groups_and_gaps(spark):
    held = {0: [3, 4, 9, 10, 30], 1: [0, 1, 2]}
    log = spark.createDataFrame([("t", p, o, None) for p, x in held.items() for o in x], "topic string, part_id int, msg_offset long, msg_ts timestamp")
    saved = spark.createDataFrame([(f"g{i}", "t", i % 2, i) for i in range(40)], "group_id string, topic string, part_id int, until_offset long")
    got = {(r.group_id, r.part_id): r.pending for r in offsets.consumer_lag(log, saved).collect()}
    expected = Counter()
    for i in range(40):
        for p, x in held.items():
            expected[f"g{i}", p] = sum(o >= i for o in x) if p == i % 2 else len(x)
    assert got == dict(expected)


def test_page_views_with_tabs_and_line_ends_in_pages(spark, scratch_dir):
    lines = ["1.1.1.1 /shop/a\tb 200", "1.1.1.1 /shop/a\rb 200", "1.1.1.1 /shop/a\rb 404", "1.1.1.1 /shop/c"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{scratch_dir}/access_lines.parquet")
    got = weblog.page_view_report(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert sorted(tuple(r) for r in got) == [("shop", "a\tb", 1), ("shop", "a\rb", 2), ("shop", "c", 1)]
    by_status = {(r.app, r.status): r.pv for r in weblog.page_views_by_status(spark, scratch_dir).collect()}
    assert by_status == {("shop", 200): 2, ("shop", 404): 1, ("shop", None): 1}


def test_repeated_json_keys_and_values_that_are_no_text(spark, scratch_dir):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = ['{"data":"a_1","data":"b_2"}', '{"data":["x_3_y"]}', '{"data":7}']
    log = spark.createDataFrame([("records", 0, i, v) for i, v in enumerate(rows)], "topic string, part_id int, msg_offset long, value string")
    log.selectExpr("*", "CAST(NULL AS string) AS msg_key", "current_timestamp() AS msg_ts").write.parquet(f"{scratch_dir}/messages.parquet")
    got = sorted((r.msg_offset, r.data, r.corrupt) for r in messages.consume_typed_records(spark, scratch_dir).collect())
    assert got == [(0, "b_2", False), (1, None, False), (2, None, False)]
