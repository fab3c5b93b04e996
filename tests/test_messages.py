from pyspark.sql import functions as F

from kelpie.operators import offsets
from kelpie.plans import messages
from kelpie.sources.messages import payload_decode, payload_encode, starting_offsets_json
from tests.conftest import assert_same_bag, duck, rows


def test_summary(spark, sf_mid):
    got = rows(messages.partition_offset_summary(spark, sf_mid))
    assert_same_bag(got, duck(sf_mid, messages.PARTITION_SUMMARY_SQL))


def test_consumer_lag(spark, sf_mid):
    assert_same_bag(rows(messages.consumer_lag(spark, sf_mid)), duck(sf_mid, messages.CONSUMER_LAG_SQL))


def test_reconcile(spark, sf_mid):
    assert_same_bag(rows(messages.reconcile_offsets(spark, sf_mid)), duck(sf_mid, messages.RECONCILED_OFFSETS_SQL))


def test_reconcile_small(spark):
    # Made-up saved positions and log.
    saved = spark.createDataFrame([("g", "t", 0, 50), ("g", "t", 1, 150), ("g", "t", 2, 100), ("g", "t", 9, 7)],
                                  "group_id string, topic string, part_id int, until_offset long")
    log = spark.createDataFrame([("t", p, o) for p in range(4) for o in range(100, 103)],
                                "topic string, part_id int, msg_offset long").withColumn("msg_ts", F.current_timestamp())
    got = {r.part_id: r.start_offset for r in offsets.reconcile(saved, offsets.partition_summary(log)).collect()}
    assert got == {0: 100, 1: 150, 2: 100, 3: 100, 9: 7}
    summary = offsets.partition_summary(log)
    try:
        offsets.checked_starts(summary, saved, "g", "t")
        raise AssertionError("expected a vanished-partition error")
    except RuntimeError as err:
        assert "t-9" in str(err)


def test_typed_records(spark, sf_mid):
    assert_same_bag(rows(messages.consume_typed_records(spark, sf_mid)), duck(sf_mid, messages.TYPED_RECORDS_SQL))


def test_parity_counts(spark, sf_mid):
    got = rows(messages.typed_record_parity_counts(spark, sf_mid))
    assert_same_bag(got, duck(sf_mid, messages.PARITY_COUNTS_SQL))
    total = spark.read.parquet(f"{sf_mid}/messages.parquet").where("topic = 'records'").count()
    assert sum(r[1] for r in got) == total


def test_parity_small(spark):
    df = spark.createDataFrame([("x_1",), ("x_2",), ("x_-3",), ("x_12_19",), ("x",), ("x_a",), (None,), ("x_+4",)], "data string")
    got = [r.t for r in df.select(messages.parity_route(F.col("data")).alias("t")).collect()]
    assert got == [1, 0, 1, 0, None, None, None, 0]


def test_republish(spark, sf_mid):
    got = rows(messages.republish_typed_records(spark, sf_mid))
    assert_same_bag(got, duck(sf_mid, messages.REPUBLISHED_RECORDS_SQL))


def test_payload_round_trip(spark):
    # Made-up payload values, including a corrupt and a null one.
    df = spark.createDataFrame([("a_1",), ("é_2",), (None,)], "data string")
    enc = payload_encode(df, ["data"]).withColumnRenamed("data", "orig")
    dec = payload_decode(enc, "data STRING", "payload", keep=["orig"]).collect()
    assert [(r.data, r.corrupt) for r in dec] == [(r.orig, False) for r in dec]
    assert [r.data for r in dec] == ["a_1", "é_2", None]
    bad = spark.createDataFrame([('{"data":"x',), ("",), ("[1]",)], "value string")
    assert [r.corrupt for r in payload_decode(bad, "data STRING").collect()] == [True, True, True]


def test_assigned(spark, sf_mid):
    assert_same_bag(rows(messages.assigned_partitions_read(spark, sf_mid)), duck(sf_mid, messages.ASSIGNED_RECORDS_SQL))
    one = messages.assigned_partitions_read(spark, sf_mid, [("words", 0), ("nope", 3)]).collect()
    assert {(r.topic, r.part_id) for r in one} == {("words", 0)}


def test_publish(spark, sf_mid):
    assert_same_bag(rows(messages.publish_word_messages(spark, sf_mid)), duck(sf_mid, messages.PUBLISHED_WORDS_SQL))


def test_starting_offsets_json():
    assert starting_offsets_json([("t", 1, 5), ("t", 0, 3)]) == '{"t": {"0": 3, "1": 5}}'


def test_expired_positions(spark, sf_mid):
    from kelpie.plans.messages import _log, _saved

    summary = offsets.partition_summary(_log(spark, sf_mid))
    starts = offsets.resume_starts(summary, _saved(spark, sf_mid), "grp_report", "words")
    got = {(r.topic, r.part_id): r.skipped for r in offsets.expired_positions(starts).collect()}
    expected = duck(sf_mid, """
        SELECT m.topic, m.part_id, min(m.msg_offset) - s.until_offset FROM messages m JOIN saved_offsets s
        ON s.topic = m.topic AND s.part_id = m.part_id AND s.group_id = 'grp_report' AND m.topic = 'words'
        GROUP BY m.topic, m.part_id, s.until_offset HAVING s.until_offset < min(m.msg_offset)""")
    assert got == {(t, p): k for t, p, k in expected}


def test_checked_start_refuses_vanished_partition(spark, sf_mid):
    import pytest

    from kelpie.plans.messages import _log, _saved

    summary = offsets.partition_summary(_log(spark, sf_mid))
    saved = _saved(spark, sf_mid)
    vanished = offsets.vanished_partitions(summary, saved, "grp_report", "words").collect()
    expected = duck(sf_mid, """
        SELECT s.topic, s.part_id FROM saved_offsets s
        WHERE s.group_id = 'grp_report' AND s.topic = 'words'
          AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.topic = s.topic AND m.part_id = s.part_id)""")
    assert {(r.topic, r.part_id) for r in vanished} == set(expected)
    if expected:
        with pytest.raises(RuntimeError, match="missing from the log"):
            offsets.checked_starts(summary, saved, "grp_report", "words")
    starts = offsets.checked_starts(summary, saved, "grp_report", "records").collect()
    assert {r.part_id for r in starts} == {p for (p,) in duck(sf_mid, "SELECT DISTINCT part_id FROM messages WHERE topic = 'records'")}
