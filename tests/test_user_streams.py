"""Events after errors, silent users and hourly visitors from streams that stop, restart and bring rows late."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from kelpie.streaming import visitors
from tests.conftest import assert_same_bag, rows

EVENTS = "event_id long, user_id long, ts timestamp_ntz, event_type string"
START = datetime(2024, 1, 1)
MESSAGES = "value string, msg_ts timestamp, arrived_at timestamp"


def made_events(seed, late_by):
    """Made-up events in order of arrival, each at most ``late_by`` minutes late; some repeat or share a time."""
    pick = random.Random(seed)
    events = []
    for i in range(900):
        minute = i * 10
        ts = START + timedelta(minutes=minute - pick.randrange(late_by + 1), microseconds=pick.choice([0, 0, 1, 999_999]))
        events.append((i, pick.choice([1, 2, 3, *range(4, 40)]), ts, pick.choice(["error", "view", None])))
        if i % 50 == 0:
            events += [events[-1], (i - 1, *events[-1][1:])]
    return events + [(-1, None, START, "error"), (-2, 1, None, "error")]


def replay(spark, folder, table, schema, parts, run):
    """Run once after each part of ``table`` has arrived, from the same checkpoint."""
    size = -(-len(table) // parts)
    for at in range(0, len(table), size):
        spark.createDataFrame(table[at : at + size], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
        result = run(stream, f"{folder}/out", f"{folder}/cp")
    return result


def next_events(events, limit):
    known = [e for e in events if e[1] is not None and e[2] is not None]
    last = max(e[2] for e in known)
    for event_id, user, ts, kind in known:
        if kind == "error":
            later = [(e[2], e[0], e[3] is None, e[3]) for e in known if e[1] == user and ts < e[2] <= ts + limit]
            if later:
                at, next_id, _, next_type = min(later, key=lambda x: (x[0], x[1], x[2], x[3] or ""))
                yield event_id, user, ts, next_id, next_type, at
            elif last > ts + limit:
                yield event_id, user, ts, None, None, None


def test_hourly_visitors(spark, scratch_dir):
    # Made-up messages: 'late' ones arrive ten minutes after their hour or later.
    at = lambda hour, minute, second=0: START + timedelta(hours=hour, minutes=minute, seconds=second)
    messages = [
        ("a /shop/x", at(0, 5), at(0, 5)), ("a /shop/y", at(0, 6), at(0, 6)), ("b /shop/x", at(0, 59), at(1, 9, 59)), ("c /shop/x", at(0, 59), at(1, 10)),
        ("/shop/x", at(1, 11), at(1, 11)), (None, at(1, 11), at(1, 11)), ("d /shop/", at(1, 12), at(1, 12)), ("a /mail/x", at(1, 13), at(1, 13)),
        ("c /shop/x", at(0, 1), at(5, 0)), ("e /new/x", at(2, 1), at(5, 1)), *((f"{i} /shop/x", at(9, i % 60), at(9, i % 60)) for i in range(60)),
        ("z /shop/x", at(12, 0), at(12, 0)),
    ]
    expected = [("shop", at(0, 0), 2, 2), ("mail", at(1, 0), 1, 0), ("new", at(2, 0), 0, 1), ("shop", at(9, 0), 60, 0), ("shop", at(12, 0), 1, 0)]
    queries = replay(spark, scratch_dir, messages, MESSAGES, 3, visitors.hourly_visitors)
    assert_same_bag(rows(visitors.read_hourly_visitors(spark, f"{scratch_dir}/out")), expected)
    assert sum(s["numRowsTotal"] for s in queries[0].lastProgress["stateOperators"]) <= 3  # earlier hours are forgotten
