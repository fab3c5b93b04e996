"""Differences of feeds, filled countries, packages used together, steps of users and the fields of JSON feeds."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from kelpie.plans import catalogue, enrichment, journeys, records, usage
from kelpie.report import JobReport
from tests.conftest import assert_same_bag, duck, rows

JOBS = [
    (records.app_feed_difference, records.FEED_DIFFERENCE_SQL),
    (enrichment.fill_missing_countries, enrichment.FILLED_COUNTRIES_SQL),
    (usage.packages_used_together, usage.USED_TOGETHER_SQL),
    (journeys.purchase_path, journeys.PURCHASE_PATH_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(rows(job(spark, data_dir)), duck(data_dir, sql))


def test_equal_feeds_do_not_differ(spark):
    feed = spark.createDataFrame([("de", None, "", 1), ("de", None, "", 1), (None, None, None, None)], records.RECORD_SCHEMA)
    assert records.feed_difference(feed, feed).count() == 0
    less = feed.limit(1)
    assert_same_bag(rows(records.feed_difference(feed, less)), [("de", None, "", 1, 2, 1), (None, None, None, None, 1, 0)])


def test_left_out_records_are_kept_aside(spark, sf_mid):
    report = JobReport()
    records.app_feed_difference(spark, sf_mid, report)
    for name, table, good in (("rejected_lines", "app_lines", records.PARSED_RECORDS_SQL),
                              ("rejected_json", "app_json", f"SELECT * FROM ({records.PARSED_JSON_SQL}) WHERE corrupt_record IS NULL")):
        assert report.frames[name].count() == len(duck(sf_mid, f"SELECT 1 FROM {table}")) - len(duck(sf_mid, good))


def test_last_known_country(spark):
    # Made-up facts; a device with many times is spread over days.
    facts = [("a", 5, "de"), ("a", 5, "at"), ("a", 5, None), ("a", 4, None), ("a", 9, None), ("b", 9, None), ("a", 10**10, None), ("a", 10**9, "fr")]
    found = enrichment.last_known(spark.createDataFrame(facts, "aid string, uptime long, known string"))
    assert_same_bag(rows(found), [("a", 4, None), ("a", 5, "at"), ("a", 9, "at"), ("a", 10**9, "fr"), ("a", 10**10, "fr"), ("b", 9, None)])


def test_filled_facts_add_up(spark, sf_mid):
    report = JobReport()
    found = enrichment.fill_missing_countries(spark, sf_mid, report).collect()
    counts = report.metrics("countries")
    assert counts["filled"] == sum(r.filled for r in found) > 0 and sum(counts.values()) == len(found)


def test_ties_of_packages_and_rare_ones(spark):
    # Made-up devices: 'd' is used by one only.
    uses = [(aid, p) for aid, held in (("1", "abc"), ("2", "abc"), ("3", "abd"), ("3", "a")) for p in held]
    found = usage.used_together(spark.createDataFrame(uses, "aid string, pkgname string"), n=1)
    assert_same_bag(rows(found), [("a", 1, "b", 3, 1.0), ("b", 1, "a", 3, 1.0), ("c", 1, "a", 2, 2 / 3)])


def furthest(events, limit):
    """Every way through the steps, by brute force."""
    best = None
    for n in range(1, len(journeys.STEPS) + 1):
        for run in product(*([t for t, kind in events if kind == step] for step in journeys.STEPS[:n])):
            if all(a < b for a, b in zip(run, run[1:])) and run[-1] - run[0] <= limit:
                best = min(best or (0, None), (-n, run[-1]), key=lambda x: (x[0], x[1] or run[-1]))
    return best and (-best[0], best[1])


def test_steps_match_brute_force(spark):
    import random

    pick, start = random.Random(5), datetime(2024, 1, 1)
    users = {u: [(start + timedelta(hours=12 * pick.randrange(12)), pick.choice([*journeys.STEPS, "error"])) for _ in range(pick.randrange(1, 14))] for u in range(80)}
    events = [(u, t, kind) for u, own in users.items() for t, kind in own]
    table = spark.createDataFrame([*events, *events[:9], (None, start, "view"), (0, None, "view"), (500, start, None)], "user_id long, ts timestamp_ntz, event_type string")
    expected = [(u, *found) for u, own in users.items() if (found := furthest(own, timedelta(hours=48)))]
    assert_same_bag(rows(journeys.furthest_steps(table)), expected)
    assert {steps for _, steps, _ in expected} == {1, 2, 3, 4}


@pytest.mark.parametrize("text, expected", [
    (None, {(None, "empty")}), (" \n", {(None, "empty")}), ("[1]", {(None, "invalid")}), ('{"a": 1}}', {(None, "invalid")}), ("{'a': 1}", {(None, "invalid")}),
    ('{"a": NaN}', {(None, "invalid")}), ("{}", set()), ('{"a": 01}', {(None, "invalid")}), ("[" * 100_000, {(None, "invalid")}),
    (' {"a": 1, "b": 1.0, "c": 1e2, "d": -0, "e": true, "f": null, "g": [{"x": 1}], "h": "1"}\t', {
        ("a", "integer"), ("b", "number"), ("c", "number"), ("d", "integer"), ("e", "boolean"), ("f", "null"), ("g", "array"), ("h", "string")}),
    ('{"a": {"b": {"c": ' + "9" * 5000 + '}}, "\\u00e9.x": {}}', {("a", "object"), ("a.b", "object"), ("a.b.c", "integer"), ("é.x", "object")}),
])
def test_fields_of_one_text(text, expected):
    assert catalogue.field_types(text) == expected


def test_catalogue_counts_rows(spark, odd_dir):
    made = spark.createDataFrame([("f", '{"a": 1}')] * 5 + [("f", '{"a": "\\ud800", "\\ud800": 1}'), ("g", None)], "feed string, value string").repartition(3)
    assert_same_bag(rows(catalogue.catalogue(made)), [("f", "a", "integer", 5), ("f", "a", "string", 1), ("f", "?", "integer", 1), ("g", None, "empty", 1)])
    found = catalogue.json_field_catalogue(spark, odd_dir)
    texts = [(t or "") for (t,) in duck(odd_dir, "SELECT props FROM events")]
    keys = Counter(k for t in texts if t.strip() for k in json.loads(t))
    assert dict(rows(found.where("feed = 'events' AND path IS NOT NULL").groupBy("path").agg(F.sum("cnt")))) == keys
