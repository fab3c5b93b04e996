"""Subtotals, response sizes, frequent pages and overlapping visits of the access log."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from kelpie.plans import visits
from tests.conftest import assert_same_bag, rows

FOLDERS = ["sf_mid", "odd_dir"]


def line(ip, app, page, status, size, time):
    return (f'{ip} /{app}/{page} {status} {size} 2024-05-{time}Z "ua"',)


def test_overlaps_of_few_visits(spark):
    # Made-up log lines, some of which repeat.
    lines = [line("1", "a", "p", 200, 5, f"01T10:{m}:00.000") for m in ("00", "20", "20", "40")]
    lines += [line("1", "b", "p", 200, 5, "01T10:40:00.000"), line("1", "c", "p", 200, 5, "01T10:10:00.000"), line("1", "c", "p", 200, 5, "01T10:39:59.000")]
    lines += [line("2", "b", "p", 200, 5, "01T10:20:00.000"), line("2", "a", "p", 200, 5, "01T10:20:00.001"), line("1", "a", "p", 200, 5, "02T10:00:00.000")]
    whole = visits.sessions(visits.timed_visits(spark.createDataFrame(lines, "value string")))
    for slot in (1, 60, 5000):
        assert_same_bag(rows(visits.overlaps(whole, slot)), [("a", "b", 1, 1, 0), ("a", "c", 1, 1, 29 * 60_000 + 59_000)])


def pages_hold(found, seen):
    lists = defaultdict(dict)
    for r in found:
        lists[r.day][r.app, r.page] = r.views
    for day in {d for d, *_ in seen}:
        views = Counter(page for d, *page in seen for page in [tuple(page)] if 0 <= (day - d).days <= 2)
        total = views.total()
        assert {r.total for r in found if r.day == day} <= {total}
        for page, n in views.items():
            assert page in lists[day] or n <= 0.005 * total
        for page, n in lists[day].items():
            assert views[page] >= 0.004 * total and abs(views[page] - n) <= 0.001 * total
