"""Url rules and the character model against plain Python versions."""

import math
import re
from collections import Counter

import pytest

from kelpie.llm import urls

SCHEMA = "page_id long, url string, host string, html string"


def judged(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    rules = [(r, v) for v, r in urls.RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, *max(rules, key=lambda r: len(r[0]), default=(None, None))


def test_rules_fit_hosts_their_subdomains_and_paths(spark):
    # Made-up addresses.
    texts = [
        "http://a.com/x", "http://a.com", "http://A.Example.COM/en/1?q=/fr/", "https://www.example.com/en/", "http://m.www.example.com/en/x#y",
        "http://notexample.com/en/", "http://b.net/es/x", "http://b.net/ES/x", "http://b.net?/es/", "//no.com/", "", None, "x://É.com/é", "a://b://c.com/",
        "http://b.net/fr/" + "x" * 100_000, "http://com/", "http://net/fr/", "http://b.net/\n/fr/", "http://a.com/x",
    ]
    pages = spark.createDataFrame([(i, t, "other", None) for i, t in enumerate(texts)] + [(None, None, None, None)], SCHEMA)
    found = {r.page_id: r for r in urls.filter_urls(pages).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        host, path, rule, verdict = judged(text)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if rule else found[i].verdict in ("allow", "block")
    assert found[10].difference == found[11].difference == 0
    assert urls.filter_urls(pages.where("false")).count() == 0


def test_probabilities_are_those_of_counted_contexts(spark):
    texts = [("http://ab.com/1", True), ("http://ab.com/22", True), ("ftp://b_É", False)]
    got = {r.context: r for r in urls.smooth(urls.count_grams(spark.createDataFrame(texts, "url string, good boolean"))).collect()}
    assert len(got) * urls.COUNT == urls.CELLS
    symbol = lambda c: urls.SYMBOLS.find("0" if c.isdigit() else c.lower()) + 1
    after = {}
    for text, good in texts:
        line = [0] * urls.ORDER + [symbol(c) for c in text]
        for at in range(urls.ORDER, len(line)):
            for size in range(urls.ORDER + 1):
                after.setdefault((good, *line[at - size : at]), Counter())[line[at]] += 1

    def chance(good, context, c):
        shorter = chance(good, context[1:], c) if context else 1 / urls.COUNT
        seen = after.get((good, *context), Counter())
        return (seen[c] + max(len(seen), 1) * shorter) / (seen.total() + max(len(seen), 1))

    for text in ("http", "//b.", "zzzz", "b.com", "m/12"):
        *context, last = [symbol(c) for c in text[-4:]]
        row = got[sum(s * urls.COUNT ** (2 - i) for i, s in enumerate(context))]
        assert row.good[last] == pytest.approx(chance(True, context, last)) and row.bad[last] == pytest.approx(chance(False, context, last))
        assert math.fsum(row.good) == pytest.approx(1) and math.fsum(row.bad) == pytest.approx(1)


def test_the_model_goes_on_where_rules_end(spark):
    # Made-up addresses: what rejected ones have in common is the section, not the host.
    rows = [(i, f"http://site{i}.net/{'es' if i % 2 else 'de'}/{i}") for i in range(400)]
    rows += [(1000 + i, f"http://site{i}.com/{'news'}/{i}") for i in range(400)]
    rows += [(2000 + i, f"http://site{i}.org/{'es' if i % 2 else 'news'}/{i}") for i in range(100)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).where("page_id >= 2000").collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in found) >= 95
    assert all(r.rule is None for r in found)
