"""The split helpers and the access-log parser against brute-force Python versions."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from kelpie.functions.text import nth_piece, piece_count, split_fields
from kelpie.plans import weblog

ALPHABET = ["a", "b", " ", "/", "\t", ",", "\r", "é", "\n"]


def java_split(s: str, sep: str) -> list[str]:
    """Pieces between separators with trailing empty pieces dropped; '' gives ['']."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_parse(line: str):
    parts = java_split(line, " ")
    if len(parts) < 1:
        return None, "ip"
    if len(parts) < 2:
        return None, "path"
    segs = java_split(parts[1], "/")
    if len(segs) < 2:
        return None, "app"
    if len(segs) < 3:
        return None, "page"
    return (parts[0], segs[1], segs[2]), None


def _random_lines(n: int, seed: int) -> list[str]:
    # Random made-up lines over separators, carriage returns and non-ASCII text.
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def _check_split(spark, lines, sep):
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    cols = [split_fields("s", sep).alias("arr"), piece_count("s", sep).alias("n")]
    cols += [nth_piece("s", sep, i).alias(f"p{i}") for i in range(1, 5)]
    for r in df.select("s", *cols).collect():
        expected = java_split(r.s, sep)
        assert r.arr == expected, repr(r.s)
        assert r.n == len(expected), repr(r.s)
        assert [r.p1, r.p2, r.p3, r.p4] == [expected[i] if i < len(expected) else None for i in range(4)], repr(r.s)


def test_split_helpers_match_brute_force(spark):
    lines = _random_lines(3000, 11)
    for sep in [" ", "/", "\t", ","]:
        _check_split(spark, lines, sep)


def test_access_parse_matches_brute_force(spark):
    lines = _random_lines(3000, 23) + ["1.1.1.1 /a/b c", " /a/b", "x //p", "x /a//c", "x /a/b/", "x a/b/c"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {}
    for r in weblog.parse_with_reason(df).collect():
        got[r.line] = ((r.ip, r.app, r.page) if r.reason is None else None, r.reason)
    for line in lines:
        assert got[line] == brute_parse(line), repr(line)
    parsed, rejected = weblog.split_access_log(df)
    assert parsed.count() + rejected.count() == len(lines)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=10), min_size=1, max_size=40))
def test_split_property(spark, lines):
    _check_split(spark, lines, " ")


def _strict(text, bits):
    import re as _re

    if text is None or not _re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def test_strict_integers_match_brute_force(spark):
    from kelpie.functions.text import strict_int, strict_long

    rng = random.Random(5)
    pieces = ["", "+", "-", "0", "7", "007", " ", "\t", "x", "1.5", "\n",
              "2147483647", "2147483648", "-2147483648", "-2147483649",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808", "99999999999999999999"]
    texts = [None] + pieces + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 3))) for _ in range(1500)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", strict_int("s").alias("i"), strict_long("s").alias("l")).collect():
        assert r.i == _strict(r.s, 32), repr(r.s)
        assert r.l == _strict(r.s, 64), repr(r.s)


def _decode(line):
    import json as _json

    def reject(_):
        raise ValueError("not JSON")

    try:
        obj = _json.loads(line, parse_constant=reject)
    except ValueError:
        return (None, None, True)
    if not isinstance(obj, dict):
        return (None, None, True)
    country = obj.get("country")
    if isinstance(country, bool):
        country = "true" if country else "false"
    elif country is not None and not isinstance(country, str):
        country = None if isinstance(country, (dict, list)) else str(country)
    num = obj.get("num")
    ok = isinstance(num, int) and not isinstance(num, bool) and -(2 ** 63) <= num < 2 ** 63
    return (country, num if ok else None, False)


def test_json_decoding_matches_brute_force(spark):
    from kelpie.plans.records import decode_json_objects

    rng = random.Random(9)
    # Made-up record lines, cut and altered at random.
    bases = ['{"country": "CN", "num": 12}', '{"num": "5", "country": "é"}', '{"country": null, "num": -3}',
             '{"num": 1.5}', '{"num": 99999999999999999999}', '[1, 2]', '{"country": "\\u00e9", "num": 0}',
             '  {"num": 7}  ', '{"country": 5}', '"text"', '{}', '{"num": 1e3}']
    lines = []
    for _ in range(800):
        base = rng.choice(bases)
        cut = rng.random()
        if cut < 0.2:
            base = base[: rng.randint(0, len(base))]
        elif cut < 0.3:
            base = base + rng.choice(["}", " ", "x", ","])
        lines.append(base)
    lines = [x for x in lines if x != ""]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = decode_json_objects(df, "country STRING, num BIGINT").collect()
    for line, r in zip(lines, got):
        country, num, corrupt = _decode(line)
        assert (r.country, r.num, r.corrupt_record is not None) == (country, num, corrupt), repr(line)


def test_blank_matches_brute_force(spark):
    from kelpie.functions.text import blank, normalize_nulls

    rng = random.Random(13)
    chars = ["\x00", "\x1f", " ", "\t", "\n", "\r", "\x7f", " ", "a", "n", "u", "l"]
    texts = [None, "", "null", "NULL"] + ["".join(rng.choice(chars) for _ in range(rng.randint(0, 4))) for _ in range(1500)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", blank("s").alias("b"), normalize_nulls("s").alias("n")).collect():
        assert r.b == (r.s is None or all(ord(c) <= 0x20 for c in r.s)), repr(r.s)
        assert r.n == (None if r.s in (None, "", "null") else r.s), repr(r.s)


def _tuple_reports(lines):
    def parse(body):
        parts = java_split(body, ",")
        if len(parts) < 2:
            return None
        num = _strict(parts[1], 32)
        return None if num is None else (parts[0], num)

    def order(rows, text):
        # word descending (code points), then num ascending, then the text ascending
        rows = sorted(rows, key=lambda r: r[text])
        rows = sorted(rows, key=lambda r: r[2])
        return sorted(rows, key=lambda r: [-ord(c) for c in r[1]] + [float("inf")])

    strict, loose = [], []
    for line in lines:
        body = line[1:-1] if len(line) >= 2 else ""
        if line.startswith("(") and line.endswith(")") and parse(body):
            strict.append((line, *parse(body)))
        if "(" in line and ")" in line and parse(body):
            loose.append((body, *parse(body)))
    return order(strict, 0), order(loose, 0)


def test_tuple_sorts_match_brute_force(spark, tmp_path):
    from kelpie.plans import words

    rng = random.Random(21)
    # Made-up tuple lines.
    bits = ["(", ")", ",", "a", "b", "B", "é", "1", "0", "-", "+", " ", "x"]
    lines = ["".join(rng.choice(bits) for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    lines += ["(a,1)"] * 3 + ["(b,10)", "(b,9)", "x(c,1)", "(a,2147483648)"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(str(tmp_path / "tuple_lines.parquet"))
    strict, loose = _tuple_reports(lines)
    got_strict = sorted(words.secondary_sort_report(spark, str(tmp_path)).collect(), key=lambda r: r.pos)
    got_loose = sorted(words.secondary_sort_loose_report(spark, str(tmp_path)).collect(), key=lambda r: r.pos)
    assert [r.pos for r in got_strict] == list(range(1, len(strict) + 1))
    assert [(r.line, r.word, r.num) for r in got_strict] == strict
    assert [(r.body, r.word, r.num) for r in got_loose] == loose


def test_parity_route_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from kelpie.plans.messages import parity_route

    rng = random.Random(31)
    # Made-up record names.
    bits = ["a", "_", "1", "2", "-", "+", "0", " ", "9", "x"]
    texts = [None, "", "_", "a_", "a_-3", "a_12_19", "a_2147483648"] + [
        "".join(rng.choice(bits) for _ in range(rng.randint(1, 8))) for _ in range(1500)]
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    for r in df.select("data", parity_route(F.col("data")).alias("p")).collect():
        if r.data is None:
            expected = None
        else:
            parts = java_split(r.data, "_")
            n = _strict(parts[1], 32) if len(parts) >= 2 else None
            expected = None if n is None else n % 2
        assert r.p == expected, repr(r.data)
