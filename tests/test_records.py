import json

from kelpie.plans import records
from kelpie.report import JobReport
from tests.conftest import assert_same_bag, duck, rows


def test_parse_record_edges(spark):
    # Made-up record lines, malformed on purpose.
    lines = spark.createDataFrame(
        [("CN\tGAME\tapp.x\t+7",), ("CN\tGAME\tapp.x\t 12",), ("CN\tGAME\tapp.x\t12 ",), ("CN\tGAME\tapp.x\t",),
         ("CN\tGAME\tapp.x\tn/a",), ("CN\tGAME\tapp.x\t123456789012345678901",), ("\tGAME\tapp.x\t5\textra",),
         ("",), ("CN GAME app.x 5",), ("CN\tGAME\tapp.x\t-3\t",)],
        "value string",
    )
    staged = {r.line: (r.country, r.num, r.reason) for r in records.parse_record_lines(lines).collect()}
    assert staged["CN\tGAME\tapp.x\t+7"] == ("CN", 7, None)
    assert staged["CN\tGAME\tapp.x\t 12"][2] == "num"
    assert staged["CN\tGAME\tapp.x\t12 "][2] == "num"
    assert staged["CN\tGAME\tapp.x\t"][2] == "fields"
    assert staged["CN\tGAME\tapp.x\tn/a"][2] == "num"
    assert staged["CN\tGAME\tapp.x\t123456789012345678901"][2] == "num"
    assert staged["\tGAME\tapp.x\t5\textra"] == ("", 5, None)
    assert staged[""][2] == "fields"
    assert staged["CN GAME app.x 5"][2] == "fields"
    assert staged["CN\tGAME\tapp.x\t-3\t"] == ("CN", -3, None)


def test_parse_records_sql(spark, sf_mid):
    report = JobReport()
    got = rows(records.parse_records(spark, sf_mid, report))
    assert_same_bag(got, duck(sf_mid, records.PARSED_RECORDS_SQL))
    bad = report.frames["rejected"].count()
    assert bad + len(got) == spark.read.parquet(f"{sf_mid}/app_lines.parquet").count()


def test_country_counts_sql(spark, sf_mid):
    assert_same_bag(rows(records.app_records_country_counts(spark, sf_mid)), duck(sf_mid, records.RECORD_COUNTRY_COUNTS_SQL))


def test_records_json_round_trip(spark, sf_mid, scratch_dir):
    out = f"{scratch_dir}/json"
    direct = rows(records.app_records_as_json(spark, sf_mid))
    back = rows(records.app_records_as_json(spark, sf_mid, output=out))
    assert_same_bag(back, direct)
    for country, gp, pkg, num, js in direct[:200]:
        assert json.loads(js) == {"country": country, "gpcategory": gp, "pkgname": pkg, "num": num}


def test_parse_json_sql(spark, sf_mid):
    assert_same_bag(rows(records.parse_app_json(spark, sf_mid)), duck(sf_mid, records.PARSED_JSON_SQL))


def test_decode_json_edges(spark):
    # Made-up JSON lines covering the decoding rules.
    lines = spark.createDataFrame(
        [('{"num": "5", "country":"US"}',), ('{"num": 1.5}',), ('{"num": 5, "ver": 2}',),
         ('{"num": 123456789012345678901}',), ('{"num":',), ('[1]',), ('  {"country":"a"}  ',),
         ('',), ('{"country": "\\u00e9"}',), ('{"country": null, "num": -4}',)],
        "value string",
    )
    got = [tuple(r) for r in records.decode_json_objects(lines, records.RECORD_SCHEMA).collect()]
    assert got == [
        ("US", None, None, None, None),
        (None, None, None, None, None),
        (None, None, None, 5, None),
        (None, None, None, None, None),
        (None, None, None, None, '{"num":'),
        (None, None, None, None, "[1]"),
        ("a", None, None, None, None),
        ("é", None, None, None, None),
        (None, None, None, -4, None),
    ]


def test_json_country_report(spark, sf_mid, scratch_dir):
    out = f"{scratch_dir}/report"
    got = rows(records.app_json_country_report(spark, sf_mid, output=out))
    assert_same_bag(got, duck(sf_mid, records.JSON_COUNTRY_REPORT_SQL))
    import glob
    assert len(glob.glob(f"{out}/part-*")) <= 2
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r[2] for r in got)


def test_word_pairs(spark, sf_mid):
    assert_same_bag(rows(records.word_pairs_report(spark, sf_mid)), duck(sf_mid, records.WORD_PAIRS_SQL))


def test_word_pairs_small(spark):
    # Made-up pair lines.
    lines = spark.createDataFrame([("a 1",), ("b 2",), ("a 3",), ("a 1 extra",), ("a  1",), (" a 1",), ("a\t1",),
                                   ("a x1",), ("a 4294967296",), ("a 007",)], "value string")
    good, bad = records.parse_word_pairs(lines)
    assert [tuple(r) for r in good.collect()] == [("a", 1), ("b", 2), ("a", 3), ("a", 1), ("a", 7)]
    assert bad.count() == 5


def test_records_by_country_name(spark, sf_mid):
    report = JobReport()
    got = rows(records.app_records_by_country_name(spark, sf_mid, report))
    assert_same_bag(got, duck(sf_mid, records.RECORDS_BY_COUNTRY_NAME_SQL))
    unmatched = report.frames["unmatched"].collect()[0][0]
    parsed = len(rows(records.parse_records(spark, sf_mid)))
    assert sum(r[2] for r in got) + unmatched == parsed


def test_repeated_key_keeps_last_value(spark):
    # Made-up payload repeating a key.
    lines = spark.createDataFrame([('{"country": "US", "country": "CN", "num": 1}',)], "value string")
    got = [tuple(r) for r in records.decode_json_objects(lines, records.RECORD_SCHEMA).collect()]
    assert got == [("CN", None, None, 1, None)]


def test_fail_on_malformed(spark):
    import pytest

    from kelpie.plans import weblog

    lines = spark.createDataFrame([("CN\tGAME\tapp\t1",), ("CN\tGAME\tapp\tx",)], "value string")
    good, _ = records.split_records(lines, on_error="fail")
    with pytest.raises(Exception, match="malformed line"):
        good.collect()
    ok, _ = records.split_records(lines.limit(1), on_error="fail")
    assert ok.count() == 1
    pairs, _ = records.parse_word_pairs(spark.createDataFrame([("a 1",), ("b",)], "value string"), on_error="fail")
    with pytest.raises(Exception, match="malformed line"):
        pairs.collect()
    log, _ = weblog.split_access_log(spark.createDataFrame([("1.1.1.1 /a/b",), ("x",)], "value string"), on_error="fail")
    with pytest.raises(Exception, match="malformed line \\(path\\)"):
        log.collect()
