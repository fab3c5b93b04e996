from pyspark.sql import functions as F

from kelpie.plans import weblog
from kelpie.report import JobReport
from tests.conftest import assert_same_bag, duck, rows


def test_parse_edges(spark):
    # Made-up log lines, malformed on purpose.
    lines = spark.createDataFrame(
        [
            ("1.1.1.1 /shop/cart?x=1 200",),
            ("1.1.1.1",),
            ("1.1.1.1 /shop",),
            ("1.1.1.1 /shop/",),
            ("",),
            ("   ",),
            ("1.1.1.1  /shop/cart",),
            (" 1.1.1.1 /shop/cart",),
            ("2.2.2.2 //p 404",),
            ("3.3.3.3 /Shop/a/b/c\r",),
            ("4.4.4.4 /x/y\r",),
            ("::1 shop/cart",),
        ],
        "value string",
    )
    staged = {r.line: (r.ip, r.app, r.page, r.reason) for r in weblog.parse_with_reason(lines).collect()}
    assert staged["1.1.1.1 /shop/cart?x=1 200"] == ("1.1.1.1", "shop", "cart?x=1", None)
    assert staged["1.1.1.1"][3] == "path"
    assert staged["1.1.1.1 /shop"][3] == "page"
    assert staged["1.1.1.1 /shop/"][3] == "page"
    assert staged[""][3] == "path"
    assert staged["   "][3] == "ip"
    assert staged["1.1.1.1  /shop/cart"][3] == "app"
    assert staged[" 1.1.1.1 /shop/cart"][3] == "app"
    assert staged["2.2.2.2 //p 404"] == ("2.2.2.2", "", "p", None)
    assert staged["3.3.3.3 /Shop/a/b/c\r"] == ("3.3.3.3", "Shop", "a", None)
    assert staged["4.4.4.4 /x/y\r"] == ("4.4.4.4", "x", "y\r", None)
    assert staged["::1 shop/cart"][3] == "page"


def test_page_views_match_sql(spark, sf_mid):
    got = rows(weblog.page_view_report(spark, sf_mid))
    assert_same_bag(got, duck(sf_mid, weblog.PAGE_VIEWS_SQL))


def test_page_view_law_and_text_output(spark, sf_mid, scratch_dir):
    report = JobReport()
    out = f"{scratch_dir}/pv"
    written = weblog.page_view_report(spark, sf_mid, output=out, report=report)
    # A second run replaces the folder instead of appending to it.
    written = weblog.page_view_report(spark, sf_mid, output=out, report=report)
    got = rows(written)
    assert_same_bag(got, duck(sf_mid, weblog.PAGE_VIEWS_SQL))
    m = report.metrics("page_views")
    total_pv = sum(r[2] for r in got)
    assert total_pv + m["malformed"] == m["lines"]
    assert m["lines"] == spark.read.parquet(f"{sf_mid}/access_lines.parquet").count()


def test_visitors_match_sql_and_json(spark, sf_mid, scratch_dir):
    out = f"{scratch_dir}/iv"
    got = rows(weblog.visitor_report(spark, sf_mid, output=out))
    assert_same_bag(got, duck(sf_mid, weblog.DISTINCT_VISITORS_SQL))
    raw = spark.read.text(out).collect()
    assert all(r.value.startswith('{"app":') for r in raw)


def test_parsed_and_quarantine(spark, sf_mid):
    parsed = rows(weblog.parse_access_log(spark, sf_mid))
    assert_same_bag(parsed, duck(sf_mid, weblog.PARSED_ACCESS_LOG_SQL))
    bad = rows(weblog.log_line_quarantine(spark, sf_mid))
    assert_same_bag(bad, duck(sf_mid, weblog.MALFORMED_ACCESS_LINES_SQL))
    total = spark.read.parquet(f"{sf_mid}/access_lines.parquet").count()
    assert len(parsed) + len(bad) == total


def test_sketches_merge(spark, sf_mid):
    from kelpie.tables import read_table

    lines = read_table(spark, sf_mid, "access_lines")
    parsed, _ = weblog.split_access_log(lines)
    halves = parsed.randomSplit([0.5, 0.5], seed=3)
    stored = weblog.visitor_sketches(halves[0]).unionByName(weblog.visitor_sketches(halves[1]))
    merged = dict(rows(weblog.merge_visitor_sketches(stored)))
    exact = dict(rows(weblog.distinct_visitors(parsed)))
    assert set(merged) == set(exact)
    for app, iv in exact.items():
        assert abs(merged[app] - iv) <= max(1, 0.05 * iv)


def test_approx_within_bound(spark, sf_mid):
    exact = dict(rows(weblog.visitor_report(spark, sf_mid)))
    est = dict(rows(weblog.approx_distinct_visitors(spark, sf_mid)))
    assert set(exact) == set(est)
    for app, iv in exact.items():
        assert abs(est[app] - iv) <= max(1, 0.05 * iv)


def test_preview(spark, sf_mid):
    got = rows(weblog.page_view_preview(spark, sf_mid))
    assert got == duck(sf_mid, weblog.PAGE_VIEW_PREVIEW_SQL)
    assert [r[0] for r in got] == list(range(1, len(got) + 1))


def test_app_traffic(spark, sf_mid):
    assert_same_bag(rows(weblog.app_traffic_report(spark, sf_mid)), duck(sf_mid, weblog.APP_TRAFFIC_SQL))


def test_visitor_days_sql(spark, sf_mid):
    assert_same_bag(rows(weblog.visitor_days(spark, sf_mid)), duck(sf_mid, weblog.VISITOR_DAYS_SQL))


def test_visitor_days_small(spark):
    # Made-up log lines: repeated visitor, a search string with a space, a line without a time.
    lines = spark.createDataFrame(
        [("1.1.1.1 /shop/a 200 5 2024-05-01T23:59:59.999Z \"ua\"",),
         ("1.1.1.1 /shop/b 200 5 2024-05-01T10:00:00.000Z \"ua\"",),
         ("2.2.2.2 /shop/q?s=a b 200 5 2024-05-02T00:00:00Z",),
         ("3.3.3.3 /shop/c 200",),
         ("4.4.4.4 /shop/d 200 5 2024-05-02T01:00:00.000Z\r",)],
        "value string")
    got = sorted(tuple(r) for r in weblog.visitors_per_day(lines).collect())
    assert got == [("shop", "2024-05-01", 1), ("shop", "2024-05-02", 2)]


def test_daily_sketches_roll_up(spark, sf_mid):
    from kelpie.tables import read_table

    dated = weblog.dated_visits(read_table(spark, sf_mid, "access_lines"))
    daily = weblog.visitor_sketches(dated, keys=("app", "day"))
    week = dict(rows(weblog.merge_visitor_sketches(daily, keys=("app",))))
    exact = dict(rows(dated.groupBy("app").agg(F.count_distinct("ip"))))
    assert set(week) == set(exact)
    for app, iv in exact.items():
        assert abs(week[app] - iv) <= max(1, 0.05 * iv)
