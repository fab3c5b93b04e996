from pyspark.sql import functions as F

from kelpie.functions.text import split_fields
from kelpie.operators.ordering import with_global_position
from kelpie.plans import words
from kelpie.report import JobReport
from tests.conftest import assert_same_bag, duck, rows


def test_split_edges(spark):
    df = spark.createDataFrame([("a,,b",), (",a",), ("a,b,,",), ("",), (",",), (None,)], "s string")
    got = [r.p for r in df.select(split_fields("s", ",").alias("p")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], None]


def test_tab_word_counts(spark, sf_mid, scratch_dir):
    out = f"{scratch_dir}/wc"
    got = rows(words.word_count_text(spark, sf_mid, output=out))
    assert_same_bag(got, duck(sf_mid, words.TAB_WORD_COUNTS_SQL))
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == len(got)
    assert all(line.startswith("(") and line.endswith(")") for line in lines)


def test_sorted_word_count(spark, sf_mid):
    got = rows(words.sorted_word_count(spark, sf_mid))
    expected = duck(sf_mid, words.SORTED_WORD_COUNTS_SQL)
    assert sorted(got) == sorted(expected)


def test_global_position_small(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", "d", "c", "a", "e"] * 3], "w string").repartition(4)
    got = with_global_position(df, [F.col("w").asc()]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 19))
    assert [r.w for r in got] == sorted(["b", "a", "d", "c", "a", "e"] * 3)


def test_routed(spark, sf_mid):
    routed = words.sorted_routed_word_count(spark, sf_mid)
    assert routed.rdd.getNumPartitions() == 2
    tagged = routed.select("*", F.spark_partition_id().alias("actual")).collect()
    assert all(r.part_no == r.actual for r in tagged)
    assert_same_bag([(r.word, r.cnt, r.part_no) for r in tagged], duck(sf_mid, words.ROUTED_WORD_COUNTS_SQL))
    for p in (0, 1):
        ws = [r.word for r in tagged if r.actual == p]
        assert ws == sorted(ws)


def test_route_small(spark):
    df = spark.createDataFrame([(w,) for w in ["a", "h", "ha", "z", "Z", ""]], "word string")
    df = df.withColumn("part_no", words.threshold_route(F.col("word"), "h"))
    got = words.route_to_partitions(df, "part_no", 2, ["word"]).select("word", F.spark_partition_id().alias("p")).collect()
    assert [(r.word, r.p) for r in got if r.p == 0] == [("ha", 0), ("z", 0)]
    assert [r.word for r in got if r.p == 1] == ["", "Z", "a", "h"]


def test_profile(spark, sf_mid):
    assert_same_bag(rows(words.routed_partition_profile(spark, sf_mid)), duck(sf_mid, words.ROUTED_PROFILE_SQL))


def test_cached_count(spark, sf_mid):
    assert rows(words.cached_token_count(spark, sf_mid)) == duck(sf_mid, words.CACHED_TOKEN_COUNT_SQL)


def test_secondary_sorts(spark, sf_mid):
    report = JobReport()
    got = rows(words.secondary_sort_report(spark, sf_mid, report))
    assert_same_bag(got, duck(sf_mid, words.SECONDARY_SORT_SQL))
    assert report.frames["tuples"].collect()[0].malformed >= 1
    loose = rows(words.secondary_sort_loose_report(spark, sf_mid))
    assert_same_bag(loose, duck(sf_mid, words.SECONDARY_SORT_LOOSE_SQL))


def test_secondary_small(spark, tmp_path):
    lines = spark.createDataFrame([("(a,2)",), ("(b,10)",), ("(b,9)",), ("junk",), ("x(c,1)",)], "value string")
    lines.write.parquet(str(tmp_path / "tuple_lines.parquet"))
    strict = [(r.pos, r.line) for r in words.secondary_sort_report(spark, str(tmp_path)).collect()]
    assert sorted(strict) == [(1, "(b,9)"), (2, "(b,10)"), (3, "(a,2)")]
    loose = [(r.pos, r.body) for r in words.secondary_sort_loose_report(spark, str(tmp_path)).collect()]
    assert sorted(loose) == [(1, "b,9"), (2, "b,10"), (3, "a,2"), (4, "(c,1")]


def test_global_position_hot_key_spreads(spark):
    # One key holding most rows still gets numbered 1..n and is split over partitions.
    df = spark.range(0, 4000).select(F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise(F.lit("hot")).alias("w"))
    df = df.repartition(8)
    # Small test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_global_position(df, [F.col("w").asc()])
        tagged = got.select("pos", "w", F.spark_partition_id().alias("p")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.pos for r in tagged) == list(range(1, 4001))
    assert len({r.p for r in tagged if r.w == "hot"}) > 1
    by_pos = sorted(tagged, key=lambda r: r.pos)
    assert [r.w for r in by_pos] == sorted(r.w for r in tagged)


def test_tuple_malformed_cases(spark, tmp_path):
    lines = spark.createDataFrame([("(a, 1)",), ("(a)",), ("(a,2147483648)",), ("(a,01)",), ("(a,1,)",), ("(,3)",)], "value string")
    lines.write.parquet(str(tmp_path / "tuple_lines.parquet"))
    report = JobReport()
    got = [(r.pos, r.line, r.word, r.num) for r in words.secondary_sort_report(spark, str(tmp_path), report).collect()]
    assert sorted(got) == [(1, "(a,01)", "a", 1), (2, "(a,1,)", "a", 1), (3, "(,3)", "", 3)]
    assert report.frames["tuples"].collect()[0].malformed == 3


def test_tuple_lines_round_trip(spark, scratch_dir):
    from kelpie.sources.files import tuple_text_sink

    pairs = spark.createDataFrame([("a", 2), ("bb", 10), ("", 3), ("é", 1)], "word string, cnt long")
    out = f"{scratch_dir}/tuples"
    tuple_text_sink(pairs, out, "word", "cnt")
    back = words.parse_tuple_lines(words.filter_enclosed(spark.read.text(out), strict=True)).where("_ok")
    assert sorted((r.word, r.num) for r in back.collect()) == sorted([("a", 2), ("bb", 10), ("", 3), ("é", 1)])
