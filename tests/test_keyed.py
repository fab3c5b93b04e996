from pyspark.sql import functions as F

from kelpie.operators.aggregates import global_sum
from kelpie.operators.joins import cogroup, keep_listed
from kelpie.plans import keyed
from kelpie.report import JobReport
from tests.conftest import assert_same_bag, duck, rows


def test_small_values(spark, sf_mid):
    assert_same_bag(rows(keyed.small_value_filter(spark, sf_mid)), duck(sf_mid, keyed.SMALL_VALUES_SQL))


def test_value_total(spark, sf_mid):
    assert rows(keyed.count_value_sum(spark, sf_mid)) == duck(sf_mid, keyed.VALUE_TOTAL_SQL)


def test_global_sum_empty_is_zero(spark):
    empty = spark.createDataFrame([], "v int")
    assert global_sum(empty, "v").collect()[0].total == 0
    six = spark.range(1, 7).select(F.col("id").cast("int").alias("v"))
    assert global_sum(six, "v").collect()[0].total == 21


def test_listed_keys_counted(spark, sf_mid):
    report = JobReport()
    got = rows(keyed.listed_key_filter(spark, sf_mid, report))
    assert_same_bag(got, duck(sf_mid, keyed.LISTED_KEYS_SQL))
    assert report.metrics("kept")["rows"] == len(got)


def test_keep_listed_small(spark):
    df = spark.range(1, 9).select(F.col("id").alias("k"))
    keys = spark.createDataFrame([(1,), (5,), (8,), (8,), (None,)], "k long")
    assert sorted(r.k for r in keep_listed(df, keys, "k").collect()) == [1, 5, 8]


def test_partition_map_increment(spark, sf_mid):
    got = keyed.partition_map_increment(spark, sf_mid, partitions=3)
    tagged = got.select("k", "v", "part_no", F.spark_partition_id().alias("actual")).collect()
    assert_same_bag([(r.k, r.v) for r in tagged], duck(sf_mid, keyed.INCREMENTED_VALUES_SQL))
    assert all(r.part_no == r.actual for r in tagged)
    assert {r.part_no for r in tagged} <= {0, 1, 2}


def test_partition_map_small(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 11)], "k string, v int").repartition(1)
    got = keyed.map_partitions(df, keyed._add_one_tagged, "k string, v int, part_no int", 2).collect()
    assert sorted(r.v for r in got) == list(range(2, 12))
    assert {r.part_no for r in got} == {0, 1}


def test_cogroup_matches_sql(spark, sf_mid):
    assert_same_bag(rows(keyed.cogroup_keys(spark, sf_mid)), duck(sf_mid, keyed.COGROUPED_KEYS_SQL))


def test_cogroup_small(spark):
    left = spark.createDataFrame([("id01", "aa"), ("id02", "bb"), ("id03", "cc"), (None, "n"), ("id01", None)], "k string, v string")
    right = spark.createDataFrame([("id01", 10), ("id03", 13), ("id04", 14), (None, 1)], "k string, v int")
    got = {r.k: (r.names, r.counts) for r in cogroup(left, right, "k", "v", "v", "names", "counts").collect()}
    assert got == {
        "id01": ([None, "aa"], [10]),
        "id02": (["bb"], []),
        "id03": (["cc"], [13]),
        "id04": ([], [14]),
        None: (["n"], [1]),
    }


def test_partition_map_contiguous_ranges(spark):
    from kelpie.sources.files import collection_source

    nums = collection_source(spark, lo=1, hi=10, partitions=2).select(F.lit("n").alias("k"), F.col("value").cast("int").alias("v"))
    got = keyed.map_partitions(nums, keyed._add_one_tagged, "k string, v int, part_no int").collect()
    assert sorted(r.v for r in got if r.part_no == 0) == [2, 3, 4, 5, 6]
    assert sorted(r.v for r in got if r.part_no == 1) == [7, 8, 9, 10, 11]


def test_cached_count_small(spark):
    from kelpie.operators.aggregates import cached_count, tokenize

    lines = spark.createDataFrame([("a b c a e",)], "value string")
    assert cached_count(tokenize(lines, " ")) == (5, 5)
