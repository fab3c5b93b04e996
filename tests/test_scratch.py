"""Intermediate tables go when they are no longer needed."""

import gc
import os
import time

import pytest

from kelpie.plans.words import sorted_word_count
from kelpie.scratch import saved, temporary_tables
from kelpie.session import shared_dir


def tables(spark) -> set[str]:
    folder = shared_dir(spark).removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("scratch-")}


def collect_garbage(spark) -> None:
    time.sleep(0.2)  # Spark's listeners hold the plan of a query until they have handled its end
    gc.collect()
    for _ in range(3):
        spark._jvm.System.gc()


@pytest.fixture(autouse=True)
def settled(spark):
    """Tables that earlier tests no longer read go before a test counts tables, not during it."""
    collect_garbage(spark)
    with temporary_tables():
        saved(spark.range(1))


def test_repeated_jobs_leave_no_tables(spark, sf_small):
    before, counts = tables(spark), set()
    for _ in range(3):
        with temporary_tables():
            counts.add(sorted_word_count(spark, sf_small).count())
            assert len(tables(spark)) == len(before) + 1
    assert tables(spark) == before and len(counts) == 1


def test_tables_go_once_nothing_reads_them(spark, sf_small):
    collect_garbage(spark)
    saved(spark.range(1))
    before, expected = tables(spark), sorted_word_count(spark, sf_small).collect()
    for _ in range(10):
        assert sorted_word_count(spark, sf_small).collect() == expected
        collect_garbage(spark)
    assert len(tables(spark) - before) <= 2


def test_tables_stay_while_a_result_or_a_view_reads_them(spark):
    derived = saved(spark.range(10)).where("id > 3").selectExpr("id * 2 AS x").alias("a")
    joined = derived.join(derived.alias("b"), "x").groupBy().count()
    saved(spark.range(7)).where("id > 1").createOrReplaceTempView("kept_rows")
    cached = saved(spark.range(6)).where("id > 2").persist()
    del derived
    for _ in range(3):
        collect_garbage(spark)
        saved(spark.range(1))
    assert joined.first()[0] == 6 and spark.table("kept_rows").count() == 5 and cached.count() == 3
    cached.unpersist()
    spark.catalog.dropTempView("kept_rows")


def test_kept_and_replaced_tables(spark):
    before = tables(spark)
    with temporary_tables():
        with temporary_tables() as keep:
            first = saved(spark.range(5))
            kept = keep(first.where("id > 1"))
        assert kept.count() == 3 and len(tables(spark) - before) == 1
        kept = keep_latest(kept)
        assert kept.count() == 2 and len(tables(spark) - before) == 1
    assert tables(spark) == before


def keep_latest(table):
    return saved(table.where("id > 2"), instead_of=table)


def test_failed_writes_leave_nothing(spark):
    before = tables(spark)
    with pytest.raises(Exception, match="made to fail"), temporary_tables():
        saved(spark.range(3).selectExpr("raise_error('made to fail') AS x"))
    assert tables(spark) == before
