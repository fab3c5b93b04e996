"""Counting operators: tokens, groups, sums and counted filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.functions.text import split_fields
from kelpie.report import JobReport, observe_into


def tokenize(lines: DataFrame, sep: str, column: str = "value", name: str = "word") -> DataFrame:
    """One row per token of each line split on ``sep`` (trailing empties dropped).

    Leading and inner empty tokens are kept; a line made only of
    separators gives none; an empty line gives one empty token; a null
    line gives none.
    """
    return lines.select(F.explode(split_fields(F.col(column), sep)).alias(name))


def word_count(lines: DataFrame, sep: str = " ", column: str = "value") -> DataFrame:
    """``word, cnt``: occurrences of each token; partial counts before the shuffle."""
    return tokenize(lines, sep, column).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def group_count(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per group; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sql_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def global_sum(df: DataFrame, column: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of non-null values, 0 for no values."""
    return df.agg(F.coalesce(F.sum(F.col(column).cast("bigint")), F.lit(0).cast("bigint")).alias(name))


def filter_count(df: DataFrame, condition, report: JobReport | None, name: str = "kept") -> DataFrame:
    """Rows passing ``condition``; their number is observed in the same pass."""
    kept = df.where(condition)
    return observe_into(kept, report, name, F.count(F.lit(1)).alias("rows"))


def cached_count(df: DataFrame) -> tuple[int, int]:
    """Count a dataset twice from one cached copy, then release the cache."""
    df = df.persist()
    try:
        first = df.count()
        second = df.count()
    finally:
        df.unpersist()
    return first, second
