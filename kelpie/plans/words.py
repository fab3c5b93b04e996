"""Word counts, ordered word reports, routing and '(word,num)' sorts.

Tokens come from splitting a line on one separator character: empty
tokens at the end are dropped, leading and inner empty tokens kept, an
empty line gives one empty token and a line of separators none.  Tokens
are never trimmed, case-folded or Unicode-normalised.  Strings order by
Unicode code point (Spark compares UTF-8 bytes, which is the same order).

Scale notes: counts use partial aggregation, so the very frequent tokens
are combined inside every task before the shuffle.  Global positions use
a range-partitioned sort plus per-partition offsets, never a window over
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions.text import nth_piece, piece_count, strict_int
from kelpie.operators.aggregates import cached_count, tokenize, word_count
from kelpie.operators.ordering import (
    route_to_partitions,
    threshold_route,
    with_global_position,
)
from kelpie.plans.duck import COMMA, SPACE, TAB, signed_digits_sql, split_sql
from kelpie.report import JobReport
from kelpie.sources.files import ensure_partitions, tuple_text_sink
from kelpie.tables import read_table

# Words sorting after this pivot go to output partition 0, the rest to 1.
ROUTE_PIVOT = "h"


def _lines(spark: SparkSession, data_dir: str, min_partitions: int | None = None) -> DataFrame:
    return ensure_partitions(read_table(spark, data_dir, "word_lines").select("value"), min_partitions)


def word_count_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tab-separated token counts; written as '(word,count)' lines to ``output``."""
    counts = word_count(_lines(spark, data_dir), "\t")
    if output is not None:
        tuple_text_sink(counts, output, "word", "cnt")
    return counts


def sorted_word_count(spark: SparkSession, data_dir: str, min_partitions: int = 10) -> DataFrame:
    """Space-separated word counts numbered by ``pos`` in ascending word order."""
    counts = word_count(_lines(spark, data_dir, min_partitions), " ")
    return with_global_position(counts, [F.col("word").asc()]).select("pos", "word", "cnt")


def routed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = word_count(_lines(spark, data_dir), " ")
    return counts.withColumn("part_no", threshold_route(F.col("word"), ROUTE_PIVOT))


def sorted_routed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts placed in exactly two partitions by comparison with 'h', sorted within each."""
    return route_to_partitions(routed_word_counts(spark, data_dir), "part_no", 2, ["word"])


def routed_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed partition: distinct words, their occurrences, smallest and largest word."""
    return routed_word_counts(spark, data_dir).groupBy("part_no").agg(
        F.count(F.lit(1)).alias("words"), F.sum("cnt").cast("bigint").alias("occurrences"),
        F.min("word").alias("min_word"), F.max("word").alias("max_word"),
    )


def cached_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cached (word, 1) pairs twice; one row ``first_count, second_count``."""
    pairs = tokenize(_lines(spark, data_dir), " ").select("word", F.lit(1).alias("one"))
    first, second = cached_count(pairs)
    return spark.createDataFrame([(first, second)], "first_count BIGINT, second_count BIGINT")


def filter_enclosed(lines: DataFrame, strict: bool, column: str = "value") -> DataFrame:
    """Lines enclosed in parentheses.

    Strict: starting with '(' and ending with ')'.  Loose: containing both
    characters anywhere.
    """
    v = F.col(column)
    keep = (v.startswith("(") & v.endswith(")")) if strict else (v.contains("(") & v.contains(")"))
    return lines.where(keep)


def parse_tuple_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``line, body, word, num, _ok`` of '(word,num)' lines.

    ``body`` drops the first and last character, whatever they are; it is
    split on ',' (trailing empty pieces dropped): piece 1 is the word, piece
    2 the number, which must be an optional sign and digits within 32 bits.
    ``_ok`` is false for lines failing that.
    """
    v = F.col(column)
    body = v.substr(F.lit(2), F.length(v) - 2)
    staged = lines.select(v.alias("line"), body.alias("body"))
    b = F.col("body")
    num = strict_int(nth_piece(b, ",", 2))
    return staged.select("line", "body", nth_piece(b, ",", 1).alias("word"), num.alias("num"),
                         ((piece_count(b, ",") >= 2) & num.isNotNull()).alias("_ok"))


def _tuple_rows(lines: DataFrame, strict: bool, report: JobReport | None, name: str) -> DataFrame:
    staged = parse_tuple_lines(filter_enclosed(lines, strict))
    if report is not None:
        # A separate aggregate rather than an observation: the range sort
        # that follows samples its input in an extra job, which would count
        # observed rows twice.
        report.frame(name, staged.agg(F.count(F.lit(1)).alias("kept"),
                                      F.count_if(~F.col("_ok")).alias("malformed")))
    return staged.where("_ok")


def secondary_sort_report(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """'(word,num)' lines ordered by word descending, then num and line ascending."""
    rows = _tuple_rows(read_table(spark, data_dir, "tuple_lines"), True, report, "tuples")
    order = [F.col("word").desc(), F.col("num").asc(), F.col("line").asc()]
    return with_global_position(rows.select("line", "word", "num"), order).select("pos", "line", "word", "num")


def secondary_sort_loose_report(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """Lines containing both parentheses, outer characters stripped, in the same order."""
    rows = _tuple_rows(read_table(spark, data_dir, "tuple_lines"), False, report, "tuples")
    order = [F.col("word").desc(), F.col("num").asc(), F.col("body").asc()]
    return with_global_position(rows.select("body", "word", "num"), order).select("pos", "body", "word", "num")


# ------------------------------------------------------- DuckDB statements


def _word_counts_sql(sep: str) -> str:
    return f"""
WITH tokens AS (SELECT unnest({split_sql('value', sep)}) AS word FROM word_lines)
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"""


TAB_WORD_COUNTS_SQL = _word_counts_sql(TAB)

SORTED_WORD_COUNTS_SQL = f"""
WITH tokens AS (SELECT unnest({split_sql('value', SPACE)}) AS word FROM word_lines),
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS pos, word, cnt FROM counts"""

ROUTED_WORD_COUNTS_SQL = f"""
WITH tokens AS (SELECT unnest({split_sql('value', SPACE)}) AS word FROM word_lines)
SELECT word, CAST(count(*) AS BIGINT) AS cnt, CAST(CASE WHEN word > 'h' THEN 0 ELSE 1 END AS INTEGER) AS part_no
FROM tokens GROUP BY word"""

ROUTED_PROFILE_SQL = f"""
WITH tokens AS (SELECT unnest({split_sql('value', SPACE)}) AS word FROM word_lines),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT CAST(CASE WHEN word > 'h' THEN 0 ELSE 1 END AS INTEGER) AS part_no,
       CAST(count(*) AS BIGINT) AS words, CAST(sum(cnt) AS BIGINT) AS occurrences,
       min(word) AS min_word, max(word) AS max_word
FROM counts GROUP BY 1"""

CACHED_TOKEN_COUNT_SQL = f"""
WITH tokens AS (SELECT unnest({split_sql('value', SPACE)}) AS word FROM word_lines)
SELECT CAST(count(*) AS BIGINT) AS first_count, CAST(count(*) AS BIGINT) AS second_count FROM tokens"""

_TUPLES_CTE = f"""
WITH kept AS (
    SELECT value AS line, substr(value, 2, length(value) - 2) AS body FROM tuple_lines WHERE {{keep}}
), typed AS (
    SELECT line, body, p[1] AS word,
           CASE WHEN {signed_digits_sql('p[2]')} THEN TRY_CAST(p[2] AS INTEGER) END AS num, len(p) AS n
    FROM (SELECT line, body, {split_sql('body', COMMA)} AS p FROM kept)
), good AS (SELECT * FROM typed WHERE n >= 2 AND num IS NOT NULL)"""

SECONDARY_SORT_SQL = _TUPLES_CTE.format(keep="starts_with(value, '(') AND suffix(value, ')')") + """
SELECT CAST(row_number() OVER (ORDER BY word DESC, num ASC, line ASC) AS BIGINT) AS pos, line, word, num FROM good"""

SECONDARY_SORT_LOOSE_SQL = _TUPLES_CTE.format(keep="contains(value, '(') AND contains(value, ')')") + """
SELECT CAST(row_number() OVER (ORDER BY word DESC, num ASC, body ASC) AS BIGINT) AS pos, body, word, num FROM good"""
