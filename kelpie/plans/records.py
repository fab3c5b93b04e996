"""App records: tab-separated lines, JSON Lines, and 'word number' pairs.

A tab-separated record line holds ``COUNTRY, GPCATEGORY, PKGNAME, NUM``
(pieces beyond four are ignored, trailing empty pieces dropped).  ``NUM``
must be an optional sign and ASCII digits within signed 64 bits.  Strings
are kept byte for byte.  Malformed lines are set aside with a reason.

JSON records are decoded through Spark's variant type so that a JSON
integer can be told from a string or a fraction: only a JSON integer
within 64 bits becomes ``num``; a line that is not a JSON object is kept
whole in the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelpie.functions.json import with_json_fields
from kelpie.functions.text import fail_if_malformed, format_rows, nth_piece, piece_count, strict_int, strict_long
from kelpie.operators.aggregates import group_count, sql_view
from kelpie.plans.duck import SPACE, TAB, signed_digits_sql, split_sql
from kelpie.plans.enrichment import build_dictionary
from kelpie.report import JobReport
from kelpie.sources.files import coalesce_output, print_lines, text_sink
from kelpie.tables import read_table

RECORD_SCHEMA = "country STRING, gpcategory STRING, pkgname STRING, num BIGINT"
RECORD_COLUMNS = ["country", "gpcategory", "pkgname", "num"]


def parse_record_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Records plus ``line`` and ``reason`` ('fields' or 'num'; null when well formed)."""
    line = F.col(column)
    num = strict_long(nth_piece(line, "\t", 4))
    return lines.select(
        line.alias("line"),
        nth_piece(line, "\t", 1).alias("country"),
        nth_piece(line, "\t", 2).alias("gpcategory"),
        nth_piece(line, "\t", 3).alias("pkgname"),
        num.alias("num"),
        F.when(piece_count(line, "\t") < 4, F.lit("fields")).when(num.isNull(), F.lit("num")).alias("reason"),
    )


def split_records(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed records and malformed ``line, reason`` rows.

    ``on_error="fail"`` makes the records side stop the job at the first
    malformed line instead of leaving it out.
    """
    staged = parse_record_lines(lines)
    keep = fail_if_malformed(F.col("reason"), F.col("line")) if on_error == "fail" else F.col("reason").isNull()
    good = staged.where(keep).select(*RECORD_COLUMNS)
    bad = staged.where(F.col("reason").isNotNull()).select("line", "reason")
    return good, bad


def decode_json_objects(lines: DataFrame, schema: StructType | str, column: str = "value",
                        corrupt_column: str = "corrupt_record") -> DataFrame:
    """Decode JSON Lines into ``schema`` columns plus a corrupt-record column.

    Empty lines are skipped.  Key order and surrounding blanks do not
    matter; missing keys and JSON null give null.  Integral fields keep
    only JSON integers within their range; string fields take the text of
    the value.  A line that is not a JSON object yields nulls and is kept
    in ``corrupt_column``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    src = lines.where(F.col(column) != F.lit(""))
    decoded = with_json_fields(src, column, schema)
    return decoded.select(
        *[f.name for f in schema.fields],
        F.when(~F.col("_is_object"), F.col(column)).alias(corrupt_column),
    )


# ---------------------------------------------------------------- jobs


def parse_records(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """Typed app records; malformed lines go to ``report.frames['rejected']``."""
    good, bad = split_records(read_table(spark, data_dir, "app_lines"))
    if report is not None:
        report.frame("rejected", bad)
    return good


def app_records_country_counts(spark: SparkSession, data_dir: str, report: JobReport | None = None,
                               view: str = "app_records") -> DataFrame:
    """Records per country, counted in SQL over the typed records exposed as a view."""
    good, bad = split_records(read_table(spark, data_dir, "app_lines"))
    if report is not None:
        report.frame("rejected", bad)
    return sql_view(good, view, f"SELECT country, count(*) AS cnt FROM {view} GROUP BY country")


def records_as_json(records: DataFrame) -> DataFrame:
    """Records with ``json``: one object with keys country, gpcategory, pkgname, num."""
    return records.select(*RECORD_COLUMNS, F.to_json(F.struct(*RECORD_COLUMNS)).alias("json"))


def app_records_as_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parsed records rendered as JSON; written as JSON Lines to ``output``."""
    good, _ = split_records(read_table(spark, data_dir, "app_lines"))
    rendered = records_as_json(good)
    if output is None:
        return rendered
    text_sink(rendered.select("json"), output)
    back = decode_json_objects(spark.read.text(output), RECORD_SCHEMA)
    return records_as_json(back.select(*RECORD_COLUMNS))


def parse_app_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON Lines records with the supplied schema and a ``corrupt_record`` column."""
    return decode_json_objects(read_table(spark, data_dir, "app_json"), RECORD_SCHEMA)


def json_country_counts(decoded: DataFrame) -> DataFrame:
    counts = group_count(decoded, ["country"])
    return counts.select("country", "cnt", format_rows("%s == %d", "country", "cnt").alias("line"))


def app_json_country_report(spark: SparkSession, data_dir: str, output: str | None = None,
                            files: int = 2) -> DataFrame:
    """Records per country from JSON Lines, written as 'country == count' lines.

    The (country-sized) result is redistributed into at most ``files``
    partitions before the write, so the output folder holds at most that
    many files while the aggregation itself stays parallel.
    """
    decoded = decode_json_objects(read_table(spark, data_dir, "app_json"), "country STRING")
    report = json_country_counts(decoded)
    if output is None:
        return report
    text_sink(coalesce_output(report.select("line"), files, shuffle=True), output)
    return report


def parse_word_pairs(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """'word number' lines to ``word, num INT`` and malformed ``line, reason``.

    ``on_error="fail"`` stops the job at the first malformed line instead.
    """
    line = F.col("value")
    num = strict_int(nth_piece(line, " ", 2))
    staged = lines.select(
        line.alias("line"), nth_piece(line, " ", 1).alias("word"), num.alias("num"),
        F.when(piece_count(line, " ") < 2, F.lit("fields")).when(num.isNull(), F.lit("num")).alias("reason"),
    )
    keep = fail_if_malformed(F.col("reason"), F.col("line")) if on_error == "fail" else F.col("reason").isNull()
    good = staged.where(keep).select("word", "num")
    bad = staged.where(F.col("reason").isNotNull()).select("line", "reason")
    return good, bad


def word_pairs_report(spark: SparkSession, data_dir: str, show: bool = True,
                      report: JobReport | None = None) -> DataFrame:
    """Typed word pairs rendered as 'word<TAB>number' lines."""
    good, bad = parse_word_pairs(read_table(spark, data_dir, "pair_lines"))
    if report is not None:
        report.frame("rejected", bad)
    rendered = good.select("word", "num", format_rows("%s\t%d", "word", "num").alias("line"))
    if show:
        rendered.printSchema()
        print_lines(rendered.select("line"))
    return rendered


def app_records_by_country_name(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """``code, country, records``: parsed records per dictionary code, named.

    ``report.frames['unmatched']`` holds the number of parsed records whose
    country is not in the dictionary.
    """
    good, _ = split_records(read_table(spark, data_dir, "app_lines"))
    per_code = good.groupBy(F.col("country").alias("code")).agg(F.count(F.lit(1)).alias("records"))
    dictionary = build_dictionary(read_table(spark, data_dir, "country_codes"))
    joined = per_code.join(dictionary.select("code", F.col("name").alias("country")), "code", "left")
    if report is not None:
        report.frame("unmatched", joined.where(F.col("country").isNull())
                     .agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("unmatched")))
    return joined.where(F.col("country").isNotNull()).select("code", "country", "records")


def top_packages_by_country(spark: SparkSession, data_dir: str, n: int = 10, report: JobReport | None = None) -> DataFrame:
    """The ``n`` packages with the largest total number in each country, ties in order of their names.

    Malformed lines go to ``report.frames['rejected']``.
    """
    good, bad = split_records(read_table(spark, data_dir, "app_lines"))
    if report is not None:
        report.frame("rejected", bad)
    totals = good.groupBy("country", "pkgname").agg(F.sum(F.col("num").cast("decimal(19,0)")).cast("decimal(38,0)").alias("total"))
    order = Window.partitionBy("country").orderBy(F.desc("total"), "pkgname")
    ranked = totals.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= n)
    return ranked.select("country", "rn", "pkgname", "total")


def feed_difference(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Records that one of two feeds holds more often than the other, with ``in_lines`` and ``in_json``, how often."""
    sides = (("in_lines", lines), ("in_json", objects))
    tagged = [
        records.select(*RECORD_COLUMNS, *(F.lit(int(side == name)).cast("long").alias(name) for name, _ in sides))
        for side, records in sides
    ]
    counts = tagged[0].unionByName(tagged[1]).groupBy(*RECORD_COLUMNS).agg(*(F.sum(name).alias(name) for name, _ in sides))
    return counts.where("in_lines != in_json")


def app_feed_difference(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """What the text and the JSON delivery of the app records don't agree on.

    Lines left out go to ``report.frames``: ``rejected_lines`` and ``rejected_json``.
    """
    good, bad = split_records(read_table(spark, data_dir, "app_lines"))
    feed = read_table(spark, data_dir, "app_json")
    decoded = decode_json_objects(feed, RECORD_SCHEMA)
    if report is not None:
        report.frame("rejected_lines", bad)
        empty = feed.where("value = ''").select(F.col("value").alias("line"))
        report.frame("rejected_json", decoded.where("corrupt_record IS NOT NULL").select(F.col("corrupt_record").alias("line")).unionAll(empty))
    return feed_difference(good, decoded.where("corrupt_record IS NULL"))


# ------------------------------------------------------- DuckDB statements

_RECORDS_CTE = f"""
WITH pieces AS (
    SELECT value AS line, {split_sql('value', TAB)} AS p FROM app_lines
), staged AS (
    SELECT line, p[1] AS country, p[2] AS gpcategory, p[3] AS pkgname,
           CASE WHEN {signed_digits_sql('p[4]')} THEN TRY_CAST(p[4] AS BIGINT) END AS num,
           len(p) AS n
    FROM pieces
), records AS (
    SELECT country, gpcategory, pkgname, num FROM staged WHERE n >= 4 AND num IS NOT NULL
)"""

PARSED_RECORDS_SQL = _RECORDS_CTE + "\nSELECT * FROM records"

RECORD_COUNTRY_COUNTS_SQL = _RECORDS_CTE + """
SELECT country, CAST(count(*) AS BIGINT) AS cnt FROM records GROUP BY country"""

RECORDS_BY_COUNTRY_NAME_SQL = _RECORDS_CTE + f""",
entries AS (SELECT line_no, {split_sql('value', TAB)} AS dp FROM country_codes),
dictionary AS (SELECT dp[1] AS code, arg_max(dp[2], line_no) AS name FROM entries WHERE len(dp) >= 2 GROUP BY dp[1])
SELECT d.code, d.name AS country, CAST(count(*) AS BIGINT) AS records
FROM records r JOIN dictionary d ON r.country = d.code GROUP BY d.code, d.name"""

_JSON_CTE = """
WITH valid AS (
    SELECT value, CASE WHEN json_valid(value) THEN value END AS j FROM app_json WHERE value <> ''
), lines AS (
    SELECT value, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM valid
), decoded AS (
    SELECT json_extract_string(obj, '$.country') AS country,
           json_extract_string(obj, '$.gpcategory') AS gpcategory,
           json_extract_string(obj, '$.pkgname') AS pkgname,
           CASE WHEN json_type(obj, '$.num') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(obj, '$.num') AS BIGINT) END AS num,
           CASE WHEN obj IS NULL THEN value END AS corrupt_record
    FROM lines
)"""

PARSED_JSON_SQL = _JSON_CTE + "\nSELECT * FROM decoded"

JSON_COUNTRY_REPORT_SQL = _JSON_CTE + """
SELECT country, CAST(count(*) AS BIGINT) AS cnt, coalesce(country, 'null') || ' == ' || count(*) AS line
FROM decoded GROUP BY country"""

WORD_PAIRS_SQL = f"""
WITH pieces AS (SELECT {split_sql('value', SPACE)} AS p FROM pair_lines),
typed AS (
    SELECT p[1] AS word, CASE WHEN {signed_digits_sql('p[2]')} THEN TRY_CAST(p[2] AS INTEGER) END AS num, len(p) AS n
    FROM pieces
)
SELECT word, num, word || chr(9) || CAST(num AS VARCHAR) AS line FROM typed WHERE n >= 2 AND num IS NOT NULL"""

TOP_PACKAGES_SQL = _RECORDS_CTE + """,
totals AS (SELECT country, pkgname, CAST(sum(CAST(num AS HUGEINT)) AS DECIMAL(38,0)) AS total FROM records GROUP BY ALL)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY total DESC, pkgname) AS INTEGER) AS rn, pkgname, total
FROM totals QUALIFY rn <= 10"""

FEED_DIFFERENCE_SQL = f"""
WITH both_feeds AS (
    SELECT country, gpcategory, pkgname, num, 1 AS a, 0 AS b FROM ({PARSED_RECORDS_SQL})
    UNION ALL SELECT country, gpcategory, pkgname, num, 0, 1 FROM ({PARSED_JSON_SQL}) WHERE corrupt_record IS NULL
)
SELECT country, gpcategory, pkgname, num, CAST(sum(a) AS BIGINT) AS in_lines, CAST(sum(b) AS BIGINT) AS in_json
FROM both_feeds GROUP BY ALL HAVING sum(a) <> sum(b)"""
