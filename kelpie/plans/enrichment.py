"""Dictionary enrichment of app usage facts.

The dictionary holds ``CODE<TAB>NAME`` lines with their line numbers; a
line with fewer than two pieces is malformed, and for a repeated code the
line with the highest number wins.  Facts carry a ``country`` code that is
normalised by turning exactly '' and 'null' into null (no trimming, no
case folding).  A fact matches when its normalised code equals a
dictionary code exactly.

Scale notes: counting jobs aggregate the facts by code first (partial
aggregation, so skewed countries are pre-combined in every task) and
only then join the small per-code counts with the dictionary.  The
row-level enrichment joins each fact with the dictionary, broadcast once
its measured size is under the limit, so the fact table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions.text import blank, normalize_nulls, nth_piece, piece_count
from kelpie.operators.ordering import running
from kelpie.plans.duck import TAB, split_sql
from kelpie.report import JobReport, observe_into
from kelpie.sources.files import orc_sink, read_declared
from kelpie.tables import read_table, table_path

# Declared column layout of a usage-fact file, bound by position.
FACT_SCHEMA = "aid STRING, pkgname STRING, uptime BIGINT, type INT, country STRING, gpcategory STRING"
# Layout of the enriched output.
ENRICHED_SCHEMA = "code STRING, country STRING"
DAY_MS = 86_400_000
FACT_COLUMNS = ["aid", "pkgname", "uptime", "type", "country", "gpcategory"]


def dictionary_entries(lines: DataFrame, report: JobReport | None = None) -> DataFrame:
    """Well-formed ``line_no, code, name`` rows of raw dictionary lines."""
    v = F.col("value")
    staged = lines.select("line_no", (piece_count(v, "\t") >= 2).alias("_ok"),
                          nth_piece(v, "\t", 1).alias("code"), nth_piece(v, "\t", 2).alias("name"))
    staged = observe_into(
        staged, report, "dictionary",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("_ok")).alias("malformed"),
    )
    return staged.where("_ok").select("line_no", "code", "name")


def build_dictionary(lines: DataFrame, report: JobReport | None = None) -> DataFrame:
    """``code, name, line_no``: one row per code, the latest well-formed line winning."""
    entries = dictionary_entries(lines, report)
    return entries.groupBy("code").agg(
        F.max_by("name", "line_no").alias("name"), F.max("line_no").alias("line_no")
    )


def normalized_facts(facts: DataFrame) -> DataFrame:
    return facts.withColumn("country", normalize_nulls("country"))


def _dictionary(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    return build_dictionary(read_table(spark, data_dir, "country_codes"), report)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "app_facts"), FACT_SCHEMA, fmt="parquet")


def facts_per_code(facts: DataFrame, *keys: str) -> DataFrame:
    """Fact rows per normalised code (and extra keys), null code included."""
    return facts.groupBy(*keys, normalize_nulls("country").alias("code")).agg(F.count(F.lit(1)).alias("n"))


def match_counts(per_code: DataFrame, dictionary: DataFrame, *keys: str) -> DataFrame:
    """``matched, unmatched`` per ``keys`` from per-code counts."""
    codes = dictionary.select("code", F.lit(True).alias("_hit"))
    joined = per_code.join(codes, "code", "left")
    return joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched"),
    )


# ---------------------------------------------------------------- jobs


def dictionary_load(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """The code-to-name lookup; ``report`` observes ``dictionary.malformed``."""
    return _dictionary(spark, data_dir, report)


def fact_country_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """All facts with '' and 'null' countries turned into nulls."""
    return normalized_facts(_facts(spark, data_dir)).select(*FACT_COLUMNS)


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: facts whose code is in the dictionary and facts whose code is not."""
    return match_counts(facts_per_code(_facts(spark, data_dir)), _dictionary(spark, data_dir))


def enrichment_audit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and unmatched fact counts per app category (null is a category)."""
    per_code = facts_per_code(_facts(spark, data_dir), "gpcategory")
    return match_counts(per_code, _dictionary(spark, data_dir), "gpcategory")


def enriched_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``code, country, facts``: matched fact rows per dictionary code."""
    per_code = facts_per_code(_facts(spark, data_dir)).where(F.col("code").isNotNull())
    dictionary = _dictionary(spark, data_dir).select("code", F.col("name").alias("country"))
    joined = per_code.join(dictionary, "code", "inner")
    return joined.select("code", "country", F.col("n").alias("facts"))


def enrich_facts(facts: DataFrame, dictionary: DataFrame, report: JobReport | None = None) -> DataFrame:
    """``code, country`` per matching fact, hit and miss counts observed in the same pass."""
    lookup = dictionary.select("code", F.col("name").alias("country"))
    probed = facts.select(normalize_nulls("country").alias("code")).join(lookup, "code", "left")
    probed = observe_into(
        probed, report, "enrichment",
        F.count_if(F.col("country").isNotNull()).alias("matched"),
        F.count_if(F.col("country").isNull()).alias("unmatched"),
    )
    return probed.where(F.col("country").isNotNull()).select("code", "country")


def country_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None, report: JobReport | None = None
) -> DataFrame:
    """Facts with their country code replaced by its dictionary name, written as ORC.

    Facts are read with the declared six-column layout bound by position.
    ``report`` observes ``dictionary.malformed`` and ``enrichment.matched``
    / ``enrichment.unmatched`` (their sum is the number of facts).
    """
    enriched = enrich_facts(_facts(spark, data_dir), _dictionary(spark, data_dir, report), report)
    if output is None:
        return enriched
    orc_sink(enriched, output, ENRICHED_SCHEMA)
    return spark.read.orc(output)


def blank_field_rows(spark: SparkSession, data_dir: str, keep: bool = True, column: str = "country") -> DataFrame:
    """Facts whose ``column`` is blank (null or only U+0000..U+0020), or the others."""
    facts = _facts(spark, data_dir)
    cond = blank(column)
    return facts.where(cond if keep else ~cond).select(*FACT_COLUMNS)


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per device: active span, packages used and the country it was last seen in.

    Only countries of the dictionary count, written exactly as there; of
    several at the same time, the smallest code does.
    """
    names = _dictionary(spark, data_dir).where(~F.col("code").isin("", "null")).select("code", "name")
    facts = read_table(spark, data_dir, "app_facts").select("aid", "pkgname", "uptime", F.col("country").alias("code"))
    # The inverted bits of a time sort from the latest to the earliest.
    place = F.struct(F.bitwise_not("uptime").alias("age"), "code", "name")
    profiles = facts.join(names, "code", "left").groupBy("aid").agg(
        F.count(F.lit(1)).alias("facts"),
        F.min("uptime").alias("first_seen"),
        F.max("uptime").alias("last_seen"),
        F.count_distinct("pkgname").alias("packages"),
        F.min(F.when(F.col("name").isNotNull(), place)).alias("last"),
    )
    return profiles.select("aid", "facts", "first_seen", "last_seen", "packages", "last.code", F.col("last.name").alias("country"))


def last_known(facts: DataFrame) -> DataFrame:
    """``aid, uptime, seen``: for each device and time in ``facts (aid, uptime, known)``, the last known code up to then.

    Of several codes at one time, the smallest counts.
    """
    moments = facts.groupBy("aid", "uptime").agg(F.min("known").alias("known"))
    place = F.when(F.col("known").isNotNull(), F.struct("uptime", "known"))
    latest = running(moments, ["aid"], F.floor(F.col("uptime") / DAY_MS), ["uptime"], {"last": (F.max, place)})
    return latest.select("aid", "uptime", F.col("last.known").alias("seen"))


def fill_missing_countries(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """``aid, pkgname, uptime, code, country, filled``: every usage fact with its country.

    A code that the dictionary lacks is replaced by the one that the device
    was last seen with until then, if any.  ``report`` observes how many facts
    are ``known``, ``filled`` or left ``without`` (``countries``).
    """
    names = _dictionary(spark, data_dir).where(~F.col("code").isin("", "null")).select("code", F.col("name").alias("country"))
    codes = names.select(F.col("code").alias("known"))
    facts = read_table(spark, data_dir, "app_facts").select("aid", "pkgname", "uptime", "country")
    facts = facts.join(codes, F.col("country") == F.col("known"), "left").drop("country")
    filled = facts.join(last_known(facts), ["aid", "uptime"]).select(
        "aid", "pkgname", "uptime", F.coalesce("known", "seen").alias("code"), (F.col("known").isNull() & F.col("seen").isNotNull()).alias("filled"))
    filled = observe_into(
        filled, report, "countries",
        F.count_if(F.col("code").isNotNull() & ~F.col("filled")).alias("known"),
        F.count_if("filled").alias("filled"), F.count_if(F.col("code").isNull()).alias("without"),
    )
    return filled.join(names, "code", "left").select("aid", "pkgname", "uptime", "code", "country", "filled")


# ------------------------------------------------------- DuckDB statements

_DICTIONARY_CTE = f"""
WITH entries AS (
    SELECT line_no, {split_sql('value', TAB)} AS p FROM country_codes
), dictionary AS (
    SELECT p[1] AS code, arg_max(p[2], line_no) AS name, max(line_no) AS line_no
    FROM entries WHERE len(p) >= 2 GROUP BY p[1]
), facts AS (
    SELECT aid, pkgname, uptime, type,
           CASE WHEN country = '' OR country = 'null' THEN NULL ELSE country END AS country, gpcategory
    FROM app_facts
)"""

DICTIONARY_SQL = _DICTIONARY_CTE + "\nSELECT code, name, line_no FROM dictionary"

NORMALIZED_FACTS_SQL = _DICTIONARY_CTE + "\nSELECT aid, pkgname, uptime, type, country, gpcategory FROM facts"

JOIN_AUDIT_SQL = _DICTIONARY_CTE + """
SELECT CAST(count(*) FILTER (WHERE d.code IS NOT NULL) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE d.code IS NULL) AS BIGINT) AS unmatched
FROM facts f LEFT JOIN dictionary d ON f.country = d.code"""

AUDIT_BY_CATEGORY_SQL = _DICTIONARY_CTE + """
SELECT f.gpcategory,
       CAST(count(*) FILTER (WHERE d.code IS NOT NULL) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE d.code IS NULL) AS BIGINT) AS unmatched
FROM facts f LEFT JOIN dictionary d ON f.country = d.code GROUP BY f.gpcategory"""

ENRICHED_COUNTS_SQL = _DICTIONARY_CTE + """
SELECT d.code, d.name AS country, CAST(count(*) AS BIGINT) AS facts
FROM facts f JOIN dictionary d ON f.country = d.code GROUP BY d.code, d.name"""

ENRICHED_FACTS_SQL = _DICTIONARY_CTE + """
SELECT d.code, d.name AS country FROM facts f JOIN dictionary d ON f.country = d.code"""

BLANK_COUNTRY_SQL = """
SELECT * FROM app_facts
WHERE country IS NULL OR regexp_full_match(country, '[\\x00-\\x20]*')"""

DEVICE_PROFILES_SQL = f"""
WITH entries AS (SELECT line_no, {split_sql('value', TAB)} AS dp FROM country_codes),
dictionary AS (
    SELECT dp[1] AS code, arg_max(dp[2], line_no) AS name FROM entries
    WHERE len(dp) >= 2 AND dp[1] NOT IN ('', 'null') GROUP BY dp[1]
), placed AS (
    SELECT f.aid, d.code, d.name, row_number() OVER (PARTITION BY f.aid ORDER BY f.uptime DESC, d.code) AS rn
    FROM app_facts f JOIN dictionary d ON f.country = d.code
), spans AS (
    SELECT aid, CAST(count(*) AS BIGINT) AS facts, min(uptime) AS first_seen, max(uptime) AS last_seen,
           CAST(count(DISTINCT pkgname) AS BIGINT) AS packages
    FROM app_facts GROUP BY aid
)
SELECT s.*, p.code, p.name AS country FROM spans s LEFT JOIN placed p ON p.aid = s.aid AND p.rn = 1"""

FILLED_COUNTRIES_SQL = f"""
WITH entries AS (SELECT line_no, {split_sql('value', TAB)} AS dp FROM country_codes),
dictionary AS (
    SELECT dp[1] AS code, arg_max(dp[2], line_no) AS name FROM entries
    WHERE len(dp) >= 2 AND dp[1] NOT IN ('', 'null') GROUP BY dp[1]
), facts AS (SELECT f.*, d.code AS known, row_number() OVER () AS id FROM app_facts f LEFT JOIN dictionary d ON f.country = d.code),
seen AS (
    SELECT f.id, arg_min(k.known, (-k.uptime, k.known)) AS code FROM facts f JOIN facts k
    ON f.known IS NULL AND k.aid = f.aid AND k.known IS NOT NULL AND k.uptime <= f.uptime GROUP BY f.id
)
SELECT f.aid, f.pkgname, f.uptime, coalesce(f.known, s.code) AS code, d.name AS country, s.code IS NOT NULL AS filled
FROM facts f LEFT JOIN seen s USING (id) LEFT JOIN dictionary d ON d.code = coalesce(f.known, s.code)"""
