"""Access-log reports: page views and distinct visitors per app.

A log line reads ``IP /APP/PAGE STATUS BYTES TIME "AGENT"``.  It is split on
single spaces (piece 1 is the ip, piece 2 the path) and the path on '/'
(piece 2 is the app, piece 3 the page); later pieces are ignored.  Values
are kept byte for byte -- no trimming, case folding or query-string
removal -- so ``Shop`` and ``shop`` are different apps and ``cart?id=1`` is
its own page.  A line lacking a piece is malformed: it is set aside with
the first missing piece as its reason instead of failing the job.

Scale notes: parsing is a narrow projection fused into the scan's
codegen stage; page views and visitor counts are hash aggregations with
map-side partial aggregation, so a hot app or a gateway IP holding a large
share of all lines never concentrates raw rows in one task.  The exact
distinct count is planned as a (app, ip) de-duplication shuffled on both
columns followed by a partial count per app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.functions.text import fail_if_malformed, format_rows
from kelpie.plans.duck import SLASH, SPACE, split_sql
from kelpie.report import JobReport, observe_into
from kelpie.sources.files import json_sink, text_sink
from kelpie.tables import read_table


# Line shapes, as Java regular expressions searched from the start of the
# line.  A line splits on single spaces into pieces (trailing empty pieces
# dropped) and its second piece, the path, splits on '/'.  A piece exists
# when a non-separator character follows the separators before it:
#   path: a non-space after the first space;
#   app:  a non-'/' (within the path) after the path's first '/';
#   page: a non-'/' (within the path) after the path's second '/'.
HAS_PATH = r"^[^ ]* +[^ ]"
HAS_APP = r"^[^ ]* [^ /]*/[^ ]*[^ /]"
WELL_FORMED = r"^[^ ]* [^ /]*/[^ /]*/[^ ]*[^ /]"


def well_formed(line: F.Column) -> F.Column:
    """True when the line has an ip, a path, and an app and a page in the path."""
    return line.rlike(WELL_FORMED)


def malformed_reason(line: F.Column) -> F.Column:
    """The first missing piece of a line: 'ip', 'path', 'app' or 'page' (null if none)."""
    has_ip = (line == F.lit("")) | line.rlike("[^ ]")
    return (
        F.when(~has_ip, F.lit("ip"))
        .when(~line.rlike(HAS_PATH), F.lit("path"))
        .when(~line.rlike(HAS_APP), F.lit("app"))
        .when(~well_formed(line), F.lit("page"))
    )


def fields(line: F.Column) -> list[F.Column]:
    """``ip, app, page`` of a well-formed line (pieces 1, and 2 and 3 of piece 2)."""
    path = F.substring_index(F.substring_index(line, " ", 2), " ", -1)
    return [
        F.substring_index(line, " ", 1).alias("ip"),
        F.substring_index(F.substring_index(path, "/", 2), "/", -1).alias("app"),
        F.substring_index(F.substring_index(path, "/", 3), "/", -1).alias("page"),
    ]


def parse_with_reason(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``ip, app, page`` (null unless well formed) and ``reason`` to each line."""
    line = F.col(column)
    ok = well_formed(line)
    return lines.select(
        line.alias("line"),
        *[F.when(ok, f).alias(name) for f, name in zip(fields(line), ["ip", "app", "page"])],
        malformed_reason(line).alias("reason"),
    )


def split_access_log(lines: DataFrame, column: str = "value",
                     on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Parsed rows ``(ip, app, page)`` and malformed rows ``(line, reason)``.

    ``on_error="fail"`` makes the parsed side stop the job at the first
    malformed line instead of leaving it out.
    """
    line = F.col(column)
    if on_error == "fail":
        parsed = lines.where(fail_if_malformed(malformed_reason(line), line)).select(*fields(line))
    else:
        parsed = lines.where(well_formed(line)).select(*fields(line))
    rejected = lines.where(~well_formed(line)).select(line.alias("line"), malformed_reason(line).alias("reason"))
    return parsed, rejected


def _parsed_counted(lines: DataFrame, report: JobReport | None, name: str) -> DataFrame:
    line = F.col("value")
    flagged = lines.select(line, well_formed(line).alias("_ok"))
    flagged = observe_into(
        flagged, report, name,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("_ok")).alias("malformed"),
    )
    return flagged.where("_ok").select(*fields(line))


def page_views(parsed: DataFrame) -> DataFrame:
    """``app, page, pv``: parsed lines per (app, page), repeats included."""
    return parsed.groupBy("app", "page").agg(F.count(F.lit(1)).alias("pv"))


def distinct_visitors(parsed: DataFrame) -> DataFrame:
    """``app, iv``: exact number of distinct ip strings per app."""
    return parsed.groupBy("app").agg(F.count_distinct("ip").alias("iv"))


def app_traffic(parsed: DataFrame) -> DataFrame:
    """``app, pv, iv``: page views and exact distinct visitors per app.

    One shuffle on (app, ip) with partial counts, then a small shuffle on
    app: the distinct count needs no Expand of the input rows.
    """
    per_visitor = parsed.groupBy("app", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("app").agg(
        F.sum("n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("iv")
    )


# A space-delimited ISO-8601 UTC timestamp token (a stray carriage return
# may end the line after it); group 1 is its date.
UTC_TIME_TOKEN = r" ([0-9]{4}-[0-9]{2}-[0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z(?: |\r?\z)"


def utc_day(line: F.Column) -> F.Column:
    """The UTC date (``YYYY-MM-DD``) of the line's first timestamp token, or null."""
    day = F.regexp_extract(line, UTC_TIME_TOKEN, 1)
    return F.when(day != F.lit(""), day)


def visitors_per_day(lines: DataFrame, column: str = "value") -> DataFrame:
    """``app, day, iv``: exact distinct ips per app and UTC day of the request.

    Lines are parsed as for the visitor report; a line without a timestamp
    token is left out.  Late lines count on the day they were requested.
    """
    return dated_visits(lines, column).groupBy("app", "day").agg(F.count_distinct("ip").alias("iv"))


# log2 of the HyperLogLog sketch size: relative standard error about
# 1.04 / sqrt(2**16) = 0.4%, far inside a 5% bound.
SKETCH_LG_K = 16


def visitor_sketches(parsed: DataFrame, lg_k: int = SKETCH_LG_K, keys: tuple[str, ...] = ("app",)) -> DataFrame:
    """``*keys, sketch``: a mergeable HyperLogLog sketch (binary) of each group's ips.

    Sketches are built per task and merged (partial aggregation), start
    sparse for small groups, and can be stored -- for example one per app
    and day -- and merged later for any coarser grouping with
    ``merge_visitor_sketches``, without reading the log again.
    """
    return parsed.groupBy(*keys).agg(F.hll_sketch_agg("ip", lg_k).alias("sketch"))


def merge_visitor_sketches(sketches: DataFrame, keys: tuple[str, ...] = ("app",)) -> DataFrame:
    """``*keys, iv_est``: union of stored sketches per group, then the estimate."""
    merged = sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select(*keys, F.hll_sketch_estimate("sketch").alias("iv_est"))


def dated_visits(lines: DataFrame, column: str = "value") -> DataFrame:
    """``ip, app, page, day`` of well-formed lines that carry a timestamp token."""
    line = F.col(column)
    dated = lines.where(well_formed(line)).select(*fields(line), utc_day(line).alias("day"))
    return dated.where(F.col("day").isNotNull())


def approx_visitors(parsed: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``app, iv_est``: distinct ips per app estimated from HyperLogLog sketches."""
    return visitor_sketches(parsed, lg_k).select("app", F.hll_sketch_estimate("sketch").alias("iv_est"))


# ---------------------------------------------------------------- jobs


def app_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many page views and distinct visitors does each app have?"""
    parsed, _ = split_access_log(read_table(spark, data_dir, "access_lines"))
    return app_traffic(parsed)


def visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitor ips per app and UTC day."""
    return visitors_per_day(read_table(spark, data_dir, "access_lines"))


def parse_access_log(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """Typed ``ip, app, page`` rows; malformed lines go to ``report.frames['rejected']``."""
    parsed, rejected = split_access_log(read_table(spark, data_dir, "access_lines"))
    if report is not None:
        report.frame("rejected", rejected)
    return parsed


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access-log lines that cannot be parsed, with the first missing piece."""
    _, rejected = split_access_log(read_table(spark, data_dir, "access_lines"))
    return rejected


def page_view_report(
    spark: SparkSession, data_dir: str, output: str | None = None, report: JobReport | None = None
) -> DataFrame:
    """Page views per (app, page); written as ``APP<TAB>PAGE<TAB>PV`` lines to ``output``.

    The write replaces earlier output.  With ``report``, the observation
    ``page_views`` carries the line and malformed-line counts.
    """
    pv = page_views(_parsed_counted(read_table(spark, data_dir, "access_lines"), report, "page_views"))
    if output is None:
        return pv
    text_sink(pv.select(format_rows("%s\t%s\t%d", "app", "page", "pv").alias("value")), output)
    # Pages may hold tabs and line ends, so the lines can't be read back as rows.
    return pv


def page_views_by_status(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """``app, status, pv``: page views per app and HTTP status.

    ``status`` is null where the third field isn't three ASCII digits or is missing.
    ``report`` observes the line and malformed-line counts as ``statuses``.
    """
    line = F.col("value")
    lines = observe_into(
        read_table(spark, data_dir, "access_lines"), report, "statuses",
        F.count(F.lit(1)).alias("lines"), F.count_if(~well_formed(line)).alias("malformed"),
    )
    field = F.get(F.split(line, " ", 4), 2)
    status = F.when(field.rlike(r"\A[0-9]{3}\z"), field).cast("int").alias("status")
    views = lines.where(well_formed(line)).select(fields(line)[1], status)
    return views.groupBy("app", "status").agg(F.count(F.lit(1)).alias("pv"))


def visitor_report(
    spark: SparkSession, data_dir: str, output: str | None = None, report: JobReport | None = None
) -> DataFrame:
    """Exact distinct visitor IPs per app; written as JSON Lines ``{app, iv}`` to ``output``."""
    iv = distinct_visitors(_parsed_counted(read_table(spark, data_dir, "access_lines"), report, "visitors"))
    if output is None:
        return iv
    json_sink(iv, output)
    return spark.read.schema("app STRING, iv BIGINT").json(output)


def approx_distinct_visitors(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct visitor IPs per app from HyperLogLog sketches of size ``2**lg_k``."""
    parsed, _ = split_access_log(read_table(spark, data_dir, "access_lines"))
    return approx_visitors(parsed, lg_k)


def page_view_preview(spark: SparkSession, data_dir: str, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` page-view groups in (app, page) order, numbered by ``rn``.

    ``orderBy(...).limit(n)`` plans a per-task top-n followed by a merge of
    at most ``n`` rows per task, so only the preview reaches one task.
    """
    parsed, _ = split_access_log(read_table(spark, data_dir, "access_lines"))
    top = page_views(parsed).orderBy("app", "page").limit(n)
    numbered = top.select(
        F.row_number().over(Window.orderBy("app", "page")).cast("int").alias("rn"), "app", "page", "pv"
    )
    if show:
        numbered.printSchema()
        numbered.show(n, truncate=False)
    return numbered


# ------------------------------------------------------- DuckDB statements

STAGED_LINES_SQL = f"""
WITH pieces AS (
    SELECT value AS line, {split_sql('value', SPACE)} AS parts FROM access_lines
), segs AS (
    SELECT line, parts, {split_sql('parts[2]', SLASH)} AS segs FROM pieces
), staged AS (
    SELECT line, parts, parts[1] AS ip, segs[2] AS app, segs[3] AS page,
           CASE WHEN len(parts) < 1 THEN 'ip' WHEN len(parts) < 2 THEN 'path'
                WHEN len(segs) < 2 THEN 'app' WHEN len(segs) < 3 THEN 'page' END AS reason
    FROM segs
)"""

PARSED_ACCESS_LOG_SQL = STAGED_LINES_SQL + "\nSELECT ip, app, page FROM staged WHERE reason IS NULL"

MALFORMED_ACCESS_LINES_SQL = STAGED_LINES_SQL + "\nSELECT line, reason FROM staged WHERE reason IS NOT NULL"

PAGE_VIEWS_SQL = STAGED_LINES_SQL + """
SELECT app, page, CAST(count(*) AS BIGINT) AS pv FROM staged WHERE reason IS NULL GROUP BY app, page"""

PAGE_VIEWS_BY_STATUS_SQL = STAGED_LINES_SQL + """
SELECT app, CASE WHEN regexp_full_match(parts[3], '[0-9]{3}') THEN CAST(parts[3] AS INTEGER) END AS status,
       CAST(count(*) AS BIGINT) AS pv
FROM staged WHERE reason IS NULL GROUP BY ALL"""

DISTINCT_VISITORS_SQL = STAGED_LINES_SQL + """
SELECT app, CAST(count(DISTINCT ip) AS BIGINT) AS iv FROM staged WHERE reason IS NULL GROUP BY app"""

APP_TRAFFIC_SQL = STAGED_LINES_SQL + """
SELECT app, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT ip) AS BIGINT) AS iv
FROM staged WHERE reason IS NULL GROUP BY app"""

VISITOR_DAYS_SQL = STAGED_LINES_SQL + """
, dated AS (
    SELECT app, ip, nullif(regexp_extract(line,
        ' ([0-9]{4}-[0-9]{2}-[0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]+)?Z(?: |\\r?\\z)', 1), '') AS day
    FROM staged WHERE reason IS NULL
)
SELECT app, day, CAST(count(DISTINCT ip) AS BIGINT) AS iv FROM dated WHERE day IS NOT NULL GROUP BY app, day"""

PAGE_VIEW_PREVIEW_SQL = STAGED_LINES_SQL + """
, pv AS (SELECT app, page, CAST(count(*) AS BIGINT) AS pv FROM staged WHERE reason IS NULL GROUP BY app, page)
SELECT CAST(row_number() OVER (ORDER BY app, page) AS INTEGER) AS rn, app, page, pv
FROM pv ORDER BY app, page LIMIT 20"""
