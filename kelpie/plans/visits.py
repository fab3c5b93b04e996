"""Visits over time: sessions, returning visitors and apps used at once, from the access log.

All jobs use the lines that have an ip, an app, a page and, as the fifth
field, a UTC time such as ``2024-05-01T08:00:00.000Z``; other lines are left
out and counted.  Lines are aggregated before any window, so that a gateway
with a large share of all lines reaches no task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.plans.weblog import STAGED_LINES_SQL, fields, well_formed
from kelpie.report import JobReport, observe_into
from kelpie.tables import read_table

UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def timed_visits(lines: DataFrame, report: JobReport | None = None, more: Column | None = None, needed: bool = False) -> DataFrame:
    """``ip, app, page, ms``: the lines with a time, in milliseconds since 1970.

    ``more`` is one further column made of the line; if it is ``needed``, lines
    where it is null are left out.  ``report`` observes the line count and the
    lines left out as ``visits``.
    """
    line = F.col("value")
    text = F.get(F.split(line, " ", 6), 4)
    time = F.when(well_formed(line) & text.rlike(UTC_TIME), text).try_cast("timestamp")
    parts = lines.select(line, F.unix_millis(time).alias("ms"), *([] if more is None else [more]))
    extra = parts.columns[2:]
    whole = F.col("ms").isNotNull()
    for name in extra if needed else []:
        whole &= F.col(name).isNotNull()
    timed = observe_into(parts, report, "visits", F.count(F.lit(1)).alias("lines"), F.count_if(~whole).alias("left_out"))
    return timed.where(whole).select(*fields(line), "ms", *extra)


def day_of(ms: str) -> Column:
    """The UTC day of a time in milliseconds since 1970."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(ms) / 86_400_000).cast("int"))


def sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of one ip to one app, split where it paused for longer than ``gap_minutes``.

    Lines within one gap's length always share a session, so they are first
    combined per slot of that length; only slots are then put in order.
    """
    gap = gap_minutes * 60_000
    slots = visits.groupBy("ip", "app", F.floor(F.col("ms") / (gap + 1)).alias("slot")).agg(
        F.min(F.struct("ms", "page")).alias("entry"),
        F.min(F.struct((-F.col("ms")).alias("ms"), "page")).alias("exit"),
        F.count(F.lit(1)).alias("views"),
    )
    order = Window.partitionBy("ip", "app").orderBy("slot")
    pause = F.col("entry.ms") + F.lag("exit.ms").over(order)
    numbered = slots.withColumn("opens", F.when(pause <= gap, 0).otherwise(1)).withColumn("session", F.sum("opens").over(order))
    whole = numbered.groupBy("ip", "app", "session").agg(
        F.min("entry").alias("entry"), F.min("exit").alias("exit"), F.sum("views").alias("views"))
    return whole.select(
        "ip", "app", F.timestamp_millis("entry.ms").alias("started_at"), F.timestamp_millis(-F.col("exit.ms")).alias("ended_at"),
        "views", F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page"),
    )


def retention(visits: DataFrame) -> DataFrame:
    """``app, first_day, day, visitors``: how many of the ips first seen on ``first_day`` came on ``day``."""
    days = visits.select("app", "ip", day_of("ms").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("app", "ip"))
    return days.withColumn("first_day", first).groupBy("app", "first_day", "day").agg(F.count(F.lit(1)).alias("visitors"))


def overlaps(whole: DataFrame, slot_minutes: int = 60) -> DataFrame:
    """``app_a, app_b, overlaps, visitors, shared_ms``: visits of one ip to two apps that share an instant.

    ``whole (ip, app, started_at, ended_at)`` are visits as ``sessions`` gives
    them.  The later of two visits that overlap starts while the other lasts,
    so they meet in the slot of time in which it starts.  An ip with very many
    visits is spread over its slots.
    """
    ms = {"start": F.unix_millis("started_at"), "end": F.unix_millis("ended_at")}
    slot = lambda at: F.floor(F.col(at) / (slot_minutes * 60_000))
    spans = whole.select("ip", "app", *(c.alias(n) for n, c in ms.items()))
    lasting = spans.select("*", F.explode(F.sequence(slot("start"), slot("end"))).alias("slot"))
    meets = lasting.select("ip", "slot", *(F.col(c).alias(f"other_{c}") for c in ("app", "start", "end")))
    later = (F.col("start") > F.col("other_start")) | ((F.col("start") == F.col("other_start")) & (F.col("app") > F.col("other_app")))
    pairs = lasting.join(meets, ["ip", "slot"]).where(
        (F.col("slot") == slot("start")) & (F.col("app") != F.col("other_app")) & later & (F.col("start") <= F.col("other_end")))
    shared = F.least("end", "other_end") - F.col("start")
    apps = F.least("app", "other_app").alias("app_a"), F.greatest("app", "other_app").alias("app_b")
    per_visitor = pairs.groupBy(*apps, "ip").agg(F.count(F.lit(1)).alias("overlaps"), F.sum(shared).alias("shared_ms"))
    return per_visitor.groupBy("app_a", "app_b").agg(
        F.sum("overlaps").alias("overlaps"), F.count(F.lit(1)).alias("visitors"), F.sum("shared_ms").alias("shared_ms"))


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, report: JobReport | None = None) -> DataFrame:
    """Sessions per visitor and app: length, page views, entry page and exit page."""
    return sessions(timed_visits(read_table(spark, data_dir, "access_lines"), report), gap_minutes)


def visitor_retention(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """How many of the visitors first seen on a day came back on each later day, per app."""
    return retention(timed_visits(read_table(spark, data_dir, "access_lines"), report))


def overlapping_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30, report: JobReport | None = None) -> DataFrame:
    """Which apps are used at the same time: for every two, how many visits of one visitor overlap, and for how long."""
    return overlaps(visitor_sessions(spark, data_dir, gap_minutes, report))


# ------------------------------------------------------- DuckDB statements

TIMED_SQL = STAGED_LINES_SQL + """
, timed AS (
    SELECT ip, app, page, parts[3] AS status, parts[4] AS size, TRY_CAST(parts[5] AS TIMESTAMP) AS seen FROM staged
    WHERE reason IS NULL AND regexp_full_match(parts[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')
), visits AS (SELECT * FROM timed WHERE seen IS NOT NULL)"""

VISITOR_SESSIONS_SQL = TIMED_SQL + """
, gaps AS (
    SELECT *, coalesce(seen - lag(seen) OVER (PARTITION BY ip, app ORDER BY seen) > INTERVAL 30 MINUTE, true) AS opens FROM visits
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip, app ORDER BY seen RANGE UNBOUNDED PRECEDING) AS session FROM gaps
), ends AS (
    SELECT *, min(seen) OVER w AS first_at, max(seen) OVER w AS last_at FROM numbered WINDOW w AS (PARTITION BY ip, app, session)
)
SELECT ip, app, first_at AS started_at, last_at AS ended_at, CAST(count(*) AS BIGINT) AS views,
       min(page) FILTER (WHERE seen = first_at) AS entry_page, min(page) FILTER (WHERE seen = last_at) AS exit_page
FROM ends GROUP BY ip, app, session, first_at, last_at"""

VISITOR_RETENTION_SQL = TIMED_SQL + """
, days AS (SELECT DISTINCT app, ip, CAST(seen AS DATE) AS day FROM visits),
firsts AS (SELECT app, ip, min(day) AS first_day FROM days GROUP BY app, ip)
SELECT app, first_day, day, CAST(count(*) AS BIGINT) AS visitors
FROM days JOIN firsts USING (app, ip) GROUP BY app, first_day, day"""

OVERLAPPING_VISITS_SQL = f"""
WITH visits AS ({VISITOR_SESSIONS_SQL}),
pairs AS (
    SELECT a.app AS app_a, b.app AS app_b, a.ip,
           date_diff('millisecond', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at)) AS shared
    FROM visits a JOIN visits b ON a.ip = b.ip AND a.app < b.app AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
)
SELECT app_a, app_b, CAST(count(*) AS BIGINT) AS overlaps, CAST(count(DISTINCT ip) AS BIGINT) AS visitors,
       CAST(sum(shared) AS BIGINT) AS shared_ms
FROM pairs GROUP BY ALL"""
