"""Steps that users take one after the other, from the event stream's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.tables import read_table

STEPS = ("view", "click", "signup", "purchase")


def furthest_steps(events: DataFrame, steps: tuple[str, ...] = STEPS, hours: int = 48) -> DataFrame:
    """``user_id, steps, reached_at``: how many of ``steps`` each user took in order within ``hours``, and when first.

    ``events (user_id, ts, event_type)`` may hold others in between; steps at
    one time never follow one another.  Of several ways to get to a step, the
    one that began last leaves the most time, so one running maximum a step
    finds them all.  A run ends at most ``hours`` after its start: users are cut
    into spans of that length, each seen together with the next, so that even
    the busiest one is spread over many tasks.
    """
    days = -(-hours // 24)
    span = F.floor(F.unix_date(F.to_date("ts")) / days)
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
    placed = known.select("user_id", "ts", "event_type", F.explode(F.array(span - 1, span)).alias("span"))
    moments = placed.groupBy("user_id", "span", "ts").agg(
        *(F.bool_or(F.col("event_type") == step).alias(f"is_{i}") for i, step in enumerate(steps)))
    earlier = Window.partitionBy("user_id", "span").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    moments = moments.withColumn("start_0", F.when(F.col("is_0"), F.col("ts")))
    for i in range(1, len(steps)):
        moments = moments.withColumn("start", F.max(f"start_{i - 1}").over(earlier))
        in_time = F.col("ts") <= F.col("start") + F.expr(f"INTERVAL '{hours}' HOUR")
        moments = moments.withColumn(f"start_{i}", F.when(F.col(f"is_{i}") & in_time, F.col("start")))
    taken = F.greatest(*(F.when(F.col(f"start_{i}").isNotNull(), i + 1).otherwise(0) for i in range(len(steps))))
    # The least of these has the most steps and, among those, the earliest time.
    best = F.min(F.struct((-taken).alias("less"), "ts"))
    found = moments.where(taken > 0).groupBy("user_id").agg(best.alias("best"))
    return found.select("user_id", (-F.col("best.less")).alias("steps"), F.col("best.ts").alias("reached_at"))


def purchase_path(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    """How far each user gets on the way from a view to a purchase, within two days."""
    return furthest_steps(read_table(spark, data_dir, "events"), hours=hours)


# ------------------------------------------------------- DuckDB statements

PURCHASE_PATH_SQL = """
WITH run1 AS (SELECT DISTINCT user_id, ts AS start, ts FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL)""" + "".join(f"""
, run{i} AS (
    SELECT DISTINCT r.user_id, r.start, e.ts FROM run{i - 1} r JOIN events e
    ON e.user_id = r.user_id AND e.event_type = '{step}' AND e.ts > r.ts AND e.ts <= r.start + INTERVAL 48 HOUR
)""" for i, step in enumerate(STEPS[1:], 2)) + """
, runs AS (SELECT 1 AS steps, * FROM run1 UNION ALL SELECT 2, * FROM run2 UNION ALL SELECT 3, * FROM run3 UNION ALL SELECT 4, * FROM run4)
SELECT user_id, CAST(max(steps) AS INTEGER) AS steps, arg_min(ts, (-steps, ts)) AS reached_at FROM runs GROUP BY user_id"""
