"""App packages that devices use together, from the usage facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.functions.text import normalize_nulls
from kelpie.tables import read_table


def used_together(uses: DataFrame, n: int = 10, min_devices: int = 2) -> DataFrame:
    """``pkgname, rn, other, devices, score``: the ``n`` packages tied most closely to each of ``uses (aid, pkgname)``.

    ``devices`` use both, and ``score`` is their share of all that use either.
    Packages with fewer than ``min_devices`` devices can't be in a pair and go
    before devices are paired with themselves; each pair is counted once, in
    every task first, and then listed for both of its packages.
    """
    uses = uses.select("aid", "pkgname").distinct()
    users = uses.groupBy("pkgname").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_devices)
    uses = uses.join(users.select("pkgname"), "pkgname", "left_semi")
    pairs = uses.withColumnRenamed("pkgname", "a").join(uses.withColumnRenamed("pkgname", "b"), "aid").where("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") >= min_devices)
    for side in ("a", "b"):
        counted = counted.join(users.select(F.col("pkgname").alias(side), F.col("users").alias(f"users_{side}")), side)
    counted = counted.withColumn("score", F.col("devices") / (F.col("users_a") + F.col("users_b") - F.col("devices")))
    sides = F.array(*(F.struct(F.col(x).alias("pkgname"), F.col(y).alias("other")) for x, y in ("ab", "ba")))
    listed = counted.select(F.explode(sides).alias("pair"), "devices", "score").select("pair.*", "devices", "score")
    order = Window.partitionBy("pkgname").orderBy(F.desc("score"), "other")
    ranked = listed.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= n)
    return ranked.select("pkgname", "rn", "other", "devices", "score")


def packages_used_together(spark: SparkSession, data_dir: str, n: int = 10, min_devices: int = 2) -> DataFrame:
    """What to recommend to users of a package: the packages that most of the same devices use."""
    facts = read_table(spark, data_dir, "app_facts").select("aid", normalize_nulls("pkgname").alias("pkgname"))
    return used_together(facts.where("pkgname IS NOT NULL"), n, min_devices)


# ------------------------------------------------------- DuckDB statements

USED_TOGETHER_SQL = """
WITH uses AS (SELECT DISTINCT aid, pkgname FROM app_facts WHERE pkgname NOT IN ('', 'null')),
users AS (SELECT pkgname, count(*) AS n FROM uses GROUP BY pkgname),
pairs AS (
    SELECT a.pkgname, b.pkgname AS other, CAST(count(*) AS BIGINT) AS devices
    FROM uses a JOIN uses b ON a.aid = b.aid AND a.pkgname <> b.pkgname GROUP BY ALL HAVING count(*) >= 2
), scored AS (
    SELECT p.*, p.devices / (a.n + b.n - p.devices) AS score
    FROM pairs p JOIN users a ON a.pkgname = p.pkgname JOIN users b ON b.pkgname = p.other
)
SELECT pkgname, CAST(row_number() OVER (PARTITION BY pkgname ORDER BY score DESC, other) AS INTEGER) AS rn, other, devices, score
FROM scored QUALIFY rn <= 10"""
