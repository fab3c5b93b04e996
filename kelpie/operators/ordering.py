"""Global order with positions, threshold routing, profiles and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpie.scratch import saved

# monotonically_increasing_id keeps the row number in its low 33 bits.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Sort globally and number rows 1..n in that order, without one-task windows.

    The sort range-partitions the data, so partition ``i`` holds keys below
    partition ``i+1``.  Each row gets its partition index and row number
    within the partition; per-partition sizes (one row per partition) give
    each partition's starting offset, which is broadcast back.
    """
    # A row id as the last sort key lets the range partitioner split a run
    # of equal keys (one repeated line may be a large share of the input)
    # across partitions; equal rows are interchangeable, so positions keep
    # their meaning.
    tie = F.monotonically_increasing_id()
    tagged = df.withColumn("_tie", tie).orderBy(*order, F.col("_tie")).drop("_tie").select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    tagged = saved(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    within = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    out_cols = [c for c in df.columns]
    return joined.select((F.col("_offset") + within + 1).cast("bigint").alias(name), *out_cols)


def running(rows: DataFrame, keys: list[str], slot: Column, order: list[str], totals: dict[str, tuple]) -> DataFrame:
    """Running sums and maxima over the rows of each key, each row included.

    ``totals`` maps a new column to ``(F.sum or F.max, column)``.  ``slot``
    rises with ``order`` and cuts a key's rows into parts that are totalled
    first, so a key with a large share of all rows spreads over many tasks.
    """
    rows = rows.withColumn("_slot", slot)
    place = [*keys, "_slot"]
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_slot = rows.groupBy(*place).agg(*(fn(column).alias(f"_{name}") for name, (fn, column) in totals.items()))
    before = per_slot.select(*place, *(fn(f"_{name}").over(earlier).alias(f"_{name}") for name, (fn, _) in totals.items()))

    def joined(name: str, fn, column) -> Column:
        parts = F.col(f"_{name}"), fn(column).over(so_far)
        if fn is F.max:
            return F.greatest(*parts).alias(name)
        return (F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))).alias(name)

    columns = [c for c in rows.columns if c != "_slot"]
    return rows.join(before, place).select(*columns, *(joined(name, *total) for name, total in totals.items()))


def threshold_route(key: Column, pivot: str) -> Column:
    """0 for keys sorting after ``pivot`` (by code point), 1 for the rest."""
    return F.when(key > F.lit(pivot), 0).otherwise(1).cast("int")


def route_to_partitions(df: DataFrame, part_col: str, n: int, sort_cols: list[str]) -> DataFrame:
    """Place each row in exactly partition ``part_col`` of ``n``, sorted within it."""
    return df.repartitionById(n, F.col(part_col)).sortWithinPartitions(*sort_cols)


def partition_profile(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """Per non-empty partition: its index, rows, summed ``weight``, min and max ``value``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if weight:
        aggs.append(F.sum(weight).cast("bigint").alias("weight"))
    aggs += [F.min(value).alias("min_value"), F.max(value).alias("max_value")]
    return df.groupBy(F.spark_partition_id().alias("part_no")).agg(*aggs)


def preview(df: DataFrame, order: list[str], n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` rows in ``order``; prints the schema and rows when asked."""
    top = df.orderBy(*order).limit(n)
    if show:
        top.printSchema()
        top.show(n, truncate=False)
    return top
