"""Semi-joins with a list of keys, and cogroup.

Joins carry no broadcast hint: Spark broadcasts a side whose measured size
is below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles
both, splitting skewed partitions.  Nothing is cached, so every call reads
its tables as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_listed(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a left semi-join).

    Each listed key keeps all of its rows; null keys are never kept.
    """
    cols = [on] if isinstance(on, str) else list(on)
    listed = keys.select(*cols).where(all_not_null(cols)).distinct()
    return df.join(listed, cols, "left_semi")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per distinct key of either side with both bags of values.

    Keys compare exactly and a null key is one group of its own.  Values
    are wrapped in structs so that null values survive ``collect_list``
    (which skips nulls) while the other side's placeholder -- a null
    struct -- is skipped.  A side without the key yields an empty array.
    There is no pairing of the two sides.  Bags come back sorted ascending
    with nulls first, a stable rendering.  Lists are built by partial
    (map-side) aggregation before the shuffle on the key.
    """
    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType
    l_struct = f"struct<v:{lt.simpleString()}>"
    r_struct = f"struct<v:{rt.simpleString()}>"
    tagged_left = left.select(
        F.col(key).alias("k"),
        F.struct(F.col(left_value).alias("v")).alias("_l"),
        F.lit(None).cast(r_struct).alias("_r"),
    )
    tagged_right = right.select(
        F.col(key).alias("k"),
        F.lit(None).cast(l_struct).alias("_l"),
        F.struct(F.col(right_value).alias("v")).alias("_r"),
    )
    grouped = tagged_left.unionByName(tagged_right).groupBy("k").agg(
        F.collect_list("_l").alias("_l"), F.collect_list("_r").alias("_r")
    )
    return grouped.select(
        F.col("k").alias(key),
        F.sort_array(F.transform("_l", lambda s: s["v"])).alias(left_name),
        F.sort_array(F.transform("_r", lambda s: s["v"])).alias(right_name),
    )


def all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
