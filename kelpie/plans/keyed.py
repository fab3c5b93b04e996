"""Jobs over two keyed collections: ``key_names (k, v STRING)`` and
``key_counts (k, v INT)``.

Keys compare exactly: ``id5``, ``ID5`` and ``id5 `` are different keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.operators.aggregates import filter_count, global_sum
from kelpie.operators.joins import cogroup, keep_listed
from kelpie.operators.partitions import map_partitions
from kelpie.report import JobReport, observe_into
from kelpie.tables import read_table


def small_value_filter(spark: SparkSession, data_dir: str, threshold: int = 3,
                       report: JobReport | None = None) -> DataFrame:
    """Keyed counts with ``v < threshold``; null ``v`` is never kept.

    With ``report`` the number of kept rows is observed as ``kept.rows``.
    """
    counts = read_table(spark, data_dir, "key_counts").select("k", "v")
    return filter_count(counts, F.col("v") < F.lit(threshold), report, "kept")


def count_value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``total``: the 64-bit sum of every non-null count (0 when none)."""
    return global_sum(read_table(spark, data_dir, "key_counts"), "v", "total")


def listed_key_filter(spark: SparkSession, data_dir: str, report: JobReport | None = None) -> DataFrame:
    """Keyed counts whose key is one of the distinct non-null keys of ``key_names``.

    The key list is semi-joined (broadcast when its measured size allows);
    the number of kept rows is observed in the same pass as ``kept.rows``.
    """
    counts = read_table(spark, data_dir, "key_counts").select("k", "v")
    names = read_table(spark, data_dir, "key_names")
    kept = keep_listed(counts, names, "k")
    return observe_into(kept, report, "kept", F.count(F.lit(1)).alias("rows"))


def _add_one_tagged(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Per-partition setup: the partition tag is built once per partition.
    tag = pa.scalar(part, pa.int32())
    for batch in batches:
        v = batch.column("v")
        bumped = pc.add_checked(v, pa.scalar(1, v.type)).cast(pa.int32())
        parts = pa.array([tag.as_py()] * batch.num_rows, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("k"), bumped, parts], names=["k", "v", "part_no"])


def partition_map_increment(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """``k, v + 1, part_no``: a per-partition function tagging each row's input partition."""
    counts = read_table(spark, data_dir, "key_counts").select("k", "v")
    return map_partitions(counts, _add_one_tagged, "k string, v int, part_no int", partitions)


def cogroup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, names, counts``: each key with its bag of names and bag of counts."""
    names = read_table(spark, data_dir, "key_names")
    counts = read_table(spark, data_dir, "key_counts")
    return cogroup(names, counts, "k", "v", "v", "names", "counts")


SMALL_VALUES_SQL = "SELECT k, v FROM key_counts WHERE v < 3"

VALUE_TOTAL_SQL = "SELECT CAST(coalesce(sum(CAST(v AS BIGINT)), 0) AS BIGINT) AS total FROM key_counts"

LISTED_KEYS_SQL = """
SELECT k, v FROM key_counts
WHERE k IN (SELECT k FROM key_names WHERE k IS NOT NULL)"""

INCREMENTED_VALUES_SQL = "SELECT k, v + 1 AS v FROM key_counts"

COGROUPED_KEYS_SQL = """
WITH keys AS (SELECT k FROM key_names UNION SELECT k FROM key_counts),
n AS (SELECT k, list(v ORDER BY v NULLS FIRST) AS names FROM key_names GROUP BY k),
c AS (SELECT k, list(v ORDER BY v NULLS FIRST) AS counts FROM key_counts GROUP BY k)
SELECT keys.k, coalesce(n.names, []::VARCHAR[]) AS names, coalesce(c.counts, []::INTEGER[]) AS counts
FROM keys
LEFT JOIN n ON keys.k IS NOT DISTINCT FROM n.k
LEFT JOIN c ON keys.k IS NOT DISTINCT FROM c.k"""
