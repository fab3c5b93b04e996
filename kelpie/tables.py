"""Access to the named input tables of a data folder.

A data folder holds one Parquet table per name, ``<root>/<name>.parquet``.
Reading through this helper keeps the scan lazy, so Catalyst prunes
columns and pushes filters into each Parquet read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
