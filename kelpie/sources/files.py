"""File scans and sinks.

Readers return DataFrames and stay lazy; writers replace the target folder
(``mode("overwrite")``) so that a rerun of a job replaces its output rather
than appending to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_scan(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of a UTF-8 text file or folder, column ``value``.

    ``min_partitions`` spreads small inputs over more tasks; large inputs
    already arrive split into many partitions and are left alone.
    """
    df = spark.read.text(path)
    return ensure_partitions(df, min_partitions)


def collection_source(spark: SparkSession, rows=None, lo: int | None = None, hi: int | None = None,
                      partitions: int | None = None, schema: str | None = None) -> DataFrame:
    """Distribute a driver-side list, or the inclusive integer range ``lo..hi``.

    Meant for parameters and small literal inputs; ranges are generated on
    the executors (``spark.range``), never materialised on the driver.
    """
    if lo is not None and hi is not None:
        return spark.range(lo, hi + 1, 1, partitions).withColumnRenamed("id", "value")
    df = spark.createDataFrame(rows or [], schema)
    return df.repartition(partitions) if partitions else df


def foreach_sink(df: DataFrame, fn) -> None:
    """Run ``fn(rows_iterator)`` once per partition on the executors (a side effect)."""
    df.foreachPartition(fn)


def print_lines(df: DataFrame) -> None:
    """Print a one-column DataFrame of text from the tasks that hold it, so to the executors' output."""
    def show(rows) -> None:
        for (line,) in rows:
            print(line)
    foreach_sink(df, show)


def print_rows(df: DataFrame, flag: str, template: str) -> DataFrame:
    """``df`` unchanged; the tasks that make it print those of its rows where ``flag`` is true."""
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.filter(batch.column(flag)).to_pylist():
                print(template.format(**row))
            yield batch
    return df.mapInArrow(show, df.schema)


def ensure_partitions(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Repartition (round robin) only when fewer than ``min_partitions``."""
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def numbered_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a small file with their 1-based line numbers.

    For dictionaries and other broadcast-sized files only: each file is read
    whole into one row, so its lines keep their order.  Columns
    ``line_no BIGINT, value STRING``.
    """
    whole = spark.read.text(path, wholetext=True)
    arr = whole.select(F.split(F.col("value"), "\n", -1).alias("lines"))
    lines = arr.select(F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "value"))
    # A final newline ends the last line rather than starting an empty one.
    lines = lines.where((F.col("pos") < F.col("n") - 1) | (F.col("value") != ""))
    return lines.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("value", "\r\\z", "").alias("value"),
    )


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
              corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON Lines; a supplied schema saves the inference pass."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_declared(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "orc") -> DataFrame:
    """Read a columnar file and bind a declared schema by *position*.

    The file's own column names are ignored: the columns are checked for
    count, renamed to the declared names and cast to the declared types.
    Later projections still prune the scan to the columns they use.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.format(fmt).load(path)
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{path}: declared schema has {len(schema.fields)} columns, file has {len(df.columns)}"
        )
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def text_sink(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one preformatted string per row, replacing the folder."""
    col = column or df.columns[0]
    df.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


def tuple_text_sink(df: DataFrame, path: str, key: str, count: str) -> None:
    """Write pairs as ``(key,count)`` lines."""
    text_sink(df.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value")), path)


def json_sink(df: DataFrame, path: str) -> None:
    """Write JSON Lines, replacing the folder."""
    df.write.mode("overwrite").json(path)


def orc_sink(df: DataFrame, path: str, schema: StructType | str) -> None:
    """Bind rows to a declared schema by position and write ORC."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    bound = df.toDF(*[f.name for f in schema.fields])
    bound = bound.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    bound.write.mode("overwrite").orc(path)


def coalesce_output(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """At most ``n`` partitions, so at most ``n`` files when written.

    Without ``shuffle`` partitions are merged in place, which also runs the
    stage that produced them in ``n`` tasks.  With ``shuffle`` the (small)
    result is redistributed instead, so an aggregation before it keeps its
    parallelism.
    """
    return df.repartition(n) if shuffle else df.coalesce(n)
