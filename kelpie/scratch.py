"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from kelpie.session import has_shared_dir, shared_dir


@dataclass
class _Table:
    spark: SparkSession
    #: The DataFrame that ``saved`` returned, and the list of files that every plan reading the table shares.
    #: Both are weak references, in Python and in the JVM.
    frame: Callable[[], DataFrame | None] = lambda: None
    files: JavaObject | None = None

    def unused(self) -> bool:
        """True when no DataFrame, view or running query can read the table any more."""
        return self.files is not None and self.files.get() is None


#: Tables by path: those outside any block, and those of the block that runs.
_lasting: dict[str, _Table] = {}
_current: ContextVar[dict[str, _Table]] = ContextVar("tables", default=_lasting)


def saved(df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The rows are computed once, later steps don't depend on the executors
    that made them, and values that differ between runs of a task (row ids,
    sampled ranges) stay fixed.  The table lies below ``spark.checkpoint.dir``,
    or below the warehouse where that is unset.  It goes at the end of the
    ``temporary_tables`` block it is made in.  Outside a block it goes like
    Spark's own shuffle files: once the JVM has collected every DataFrame that
    reads it, with the next table saved, or when Python ends; an RDD made of a
    DataFrame doesn't keep it.  ``instead_of``, a saved table that nothing else
    reads, goes at once.
    """
    return _save(df, instead_of, _current.get())


@contextmanager
def temporary_tables() -> Iterator[Callable[..., DataFrame]]:
    """Remove the tables saved inside the block at its end.

    Results must be written or collected before.  The block yields a function
    that works like ``saved``, but whose tables outlive the block::

        with temporary_tables():
            sorted_word_count(spark, data_dir).write.parquet(output)
    """
    around, own = _current.get(), {}
    token = _current.set(own)
    try:
        yield lambda df, instead_of=None: _save(df, instead_of, around)
    finally:
        _current.reset(token)
        _remove(own, list(own))


def _save(df: DataFrame, instead_of: DataFrame | None, tables: dict[str, _Table]) -> DataFrame:
    _remove(_lasting, [path for path, table in list(_lasting.items()) if table.unused()])
    spark = df.sparkSession
    root = shared_dir(spark) if has_shared_dir(spark) else spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    tables[path] = _Table(spark)  # before it is written, so that a failed write leaves nothing behind
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    files = table._jdf.queryExecution().analyzed().relation().location()
    tables[path] = _Table(spark, weakref.ref(table), spark._jvm.java.lang.ref.WeakReference(files))
    if instead_of is not None:
        _remove(tables, [p for p, old in tables.items() if old.frame() is instead_of])
    return table


def _remove(tables: dict[str, _Table], paths: list[str]) -> None:
    for path in paths:
        table = tables.pop(path, None)  # another thread may have been faster
        if table is None or table.spark.sparkContext._jsc is None:
            continue
        context = table.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


atexit.register(lambda: _remove(_lasting, list(_lasting)))
