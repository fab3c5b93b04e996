"""Per-partition functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

PartitionFn = Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_partitions(df: DataFrame, fn: PartitionFn, schema: str, partitions: int | None = None) -> DataFrame:
    """Run ``fn(partition_index, batches)`` once per input partition.

    ``fn`` receives the partition's Arrow record batches as one iterator, so
    any setup it does runs once per partition; the index is the 0-based
    number of the input partition.  ``partitions`` spreads the input over
    that many partitions first (round robin).
    """
    if partitions:
        df = df.repartition(partitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInArrow(run, schema)
