"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links (a, b)``; a component is named by its smallest id.

    Each round links ids to the smallest neighbour of their neighbours, once
    from above and once from below, until only stars remain; the number of
    rounds grows with the logarithm of the longest path.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        print_of = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if print_of == state:
            break
        state = print_of
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        links = saved(small.select("x.a", F.col("x.low").alias("b")).where("a != b").distinct(), instead_of=links)
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def label_all(ids: list[int], pairs) -> dict[int, int]:
    """Components of a few links held in memory, each id with the smallest one it reaches."""
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
