"""Link embeddings of the same label whose cosine similarity reaches a threshold.

A pivot-permutation index: reference vectors (pivots) are sampled, and every
vector is described by the pivots nearest to it.  Each pivot has an inverted
list of the vectors it is near to.  Two vectors that share a pivot meet in the
list of the first one they share, where their cosine is computed.  Pivots keep
a distance, so that a dense group has one in common instead of many that are
all about equally near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.graph import components, label_all
from kelpie.scratch import saved
from kelpie.tables import read_table

SIMILARITY = 0.98
#: Vectors sampled as pivots: twice the square root of their number, but at least so many.
PIVOTS = 32
#: Memory for the pivots in each task.  With 64 components these are 131,072, enough for 4 billion vectors;
#: beyond that, the inverted lists grow with the table.
PIVOT_BYTES = 64 << 20
#: Cosines with pivots that a task holds at a time.
COSINES = 1 << 23
#: Pivots whose cosine similarity reaches this are too close; the first one stays.
APART = 0.9
#: Nearest pivots that describe a vector.
NEAREST = 8
#: Vectors of an inverted list that a task compares with each other or with as many others.
BLOCK = 1000


def usable(embedding: str = "embedding"):
    """True for vectors that aren't null, all zero, or with components that are null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(embedding).isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0)


def of_usual_length(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """Rows whose vector is as long as most; of two equally frequent lengths, the longer counts.  Empty ones go."""
    sizes = vectors.where(F.size(embedding) > 0).groupBy(F.size(embedding).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.agg(F.max_by("size", F.struct("n", "size"))).first()[0]
    return vectors.where(F.size(embedding) == F.lit(usual))


def rows_of(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of tiny or huge components stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spread_pivots(sample: np.ndarray, step: int = 1024) -> np.ndarray:
    """Rows of ``sample`` without those too close to an earlier one that stays."""
    unit, stays = _unit(sample), np.ones(len(sample), bool)
    for start in range(0, len(sample), step):
        block = slice(start, start + step)
        for before in range(0, start, step):
            earlier = unit[before : before + step][stays[before : before + step]]
            stays[block] &= (unit[block] @ earlier.T < APART).all(1)
        apart = unit[block] @ unit[block].T < APART
        for i in range(len(apart)):
            if stays[start + i]:
                stays[start + i + 1 : start + step] &= apart[i, i + 1 :]
    return sample[stays]


def _index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """One row per vector ``(label, id, n, embedding)`` and near pivot; ``near`` lists them all."""
    unit = (_unit(pivots) if len(pivots) else pivots).astype(np.float32)
    depth, step = min(NEAREST, len(pivots)), max(1, COSINES // max(1, len(pivots)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                closeness = _unit(rows_of(part.column(3))).astype(np.float32) @ unit.T
                near = np.argpartition(-closeness, depth - 1, axis=1)[:, :depth].astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, depth, dtype=np.int32), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["label", "id", "n", "embedding", "near"])

    kind = vectors.schema["label"].dataType.simpleString()
    described = vectors.mapInArrow(describe, f"label {kind}, id long, n long, embedding array<float>, near array<int>")
    return described.select("*", F.explode("near").alias("pivot"))


def _list_links(threshold: float):
    """Links within one block of an inverted list, or between two: a row for each linked vector."""

    def link(table: pa.Table) -> pa.Table:
        pivot, one_block = table["pivot"][0].as_py(), table["low"][0].as_py() == table["high"][0].as_py()
        ids, weight, side = (table[c].to_numpy() for c in ("id", "n", "side"))
        near = rows_of(table["near"]).astype(np.int64)
        names, at = np.unique(near, return_inverse=True)
        has = np.zeros((len(ids), len(names)), np.float32)
        has[np.arange(len(ids))[:, None], at.reshape(near.shape)] = 1
        unit = _unit(rows_of(table["embedding"]))
        a = np.flatnonzero(side == 0)
        b = a if one_block else np.flatnonzero(side == 1)
        earlier = has[:, names < pivot]
        linked = earlier[a] @ earlier[b].T == 0
        linked &= unit[a] @ unit[b].T >= threshold
        if one_block:
            np.fill_diagonal(linked, False)
        x, y = np.nonzero(linked)
        found = np.bincount(a[x], weight[b[y]], len(ids))
        if not one_block:
            found += np.bincount(b[y], weight[a[x]], len(ids))
        rows = np.flatnonzero(found)
        root = label_all(ids[rows].tolist(), zip(ids[a[x]].tolist(), ids[b[y]].tolist()))
        return pa.table({"id": ids[rows], "links": found[rows].astype(np.int64), "root": pa.array([root[i] for i in ids[rows].tolist()], pa.int64())})

    return link


def link_near_vectors(vectors: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors (vec_id, embedding, label)``.

    Only vectors with the same label are compared.  ``n_links`` counts the
    others linked directly; ``component_id`` is the smallest id that links
    lead to.  Vectors without a label, that are null, empty, zero or not finite,
    or of another length than most are linked with nothing.  Equal vectors and
    repeated rows are compared once and count each; an empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), "label")
    good = of_usual_length(vectors.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()))
    distinct = saved(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")).select("label", "id", "n", "embedding"))
    width = distinct.select(F.size("embedding")).first()
    most = PIVOT_BYTES // (8 * width[0]) if width else PIVOTS
    count = min(most, max(PIVOTS, int(2 * distinct.count() ** 0.5)))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(count).select("embedding").toArrow()
    pivots = spread_pivots(rows_of(sample["embedding"])) if sample.num_rows else np.zeros((0, 1))

    postings = saved(_index(distinct, pivots))
    sizes = postings.groupBy("label", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocked = postings.join(sizes, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "n", "embedding", "near",
    )
    links = saved(met.groupBy("label", "pivot", "low", "high").applyInArrow(_list_links(threshold), "id long, links long, root long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = distinct.join(counts, "id", "left").join(grouped, "id", "left").select(
        "label", "embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"))
