"""Exact search for the vectors with the largest inner products.

Distances from every vector to a few pivots are computed once.  By the
triangle inequality, the largest difference between a query's and a
candidate's distances bounds how near they can be, and so how large their
inner product.  Candidates are evaluated in order of that bound until no
other can enter the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.llm.near_vectors import of_usual_length, rows_of
from kelpie.scratch import saved
from kelpie.tables import read_table

PIVOTS = 24
#: Bytes of query and candidate vectors that meet in one task.  A candidate is
#: sent to each block of queries, so these are the larger ones.
QUERY_BYTES, CANDIDATE_BYTES = 16 << 20, 4 << 20
#: Candidates evaluated at a time.
STEP = 512


def _pivot_table(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """``id, vector, far``: packed components and distances to the pivots.

    One more component brings every candidate to the length of the longest
    (queries have 0 there); the nearest candidate then has the largest inner
    product.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch.column(1))
            squares = (x**2).sum(1)
            to_pivots = squares[:, None] + longest - 2 * x @ pivots.T
            lift = np.sqrt(np.maximum(longest - squares, 0))[:, None]
            up = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))
            near = to_pivots + longest - squares[:, None] - 2 * lift * up
            for_query, for_candidate = (np.sqrt(np.maximum(d, 0)).astype("<f4") for d in (to_pivots, near))
            packed = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (x.astype("<f8"), for_query, for_candidate)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], ["id", "vector", "query_far", "far"])

    return vectors.mapInArrow(measure, "id long, vector binary, query_far binary, far binary")


def _best(k: int, longest: float):
    """The ``k`` best candidates of one block for each query of another."""

    def matrix(table: pa.Table, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(table.num_rows, -1)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and candidates.num_rows:
            ids = candidates["id"].to_numpy()
            x, far = matrix(candidates, "vector", "<f8"), np.ascontiguousarray(matrix(candidates, "far", "<f4").T)
            own = matrix(queries, "vector", "<f8")
            for query, q, distances in zip(queries["id"].to_pylist(), own, matrix(queries, "query_far", "<f4")):
                bound = np.abs(far - distances[:, None]).max(0).astype(np.float64)
                # Single precision may overstate a distance by this much at most.
                bound = np.maximum(bound - 1e-5 * (1 + longest**0.5 + float(distances.max())), 0)
                most = ((q @ q) + longest - bound**2) / 2
                order = np.argsort(-most)
                scores, at = np.zeros(0), np.zeros(0, np.int64)
                for start in range(0, len(order), STEP):
                    if len(scores) == k and most[order[start]] < scores[-1]:
                        break
                    part = order[start : start + STEP]
                    part = part[ids[part] != query]
                    scores, at = np.concatenate([scores, x[part] @ q]), np.concatenate([at, part])
                    best = np.lexsort((ids[at], -scores))[:k]
                    scores, at = scores[best], at[best]
                found.append((np.full(len(at), query), ids[at], scores.astype(np.int64)))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return search


def search_top(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with all other vectors.

    ``vectors (vec_id, embedding)`` hold whole numbers whose inner products
    stay below 2^53.  Equal scores rank by smaller id.  Rows with a null id,
    vector or component take no part, nor do empty vectors and those of another
    length than most.  Rows that repeat count once; an empty table gives no rows.
    """
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
    vectors = of_usual_length(vectors.where(usable)).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["id"])
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(square)).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("embedding").toArrow()
    pivots = rows_of(sample["embedding"]) if count else np.zeros((0, 1))
    table = saved(_pivot_table(vectors, pivots, longest or 0.0).withColumn("asks", F.coalesce(F.expr("id IS NOT NULL") & is_query, F.lit(False))))
    asked = table.where("asks").count()
    width = 8 * pivots.shape[1]
    query_blocks, blocks = asked * width // QUERY_BYTES + 1, count * width // CANDIDATE_BYTES + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = table.where("asks").select(block(query_blocks).alias("q"), every(blocks).alias("c"), "id", "vector", "query_far")
    candidates = table.select(every(query_blocks).alias("q"), block(blocks).alias("c"), "id", "vector", "far")
    pairs = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
    best = pairs.applyInArrow(_best(k, longest or 0.0), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, by inner product of components in 256ths."""
    vectors = read_table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return search_top(vectors.where(finite).select("vec_id", scaled.alias("embedding")), F.col("id") % 50 == 0, 5)
