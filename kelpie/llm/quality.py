"""Score documents for quality with gradient-boosted trees over text statistics.

Statistics of each whole text are computed in parallel.  The trees are grown
from histograms of binned statistics on a bounded sample of labelled rows,
then flattened into arrays that every task walks with numpy, one tree level
at a time for all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.tables import read_table

#: Most labelled rows that a model learns from; those with the lowest hash of their id.
TRAINING_ROWS = 20_000
BINS, DEPTH, TREES, RATE, SMOOTHING = 64, 4, 60, 0.2, 1.0

_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"-()?",
    b"!", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)),
)
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _i] = 1


def text_statistics(text: str) -> list[float]:
    """Shares of kinds of bytes, lengths, and how much words and lines repeat; an empty text gives zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not data.size:
        return [0.0] * (len(_CLASSES) + 8)
    counts = np.bincount(data, minlength=256)
    share = counts[counts > 0] / data.size
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return [
        *(counts @ _CLASS_OF / data.size).tolist(),
        float(np.log1p(data.size)),
        float(-(share * np.log2(share)).sum()),
        len(text) / n,
        max(map(len, words), default=0),
        len(set(words)) / n,
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
    ]


@dataclass
class Trees:
    """Complete trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for 0/1 labels; without rows of both labels, the score is the share of label 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    features, cells = x.shape[1], x.shape[1] * BINS
    flat = binned + np.arange(features) * BINS
    margin, grown = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * cells + flat).ravel()
            g, h = (
                np.bincount(at, np.repeat(v, features), width * cells).reshape(width, features, BINS).cumsum(2)
                for v in (gradient, weight)
            )
            g_all, h_all = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + SMOOTHING) + (g_all - g) ** 2 / (h_all - h + SMOOTHING) - g_all**2 / (h_all + SMOOTHING)
            for i, best in enumerate(gain.reshape(width, -1).argmax(1)):
                f, b = divmod(int(best), BINS)
                if b < len(edges[f]) and gain[i, f, b] > 1e-9:
                    feature[first + i], threshold[first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + SMOOTHING)
        margin += value[leaf]
        grown.append((feature, threshold, value))
    return Trees(*(np.stack(part) for part in zip(*grown)), base)


def _statistics(docs: DataFrame) -> np.ndarray:
    """Statistics and labels of a bounded number of rows ``(text, label)``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    return docs.mapInArrow(measure, "x array<double>, y double").toPandas()


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Learn from ``labels (doc_id, quality)`` and the texts of those ids.

    Rows without an id or a label of 0 or 1 are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_rows)
    )
    # At most ``training_rows`` ids, so the texts needn't be shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    sample = _statistics(rows).sort_values("y", kind="stable")
    if sample.empty:
        return grow_trees(np.zeros((0, 1)), np.zeros(0))
    return grow_trees(np.array(sample["x"].tolist()), sample["y"].to_numpy())


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; only ``text`` is looked at (null: empty)."""
    columns = [f.name for f in docs.schema.fields if f.name != "quality_score"]
    docs = docs.select(*(f"`{c}`" for c in columns))
    at = columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_statistics(t or "") for t in batch.column(at).to_pylist()]).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*columns, "quality_score"])

    schema = docs.withColumn("quality_score", F.lit(0.0)).schema
    # Plain names on the way in: Spark would take a dot in a name for a field of a struct.
    return docs.toDF(*(f"c{i}" for i in range(len(columns)))).mapInArrow(score, schema)


def held_out(remainder: int, parts: int) -> Column:
    """True for documents kept out of training, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of training to measure the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(1, 3))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        held_out(1, 3).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
