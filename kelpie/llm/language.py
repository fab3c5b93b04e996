"""Identify the language of texts by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A text's
own list is compared with each: an n-gram counts by how many places it is
out of order, and by the length of the list where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.llm.quality import held_out
from kelpie.tables import read_table

#: N-grams in a profile.
PROFILE = 300
#: Most texts that each language's profile is learned from; those with the lowest hash of their id.
TRAINING_ROWS = 5_000
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For each 16-bit code unit: itself if it may belong to a word, else 0."""
    codes = np.arange(1 << 16)
    keep = [0xD800 <= c < 0xE000 or chr(c).isalpha() for c in codes]
    return np.where(keep, codes, 0).astype(np.uint64)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of a text, words being set off by single gaps."""
    units = np.frombuffer(f" {text.lower()} ".encode("utf-16-le", "surrogatepass"), np.uint16)
    units = letters[units]
    units = units[np.concatenate([[True], (units[1:] > 0) | (units[:-1] > 0)])]
    pairs = units[:-1] << np.uint64(16) | units[1:]
    triples = pairs[:-1] << np.uint64(16) | units[2:]
    return np.unique(np.concatenate([units[units > 0], pairs, triples]), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent codes, ties in order of code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE, training_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Profiles from ``docs (doc_id, text, lang)``; rows with a null in any of these are left out."""
    known = docs.select("doc_id", "text", "lang").dropna()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = known.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= training_rows).select("doc_id", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes, counts = ngram_counts(text, letters)
                arrays = [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "code", "n"])

    # A bounded number of ids per language, so the texts needn't be shuffled.
    counts = known.join(F.broadcast(ids), ["doc_id", "lang"]).select("text", "lang").mapInArrow(count, "lang string, code long, n long")
    totals = counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").toPandas()
    return {lang: part["code"].to_numpy().astype(np.uint64) for lang, part in rows.groupby("lang")}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``; only ``text`` is looked at.

    ``lang_pred`` is the language whose profile is nearest (ties: the first
    by name), or ``und`` for a text that is null or has no letter; fractions
    and digits in circles are none.  ``score`` tells how much nearer it is than
    the next: 0 for a tie, up to 1.  Texts of any length are read whole, rows
    that repeat get the same answer, and an empty table gives no rows.
    """
    langs = sorted(profiles)
    codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    places = np.full((len(codes) + 1, len(langs)), -1)
    for i, lang in enumerate(langs):
        places[np.searchsorted(codes, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None, letters: np.ndarray) -> tuple[str, float]:
        if not langs or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        own = most_frequent(*ngram_counts(text, letters), size)
        at = np.searchsorted(codes, own)
        at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != own)] = len(codes)
        found = places[at]
        distance = np.where(found < 0, size, np.abs(found - np.arange(len(own))[:, None])).sum(0)
        order = np.argsort(distance, kind="stable")
        if len(langs) == 1:
            return langs[0], 1.0
        best, second = distance[order[:2]]
        return langs[order[0]], float((second - best) / second) if second else 0.0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            found = [nearest(t, letters) for t in batch.column(1).to_pylist()]
            arrays = [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training to measure the profiles."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(~held_out(2, 4))))
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
