"""Score documents by how much more they read like a target text than like the corpus.

Two language models, of the target and of the whole corpus, predict each word
from the one before it.  They share one vocabulary, whose size smooths both.  A
document's score is the mean difference of their losses per word: the lower,
the closer to the target.

Pairs of words are counted where their first word is.  The few first words and
pairs that make up a large share of the corpus are counted beforehand and
looked up inside every task, so that no task receives all of their places.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.scratch import saved
from kelpie.tables import read_table

#: Weight of an even guess among all words, as a number of words seen after another one.
SMOOTHING = 1.0
#: Words and pairs with at least twice this share of the corpus are frequent, so that there are 10,000 at most.
FREQUENT = 1 / 5000
#: The smallest hashes of words that tell how many words there are: exactly up to this number, else to about 1%.
LEAST = 8192
#: Characters that a task splits into words at once.
SLICE = 4_000_000
#: Pairs that a task counts at once, at most on average.  Each group
#: sends a row for each text it meets, so larger ones send fewer.
GROUP = 10_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Scripts written without spaces, in which each character counts as a word.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x0F00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def character_kinds() -> np.ndarray:
    """Of each character: 0 between words, 1 part of a word, 2 a word of its own."""
    kinds = {"L": 1, "M": 1, "N": 1, "Z": 0, "C": 0}
    found = np.array([kinds.get(unicodedata.category(chr(c))[0], 2) for c in range(sys.maxunicode + 1)], np.uint8)
    for first, last in _UNSPACED:
        found[first : last + 1][found[first : last + 1] == 1] = 2
    return found


def _words(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words, where each word starts among them, and the text it stands in."""
    texts = [t.lower() for t in texts]
    units = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[units]
    before = np.concatenate([[0], kind[:-1]])
    inside = np.flatnonzero(kind)
    starts = np.flatnonzero(((kind == 2) | (before != 1))[inside])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return units[inside], starts, np.searchsorted(ends, inside[starts], "right")


def word_pairs(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, of the word before each (0 ahead of a text) and of both together, and the text each stands in."""
    units, starts, text = _words(texts, kinds)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 3 + (text,)
    lengths = np.diff(starts, append=len(units))
    powers = np.multiply.accumulate(np.full(lengths.max(), _STEP))
    place = np.arange(len(units)) - np.repeat(starts, lengths)
    words = _mix(np.add.reduceat(_mix((units + np.uint64(1)) * _STEP) * powers[place], starts))
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    before[np.diff(text, prepend=-1) != 0] = 0
    return words, before, _mix(_mix(before * _STEP + np.uint64(1)) + words), text


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Keys and texts of rows ``(key, text)``, in slices of some ``SLICE`` characters."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size >= SLICE:
                yield np.array(keys, np.int64), texts
                keys, texts, size = [], [], 0
    if texts:
        yield np.array(keys, np.int64), texts


@dataclass
class Frequent:
    """Counts of frequent words and pairs (by sorted hash) in the target and the corpus, and the size of the vocabulary."""

    hashes: np.ndarray
    target: np.ndarray
    corpus: np.ndarray
    vocabulary: float

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` stand among the frequent ones, and whether they do."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def loss(self, pair: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Of a word seen ``pair`` times after one that came ``before`` so many words."""
        return -np.log((pair + SMOOTHING / self.vocabulary) / (before + SMOOTHING))


def _survey(texts: DataFrame, kinds) -> DataFrame:
    """``of, hash, n``: the number of pairs (``all``), frequent words and pairs (``often``) and small hashes (``word``) of slices."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _slices(batches):
            words, before, pairs, _ = word_pairs(part, kinds.value)
            often = []
            for hashes in (before, pairs):
                names, n = np.unique(hashes, return_counts=True)
                often.append((names[n >= FREQUENT * len(words)], n[n >= FREQUENT * len(words)]))
            least = np.unique(words)[:LEAST]
            parts = [("all", np.zeros(1, np.uint64), np.array([len(words)])), *(("often", *x) for x in often), ("word", least, np.ones(len(least), np.int64))]
            for of, hashes, n in parts:
                yield pa.RecordBatch.from_arrays([pa.array([of] * len(n), pa.string()), pa.array(hashes.view(np.int64)), pa.array(n)], ["of", "hash", "n"])

    return texts.mapInArrow(look, "of string, hash long, n long")


def _unsigned(rows: pd.Series) -> np.ndarray:
    return rows.to_numpy(np.int64).view(np.uint64)


def find_frequent(texts: DataFrame, target: DataFrame, kinds) -> tuple[Frequent, int]:
    """Frequent words and pairs of ``texts (key, text)`` with their exact counts, and the number of all pairs."""
    seen = saved(_survey(texts, kinds).withColumn("own", F.lit(True)).unionAll(_survey(target, kinds).withColumn("own", F.lit(False))))
    total = seen.where("own AND of = 'all'").agg(F.sum("n")).first()[0] or 0
    # As unsigned numbers the smallest hashes come first.
    words = _unsigned(seen.where("of = 'word'").select("hash").distinct().orderBy(F.col("hash").bitwiseXOR(F.lit(-(2**63)))).limit(LEAST).toPandas()["hash"])
    vocabulary = len(words) if len(words) < LEAST else (LEAST - 1) * 2.0**64 / float(words.max())
    often = seen.where("own AND of = 'often'").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT * total)
    hashes = np.sort(_unsigned(often.select("hash").toPandas()["hash"]))
    found = Frequent(hashes, np.zeros(len(hashes)), np.zeros(len(hashes)), max(vocabulary, 1.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes), np.int64)
        for _, part in _slices(batches):
            for x in word_pairs(part, kinds.value)[1:3]:
                at, known = found.find(x)
                total += np.bincount(at[known], minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(hashes))), pa.array(total)], ["at", "n"])

    for rows, counts in ((target, found.target), (texts, found.corpus)):
        if len(hashes):
            sums = rows.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
            counts[sums["at"]] = sums["n"]
    return found, total


def _packed(x: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: bytes that are mostly zero compress well."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


_BINARY = ("before", "pairs", "times", "keys", "at", "sums")


def _dealt(texts: DataFrame, kinds, frequent, bits: int, of_target: bool) -> DataFrame:
    """Pairs of words of ``texts (key, text)``, dealt into ``2 ** bits`` groups by their first word, or whole if that is frequent.

    A row holds the distinct pairs of a slice in one group, how often each
    occurs, and for each occurrence the place of its text in ``keys``.  Losses of
    frequent pairs are known already: the slice's first row has their ``sums``.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, known = np.arange(1, 2**bits, dtype=np.uint64) << np.uint64(64 - bits), frequent.value
        for keys, part in _slices(batches):
            _, before, pairs, text = word_pairs(part, kinds.value)
            (first, first_known), (whole, whole_known) = known.find(before), known.find(pairs)
            sums = np.zeros((0, 4))
            if not of_target and whole_known.any():
                losses = (known.loss(c[whole[whole_known]], c[first[whole_known]]) for c in (known.target, known.corpus))
                near, far, n = (np.bincount(text[whole_known], x, len(keys)) for x in (*losses, None))
                sums = np.stack([keys.view(np.float64), near, far, n], 1)[n > 0]
            before, pairs, text, first_known = (x[~whole_known] for x in (before, pairs, text, first_known))
            place = _mix(np.where(first_known, pairs, before))
            order = np.lexsort((pairs, place))
            before, pairs, text, place = before[order], pairs[order], text[order], place[order]
            cuts = [0, *np.searchsorted(place, edges).tolist(), len(place)]
            for group, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a == b and (group or not len(sums)):
                    continue
                opens = np.flatnonzero(np.diff(pairs[a:b], prepend=~pairs[a : a + 1]))
                held, at = (np.zeros(0, np.int64),) * 2 if of_target else np.unique(text[a:b], return_inverse=True)
                times = np.diff(opens, append=b - a)
                packed = [before[a:b][opens], pairs[a:b][opens], times.astype(np.uint32), keys[held], at.astype(np.uint32), sums if not group else sums[:0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group], pa.int32()), pa.array([of_target]), *(pa.array([_packed(np.ascontiguousarray(x).ravel())], pa.binary()) for x in packed)],
                    ["group", "of_target", *_BINARY])

    return texts.mapInArrow(deal, "group int, of_target boolean, " + ", ".join(f"{c} binary" for c in _BINARY))


def _group_losses(frequent):
    """Summed losses of each text over the pairs of one group."""

    def losses(table: pa.Table) -> pa.Table:
        known, of_target = frequent.value, table["of_target"].to_pylist()
        kinds = (np.uint64, np.uint64, np.uint32, np.int64, np.uint32, np.float64)
        before, pairs, times, keys, at, sums = ([_unpacked(x, kind) for x in table[c].to_pylist()] for c, kind in zip(_BINARY, kinds))
        names, first, place = np.unique(np.concatenate(pairs), return_index=True, return_inverse=True)
        weight, theirs = np.concatenate(times), np.repeat(of_target, [len(p) for p in pairs])
        target, corpus = (np.bincount(place[x], weight[x], len(names)) for x in (theirs, ~theirs))
        # How often the first word of each pair came: here if all its pairs are, else as counted before.
        words, of_word = np.unique(np.concatenate(before)[first], return_inverse=True)
        spot, often = known.find(words)
        totals = [np.bincount(of_word, n, len(words)) for n in (target, corpus)]
        for total, counted in zip(totals, (known.target, known.corpus)):
            total[often] = counted[spot[often]]
        near, far = known.loss(target, totals[0][of_word]), known.loss(corpus, totals[1][of_word])
        rows, start = [(np.zeros(0, np.int64), *(np.zeros(0),) * 3)], 0
        for i, p in enumerate(pairs):
            if not of_target[i]:
                each = np.repeat(place[start : start + len(p)], times[i])
                rows.append((keys[i], *(np.bincount(at[i], w, len(keys[i])) for w in (near[each], far[each], None))))
                done = sums[i].reshape(-1, 4)
                rows.append((np.ascontiguousarray(done[:, 0]).view(np.int64), *done[:, 1:].T))
            start += len(p)
        columns = zip(("key", "near", "far", "n"), map(np.concatenate, zip(*rows)), (np.int64, np.float64, np.float64, np.int64))
        return pa.table({name: pa.array(c.astype(kind)) for name, c, kind in columns})

    return losses


def score_relevance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_chars, target_loss, corpus_loss, difference`` for each row of ``docs (doc_id, text)``.

    ``target (text)`` is the text to look for.  Words are in lower case; each
    punctuation mark, and each character of a script written without spaces,
    is a word.  Losses are in nats per word, given the word before it; a text
    without words (or null) has none (null).  Texts are read whole, rows that
    repeat score alike and count each time, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Rows that repeat share a key: their sums and counts grow alike, so the means stay.
    key = F.xxhash64("doc_id", "text").alias("key")
    texts, target = docs.where("text IS NOT NULL").select(key, "text"), target.where("text IS NOT NULL").select(F.lit(0).cast("long").alias("key"), "text")
    kinds = docs.sparkSession.sparkContext.broadcast(character_kinds())
    known, total = find_frequent(texts, target, kinds)
    frequent = docs.sparkSession.sparkContext.broadcast(known)
    bits = max(5, (total // GROUP).bit_length())
    dealt = _dealt(texts, kinds, frequent, bits, False).unionAll(_dealt(target, kinds, frequent, bits, True))
    parts = dealt.groupBy("group").applyInArrow(_group_losses(frequent), "key long, near double, far double, n long")
    sums = parts.groupBy("key").agg(*((F.sum(c) / F.sum("n")).alias(c) for c in ("near", "far")))
    rows = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), key)
    return rows.join(sums, "key", "left").select(
        "doc_id", "n_chars", F.col("near").alias("target_loss"), F.col("far").alias("corpus_loss"), (F.col("near") - F.col("far")).alias("difference")
    )


def document_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close every document is to the benchmark passages, against the corpus as a whole."""
    return score_relevance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
