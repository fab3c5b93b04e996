"""Group near-copies of texts by the Jaccard similarity of their word shingles.

HyperMinHash sketches find texts that may be alike: the smallest hash of each
bucket is kept as its count of leading zeros and a few bits after them.
Bands of registers bring similar texts together, an estimate corrected for
chance matches of registers drops the rest, and what remains close enough is
compared on full shingle sets.  Texts with the same set are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.graph import components
from kelpie.scratch import saved
from kelpie.tables import read_table

SHINGLE, SIMILARITY = 5, 0.75
#: Registers of a sketch, and how many of them form a band (64 bits).  A pair
#: at the similarity threshold shares no band once in 100,000 pairs.
REGISTERS, BAND = 128, 4
MANTISSA = 10
#: Estimated similarity from which texts are compared in full: six standard errors below the threshold.
LIKELY = 0.5
#: Texts that a task compares with each other or with as many others, and how
#: many texts of a larger family visit each of its blocks.
BLOCK, VISITORS = 256, 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEEDS = _mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * _MIX)


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words lie between ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = _mix(rolled * _MIX + hashes[i : len(words) - size + 1 + i])
    return np.unique(rolled)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty set.

    A bucket that no hash falls into takes the smallest of all hashes,
    scrambled anew for that bucket, so small sets fill their sketch too.
    """
    shift = np.uint64(64 - (REGISTERS.bit_length() - 1))
    low = np.arange(REGISTERS, dtype=np.uint64) << shift
    at = np.minimum(np.searchsorted(shingles, low), len(shingles) - 1)
    least = shingles[at] - low
    empty = (shingles[at] < low) | (least >> shift > 0)
    if empty.any():
        least[empty] = [(_mix(shingles ^ seed) & ((np.uint64(1) << shift) - np.uint64(1))).min() for seed in _SEEDS[empty]]
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = int(shift) + 1 - exponent
    return (zeros * 2**MANTISSA + ((2 * fraction - 1) * 2**MANTISSA).astype(np.int64) % 2**MANTISSA).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets by the rows of their registers.

    Two different minima agree in leading zeros once in three times, and then
    in the bits after them by chance; such matches are taken off.
    """
    chance = 1 / 3 / 2**MANTISSA
    return ((a == b).mean(1) - chance) / (1 - chance)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, registers``; equal sets have the same digest."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), sketch(s).tobytes()) if len(s) else (0, None, None))
            kinds = (pa.int64(), pa.binary(), pa.binary())
            arrays = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_shingles", "digest", "registers"])

    return docs.mapInArrow(make, "doc_id long, n_shingles long, digest binary, registers binary")


def _likely_links(sets: DataFrame) -> DataFrame:
    """Enough links ``a, b`` between sets ``(id, registers)`` to join all that share a band and may be alike.

    Each set meets one member of every band it shares.  Members of a band that
    this leaves in different parts then meet each other.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = REGISTERS // BAND
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, count)
            keys = _mix(keys + np.arange(count, dtype=np.uint64) * _MIX).view(np.int64)
            ids = np.repeat(batch.column(0).to_numpy(), count)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["id", "band"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (2, 3))
            alike = pa.array(estimate(x, y) >= LIKELY)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(alike) for i in (0, 1)], ["a", "b"])

    banded = sets.select("id", "registers").mapInArrow(bands, "id long, band long")
    chosen = F.min(F.struct(F.xxhash64("band", "id").alias("turn"), "id"))
    centres = banded.groupBy("band").agg(chosen.alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(banded.join(centres.select("band", "n", F.col("centre.id").alias("b")), "band"))
    pairs = shared.where("id != b").select(F.col("id").alias("a"), "b").distinct()
    first, second = (sets.select(F.col("id").alias(c), F.col("registers").alias(f"registers_{c}")) for c in "ab")
    near = saved(pairs.join(first, "a").join(second, "b").select("a", "b", "registers_a", "registers_b").mapInArrow(compare, "a long, b long"))

    joined = components(near).select("id", F.col("component").alias("part"))
    # Both members of a band of two have met.
    members = shared.where("n > 2").select("id", F.col("band").alias("component")).join(joined, "id", "left")
    members = _split(saved(members.select("id", "component", F.coalesce("part", "id").alias("part"))))
    met = _meetings(members.join(sets.select("id", "registers"), "id"), "registers")
    return near.unionAll(met.groupBy("component", "low", "high").applyInArrow(_sketch_links, "a long, b long"))


def _split(members: DataFrame) -> DataFrame:
    """``id, part, component, block, others``: blocks of each component in which several parts are left.

    Blocks of texts apart come first, then those of the largest part, which meet only the former.
    """
    parts = members.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("component").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "component", F.col("main.part").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("apart"), F.ceil(F.col("main.n") / BLOCK).cast("int").alias("rest"),
    )
    is_main, turn = F.col("part") == F.col("main"), F.xxhash64("id")
    block = F.when(is_main, F.col("apart") + F.pmod(turn, "rest")).otherwise(F.pmod(turn, "apart")).cast("int")
    others = F.sequence(F.lit(0), F.when(is_main, F.col("apart")).otherwise(F.col("apart") + F.col("rest")) - 1)
    return members.join(split, "component").select("id", "part", "component", block.alias("block"), others.alias("others"))


def _meetings(members: DataFrame, value: str) -> DataFrame:
    """A row of each member for each of the ``others`` that its block meets."""
    return members.withColumn("other", F.explode("others")).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "part", value,
    )


def _joining_links(table: pa.Table, alike) -> pa.Table:
    """Links that join the parts of one block, or of two; ``alike(i, others)`` picks the rows that are like row ``i``."""
    ids, sides = table["id"].to_pylist(), table["side"].to_numpy()
    group, links = np.unique(table["part"].to_numpy(), return_inverse=True)[1], []
    two = sides.max(initial=0) > 0
    for i in range(len(ids)):
        if two and sides[i]:
            break
        others = np.flatnonzero((group != group[i]) & (sides > 0 if two else np.arange(len(ids)) > i))
        for j in alike(i, others) if len(others) else ():
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _sketch_links(table: pa.Table) -> pa.Table:
    """Links by estimated similarity between parts of one block of sketches, or of two."""
    table = table.sort_by([("side", "ascending"), ("id", "ascending")])
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
    return _joining_links(table, lambda i, others: others[estimate(registers[others], registers[i]) >= LIKELY])


def _block_links(table: pa.Table) -> pa.Table:
    """Links by full shingle sets between parts of one block of texts, or of two; texts of one part aren't compared."""
    table = table.sort_by([("side", "ascending"), ("id", "ascending")])
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        ratio = np.minimum(sizes[others], sizes[i]) / np.maximum(sizes[others], sizes[i])
        others = others[ratio >= SIMILARITY]
        if not len(others):
            return others
        values = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        common = np.add.reduceat((sets[i][at] == values).astype(np.int64), np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        # In whole numbers, so that a pair just at the threshold counts.
        return others[100 * common >= round(100 * SIMILARITY) * (sizes[i] + sizes[others] - common)]

    return _joining_links(table, alike)


def _compared(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links between ``members (id, part, component, block, others)``: each block meets the ``others`` of its family."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([shingle_set(t).tobytes() for t in batch.column(5).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], packed], ["id", "part", "component", "block", "others", "shingles"])

    placed = texts.join(members, "id").select("id", "part", "component", "block", "others", "text")
    full = placed.mapInArrow(shingle, "id long, part long, component long, block int, others array<int>, shingles binary")
    return _meetings(full, "shingles").groupBy("component", "low", "high").applyInArrow(_block_links, "a long, b long")


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Enough links ``a, b`` between sets with the required similarity to join all that are connected.

    A family of texts that may be alike is compared in blocks.  Some of its
    texts visit every block, so copies of one original are joined in a single
    pass.  Only texts that are still apart from the largest part of their
    family then meet all the others.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(sets.select("id", "digest"), "id").select("id", "text")
    families = saved(components(_likely_links(sets)))
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "component").withColumn("turn", F.xxhash64("id"))
    own = F.pmod("turn", F.col("blocks")).cast("int")
    visits = F.pmod(F.shiftright("turn", 20), F.col("blocks") * F.lit(BLOCK // VISITORS)) == 0
    # A visitor counts as one of the block, so that it is compared with the others there.
    members = members.withColumn("block", F.explode(F.when(visits, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))))
    first = saved(_compared(texts, members.select("id", F.col("id").alias("part"), "component", "block", F.array("block").alias("others"))))

    joined = saved(components(first).select("id", F.col("component").alias("part")))
    large = families.join(sizes.where("blocks > 1").select("component"), "component").join(joined, "id", "left")
    large = saved(large.select("id", "component", F.coalesce("part", "id").alias("part")))
    second = _compared(texts, _split(large))
    return joined.select(F.col("id").alias("a"), F.col("part").alias("b")).unionAll(second)


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs (doc_id, text)``.

    Documents whose shingle sets have a similarity of 0.75 or more are
    linked; ``component_id`` is the smallest id that links lead to, and that
    document is the one to keep.  A text without words (or null) is linked
    with nothing, and so is a row without an id, which has no component and
    is kept.  Rows may repeat, but an id stands for one text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = saved(sketches(docs))
    usable = made.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = saved(usable.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers")))
    grouped = components(_links(docs, sets))
    same = usable.select("doc_id", "digest").join(sets.select("digest", "id"), "digest").join(grouped, "id", "left")
    found = same.groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("found"))
    component = F.coalesce("found", "doc_id")
    return made.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, and which document of each group to keep."""
    return group_near_copies(read_table(spark, data_dir, "documents"))
