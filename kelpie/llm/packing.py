"""Pack tokenized documents into fixed-length training sequences.

Every document is cut into full windows and one remaining piece.  The
remaining pieces are combined by minimum bin slack: a window starts with the
longest length left, and subset sums over the lengths still available, kept
as bits of one integer, show how close the rest of the window can be filled.
The planner sees only how many pieces have each length (one row per possible
length, however large the corpus is) and repeats each pattern as often as
the counts allow, so its work doesn't grow with the documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.scratch import saved
from kelpie.tables import read_table

CAPACITY = 4096
END_ID = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = PIECES + ", sequence_id long, offset long"
# Bytes of text that a task encodes at once; its different words take several times as much memory.
_BLOCK_BYTES = 8 << 20
# Texts with these go through the tokenizer itself: special tokens, the word
# mark used below, and characters that Python lower-cases or splits differently.
_UNUSUAL = ("<|", "\0", "\u03a3", "\x1c", "\x1d", "\x1e", "\x1f")


def _is_unusual(text: str) -> bool:
    """True for what Python may read differently, unassigned characters included: the tokenizer may know them."""
    if any(x in text for x in _UNUSUAL):
        return True
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


def _classes() -> dict[str, str]:
    """Letters and numbers of Unicode as the inside of a character class."""
    runs: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        kind = runs.get(unicodedata.category(chr(code))[0])
        if kind is None:
            continue
        if kind and kind[-1][1] == code - 1:
            kind[-1][1] = code
        else:
            kind.append([code, code])
    return {k: "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in v) for k, v in runs.items()}


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """The encoder for the content of a tokenizer file; a Python worker keeps it for its next task."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer, stated = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    end = stated["model"]["end_of_word_suffix"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in stated["added_tokens"]}
    ranks = {}
    for token, rank in stated["model"]["vocab"].items():
        if token not in special:
            whole = len(token) > len(end) and token.endswith(end)
            ranks[bytes(byte_of[c] for c in (token.removesuffix(end) if whole else token)) + b"\0" * whole] = rank
    merges = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
    closes = np.zeros(max(ranks.values()) + 1, bool)
    closes[[rank for token, rank in ranks.items() if token.endswith(b"\0") and len(token) > 1]] = True

    pattern = stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    for name, ranges in _classes().items():
        pattern = pattern.replace(f"[\\p{{{name}}}]", f"[{ranges}]").replace(f"\\p{{{name}}}", ranges)
    find_parts = re.compile(pattern).findall

    def slowly(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        slow = {i: slowly(text) for i, text in enumerate(texts) if _is_unusual(text)}
        lowered = ["" if i in slow else unicodedata.normalize("NFC", text).lower() for i, text in enumerate(texts)]
        words = pc.utf8_split_whitespace(pa.array(lowered, pa.string()))
        coded = words.flatten().dictionary_encode()
        parts = [[w] if w.isalpha() else find_parts(w) for w in coded.dictionary.to_pylist()]
        ids = merges.encode_to_numpy("\0".join([*chain.from_iterable(parts), ""]))
        ends = np.append(0, np.flatnonzero(closes[ids]) + 1)[np.cumsum([0, *map(len, parts)])]
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)).take(coded.indices)
        packed = found.flatten().to_numpy().astype("<u4").tobytes()
        stops = (4 * found.offsets.to_numpy().astype(np.int64)[words.offsets.to_numpy()]).tolist()
        return [slow.get(i, packed[a:b]) for i, (a, b) in enumerate(pairwise(stops))]

    return encode


def texts_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Texts to their token ids (little-endian unsigned 32-bit) for a BPE file with word ends.

    Gives the ids of ``Tokenizer.encode``, several times as fast: the
    file's merges run in tiktoken with a mark byte for the end of a word,
    once for each different word of the texts.
    """
    with open(path, encoding="utf-8") as file:
        return _encoder(file.read())


def word_encoder(path: str) -> Callable[[str], bytes]:
    """``texts_encoder`` for one text at a time."""
    encode = texts_encoder(path)
    return lambda text: encode([text])[0]


def text_blocks(batch: pa.RecordBatch, block_bytes: int = _BLOCK_BYTES) -> list[pa.RecordBatch]:
    """The rows ``(doc_id, text)`` of a batch in blocks of at most ``block_bytes`` of text and one text more."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // block_bytes)) + 1
    return [batch.slice(a, b - a) for a, b in pairwise([0, *edges.tolist(), batch.num_rows])]


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of each document: full windows, then what remains.  A null text counts as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = texts_encoder(tokenizer_path)
        end = struct.pack("<I", end_id)
        for block in chain.from_iterable(map(text_blocks, batches)):
            rows = []
            encoded = encode([text or "" for text in block.column(1).to_pylist()])
            for doc_id, ids in zip(block.column(0).to_pylist(), encoded):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = list(zip(*rows)) or [()] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return narrow.mapInArrow(cut, PIECES)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length go into the next window.

    The longest length left is always in.  A sum equal to the capacity is
    taken first, then one equal to a smaller power of two (such a sequence
    needs no padding either), then the largest below the capacity.
    """
    seed = max(counts)
    room = capacity - seed
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length] - (length == seed), room // length)
        batch = 1
        while left > 0:
            take = min(batch, left)
            grown = reached | (reached << (take * length)) & mask
            if grown != reached:
                steps.append((length, take, reached))
                reached = grown
            left -= take
            batch *= 2
        if reached >> room & 1:
            break
    exact = [capacity] + [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if seed <= 1 << b < capacity]
    rest = next((t - seed for t in exact if reached >> (t - seed) & 1), reached.bit_length() - 1)
    uses = {seed: 1}
    for length, take, before in reversed(steps):
        if not before >> rest & 1:
            uses[length] = uses.get(length, 0) + take
            rest -= take * length
    return uses


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go.

    Rows ``(length, first rank, uses, first sequence, offset)``: of the
    pieces with that length, those from ``first rank`` on go in groups of
    ``uses`` into consecutive sequences, side by side from ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        uses = fill_window(left, capacity)
        repeats = min(left[length] // n for length, n in uses.items())
        offset = 0
        for length, n in uses.items():
            rows.append((length, ranks[length], n, sequence, offset))
            offset += n * length
            ranks[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    Pieces of one length are ranked in parallel: each falls into a slice of
    its length by a hash, is numbered there, and the slices' sizes give the
    number to start from.
    """
    pieces = saved(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_windows(counts, capacity)
    slices = max(256, max(counts.values(), default=0) // 100_000)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    sizes = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start"))
    ranked = (
        sliced.withColumn("within", within)
        .join(starts, ["length", "slice"])
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + F.col("within") - 1).alias("rank"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (2, 5))
            _, first, uses, sequence, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            turn, slot = np.divmod(rank - first, uses)
            arrays = [*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of ``docs (doc_id, text)`` with its place in a sequence.

    An empty or null text is packed as its end id alone; repeated rows are
    packed as often as they occur; other columns are ignored; an empty table
    gives no pieces.
    """
    return pack_pieces(cut_documents(docs, tokenizer_path, capacity, end_id), capacity)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents``, packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
