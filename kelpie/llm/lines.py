"""Remove passages that repeat across a corpus, keeping their first copy.

A passage is a run of whole lines with at least ``min_words`` words.  The
documents are sequences of line numbers, whose suffixes are sorted by prefix
doubling: ranks of suffixes by their first 1, 2, 4, ... lines come from
sorting pairs of the ranks before.  Only suffixes that share that many lines
with another one stay in the race.  Suffixes with a longer common prefix form
an interval of the suffix array, known by two ranks that cover it; all but the
first of an interval, in order of document and line, are later copies.
Overlapping and touching copies merge into maximal runs, which are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.scratch import saved
from kelpie.tables import read_table

MIN_WORDS = 50


def numbered_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc, at, line, a, b, until, since``: the lines with words of each text in ``docs (doc_id, text)``.

    ``doc`` is the id and a hash of the text, ``at`` counts lines with words
    and ``line`` all lines, from 0.  ``a`` and ``b`` are independent hashes of a
    line: two lines that agree in both are equal.  The shortest runs with
    enough words that start at a line or end ahead of it reach to ``until`` and
    from ``since``.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        at.alias("line"), F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    texts = (
        docs.where(F.col("text").isNotNull())
        .select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc"), F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
        .where(F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"]) >= min_words)
        .groupBy("doc").agg(F.first("lines").alias("lines"))  # repeated rows are one document
    )
    # The row after the last line ends the runs that reach it.
    none = F.lit(None).cast("long")
    end = F.array(F.struct(F.lit(None).cast("int").alias("line"), none.alias("a"), none.alias("b"), F.lit(0).alias("words")))
    rows = texts.select("doc", F.posexplode(F.concat("lines", end)).alias("at", "x")).select("doc", "at", "x.*")
    in_order = Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    by_words = Window.partitionBy("doc").orderBy("before")
    return rows.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0))).select(
        "doc", "at", "line", "a", "b",
        F.min("at").over(by_words.rangeBetween(min_words, Window.unboundedFollowing)).alias("until"),
        F.max("at").over(by_words.rangeBetween(Window.unboundedPreceding, -min_words)).alias("since"))


def rank(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``doc, at, rank`` of those ``suffixes`` whose ``keys`` another one has too; ranks follow the order of the keys."""
    shared = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    # Ids rise from each sorted partition to the next.
    ranks = saved(shared.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("_rank")))
    return saved(suffixes.join(ranks, keys).select("doc", "at", F.col("_rank").alias("rank")))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, runs``: the later copies in each document, as ``(first, last)`` lines from 0.

    Blank lines are skipped when runs are compared.
    """
    lines = saved(numbered_lines(docs, min_words))
    starting = lines.where("until IS NOT NULL").select("doc", F.col("at").alias("start"), (F.col("until") - F.col("at")).alias("size"))
    ending = lines.where("since IS NOT NULL").select("doc", F.col("since").alias("start"), (F.col("at") - F.col("since")).alias("size"))
    spans = starting.unionAll(ending)
    suffixes, keys, runs = lines.where("a IS NOT NULL").select("doc", "at", "a", "b"), ["a", "b"], []
    # Lines have a word at least, so such a run has ``min_words`` lines at most.
    for level in range(max(1, min_words).bit_length()):
        reach = 2**level
        ranked = rank(suffixes, keys)
        sized = spans.where(F.col("size").between(reach, 2 * reach - 1)).withColumn("rest", F.col("start") + F.col("size") - reach)
        head = ranked.select("doc", F.col("at").alias("start"), F.col("rank").alias("head"))
        tail = ranked.select("doc", F.col("at").alias("rest"), F.col("rank").alias("tail"))
        runs.append(sized.join(head, ["doc", "start"]).join(tail, ["doc", "rest"]).select("doc", "start", "size", "head", "tail"))
        following = Window.partitionBy("doc").orderBy("at").rangeBetween(reach, reach)
        suffixes, keys = ranked.withColumn("next", F.max("rank").over(following)).where("next IS NOT NULL"), ["rank", "next"]
    found = runs[0]
    for more in runs[1:]:
        found = found.unionAll(more)
    found = saved(found.distinct())
    interval, origin = ["size", "head", "tail"], F.struct("doc", "start")
    first = found.groupBy(*interval).agg(F.min(origin).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = found.join(first, interval).where(origin != F.col("origin"))
    return _merged(copies.select("doc", "start", (F.col("start") + F.col("size") - 1).alias("stop")), lines)


def _merged(copies: DataFrame, lines: DataFrame) -> DataFrame:
    """Overlapping and touching runs of each document joined into maximal ones, in numbers of all its lines."""
    order = Window.partitionBy("doc").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = copies.withColumn("opens", F.when(F.col("start") <= reach + 1, 0).otherwise(1))
    numbered = opened.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    for end, name in (("start", "first"), ("stop", "last")):
        whole = whole.join(lines.select("doc", F.col("at").alias(end), F.col("line").alias(name)), ["doc", end])
    return whole.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of passages, and with a column ``removed_runs``.

    ``removed_runs`` lists what went as ``(first, last)`` line numbers of the
    original text.  A text that is a copy as a whole becomes empty; null and
    empty texts stay as they are.  Rows that repeat exactly get the same
    result.  Any other columns are kept.
    """
    columns = [c for c in docs.columns if c != "removed_runs"]
    runs = repeated_runs(docs.select("doc_id", "text"), min_words)
    found = runs.select(F.col("doc").alias("key"), "runs")
    whole = docs.select(F.struct(*(f"`{c}`" for c in columns)).alias("row"))
    joined = whole.join(found, (F.col("row.doc_id").eqNullSafe(F.col("key.doc_id"))) & (F.xxhash64("row.text") == F.col("key.digest")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, at: ~F.exists("runs", lambda r: at.between(r["first"], r["last"])))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    return joined.select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in columns), F.coalesce("runs", none).alias("removed_runs"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after passages of 50 words and more are kept only once in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
