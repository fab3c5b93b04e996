"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, which change
places behind the marks ``<P>``, ``<S>`` and ``<M>``.  One regular expression
a row does it: possessive groups of exactly as many characters as each part
has, put back in another order by a single replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.tables import read_table

#: Any one character, line ends and those outside the basic plane included.
UNIT = r"(?s:.)"
#: Characters counted at a time.
BLOCK = 4096
#: What replaces a whole match, by form: suffix first, or prefix first.
ORDERS = {"spm": "<S>$3<P>$1<M>$2", "psm": "<P>$1<S>$3<M>$2"}
#: How a rearranged text is read, and in which order its groups were.
READS = {"spm": (r"(?s)\A<S>(.*?)<P>(.*?)<M>(.*)\z", "$2$3$1"), "psm": (r"(?s)\A<P>(.*?)<S>(.*?)<M>(.*)\z", "$1$3$2")}


def count_units(text: Column) -> Column:
    """Characters of ``text``, counted by pattern: whole blocks first, so that few matches are held at a time."""
    whole = F.regexp_count(text, F.lit(f"{UNIT}{{{BLOCK}}}+")) * BLOCK
    return (whole + F.regexp_count(F.substring(text, whole + 1, F.lit(BLOCK)), F.lit(UNIT))).cast("long")


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id, text, n, form, prefix_chars, middle_chars, output`` for each row of ``docs (doc_id, text)``.

    ``plain`` percent of the texts stay as they are, as do empty ones and those
    that hold a mark; of the others, ``suffix_first`` percent begin with the
    suffix (form ``spm``) and the rest with the prefix (``psm``).  A null text
    counts as an empty one and a null id as an id without digits.  Rows that
    repeat are cut alike.  Texts of any length are cut whole, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select("doc_id", text).withColumn("n", count_units(F.col("text")))
    first, second, kept, turned = draws(F.col("doc_id"), seed)
    rows = rows.withColumns({"cut": first % (F.col("n") + 1), "other": second % (F.col("n") + 1)})
    stays = (F.col("n") == 0) | F.col("text").rlike("<[PSM]>") | (kept % 100 >= 100 - plain)
    form = F.when(stays, "plain").when(turned % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select(
        "doc_id", "text", "n", form.alias("form"), F.least("cut", "other").alias("a"), F.greatest("cut", "other").alias("b"))
    groups = F.format_string(rf"\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)({UNIT}{{%d}}+)\z", "a", F.col("b") - F.col("a"), F.col("n") - F.col("b"))
    order = F.when(F.col("form") == "spm", ORDERS["spm"]).otherwise(ORDERS["psm"])
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "text", "n", "form", F.when(moved, F.col("a")).alias("prefix_chars"),
        F.when(moved, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(moved, F.regexp_replace("text", groups, order)).otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` made ``output`` of."""
    text = output
    for name, (pattern, order) in READS.items():
        text = F.when(form == name, F.regexp_replace(output, pattern, order)).otherwise(text)
    return text


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of what it becomes and of the text restored from that."""
    made = rearrange(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
