"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the documents that
the stage before it kept, and the folder that also holds ``labels``.  Columns
besides ``doc_id, text, lang, source`` pass through, whatever their names; an
empty table stays empty.  Rows that repeat exactly share one fate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.lines import remove_repeated_lines
from kelpie.llm.mixing import mix_sources, source_tree
from kelpie.llm.near_copies import group_near_copies
from kelpie.llm.packing import pack_documents, tokenizer_file
from kelpie.llm.quality import fit_quality, score_quality
from kelpie.scratch import temporary_tables
from kelpie.tables import read_table

#: Share of the remaining words that the training mix takes.
MIX_SHARE = 0.8


def _without(docs: DataFrame, name: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with a column ``name`` moved out of an operator's way, and what puts it back in a result."""
    aside = f"{name} of the input"
    columns = [f"`{c}`" for c in docs.columns]

    def restore(result: DataFrame) -> DataFrame:
        return result.drop(name).withColumnRenamed(aside, name).select(*columns)

    return docs.withColumnRenamed(name, aside), restore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on all labels takes for good ones.

    A null text is scored as an empty one.  Without any label every document stays.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    docs, restore = _without(docs, "quality_score")
    return restore(score_quality(docs, model).where("quality_score >= 0.5"))


def keep_first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds.

    A document with nothing left goes, one that was null or empty before
    stays; ``n_chars`` follows the text.
    """
    docs, restore = _without(docs, "removed_runs")
    cleaned = remove_repeated_lines(docs)
    changed = F.size("removed_runs") > 0
    cleaned = cleaned.where(~changed | (F.coalesce(F.regexp_count("text", F.lit(r"\S")), F.lit(0)) > 0))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return restore(cleaned)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest id.

    Documents without words or without an id stay.
    """
    copies = group_near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of the words, taken from large sources less than in proportion; no document is repeated.

    Documents without words go.  A null language or source is a branch of its own.
    """
    docs, restore = _without(docs, "epoch")
    return restore(mix_sources(docs, source_tree(), share=MIX_SHARE, epochs=1))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("repeated passages", keep_first_passages),
    ("near-copies", keep_one_of_near_copies),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        with temporary_tables() as keep:
            docs = keep(stage(spark, docs, sf_dir), instead_of=docs)
    return STAGES[-1][1](spark, docs, sf_dir)
