"""Mix sources to target weights within a tree such as domain, language, source.

A token budget flows from the root to the leaves.  Siblings share their
parent's budget by weight; what a branch can't supply goes to its siblings
first, and to other branches only when the whole parent runs short.  Each
leaf then gives whole epochs and a prefix of one more, shuffled by a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.scratch import saved
from kelpie.tables import read_table

#: Slices of a leaf's shuffled epoch; only the slice where its budget ends is sorted.
SLICES = 4096


def _split_budget(leaves: DataFrame, depth: int, weights: dict[str, float], temper: float) -> DataFrame:
    """``leaves`` with ``budget`` narrowed from their parents at ``depth`` to the nodes one level below."""
    path = F.concat_ws("/", *(F.col(f"k{i}") for i in range(depth + 1)))
    keys = [f"k{i}" for i in range(depth + 1)]
    nodes = leaves.groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"), F.sum("supply").cast("double").alias("most"), F.first("budget").alias("parent")
    )
    own = F.pow(F.col("tokens").cast("double"), F.lit(temper))
    if weights:
        stated = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        own = F.coalesce(F.try_element_at(stated, path), own)
    siblings = Window.partitionBy(*keys[:-1]) if depth else Window.partitionBy(F.lit(0))
    by_need = siblings.orderBy(F.col("most") / F.col("weight"), keys[-1])
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    nodes = nodes.withColumn("weight", own).where("weight > 0 AND most > 0")
    # In order of supply for their weight, branches give all they have for as
    # long as an equal rate for them and all that follow would exceed the budget left.
    needed = F.coalesce(F.sum("most").over(before), F.lit(0.0)) + F.col("most") / F.col("weight") * F.sum("weight").over(onward)
    nodes = nodes.withColumn("short", needed <= F.col("parent"))
    given = F.coalesce(F.sum(F.when(F.col("short"), F.col("most"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("short"), F.col("weight"))).over(siblings)
    share = F.when(F.col("short"), F.col("most")).otherwise((F.col("parent") - given) * F.col("weight") / open_weight)
    return leaves.drop("budget").join(nodes.select(*keys, share.alias("budget")), keys)


def leaf_budgets(leaves: DataFrame, levels: int, budget: float, epochs: float, weights: dict[str, float], temper: float) -> DataFrame:
    """``k0, k1, ..., tokens, budget`` for leaves ``k0, k1, ..., tokens``; leaves without a budget are left out."""
    leaves = leaves.withColumns({"supply": F.col("tokens") * epochs, "budget": F.lit(float(budget))})
    for depth in range(levels):
        leaves = _split_budget(leaves, depth, weights, temper)
    return leaves.drop("supply")


def mix_sources(
    docs: DataFrame, levels: list[Column], share: float, weights: dict[str, float] | None = None,
    epochs: float = 1, temper: float = 0.5, seed: int = 17,
) -> DataFrame:
    """Rows of ``docs`` whose tokens follow the target weights, with a column ``epoch`` from 0.

    ``levels`` name a row's branch from the root down (null: a branch of its
    own).  ``share`` is the budget as a share of all tokens.  ``weights`` maps
    a branch, written ``a/b/c``, to its weight among its siblings; any other
    weighs its tokens to the power ``temper``.  No row is taken more than
    ``epochs`` times, rounded up.  Tokens are words between white space; rows
    without any take no part.  Rows that repeat are taken or left together.
    """
    columns = [c for c in docs.columns if c != "epoch"]
    count = len(levels)
    keys = [f"k{i}" for i in range(count)]
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    branch = [F.coalesce(level.cast("string"), F.lit("(none)")).alias(k) for k, level in zip(keys, levels)]
    identity = F.xxhash64("doc_id", "text").alias("id")
    whole = docs.select(F.struct(*(f"`{c}`" for c in columns)).alias("row"), *branch, identity)
    rows = saved(docs.select(*branch, identity, tokens.alias("tokens")).where("tokens > 0"))

    leaves = saved(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, count, total * share, epochs, weights or {}, temper)
    # A leaf's budget may miss a whole epoch by rounding alone.
    passes = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = saved(plan.select(*keys, passes.alias("full"), (F.col("budget") - passes * F.col("tokens")).alias("rest")))

    # The next epoch's order is a hash seeded with the epoch's number.
    place = F.xxhash64(F.lit(seed), F.col("full"), F.col("id"))
    part = F.shiftrightunsigned(place, 64 - SLICES.bit_length() + 1)
    placed = rows.join(plan, keys).select(*keys, "rest", "tokens", place.alias("place"), part.alias("part"))
    # An order of hashes as unsigned numbers, as slices are.
    order = F.col("place").bitwiseXOR(F.lit(-(2**63)))
    slices = placed.groupBy(*keys, "part").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    through = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("part"))
    slices = slices.withColumn("before", through - F.col("tokens")).where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    last = placed.drop("rest").join(slices.select(*keys, "part", "before", "rest"), [*keys, "part"]).withColumn("order", order)
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy(*keys).orderBy("order"))
    # The first row that no longer fits ends the prefix.
    ends = last.withColumn("so_far", so_far).where("so_far > rest").groupBy(*keys).agg(F.min("order").alias("end"))
    plan = saved(plan.join(ends, keys, "left").select(*keys, "full", "end"))

    taken = whole.join(plan, keys).withColumn("order", place.bitwiseXOR(F.lit(-(2**63))))
    times = F.col("full") + F.when(F.col("order") < F.col("end"), 1).otherwise(0)
    taken = taken.where(F.col("row.text").rlike(r"\S")).withColumn("times", times.cast("int")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")).select("row.*", "epoch")


def source_tree() -> list[Column]:
    """Domain, language and source of a document; sources numbered alike (``news1``, ``news2``) form a domain."""
    return [F.regexp_replace("source", r"\d+$", ""), F.col("lang"), F.col("source")]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix as large as the corpus: small sources are repeated up to
    four times, large ones are thinned out."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_tree(), share=1.0, epochs=4).select("doc_id", "lang", "source", "epoch")
