"""Allow or block urls by rules, and by a character model where no rule fits.

The urls that a rule decides teach two variable-order Markov models, one of
accepted and one of rejected urls.  Each predicts a character from up to three
before it: a context counts for as much as was seen of it, and what is left
goes to the next shorter one.  A url's log-likelihood difference per character
is compared with the threshold that separates ruled urls best.

The models' symbols and contexts are fixed in number, so that together they
are one array of 4 MB, whatever the number of pages.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.scratch import saved
from kelpie.tables import read_table

#: Rules of the ``pages`` table: a host and how its path starts.
RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
#: Symbols from 1 on; any other character, and what precedes a url, is 0.  All digits are one symbol.
SYMBOLS = ascii_lowercase + "0/.-?"
COUNT = len(SYMBOLS) + 1
#: Characters of the longest context.
ORDER = 3
CELLS = COUNT ** (ORDER + 1)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, ASCII letters in lower case, and the path without query and fragment."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[tuple[str, str], ...], host: Column, path: Column) -> Column:
    """``(verdict, rule)`` of the longest rule that fits, else null.  A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def symbols(url: Column) -> Column:
    """The characters of ``url`` as numbers below ``COUNT``."""
    plain = F.translate(url, ascii_uppercase + "123456789", ascii_lowercase + "0" * 9)
    return F.transform(F.array_remove(F.split(plain, ""), ""), lambda c: F.position(c, F.lit(SYMBOLS)))


def count_grams(urls: DataFrame) -> DataFrame:
    """``code, good, bad``: how often each character follows each context in accepted and rejected ``urls (url, good)``."""
    before = lambda at, back: F.coalesce(F.get("symbols", at - back), F.lit(0)) * COUNT**back
    codes = F.transform("symbols", lambda c, at: sum((before(at, back) for back in range(1, ORDER + 1)), c))
    grams = urls.select("good", symbols(F.col("url")).alias("symbols")).select("good", F.explode(codes).alias("code"))
    return grams.groupBy("code").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))


def smooth(grams: DataFrame) -> DataFrame:
    """``context, good, bad``: the probabilities of all symbols after each possible context."""
    spark = grams.sparkSession
    even = F.array_repeat(F.lit(1 / COUNT), COUNT)
    found = spark.range(1).select(F.col("id").alias("context"), even.alias("good"), even.alias("bad"))
    for order in range(ORDER + 1):
        size = COUNT**order
        place = F.floor(F.col("code") / COUNT) % size, F.col("code") % COUNT
        counts = grams.groupBy(place[0].alias("context"), place[1].alias("symbol")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        seen = counts.groupBy("context").agg(*(part for kind in ("good", "bad") for part in (
            F.map_from_entries(F.collect_list(F.struct("symbol", kind))).alias(f"n_{kind}"),
            F.sum(kind).alias(f"total_{kind}"), F.count_if(F.col(kind) > 0).alias(f"kinds_{kind}"))))
        shorter = found.withColumnRenamed("context", "short")
        rows = spark.range(size).withColumnRenamed("id", "context").join(seen, "context", "left")
        rows = rows.join(shorter, F.col("context") % max(size // COUNT, 1) == F.col("short"))

        def mixed(kind: str) -> Column:
            """The context's own counts, and the shorter one's share for as many as there are different symbols."""
            kinds = F.greatest(F.col(f"kinds_{kind}"), F.lit(1))
            total = F.coalesce(f"total_{kind}", F.lit(0)) + kinds
            own = lambda symbol: F.coalesce(F.try_element_at(f"n_{kind}", symbol.cast("long")), F.lit(0))
            return F.transform(kind, lambda p, symbol: (own(symbol) + kinds * p) / total).alias(kind)

        found = rows.select("context", mixed("good"), mixed("bad"))
    return found


def with_difference(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with the log-likelihood of each among accepted urls less that among rejected ones, per character.

    ``model`` is one row with the array ``ratio``; an empty url has a difference of 0.
    """
    url = F.col("url")
    start = F.struct(F.lit(0).alias("code"), F.lit(0.0).alias("total"))

    def step(so_far: Column, symbol: Column) -> Column:
        code = so_far["code"] % (CELLS // COUNT) * COUNT + symbol
        return F.struct(code.cast("int").alias("code"), (so_far["total"] + F.get("ratio", code)).alias("total"))

    total = F.aggregate(symbols(url), start, step)["total"]
    mean = F.coalesce(total / F.greatest(F.char_length(url), F.lit(1)), F.lit(0.0))
    # Nothing else refers to the array, so Spark puts it into the expression instead of every row.
    columns = urls.columns
    return urls.select(*columns, model.scalar().alias("ratio")).select(*columns, mean.alias("difference"))


def best_threshold(judged: DataFrame) -> DataFrame:
    """One value: the difference from which on urls pass, with the fewest errors in ``judged (difference, good)``.

    Errors count as shares of the accepted and of the rejected; without both kinds it is 0.
    """
    bins = judged.groupBy(F.round("difference", 2).alias("at")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    # Some thousand bins at most, as no character can weigh more than its rarest context allows.
    everything, below = Window.partitionBy(), Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda kind: F.coalesce(F.sum(kind).over(below), F.lit(0)) / F.nullif(F.sum(kind).over(everything), F.lit(0))
    # Midway between two neighbours, as far from either as can be.
    middle = (F.col("at") + F.coalesce(F.lag("at").over(Window.orderBy("at")), "at")) / 2
    errors = bins.select(middle.alias("at"), (share("good") + 1 - share("bad")).alias("errors")).where("errors IS NOT NULL")
    return errors.agg(F.coalesce(F.min_by("at", F.struct("errors", F.abs("at"))), F.lit(0.0)).alias("at"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, difference, verdict`` for each row of ``pages (page_id, url)``.

    ``rules`` are pairs of a verdict (allow or block) and ``host/path``; the
    longest that fits decides.  Elsewhere the models do, with ``difference``
    above 0 for urls like the accepted ones.  They learn from three quarters
    of the ruled urls; the others set the threshold.  Repeated rows are judged
    alike and count each time.  A null or empty url has no host and a
    difference of 0.  Urls of any length are read whole, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    found = longest_rule(rules, F.col("host"), F.col("path")).alias("found")

    def ruled(urls: DataFrame) -> DataFrame:
        return urls.select("*", host.alias("host"), path.alias("path")).select("*", found)

    pages = pages.select("page_id", "url")
    known = ruled(pages).where("found IS NOT NULL").select("url", (F.col("found.verdict") == "allow").alias("good"))
    aside = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    ratios = F.zip_with("good", "bad", lambda good, bad: F.ln(good / bad).cast("float")).alias("ratios")
    contexts = smooth(saved(count_grams(known.where(~aside)))).select(F.struct("context", ratios).alias("x"))
    model = saved(contexts.agg(F.flatten(F.sort_array(F.collect_list("x"))["ratios"]).alias("ratio")))
    threshold = saved(best_threshold(with_difference(known.where(aside), model)))
    judged = F.when(F.col("difference") >= threshold.scalar(), "allow").otherwise("block")
    return ruled(with_difference(pages, model)).select(
        "page_id", "host", "path", "found.rule", "difference", F.coalesce("found.verdict", judged).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may enter the corpus, by their url."""
    return filter_urls(read_table(spark, data_dir, "pages"))
