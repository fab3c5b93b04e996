"""Find licence notices in files with a positional index of rare words.

Of each notice's key phrase, the word that the fewest files hold (highest
IDF) is looked up in a file.  Where it stands, the notices that contain it
are laid over the text by relative position: the key phrase must match word
for word, and the share of the notice's other words that stand in place,
weighted by IDF, is the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.tables import read_table


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    text: str
    base: bool = False


NOTICES = (
    Notice("gpl", "gnu general public license", "licensed under the gnu general public license", True),
    Notice("apache", "apache license", "licensed under the apache license", True),
    Notice("cc-by", "cc by", "licensed under cc by", True),
    Notice("mit", "mit license", "released under the mit license", True),
    Notice("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license", "licensed under the gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Notice("bsd", "bsd license", "released under the bsd license"),
    Notice("bsd-2-clause", "bsd 2 clause license", "bsd 2 clause license"),
    Notice("bsd-3-clause", "bsd 3 clause license", "bsd 3 clause license"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    # Wording of the licences themselves, for files that hold one without its name.
    Notice("mit", "to deal in the software without restriction",
           "associated documentation files the software to deal in the software without restriction including without limitation the rights"),
    Notice("isc", "for any purpose with or without fee is hereby granted",
           "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Notice("bsd-3-clause", "may be used to endorse or promote products derived from this software",
           "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    Notice("apache-2.0", "each contributor hereby grants to you a perpetual worldwide",
           "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive"),
    Notice("gpl-2.0", "you may copy and distribute verbatim copies of the program s source code",
           "you may copy and distribute verbatim copies of the program s source code as you receive it in any medium"),
    Notice("gpl-3.0", "you may convey verbatim copies of the program s source code",
           "you may convey verbatim copies of the program s source code as you receive it in any medium"),
    Notice("agpl", "must prominently offer all users interacting with it remotely",
           "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    Notice("mpl", "contributor hereby grants you a world wide royalty free",
           "each contributor hereby grants you a world wide royalty free non exclusive license"),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use",
           "in no event will the authors be held liable for any damages arising from the use of this software"),
    Notice("bsl-1.0", "to any person or organization obtaining a copy of the software",
           "free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    Notice("unlicense", "free and unencumbered software released into the public domain",
           "this is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """Runs of ASCII digits, letters (lower-cased) and non-ASCII characters; a null text has none."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(pieces, "")


def word_idf(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """IDF over all files of each word in ``vocabulary``."""
    files = words.select(F.explode_outer(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"), F.lit(1).alias("one"))
    # One row per licence word, besides the files without any.
    held = {r["word"]: r["n"] for r in files.groupBy("word").agg(F.count("one").alias("n")).collect()}
    total = words.count()
    return {w: math.log((1 + total) / (1 + held.get(w, 0))) + 1 for w in vocabulary}


def scan_licenses(files: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, matches`` for each row of ``files (doc_id, text)``.

    ``matches`` lists each place of each key phrase: ``label``, ``base``,
    ``word`` (where the phrase starts, from 0) and ``score`` (above 0, 1 for
    a whole notice).  A null or empty text has no words and no match.  Texts are
    read whole, rows that repeat get the same matches, and an empty table gives no rows.
    """
    words = files.select("doc_id", words_of(F.col("text")).alias("words"))
    idf = word_idf(words, sorted({w for n in notices for w in n.text.split()}))
    postings = []
    for n in notices:
        phrase, text = n.phrase.split(), n.text.split()
        anchor = max(phrase, key=lambda w: (idf[w], w))
        ahead = next(i for i in range(len(text)) if text[i : i + len(phrase)] == phrase)
        postings.append((n, phrase, text, anchor, phrase.index(anchor), ahead))

    def match(n: Notice, phrase: list[str], text: list[str], anchor: str, at: int, ahead: int, hit: Column) -> Column:
        """The notice laid over the text where ``hit`` has its rarest word; null unless the phrase stands there."""
        start = hit["at"] - at
        stands = F.lit(True)
        for i, w in enumerate(phrase):
            stands &= F.coalesce(F.get("words", start + i) == w, F.lit(False))
        weight = sum((F.when(F.get("words", start + i - ahead) == w, idf[w]).otherwise(0.0) for i, w in enumerate(text)), F.lit(0.0))
        found = F.struct(
            F.lit(n.label).alias("label"), F.lit(n.base).alias("base"), start.cast("long").alias("word"),
            F.least(F.lit(1.0), weight / sum(idf[w] for w in text)).alias("score"),
        )
        return F.when((hit["word"] == anchor) & (start >= 0) & stands, found)

    anchors = sorted({p[3] for p in postings})
    hits = F.filter(
        F.transform("words", lambda w, at: F.when(w.isin(anchors), F.struct(at.alias("at"), w.alias("word")))),
        lambda hit: hit.isNotNull(),
    )
    laid = F.flatten(F.transform(hits, lambda hit: F.filter(F.array(*(match(*p, hit) for p in postings)), lambda m: m.isNotNull())))
    none = F.array().cast("array<struct<label:string,base:boolean,word:bigint,score:double>>")
    rare = F.arrays_overlap("words", F.array(*map(F.lit, anchors)))
    return words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(rare, laid).otherwise(none).alias("matches"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases in every document: how many, where the first and last begin, and their labels."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    places = F.transform("base", lambda m: m["word"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
