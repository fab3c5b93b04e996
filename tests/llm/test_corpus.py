"""Corpus operators against brute force on small invented rows, odd ones included."""

import math
import random
import re
import time
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kelpie.llm import language, licenses, lines, mixing, near_copies, packing, quality, relevance
from kelpie.llm.graph import label_all

SCHEMA = "doc_id long, text string, lang string, source string, id string, `row` int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    passage = " ".join(words(2, 60))
    texts = [
        " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(words(3, 40)) + "\n" + passage,
        passage + "\n\n" + " ".join(words(4, 30)), "", None, "   \n ", "one", "ONE", "two words", "Don't 12\x1c3 \0 <|endoftext|> ΣΑΣ",
        "Released under the MIT License. CC  by-nc 4.0", "x " * 6000, " ".join(words(5, 9000)), "日本 日本 çà",
    ]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 2}" if i % 5 else None, "id", i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id here", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_is_gapless_and_keeps_every_id(docs, none):
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=256).collect()
    got, expected = Counter(), Counter()
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        for start in range(0, len(ids), 256):
            part = ids[start : start + 256]
            expected[row.doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    for p in pieces:
        got[tuple(p[:5])] += 1
    assert got == expected
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(none, path).count() == 0


def test_windows_are_filled_exactly_when_lengths_allow():
    assert packing.fill_window({60: 1, 30: 2, 11: 3, 10: 1}, 100) == {60: 1, 30: 1, 10: 1}
    assert packing.fill_window({50: 1, 14: 1, 40: 1}, 100) == {50: 1, 14: 1}  # 64 needs no padding
    plan = packing.plan_windows({7: 1000, 9: 1000}, 16)
    assert len(plan) == 2 and plan[:, 3].tolist() == [0, 0]


def test_later_passages_go_and_first_ones_stay(docs, none):
    out = lines.remove_repeated_lines(docs, 50)
    assert out.columns == [*docs.columns, "removed_runs"]
    text = {}
    for r in out.collect():
        text.setdefault(r.doc_id, r.text)
    before = {r.doc_id: r.text for r in docs.collect()}
    assert text[3] == before[3]
    assert text[4] == "\n" + before[4].split("\n")[2]
    assert all(text[i] == before[i] for i in before if i not in (4, None))
    assert out.count() == docs.count()
    assert lines.remove_repeated_lines(none).count() == 0


def test_runs_of_short_lines_are_found_at_any_length(spark):
    pick = random.Random(7)
    unit = [" ".join(words(i, 4)) for i in range(40)]
    texts = []
    for i in range(12):
        own = [" ".join(words(1000 + 50 * i + j, 4)) for j in range(10)]
        at = pick.randrange(30)
        texts.append([*own[:5], *unit[at : at + pick.randint(1, 9)], *own[5:]])
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    out = {r.doc_id: r.text.split("\n") for r in lines.remove_repeated_lines(table, 12).collect()}
    for i, own in enumerate(texts):
        gone = set()
        for a in range(len(own)):
            for b in range(a + 3, len(own) + 1):  # three lines have twelve words
                run = own[a:b]
                if any(t[k : k + len(run)] == run for t in texts[:i] for k in range(len(t))):
                    gone |= set(range(a, b))
        assert out[i] == [x for k, x in enumerate(own) if k not in gone]


def jaccard(a: str | None, b: str | None) -> float:
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a and b else 0.0


def test_near_copies_match_all_pairs(docs, none):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    found = {r.doc_id: r for r in near_copies.group_near_copies(docs).collect()}
    for i in rows:
        linked = [j for j in rows if jaccard(rows[i], rows[j]) >= 0.75]
        assert found[i].component_id == min([i, *linked])
        assert found[i].kept == (found[i].component_id == i)
    assert found[0].n_shingles == 296 and found[5].n_shingles == 0
    assert near_copies.group_near_copies(none).count() == 0


def test_families_larger_than_a_block_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    monkeypatch.setattr(near_copies, "VISITORS", 1)
    pick = random.Random(11)
    base, rows = words(1, 120), []
    for i in range(90):  # texts on both sides of the threshold, some linked only through others
        text = list(rows[pick.randrange(len(rows))] if rows and i % 3 else base)
        for at in pick.sample(range(120), pick.randint(1, 5)):
            text[at] = f"w{i}x{at}"
        rows.append(text)
    rows = [" ".join(t) for t in rows]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    links = [(i, j) for i in range(90) for j in range(i) if jaccard(rows[i], rows[j]) >= 0.75]
    found = {r.doc_id: r.component_id for r in near_copies.group_near_copies(table).collect()}
    assert found == label_all(list(range(90)), links)
    assert 1 < len(set(found.values())) < 90


def test_unlike_texts_of_one_band_do_not_hide_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    made = np.random.default_rng(4).integers(0, 2**16, (40, near_copies.REGISTERS), np.uint16)
    made[:, : near_copies.BAND] = 7  # the only band that two sketches share
    for i in range(0, 40, 2):
        other = made[i + 1, near_copies.BAND :: near_copies.BAND].copy()
        made[i + 1] = made[i]
        made[i + 1, near_copies.BAND :: near_copies.BAND] = other
    sets = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(made)], "id long, registers binary")
    links = {(min(r), max(r)) for r in near_copies._likely_links(sets).collect()}
    assert links == {(i, i + 1) for i in range(0, 40, 2)}


def test_sketches_estimate_similarity():
    pick = np.random.default_rng(3)
    for share in (0.5, 0.75, 0.9):
        errors = []
        for n in (8, 60, 3000):
            for _ in range(30):
                union = np.unique(pick.integers(0, 2**64, n, np.uint64))
                common = int(share * n)
                half = (n - common) // 2
                a, b = (np.sort(np.concatenate([union[:common], x])) for x in (union[common : common + half], union[common + half :]))
                true = common / (len(a) + len(b) - common)
                errors.append(near_copies.estimate(near_copies.sketch(a)[None], near_copies.sketch(b)[None])[0] - true)
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.12


def test_licence_phrases_match_a_plain_search(docs, none):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(m.label, m.word) for m in found[12].matches] == [("mit", 3), ("cc-by", 5), ("cc-by-nc", 5)]
    assert found[6].n_words == 0 and not found[1].matches and found[15].n_words == 3
    assert licenses.scan_licenses(none).count() == 0


FULL_TEXTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use""",
    "bsd,bsd-3-clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted""",
    "bsd-3-clause": "BSD 3-Clause License",
    "": """With or without permission, people use and distribute software for any purpose. The names of the authors may be used to promote
        the public domain; each contributor is free, and a license is a license.""",
}


def test_licence_texts_are_known_without_their_names(spark):
    table = spark.createDataFrame(list(enumerate(FULL_TEXTS.values())), "doc_id long, text string")
    found = licenses.scan_licenses(table).orderBy("doc_id").collect()
    assert [",".join(sorted({m.label for m in r.matches})) for r in found] == list(FULL_TEXTS)
    assert all(0 < m.score <= 1 for r in found for m in r.matches) and found[0].matches[0].score == pytest.approx(1)


def test_licence_columns_match_a_plain_search(spark, odd_dir):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    labelled = 0
    for r in licenses.document_licenses(spark, odd_dir).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, base = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
        labelled += bool(base)
    assert labelled > 10


def test_short_branches_pass_their_budget_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "z", 500)], "k0 string, k1 string, tokens long")
    got = {(r.k0, r.k1): r.budget for r in mixing.leaf_budgets(leaves, 2, 400, 1, {"a": 1, "b": 1, "a/x": 1, "a/y": 1}, 0.5).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    got = {(r.k0, r.k1): r.budget for r in mixing.leaf_budgets(leaves, 2, 1400, 2, {"a": 1, "b": 9}, 0.5).collect()}
    assert got[("b", "z")] == pytest.approx(1000) and sum(got.values()) == pytest.approx(1400)


def test_mixture_keeps_to_budgets_and_epochs(spark, docs, none):
    rows = [(i, "w " * 10, "en", "src0" if i < 900 else "src1") for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix_sources(table, mixing.source_tree(), 1.0, {"src/en/src0": 1, "src/en/src1": 1}, epochs=3).collect()
    counts = Counter((r.source, r.doc_id) for r in got)
    assert sum(n for (s, _), n in counts.items() if s == "src1") == 300 and {n for (s, _), n in counts.items() if s == "src1"} == {3}
    assert sum(n for (s, _), n in counts.items() if s == "src0") == pytest.approx(700, abs=1)
    assert mixing.mix_sources(docs, mixing.source_tree(), 0.5).columns == [*docs.columns, "epoch"]
    assert mixing.mix_sources(docs, mixing.source_tree(), 1.0).count() == sum(bool((r.text or "").split()) for r in docs.collect())
    assert mixing.mix_sources(none, mixing.source_tree(), 1.0).count() == 0


def test_held_out_languages_are_recognised(spark, sf_mid, docs, none):
    found = language.document_languages(spark, sf_mid).where("held_out")
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.join(truth, "doc_id").collect()]
    assert sum(right) / len(right) > 0.97
    odd = {r.doc_id: r for r in language.identify_languages(docs, language.learn_profiles(docs)).collect()}
    assert odd[6].lang_pred == odd[7].lang_pred == "und" and odd[0].lang_pred == "en"
    assert language.identify_languages(none, language.learn_profiles(none)).count() == 0


def test_texts_without_letters_have_no_language(spark, docs):
    odd = ["½ ² ①", "12 34", "_", "٣", "☃", "ª", "½ x", "語"]
    found = language.identify_languages(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), language.learn_profiles(docs))
    assert [r.lang_pred == "und" for r in found.orderBy("doc_id").collect()] == [not any(c.isalpha() for c in t) for t in odd]


def test_every_character_gets_the_tokenizers_ids():
    path = packing.tokenizer_file()
    encode, tokenizer = packing.word_encoder(path), Tokenizer.from_file(path)
    for first in range(0, 0x110000, 512):
        chars = [chr(c) for c in range(first, first + 512) if not 0xD800 <= c < 0xE000]
        known = [c for c in chars if unicodedata.category(c) != "Cn"]
        for text in ("".join(f"a{c}b {c} 1{c}" for c in known), " ".join(c for c in chars if c not in known)[:200]):
            assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_texts_encoded_together_get_the_tokenizers_ids():
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    texts = ["", " Don't stop, DON'T  stop\n", "a <|endoftext|> b", " \t", "stop \u0378 H\u0331", "\u00c9t\u00e9, e\u0301te\u0301 42", "\U00010400 x\u00ad"]
    for some in (texts, texts[:1], []):
        expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in some]
        assert packing.texts_encoder(path)(some) == expected
    rows = pa.RecordBatch.from_pydict({"doc_id": range(8), "text": [*texts, None]})
    for size in (1, 20, 1000):
        blocks = packing.text_blocks(rows, size)
        assert pa.Table.from_batches(blocks).equals(pa.Table.from_batches([rows])) and (len(blocks) > 1) == (size < 1000)
    assert packing.text_blocks(rows.slice(0, 0))[0].num_rows == 0


def test_new_words_take_less_time_than_in_the_tokenizer():
    path = packing.tokenizer_file()
    encode, tokenizer = packing.word_encoder(path), Tokenizer.from_file(path)
    ours, theirs = [], []
    for seed in range(3):
        pick = random.Random(seed)
        text = " ".join("".join(pick.choices("abcdefghij", k=12)) + "," for _ in range(20_000))
        started = time.process_time()
        encode(text)
        ours.append(time.process_time() - started)
        started = time.process_time()
        tokenizer.encode(text, add_special_tokens=False)
        theirs.append(time.process_time() - started)
    assert min(ours) < min(theirs)


def test_held_out_quality_labels_are_predicted(spark, sf_mid, docs, none):
    found = quality.quality_scores(spark, sf_mid).where("held_out")
    truth = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality")
    right = [r.quality == r.predicted for r in found.join(truth, "doc_id").collect()]
    assert sum(right) / len(right) > 0.95
    labels = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert scored.columns == [*docs.columns, "quality_score"] and all(0 <= r.quality_score <= 1 for r in scored.collect())
    assert quality.score_quality(none, quality.fit_quality(none, labels)).count() == 0


@pytest.mark.parametrize("share", [relevance.FREQUENT, 0.05, 2])
def test_losses_are_those_of_words_after_others(spark, docs, none, monkeypatch, share):
    monkeypatch.setattr(relevance, "FREQUENT", share)  # all, some or no pairs are looked up inside the tasks
    target = spark.createDataFrame([("one two, One",), (None,)], "text string")
    found = {r.doc_id: r for r in relevance.score_relevance(docs, target).collect()}
    assert found[5].difference is None and found[6].target_loss is None and found[7].n_chars == 5
    assert relevance.score_relevance(docs, target).count() == docs.count()
    assert relevance.score_relevance(none, target).count() == 0

    def pairs(text):
        w = re.findall(r"\w+|[^\w\s]", text.lower())
        return Counter(zip(["", *w], w))

    texts = ["one two three", "two, one two", "four", "four four! one", *["the the end, the end"] * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ours, theirs = pairs("one two, One"), sum(map(pairs, texts), Counter())
    vocabulary = len({w for _, w in [*ours, *theirs]})

    def loss(counts, pair):
        before = sum(n for (w, _), n in counts.items() if w == pair[0])
        return -math.log((counts[pair] + relevance.SMOOTHING / vocabulary) / (before + relevance.SMOOTHING))

    for r in relevance.score_relevance(rows, target).collect():
        own = pairs(texts[r.doc_id])
        for got, counts in ((r.target_loss, ours), (r.corpus_loss, theirs)):
            assert got == pytest.approx(sum(n * loss(counts, p) for p, n in own.items()) / own.total())


def test_texts_in_rare_scripts_are_told_apart(spark):
    common = "".join(map(chr, range(0x4E00, 0x4E00 + 200))) * 3
    rows = [(0, common), (1, "龍龜龘龖"), (2, "鬱鬯鬲鬼")]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r.doc_id: r.difference for r in relevance.score_relevance(found, spark.createDataFrame([("龜龘龖龍",)], "text string")).collect()}
    assert scored[1] < scored[2] - 0.5
