"""Rearranged texts: cut where the draws say, and restored exactly."""

import hashlib

from kelpie.llm import infilling

TEXTS = [
    "one two three", "x", "", None, "a\nb\r\n\u2028c", "😀é日本\0 $1 \\1 (.*) {2}", "has <S> a mark", "<P", "P><S", " ", "ab" * 60_000,
    "😀" * 4096, "y" * 4095, "z" * 4097, "one two three",
]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rows = [(i * 100 + k, t, "other") for k in range(20) for i, t in enumerate(TEXTS) if k < 3 or len(t or "") < 100] + [(None, "no id", None)]
    made = infilling.rearrange(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    made = made.withColumn("restored", infilling.restore(made.output, made.form)).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_shares_can_be_chosen(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(200)], "doc_id long, text string")
    assert {r.form for r in infilling.rearrange(docs, plain=0, suffix_first=100).collect()} == {"spm"}
    assert {r.form for r in infilling.rearrange(docs, plain=100).collect()} == {"plain"}
    assert infilling.rearrange(docs.where("false")).count() == 0
