"""The corpus pipeline on small invented documents: each stage's decisions, odd rows and empty tables."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " quality_score string, removed_runs string, epoch string, `a.b` string, id string"
)
STAGES = dict(pipeline.STAGES)


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def row(doc_id, text, lang="en", source="web1"):
    return (doc_id, text, lang, source, None if text is None else len(text), "q", "r", "e", "ab", "id")


PASSAGE = words(99, 60)
GOOD = [row(i, words(i, 80)) for i in range(60)]
BAD = [row(100 + i, "$$$ !!! 000 " * 20 + str(i)) for i in range(60)]
ODD = [
    row(200, None), row(201, ""), row(202, " \n "), row(203, "one", None, None), row(None, words(203, 30)), row(None, None),
    row(204, words(204, 20_000)), row(205, "日本 \0 <|endoftext|>"), GOOD[3],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for half of the good and bad documents, with a few unusable ones."""
    path = tmp_path_factory.mktemp("corpus")
    labels = [(r[0], int(r[0] < 100), 0) for r in GOOD + BAD if r[0] % 2] + [(5000, None, None), (5001, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(GOOD + BAD + ODD, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def apply(spark, folder, stage, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = STAGES[stage](spark, docs, folder)
    assert out.schema.names == docs.schema.names and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    found = out.collect()
    assert all(tuple(r[5:]) == ("q", "r", "e", "ab", "id") for r in found)
    return found


def test_rejected_documents_go(spark, folder):
    kept = {r.doc_id for r in apply(spark, folder, "quality", GOOD + BAD + ODD)}
    assert {r[0] for r in GOOD} <= kept and not kept & {r[0] for r in BAD}


def test_later_passages_go(spark, folder):
    first, later, whole = row(300, f"{PASSAGE}\nfirst"), row(301, f"later\n{PASSAGE}"), row(302, PASSAGE)
    kept = apply(spark, folder, "repeated passages", [later, whole, first, *ODD])
    text = {r.doc_id: (r.text, r.n_chars) for r in kept if r.doc_id is not None}
    assert text[300] == (first[1], len(first[1])) and text[301] == ("later", 5) and 302 not in text
    assert len(kept) == 2 + len(ODD)


def test_one_near_copy_stays(spark, folder):
    copies = [row(400 + i, words(7, 80) + f" end{i}") for i in range(5)]
    kept = apply(spark, folder, "near-copies", copies[::-1] + ODD)
    assert [r.doc_id for r in kept if r.doc_id in range(400, 405)] == [400]
    assert len(kept) == 1 + len(ODD)


def test_the_mix_takes_its_share_and_repeats_nothing(spark, folder):
    large, small = [row(i, "w " * 10) for i in range(500, 900)], [row(i, "w " * 10, source="web2") for i in range(900, 950)]
    kept = apply(spark, folder, "source mix", large + small)
    assert len({r.doc_id for r in kept}) == len(kept) and 355 <= len(kept) <= 360
    assert sum(r.source == "web2" for r in kept) == 50
    assert all((r.text or "").strip() for r in apply(spark, folder, "source mix", ODD))


def test_every_stage_takes_an_empty_table(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, none, folder).count() for _, stage in pipeline.STAGES] == [0] * 5


def test_whole_run_packs_what_the_stages_keep(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert packed and not ids & {r[0] for r in BAD} and len(ids & {r[0] for r in GOOD}) > 30
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
