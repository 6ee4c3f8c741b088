"""Stages of the corpus pipeline on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabspark.llm.rows import written

SCHEMA = "doc_id bigint, text string, lang string, source string"


def words(rnd, n):
    return [f"w{rnd.randrange(10**6)}" for _ in range(n)]


def test_near_copies_with_a_replaced_passage_go(spark):
    rnd = random.Random(1)
    text = words(rnd, 1000)
    changed = text[:450] + words(rnd, 100) + text[550:]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "a") for i, t in enumerate(
        [text, changed, words(rnd, 300)])], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(
        spark, docs, "").collect()) == [0, 2]


def test_repeated_and_missing_ids_to_the_ids_in_order(spark):
    rnd = random.Random(2)
    texts = [" ".join(words(rnd, 60)) for _ in range(40)]
    rows = [(i if i < 30 else None, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [rows[3]] * 3 + [rows[35]] * 2 + [(None, texts[4], "en", "a"), (3, "other " * 9, "en", "b")]
    docs = written(spark.createDataFrame(rows, SCHEMA).repartition(7), "docs")
    single = written(corpus_pipeline.drop_copies(spark, docs, ""), "single")
    assert sorted(map(repr, single.collect())) == sorted(map(repr, {
        tuple(r): r for r in docs.collect() if r.doc_id is not None or r.text != texts[4]}.values()))
    mixed = corpus_pipeline.mix_sources(spark, single, "")
    order = [(r.position, r.doc_id) for r in mixed.collect()]
    assert len(order) == len(set(order)) and {None, 3} <= {i for _, i in order}
    # As when the files of a written table are read in another order.
    encoded = corpus_pipeline.encode(spark, written(mixed.repartition(5), "mixed"), "").collect()
    assert [r.position for r in encoded] == sorted(t for t, _ in order)
    assert sorted((r.position, repr(r.doc_id)) for r in encoded) == sorted(
        (t, repr(i)) for t, i in order)


@pytest.mark.parametrize("texts", [0, 150])
def test_every_stage_takes_any_further_columns(spark, tmp_path, texts):
    rnd = random.Random(3)
    rows = [(i, " ".join(words(rnd, rnd.randint(60, 90))), "en", "ab"[i % 2]) for i in range(texts)]
    rows += [(1000, rows[0][1].replace(" ", "", 1), "en", "a"), (None, None, None, None), (1001, "", "en", "a"), rows[5],
             (1002, rows[7][1].rsplit(" ", 1)[0] + " end", "en", "b")] if texts else []
    clashing = ["text_sha256", "of", "rejected", "stays", "rows", "digest", "best", "kept", "sketch", "due_at", "due_id",
                "size", "positions", "id", "sig", "root", "component_id", "ids"]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {c: F.lit("theirs") for c in clashing} | {"position": F.lit(7), "facts": F.create_map(F.lit("a"), "doc_id")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "position", "ids"]
    # The short, equal and nearly equal ones are gone; the sources, equal in size, have other weights.
    ids = {r.doc_id for r in result.collect()}
    assert ids <= set(range(texts)) and len(ids) >= 0.6 * texts
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = written(stage(spark, kept, ""), "stage")
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(texts))
