"""The document pipeline on rows made up for the test.

"grumbleword" stands in for an insult. The extra columns have names that the stages use inside.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ["cut", "doc", "starts", "copies", "copy", "id", "words", "component_id", "_id", "score"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA)


def _words(draw, n):
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    texts = [" ".join(_words(draw, 80) + ["grumbleword"] * (i % 5 == 0) + _words(draw, 10)) for i in range(600)]
    passage = _words(draw, 60)
    texts += [" ".join(_words(draw, 40) + passage + _words(draw, 40)) for _ in range(2)]  # 600, 601
    texts += [texts[1], texts[2] + " more", None, ""]  # 602 to 605
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *EXTRA) for i, t in enumerate(texts)]
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_each_stage_does_its_part(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns
        assert docs.where("cut != 'cut' or _id != '_id' or doc != 'doc'").isEmpty()
        seen[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    clean = {i for i in range(606) if i >= 600 or i % 5}
    assert len(clean ^ set(seen["toxicity"])) <= 6
    assert set(seen["toxicity"]) - set(seen["near duplicates"]) == {602, 603}
    cut = {i for i, t in seen["repeated passages"].items() if t != seen["near duplicates"][i]}
    assert cut == {601} and len(seen["repeated passages"][601].split()) == 80
    (_, encode) = corpus_pipeline.STAGES[-1]
    assert encode(spark, docs, folder).count() == docs.count()


def test_no_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
