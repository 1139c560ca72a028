"""Every stage of the corpus pipeline on odd rows: nulls, repeated ids and texts, extra columns, an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, number long, row string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(6)
    calm = ["".join(rng.choices(["th", "er", "on", "an", "re", "st"], k=3)) for _ in range(300)]
    texts = [rng.choices(calm, k=60) for _ in range(160)]
    item = " ".join(rng.choices(calm, k=20))
    # "blorvag" is a made-up insult.
    rows = [(i, " ".join(t + ["blorvag"] * (i % 4 == 0)), int(i % 4 == 0)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    odd = [
        (200, None), (201, ""), (None, None), (None, rows[5][1]), (1, rows[7][1]),  # id 1 twice, with different texts
        (202, rows[1][1].replace(" ", "\n")), (203, rows[1][1] + " more"), (204, f"{rows[2][1]} {item} {rows[3][1]}"),
    ]
    docs = [(i, t, None, "s", None, 1, "r") for i, t, _ in rows] + [(i, t, "en", None, 5, None, None) for i, t in odd]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_clean_documents_and_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES:
        before, columns = docs.select("doc_id").collect(), docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, tables))
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        gone.append({r.doc_id for r in before} - ids)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    toxic = {i for i in range(160) if i % 4 == 0}
    # The text of 7 is kept under id 1, the smaller one; ids 200 and 201 have no text, like a document without id.
    assert gone[0] == toxic
    assert gone[1] == {7, None, 201, 202}
    assert gone[2] == {203} and gone[3] == {204} and gone[4] == set()
    assert {r.doc_id: r.n_tokens for r in docs.collect()}[200] == 0


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables))
        assert docs.count() == 0
