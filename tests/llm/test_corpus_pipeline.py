"""The corpus pipeline and each of its stages. All texts and credentials are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "predicted", "copies", "strong", "secrets", "_digest", "_copies", "_weak", "_", "row", "_lane", "a.b"]
PLAIN = " ".join(f"word{k}" for k in range(80))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder with toxic, copied, nearly copied and secret-bearing texts, and its documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: f"nasty slur number {i} here" if i % 5 == 0 else f"calm{i} quiet{i} line{i} today{i}" for i in range(200)}
    texts |= {300: PLAIN, 301: PLAIN, 302: PLAIN + " more", 303: "my password = hunter22hunter ok", 304: None, 305: "", 306: None}
    columns = ", ".join(f"`{c}` string" for c in CLASHING)
    rows = [(i, t, len(t or ""), *(f"{c} {i}" for c in CLASHING)) for i, t in texts.items()]
    spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {columns}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


STAGES = {"toxicity": {i for i in range(200) if i % 5 == 0}, "exact dedup": {301, 305, 306}, "near dedup": {301, 302}, "secrets": set()}


@pytest.mark.parametrize("name", STAGES)
def test_stages_return_the_documents_own_columns(spark, corpus, name):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows, before = ({r["doc_id"]: r for r in d.collect()} for d in (kept, docs))
    gone = set(before) - set(rows)
    assert gone == STAGES[name]
    for i, row in rows.items():
        if i != 303 or name != "secrets":
            assert row[3:] == before[i][3:] and row["text"] == before[i]["text"]
    if name == "secrets":
        assert rows[303]["text"] == "my [secret] ok" and rows[303]["n_chars"] == 14 and rows[303][3:] == before[303][3:]


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, corpus, name):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, corpus).isEmpty()


def test_the_whole_pipeline(spark, corpus):
    sequences = corpus_pipeline.run(spark, corpus)
    packed = {p["doc_id"] for r in sequences.collect() for p in r["pieces"]}
    assert not packed & (STAGES["toxicity"] | {301, 302, 305, 306})
    assert {300, 303, 304} <= packed
    assert sum(len(np.frombuffer(r["ids"], "<u4")) for r in sequences.collect()) == sequences.agg(F.sum("length")).first()[0]
