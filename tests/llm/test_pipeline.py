"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as P
from tests.llm.test_corpus import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    passage, near = " ".join(prose(400, 60)), prose(401, 200)
    texts = [(1, " ".join(near)), (2, " ".join([*near[:100], "other", *near[101:]])), (3, " ".join(prose(402, 90)) + f"\n{passage}"),
             (4, " ".join(prose(403, 90)) + f"\n{passage}"), (5, "a b"), (5, "a b"), (6, None), (7, "")]
    return spark.createDataFrame([(i, t, None, "ab"[i % 2], len(t or ""), "x") for i, t in texts], DOCS)


def test_lines_and_copies_go_and_the_rest_stays(spark, docs):
    cut = P.drop_recurring_lines(spark, docs, "")
    assert cut.columns == docs.columns
    by_id = {r.doc_id: r for r in cut.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i, r in by_id.items() if r.text != before[i]} == {4} and by_id[4].n_chars == len(by_id[4].text)
    kept = P.keep_one_near_duplicate(spark, cut, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7]
    bare = P.drop_recurring_lines(spark, docs.select("doc_id", "text"), "")
    assert bare.columns == ["doc_id", "text"] and bare.count() == 8


def test_mixing_and_packing_lose_no_document(spark, docs):
    mixed = P.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    packed = P.pack_sequences(spark, mixed, "").collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) >= mixed.count()


def test_all_stages_keep_clean_documents(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf0001, "labels.parquet"))
    good = P.keep_good_text(spark, documents, sf0001)
    assert good.columns == documents.columns
    bad = good.join(labels.where("quality = 0"), "doc_id").count()
    assert bad <= 0.1 * labels.where("quality = 0").count()
    assert good.join(labels.where("quality = 1"), "doc_id").count() >= 0.9 * labels.where("quality = 1").count()
    out = P.run(spark, sf0001).collect()
    assert out and all(r.offset + r.length <= 4096 for r in out)
