"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that its predecessor kept.  ``run`` writes what a
stage returns to the shared checkpoint folder and reads it back for the next one,
so a lost executor never sends the work back further than one stage.  Null and empty
texts have no words: the classifier judges them like others, later stages keep them.
Columns beyond ``doc_id``, ``text`` and ``source`` are passed on, whatever their names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.llm.line_templates import without_recurring_lines
from mercantil.llm.near_duplicates import near_duplicates
from mercantil.llm.quality_classifier import fit_quality, good_documents
from mercantil.llm.sequence_packing import packed, token_pieces
from mercantil.llm.source_mixing import mixed_documents
from mercantil.llm.tables import checkpointed, corpus_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labelled ones, doesn't reject."""
    return good_documents(docs, fit_quality(docs, corpus_table(spark, sf_dir, "labels"), "true"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate and copied passages; ``n_chars``, where there is one, follows the new text."""
    cut = without_recurring_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike.

    Rows that repeat both the id and the text are one document; other rows that share an id stay or go together.
    """
    repeats = checkpointed(near_duplicates(docs).where("NOT kept").select("doc_id"))
    kept = docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
    if docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source has its share of the words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packed(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line deduplication", drop_recurring_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents of a folder through all stages."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
