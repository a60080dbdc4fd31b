"""Toxic documents by gradient-boosted trees over a few dense features of the text.

A lexicon of hashed words and word beginnings is learned from labelled
documents first, so that it also covers languages the built-in words don't.
Trees then weigh how dense its words are, how near they stand to a second
person, and how much of the text is capitals, exclamation or disguised words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosted_trees import Forest, fit_forest, isotonic
from .tables import corpus_table
from .training_rows import held_out, training_sample
from .words import Texts, mixed, split_words, texts, word_hashes

#: Insults known before any learning, in English, German, French and Spanish.
INSULTS = """idiot moron stupid loser scum trash pathetic worthless disgusting dumb jerk bastard
             idiotin arschloch dumm abschaum connard imbécile ordure idiota imbécil basura""".split()
SECOND_PERSON = "you your yours yourself du dich dir dein ihr euch tu te toi ton vous votre tú ti tus usted ustedes".split()
NEAR_WORDS = 5
#: At most so many labelled documents of each class are learned from, and so many terms are kept.
TRAINING_ROWS_A_CLASS = 4000
LEXICON_TERMS = 4000
#: A term needs so many toxic documents, and to be so many times as frequent there.
MIN_TOXIC_DOCUMENTS, MIN_RATIO = 3, 8.0
STEM_BYTES = (4, 5, 6, 8)

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_WORD_BYTES = _LETTERS.copy()
_WORD_BYTES[[ord(c) for c in "0123456789@$*"]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
#: Digits and signs read as the letters they stand for in disguised words.
_PLAIN = _FOLDED.copy()
_PLAIN[[ord(c) for c in "013457@$"]] = [ord(c) for c in "oieastas"]

FEATURES = ("log_words", "known", "lexicon", "lexicon_count", "stems", "stem_count", "strongest", "near_you",
            "disguised", "capitals", "exclamation", "symbols")


class Lexicon(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray

    def weight(self, hashes: np.ndarray) -> np.ndarray:
        """The weight of each term, 0 for those not listed."""
        if not len(self.terms):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, self.weights[at], 0.0)


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    forest: Forest
    steps: tuple[np.ndarray, np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.forest.logits(features), *self.steps)


def _hash_words(listed: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(listed).encode(), np.uint8)
    words = split_words(Texts(range(1), data, np.array([0, len(data)])))
    return np.sort(word_hashes(data, words.starts, words.ends))


_INSULTS, _YOU = _hash_words(INSULTS), _hash_words(SECOND_PERSON)


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, terms): each word as a whole, then the beginnings of words that are longer."""
    yield np.arange(len(starts)), word_hashes(data, starts, ends)
    for size in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > size)
        yield longer, mixed(word_hashes(data, starts[longer], starts[longer] + size) + np.uint64(size))


def text_features(block: Texts, lexicon: Lexicon) -> np.ndarray:
    """One row of FEATURES for each text; texts without words get zeros."""
    n = len(block.rows)
    data = _FOLDED[block.data]
    words = split_words(block, ~_LETTERS)
    row = np.repeat(np.arange(n), np.diff(words.first))
    whole = np.zeros(len(row))
    stems = np.zeros(len(row))
    for k, (which, terms) in enumerate(_terms(data, words.starts, words.ends)):
        weights = lexicon.weight(terms)
        if k:
            stems[which] = np.maximum(stems[which], weights)
        else:
            whole, known, you = weights, np.isin(terms, _INSULTS), np.isin(terms, _YOU)
    hit = (whole > 0) | known | (stems > 0)
    seen = np.append(0, np.cumsum(you))
    at = np.arange(len(row))
    lo = np.maximum(at - NEAR_WORDS, words.first[row])
    hi = np.minimum(at + NEAR_WORDS + 1, words.first[row + 1])
    near = hit & (seen[hi] > seen[lo])

    mixed_words = split_words(block, ~_WORD_BYTES)
    plain = np.isin(word_hashes(_PLAIN[block.data], mixed_words.starts, mixed_words.ends), _INSULTS)
    open_ = np.isin(word_hashes(data, mixed_words.starts, mixed_words.ends), _INSULTS)
    disguised = np.repeat(np.arange(n), np.diff(mixed_words.first))[plain & ~open_]

    count = lambda rows, weights=None: np.bincount(rows, weights, n)
    chars = lambda mask: np.diff(np.append(0, np.cumsum(mask))[block.offsets])
    strongest = np.zeros(n)
    np.maximum.at(strongest, row, np.maximum(whole, stems))
    size, letters = np.maximum(count(row), 1), np.maximum(chars(_LETTERS[block.data]), 1)
    marks, upper = (block.data == ord("!")), (block.data >= 65) & (block.data <= 90)
    return np.stack([
        np.log1p(count(row)), count(row[known]) / size, count(row, whole) / size, np.log1p(count(row[whole > 0])),
        count(row, stems) / size, np.log1p(count(row[stems > 0])), strongest, count(row[near]) / size,
        count(disguised) / size, chars(upper) / letters, chars(marks) / size,
        chars(np.isin(block.data, np.frombuffer(b"#*$%&|<>", np.uint8))) / size], 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document, from its whole text; a null text counts as empty.

    Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[block.rows.start:block.rows.stop].cast(pa.int64()),
                    pa.array(model.scores(text_features(block, model.lexicon)), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: str) -> ToxicityModel:
    """Fits to ``labels.toxic`` on a bounded sample of the rows for which ``train`` holds.

    One half of the sample teaches the lexicon, the other the trees, so that
    the trees see how well learned words hold on documents they don't come from.
    """
    chosen = training_sample(labels, "toxic", train, TRAINING_ROWS_A_CLASS).withColumn(
        "half", F.expr("pmod(xxhash64(doc_id, 1), 2)"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    lexicon = _learn_lexicon(rows.where("half = 0"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                found = text_features(block, lexicon)
                part = batch.slice(block.rows.start, len(block.rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), part.column("weight"), pa.array(list(found))],
                    ["doc_id", "label", "weight", "features"])

    found = rows.where("half = 1").select("doc_id", "label", "weight", "text").mapInArrow(
        measure, "doc_id long, label int, weight double, features array<double>").toPandas().sort_values("doc_id")
    features = np.array(found["features"].tolist()).reshape(-1, len(FEATURES))
    return ToxicityModel(lexicon, *_fit_trees(features, found["label"].to_numpy(float), found["weight"].to_numpy(float)))


def _fit_trees(features: np.ndarray, labels: np.ndarray, weights: np.ndarray):
    """Trees on all rows, and their calibration on scores that each third gets from the other two."""
    if len(set(labels)) < 2:
        mean = float(labels.mean()) if len(labels) else 0.0
        nothing = np.zeros((0, 1))
        return Forest(0.0, nothing, nothing, nothing), (np.zeros(1), np.array([mean]))
    part = np.arange(len(labels)) % 3
    scores = np.zeros(len(labels))
    for k in range(3):
        scores[part == k] = fit_forest(features[part != k], labels[part != k], weights[part != k]).logits(features[part == k])
    return fit_forest(features, labels, weights), isotonic(scores, labels, weights)


def _learn_lexicon(rows: DataFrame) -> Lexicon:
    """The terms that are much more frequent in toxic documents, weighted by how much."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, weights = batch.column("label").to_numpy(), batch.column("weight").to_numpy()
            for block in texts(batch.column("text")):
                data, words = _FOLDED[block.data], split_words(block, ~_LETTERS)
                row = np.repeat(np.arange(len(block.rows)), np.diff(words.first))
                both = np.concatenate([np.rec.fromarrays([terms, row[which]]) for which, terms in
                                       _terms(data, words.starts, words.ends)])
                both = np.unique(both)
                terms, at = np.unique(both["f0"], return_inverse=True)
                of = both["f1"] + block.rows.start
                yield pa.RecordBatch.from_arrays([
                    pa.array(terms.view(np.int64)),
                    pa.array(np.bincount(at, labels[of], len(terms))),
                    pa.array(np.bincount(at, (1 - labels[of]) * weights[of], len(terms)))], ["term", "toxic", "clean"])

    sizes = rows.agg(F.sum("label"), F.sum(F.expr("(1 - label) * weight"))).first()
    toxic, clean = (float(s or 0) + 1 for s in sizes)
    counts = rows.select("text", "label", "weight").mapInArrow(count, "term long, toxic double, clean double")
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 1) / clean)
    best = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn(
        "ratio", ratio).where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (F.col("ratio") >= MIN_RATIO)).orderBy(
        F.desc(F.col("toxic") * F.log("ratio")), "term").limit(LEXICON_TERMS).select("term", F.log("ratio")).collect()
    terms = np.array([r[0] for r in best], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return Lexicon(terms[order], np.array([r[1] for r in best])[order])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    unseen = held_out(5, 0)
    model = fit_toxicity(docs, corpus_table(spark, folder, "labels"), f"NOT {unseen}")
    return score_toxicity(docs, model).selectExpr(
        "doc_id", f"{unseen} AS held_out", "score", "cast(score >= 0.5 AS int) AS predicted")
