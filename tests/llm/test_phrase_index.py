"""Phrase search against comparing every window of every text."""

from __future__ import annotations

import re

import numpy as np

from mercantil.llm import phrase_index
from mercantil.llm.phrase_index import contamination, phrase_matches, positional_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, width):
    found = []
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            n = min(width, len(theirs))
            windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
            at = [i for i in range(len(own) - n + 1) if tuple(own[i:i + n]) in windows]
            hit |= {i + k for i in at for k in range(n)}
            names |= {str(item_id)} if at else set()
        found.append((doc_id, len(own), len(hit), sorted(names)))
    return sorted(found, key=repr)


def tables(spark, docs, items):
    return (spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, shard int").repartition(3),
            spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, doc_id int"))


def test_contamination_matches_brute_force(spark, monkeypatch):
    # Few different words make many chance matches; the texts are made up.
    random = np.random.default_rng(8)
    vocabulary = ["a", "B", "c3", "é", "É", "dd", "中"]
    text = lambda n: "".join(w + str(random.choice([" ", ", ", "-\n", "\x00"])) for w in random.choice(vocabulary, n))
    docs = [(i, text(int(n))) for i, n in enumerate(random.integers(0, 120, 60))]
    docs += [(1, docs[1][1]), (None, docs[2][1]), (90, None), (91, ""), (92, text(20_000))]
    items = [(i, text(int(n))) for i, n in enumerate(random.integers(1, 30, 25))] + [(30, None), (31, "?!"), (32, docs[-1][1][:40_000])]
    items += [(33, docs[3][1] + " end"), (3, items[3][1])]
    for width, block in [(6, 1 << 20), (4, 9_000)]:
        monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
        got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(*tables(spark, docs, items), width).collect()]
        assert sorted(got, key=repr) == plain(docs, items, width)


def test_words_in_between(spark):
    docs = [(1, "so the quick brown fox jumps"), (2, "the very quick red brown fox"), (3, "quick the brown fox"), (4, "the quick"), (5, "brown fox")]
    docs, items = tables(spark, docs, [(7, "The quick brown fox")])
    index = positional_index(docs.coalesce(1).orderBy("doc_id")).selectExpr("*", "0L AS shard")
    found = lambda slop: [(r.row + 1, r.start, r.stop, r.exact) for r in phrase_matches(index, items, slop=slop).orderBy("row").collect()]
    assert found(0) == found(1) == [(1, 1, 5, True)]
    assert found(2) == [(1, 1, 5, True), (2, 0, 6, False)]


def test_empty_tables(spark):
    docs, items = tables(spark, [(1, "a b")], [(1, "a b")])
    assert contamination(docs.limit(0), items).count() == 0
    assert [(r.n_hit, r["items"]) for r in contamination(docs, items.limit(0)).collect()] == [(0, [])]
