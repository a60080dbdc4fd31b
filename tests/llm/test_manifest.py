"""The Merkle manifest against trees built one node at a time."""

from __future__ import annotations

from hashlib import sha256

from mercantil.llm.manifest import folded, manifest


def joined_hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [joined_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaf(*fields) -> str:
    return joined_hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def made(spark, rows):
    columns = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int, arrived string"
    return spark.createDataFrame([(*r, "x", 1, a) for r, a in rows], columns)


def test_trees_proofs_and_tampering(spark):
    # The texts are made up; every fifth arrives changed.
    langs = [None, "é", "en", "en", "en", "de"]
    rows = [(i, None if i % 3 else "s", langs[i % 6], i, f"text é {i}") for i in range(100)]
    rows += [(None, None, "en", None, None), (7, "s", "en", 1, ""), (7, "s", "en", 1, ""), (200, "s", "lone", 1, "x" * 100_000)]
    arrived = [(r, "other" if r[0] and r[0] % 5 == 0 else r[4]) for r in rows]
    trees: dict[str | None, list] = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0], leaf(*r)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: root([x[2] for x in sorted(trees[lang], key=lambda x: (x[0], x[1] or 0, x[2]))]) for lang in order}
    whole = root([subroots[lang] for lang in order])
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    for levels in (2, 12):
        got = manifest(made(spark, arrived), received=(*fields[:4], "arrived"), levels=levels).collect()
        assert sorted(g.leaf for g in got) == sorted(leaf(*r) for r in rows)
        by_leaf = {leaf(*r): (r, a) for r, a in arrived}
        for g in got:
            r, a = by_leaf[g.leaf]
            assert (g.doc_id, g.root, g.subroot) == (r[0], whole, subroots[r[2]])
            assert folded(g.leaf, g.proof) == whole
            assert g.folded_root == folded(leaf(*r[:4], a), g.proof) and g.verified == (a == r[4])


def test_one_row_and_none(spark):
    row = (1, None, None, None, None)
    only = manifest(made(spark, [(row, None)])).first()
    assert only.leaf == only.subroot == only.root == leaf(*row) and only.proof == "" and only.verified
    assert manifest(made(spark, [])).count() == 0
