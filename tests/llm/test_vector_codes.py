"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

from __future__ import annotations

import numpy as np

from mercantil.llm.vector_codes import compressed, nearest_entries, tree_order


def plain(values: np.ndarray, parts: int, entries: int, rounds: int):
    """(codes, error, codebooks) of integer vectors in the order of their ids."""
    cut = values.reshape(len(values), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        far = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(rounds):
        code, _ = nearest()
        for part in range(parts):
            for entry in set(code[:, part]):
                mine = cut[code[:, part] == entry, part]
                books[part, entry] = mine.sum(0) // len(mine)
    return *nearest(), books


def made(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, error int")


def test_codes_match_plain_rounds(spark):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(size=(700, 8)) * 0.2, 2).astype(np.float32)
    vectors[300:360] = vectors[7]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, None), (903, [float("inf")] + [0.0] * 7, 1)]
    coded, books = compressed(made(spark, rows).repartition(5), parts=2, entries=40, rounds=3)
    got = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    codes, error, want = plain(np.floor(vectors.astype(float) * 1024).astype(np.int64), 2, 40, 3)
    assert (books == want).all()
    assert got == {i: (codes[i].tolist(), error[i]) for i in range(700)}


def test_tree_search_takes_the_first_of_equally_near_entries():
    random = np.random.default_rng(6)
    for n, entries in [(1, 1), (5, 3), (100, 7), (2000, 256)]:
        points, book = random.integers(-4, 5, (n, 3)), random.integers(-4, 5, (entries, 3))
        points = points[tree_order(points, 32)]
        nearest, sums, counts = nearest_entries(points, book)
        want = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
        assert (nearest == want).all() and (counts == np.bincount(want, minlength=entries)).all()
        assert all((sums[e] == points[want == e].sum(0)).all() for e in range(entries))


def test_few_rows_and_repeated_rows(spark):
    coded, books = compressed(made(spark, []))
    assert coded.count() == 0 and books.size == 0
    coded, books = compressed(made(spark, [(1, [0.5] * 4, None), (1, [0.5] * 4, None), (None, [0.25] * 4, 2)]))
    assert sorted((r.vec_id or 0, bytes(r.code), r.error) for r in coded.collect()) == [
        (0, bytes([2] * 4), 0), (1, bytes(4), 0), (1, bytes(4), 0)]
