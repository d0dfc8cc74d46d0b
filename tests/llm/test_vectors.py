"""Vector search and hard negatives against plain versions that compare all with all."""

from __future__ import annotations

import math
import random

import numpy as np

from clickpulse.llm import hard_negatives, nearest_vectors
from clickpulse.llm.vectors import whole_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int, vector string, score int, rank string, distances int"


def _embeddings(spark, rows):
    """Vectors with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(*row, "x", 7, "y", 8) for row in rows], SCHEMA)


def _rows(count: int, width: int = 12) -> list[tuple]:
    """Made-up vectors in a few clusters, a third of them equal."""
    pick = random.Random(5)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(n, [x + pick.gauss(0, 0.3) for x in centres[n % 6]], pick.randrange(4)) for n in range(count)]
    return [(n, centres[0] if n % 3 == 0 else own, label) for n, own, label in rows]


ODD = [(900, None, 1), (901, [], 1), (902, [1.0, None], 1), (903, [math.nan] * 12, 2), (904, [math.inf] * 12, 2),
       (905, [0.5, -0.5], 3), (906, [0.0] * 12, None), (907, [1e300] * 12, 1), (908, [2.0] * 14, 0)]


def _usable(rows, scale):
    found = []
    for vec_id, own, label in rows:
        if own is not None and all(x is not None and abs(x * scale) <= 2**26 for x in own):
            found.append((vec_id, [math.floor(x * scale) for x in own] + [0] * (14 - len(own)), label))
    return found


def _score(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def test_nearest_vectors_match_all_scores(spark):
    rows = [*_rows(240), *ODD]
    table = nearest_vectors.with_pivot_distances(whole_vectors(_embeddings(spark, rows), 64))
    for k in (7, 1000):
        got = nearest_vectors.nearest_vectors(table.where("vec_id % 10 = 0 OR vec_id > 900"), table, k).collect()
        own = _usable(rows, 64)
        want = []
        for vec_id, vector, _ in own:
            if vec_id % 10 == 0 or vec_id > 900:
                best = sorted((-_score(vector, other), other_id) for other_id, other, _ in own if other_id != vec_id)[:k]
                want += [(vec_id, rank + 1, other_id, -score) for rank, (score, other_id) in enumerate(best)]
        assert sorted(map(tuple, got)) == sorted(want)


def test_a_near_candidate_ends_the_search_early():
    vectors = np.array([[n, 0] for n in range(-500, 500)])
    pivots = nearest_vectors.choose_pivots(vectors)
    apart = nearest_vectors.distances(vectors, pivots)
    assert np.allclose(apart, np.linalg.norm(vectors[:, None] - pivots, axis=2))
    assert {tuple(pivots[0]), tuple(pivots[1])} == {(-500, 0), (499, 0)}


def test_hard_negatives_match_all_scores(spark):
    rows = [*_rows(240), *ODD]
    vectors = whole_vectors(_embeddings(spark, rows), 16, "label")
    got = hard_negatives.mine_hard_negatives(vectors.where("vec_id % 7 = 0"), vectors, 3, 4).collect()
    own = [row for row in _usable(rows, 16) if row[2] is not None]
    want = []
    for vec_id, vector, label in own:
        if vec_id % 7 == 0:
            best = sorted((-_score(vector, other), other_id, other_label) for other_id, other, other_label in own if other_id != vec_id)
            for score, positive, _ in [b for b in best if b[2] == label][:3]:
                below = [b for b in best if b[2] != label and 30 * -score <= 100 * -b[0] <= 90 * -score][:4]
                want += [(vec_id, positive, rank + 1, other, -score, -own_score)
                         for rank, (own_score, other, _) in enumerate(below)]
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 1.0], 1), (3, [1.0, 0.5], 2), (3, [1.0, 0.5], 2)]
    for some in (rows, []):
        vectors = whole_vectors(_embeddings(spark, some), 10, "label")
        table = nearest_vectors.with_pivot_distances(vectors)
        got = nearest_vectors.nearest_vectors(table.where("vec_id = 1"), table, 5).collect()
        assert sorted(map(tuple, got)) == ([(1, 1, 2, 300), (1, 2, 3, 200), (1, 3, 3, 200)] if some else [])
        got = hard_negatives.mine_hard_negatives(vectors.where("vec_id = 1"), vectors).collect()
        assert sorted(map(tuple, got)) == ([(1, 2, 1, 3, 300, 200), (1, 2, 2, 3, 300, 200)] if some else [])
