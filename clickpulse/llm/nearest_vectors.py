"""Exact search for the highest inner products with a table of distances to pivots.

Every vector's distances to a few pivots are computed once and stored.  By the
triangle inequality the distance of two vectors is at least the largest
difference between their distances to one pivot.  That limits their inner
product from above, so a query meets the candidates in the order of their
limits and stops when no later one can reach its best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import ship_package
from clickpulse.llm.components import stored
from clickpulse.llm.vectors import compare_in_blocks, exact_type, joined, matrix
from clickpulse.operators.ranking import top_per_group

PIVOTS = 32
# Pivots are chosen among so many vectors; the choice moves speed, never results.
PIVOT_CHOICES = 2048
# Candidates of a query that are compared first; each later step takes four times as many.
FIRST_STEP = 256
# Room for the rounding of stored distances, as a share of the longest distance and vector.
ROUNDING = 1e-5


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each one has the largest distance to those before it."""
    vectors = np.unique(vectors.astype(np.float64), axis=0)
    chosen, nearest = [], np.full(len(vectors), np.inf)
    while len(chosen) < count and nearest.max(initial=0) > 0:
        chosen.append(vectors[nearest.argmax()])
        nearest = np.minimum(nearest, np.square(vectors - chosen[-1]).sum(axis=1))
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every vector to every pivot; the shorter of both kinds ends in zeros."""
    width = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = (np.pad(v.astype(np.float64), ((0, 0), (0, width - v.shape[1]))) for v in (vectors, pivots))
    squares = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def with_pivot_distances(vectors: DataFrame) -> DataFrame:
    """The vectors with their ``distances`` to pivots chosen among them, as a stored table."""
    ship_package(vectors.sparkSession)
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(PIVOT_CHOICES).toArrow()
    pivots = choose_pivots(matrix(some["vector"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = distances(matrix(batch.column("vector")), pivots)
                ends = np.arange(len(own) + 1, dtype=np.int32) * own.shape[1]
                yield batch.append_column("distances", pa.ListArray.from_arrays(ends, own.ravel()))

    schema = vectors.withColumn("distances", F.lit(None).cast("array<float>")).schema
    return stored(vectors.mapInArrow(run, schema), "pivot_distances")


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of these rows for each of these queries."""
    wide = matrix(rows["vector"], matrix(queries["vector"]).shape[1])
    asked = matrix(queries["vector"], wide.shape[1])
    exact = exact_type(wide, asked)
    wide, asked = wide.astype(exact), asked.astype(exact)
    ids, asked_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    table, own = matrix(rows["distances"]).T.copy(), matrix(queries["distances"])
    half_squares = np.square(wide, dtype=np.float64).sum(axis=1) / 2
    room = ROUNDING * (float(table.max(initial=0)) + float(own.max(initial=0)) + float(np.sqrt(2 * half_squares.max(initial=0))))
    found: list[tuple] = []
    gap, one = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
    for at, asker in enumerate(asked_ids.tolist()):
        gap.fill(0)
        for pivot, distance in zip(table, own[at], strict=True):
            np.subtract(pivot, distance, out=one)
            np.maximum(gap, np.abs(one, out=one), out=gap)
        apart = np.maximum(gap.astype(np.float64) - room, 0)
        limit = np.square(asked[at], dtype=np.float64).sum() / 2 + half_squares - np.square(apart) / 2
        limit[ids == asker] = -np.inf
        order = np.argsort(-limit)
        order = order[: np.searchsorted(-limit[order], np.inf)]
        best, scores, start, step = order[:0], np.zeros(0, exact), 0, max(FIRST_STEP, k)
        while start < len(order) and (len(best) < k or np.ceil(limit[order[start]]) >= scores[-1]):
            new = order[start : start + step]
            made = wide[new] @ asked[at]
            if len(best) == k:
                new, made = new[made >= scores[-1]], made[made >= scores[-1]]
            best, scores = np.concatenate([best, new]), np.concatenate([scores, made])
            first = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[first], scores[first]
            start, step = start + step, 4 * step
        found.append((np.full(len(best), asker), ids[best], scores.astype(np.int64)))
    return joined(found, "query_id", "vec_id", "score")


def nearest_vectors(queries: DataFrame, table: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` highest inner products of each query.

    Both frames hold rows of ``with_pivot_distances``.  Equal scores are ranked
    by smaller ``vec_id``, and a query's own id is never among its results.  A
    query with fewer other rows gets all of them.  Rows that repeat an id are
    candidates each; of queries that share an id, the smallest vector asks.
    Components that a shorter vector lacks count as 0.
    """
    askers = queries.groupBy("vec_id").agg(F.min(F.struct("vector", "distances")).alias("_own")).select("vec_id", "_own.*")

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        return _search(asked, rows, k)

    found = compare_in_blocks(askers, table.select("vec_id", "vector", "distances"), search,
                              "query_id bigint, vec_id bigint, score bigint")
    best = top_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k)
    return best.select("query_id", "rank", "vec_id", "score")
