"""Mine hard negatives: vectors of another label that score a little below an anchor's positives.

Vectors are scanned vertically, one dimension at a time, in each anchor's order
of descending magnitude.  What the dimensions still to come can add lies between
limits made of each dimension's smallest and largest value.  So after every few
dimensions the candidates that can no longer be among the results are dropped,
and only the few left are read to the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import stored
from clickpulse.llm.vectors import compare_in_blocks, exact_type, joined, matrix
from clickpulse.operators.ranking import top_per_group

# Dimensions between two looks at the candidates.
STEP = 8


class Columns:
    """One block of vectors, dimension by dimension, with the limits of each."""

    def __init__(self, vectors: np.ndarray, like: np.ndarray):
        least, most = vectors.min(axis=0, initial=0), vectors.max(axis=0, initial=0)
        self.exact = exact_type(vectors, like, np.maximum(most, -least)[None])
        more = max(0, like.shape[1] - vectors.shape[1])
        self.values = np.pad(vectors.T.astype(self.exact), ((0, more), (0, 0)))
        self.least, self.most = (np.pad(part.astype(self.exact), (0, more)) for part in (least, most))

    def scan(self, anchor: np.ndarray, members: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The members that stay wanted and their exact scores.

        ``wanted(scores, least, most)`` gets what the dimensions so far add up to and
        the limits of what is still to come, and tells which members to keep.
        """
        anchor = np.pad(anchor, (0, len(self.values) - len(anchor))).astype(self.exact)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        least, most = (np.append(np.cumsum(part[::-1])[::-1], 0) for part in ends)
        scores = np.zeros(len(members), self.exact)
        for start in range(0, len(order), STEP):
            for dimension in order[start : start + STEP]:
                scores += anchor[dimension] * self.values[dimension][members]
            end = min(start + STEP, len(order))
            kept = wanted(scores, least[end], most[end])
            if not kept.all():
                members, scores = members[kept], scores[kept]
        return members, scores


def _highest(scores: np.ndarray, k: int):
    """The k-th highest score, or nothing if there are fewer."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else None


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each anchor's own label."""
    asked = matrix(anchors["vector"])
    columns = Columns(matrix(rows["vector"]), asked)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()

    def wanted(scores, least, most):
        sure = _highest(scores, k)
        return np.ones(len(scores), bool) if sure is None else scores + most >= sure + least

    found = []
    for anchor, own, label in zip(asked, anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), strict=True):
        members, scores = columns.scan(anchor, np.flatnonzero((labels == label) & (ids != own)), wanted)
        best = _best(scores, ids[members], k)
        found.append((np.full(len(best), own), ids[members[best]], scores[best].astype(np.int64)))
    return joined(found, "anchor_id", "positive_id", "positive_score")


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, percent: tuple[int, int]) -> pa.Table:
    """The ``k`` best rows of other labels inside the window of each positive of each anchor."""
    asked = matrix(anchors["vector"])
    columns = Columns(matrix(rows["vector"]), asked)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for anchor, own, label, positives in zip(asked, *(anchors[name].to_pylist() for name in ("vec_id", "label", "positives")),
                                             strict=True):
        # Whole scores inside a window lie between its rounded ends.
        windows = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]

        def wanted(scores, least, most):
            kept = np.zeros(len(scores), bool)
            for low, high in windows:
                sure = _highest(scores[(scores + least >= low) & (scores + most <= high)], k)
                kept |= (scores + most >= (low if sure is None else sure + least)) & (scores + least <= high)
            return kept

        members, scores = columns.scan(anchor, np.flatnonzero(labels != label), wanted)
        for positive, (low, high) in zip(positives, windows, strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[_best(scores[inside], ids[members[inside]], k)]
            fixed = [np.full(len(inside), value) for value in (own, positive["id"], positive["score"])]
            found.append((*fixed, ids[members[inside]], scores[inside].astype(np.int64)))
    return joined(found, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """The best negatives of every anchor below each of its best positives.

    Both frames hold ``vec_id``, ``vector`` (whole numbers) and ``label``.  A
    score is an inner product; equal ones are ranked by smaller id.  An anchor's
    positives are its best rows of the same label.  For each of them the result
    lists, ranked from 1, the best rows of other labels whose score lies between
    the two given percentages of the positive's.  A positive below zero has no
    such row, and a positive or an anchor without any isn't listed.

    Rows without a label take no part.  Rows that repeat an id are candidates
    each; of anchors that share an id, the one with the smallest label and
    vector counts.  Components that a shorter vector lacks count as 0.
    """
    rows = stored(vectors.where("label IS NOT NULL").select("vec_id", "vector", F.col("label").cast("bigint").alias("label")),
                  "labelled_vectors")
    askers = stored(
        anchors.where("label IS NOT NULL").groupBy("vec_id")
        .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("_own")).select("vec_id", "_own.*"),
        "anchors")
    near = compare_in_blocks(askers, rows, lambda asked, block: _positives(asked, block, positives),
                             "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = top_per_group(near, ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id").asc()], positives)
    listed = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
        F.struct(F.col("rank"), F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))).alias("positives"))
    asked = stored(askers.join(listed, "vec_id"), "anchors_with_positives")
    found = compare_in_blocks(asked, rows, lambda some, block: _negatives(some, block, negatives, percent),
                              "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    ranked = top_per_group(found, ["anchor_id", "positive_id"],
                           [F.col("negative_score").desc(), F.col("negative_id").asc()], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
