"""Remove passages that already occurred earlier in the corpus, judged by windows of consecutive words.

A first pass finds out which windows may occur twice.  Every window has an
anchor: the run of eight words with the smallest hash inside it.  Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so counting
anchors takes a fraction of the rows and never counts a window too low.  Each
task adds up a count-min sketch of its anchors, of which only the counters that
are not zero exist; the sketches are merged by summing equal counters.  A second
pass groups exactly the windows whose counter says two or more.

Of each such window the smallest document that holds it is kept, and only those
firsts are sent back to their documents.  No group of equal windows is ever
brought together in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import texts

WINDOW = 20
ANCHOR = 8
# The sketch has one row of this many counters; unused ones cost nothing.
COUNTERS = 1 << 60


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in each ``width`` neighbours, by doubling."""
    place, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        reach += step
    return place


class Windows:
    """All windows of the texts of a batch, with their anchors."""

    def __init__(self, column: pa.Array, window: int):
        self.found = texts.find_words(*texts.text_buffers(column))
        self.hashes = self.found.hashes()
        ends = np.repeat(self.found.offsets[1:], self.found.counts)
        self.starts = np.flatnonzero(np.arange(len(ends)) + window <= ends)
        self.texts = np.searchsorted(self.found.offsets, self.starts, "right") - 1
        runs = texts.ngram_hashes(self.hashes, min(ANCHOR, window))
        self.anchors = _smallest(runs, window - min(ANCHOR, window) + 1)[self.starts] if len(self.starts) else self.starts
        self.counters = (runs[self.anchors] % np.uint64(COUNTERS)).astype(np.int64)
        self.window = window

    def codes(self) -> np.ndarray:
        return texts.ngram_hashes(self.hashes, self.window)[self.starts]

    def distinct_anchors(self) -> np.ndarray:
        """Windows that are the first to have their anchor."""
        first = np.ones(len(self.anchors), dtype=bool)
        first[1:] = self.anchors[1:] != self.anchors[:-1]
        return np.flatnonzero(first)


def _members(values: np.ndarray, rows: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its row."""
    inside = np.zeros(len(values), dtype=bool)
    bounds = np.searchsorted(rows, np.arange(len(lists) + 1))
    for row in np.flatnonzero(np.diff(bounds)).tolist():
        own = lists[row].values
        if own is not None and len(own):
            inside[bounds[row] : bounds[row + 1]] = np.isin(values[bounds[row] : bounds[row + 1]], own.to_numpy())
    return inside


def _firsts_in_text(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks the first of equal windows within each text."""
    order = np.lexsort((codes, rows))
    first = np.ones(len(codes), dtype=bool)
    same = (codes[order][1:] == codes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    first[order[1:][same]] = False
    return first


def repeated_counters(documents: DataFrame, window: int) -> DataFrame:
    """The counters of the merged sketch that stand at two or more."""

    def sketch(piece: pa.RecordBatch) -> list:
        windows = Windows(piece.column("text"), window)
        return list(np.unique(windows.counters[windows.distinct_anchors()], return_counts=True))

    partial = texts.rows_from_texts(documents.select("text"), "counter bigint, n bigint", sketch)
    return partial.groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").select("counter")


def _suspects(documents: DataFrame, window: int) -> DataFrame:
    """For each document, those of its counters that stand at two or more."""

    def own_counters(piece: pa.RecordBatch) -> list:
        windows = Windows(piece.column("text"), window)
        first = windows.distinct_anchors()
        first = first[_firsts_in_text(windows.counters[first], windows.texts[first])]
        return [windows.counters[first], piece.column("doc_id").take(pa.array(windows.texts[first]))]

    kind = documents.schema["doc_id"].dataType.simpleString()
    own = texts.rows_from_texts(documents, f"counter bigint, suspect_id {kind}", own_counters)
    return (
        own.join(repeated_counters(documents, window), "counter", "left_semi")
        .groupBy("suspect_id").agg(F.collect_list("counter").alias("_counters"))
    )


def _first_holders(suspicious: DataFrame, window: int) -> DataFrame:
    """For each document, the windows that no smaller document holds, among those that may be repeated."""

    def own_windows(piece: pa.RecordBatch) -> list:
        windows = Windows(piece.column("text"), window)
        codes = windows.codes()
        chosen = np.flatnonzero(
            _members(windows.counters, windows.texts, piece.column("_counters")) & _firsts_in_text(codes, windows.texts))
        # A second hash, so that different windows never meet even in a very large corpus.
        check = texts.ngram_hashes(texts.mix(windows.hashes), window)[windows.starts[chosen]] >> np.uint64(33)
        return [codes[chosen].view(np.int64), check.astype(np.int32),
                piece.column("doc_id").take(pa.array(windows.texts[chosen]))]

    kind = suspicious.schema["doc_id"].dataType.simpleString()
    held = texts.rows_from_texts(suspicious, f"code bigint, check int, holder_id {kind}", own_windows)
    # Documents without an id come before all others.
    first = F.when(F.count("*") == F.count("holder_id"), F.min("holder_id"))
    return (
        held.groupBy("code", "check").agg(first.alias("holder_id"))
        .groupBy("holder_id").agg(F.collect_list("code").alias("_firsts"))
    )


def _without_repeats(column: pa.Array, counters: pa.Array, firsts: pa.Array, window: int) -> list:
    """Word counts, numbers of removed words, and the words left, joined by single blanks."""
    windows = Windows(column, window)
    found, codes = windows.found, windows.codes()
    repeated = _members(windows.counters, windows.texts, counters)
    repeated &= ~(_members(codes.view(np.int64), windows.texts, firsts) & _firsts_in_text(codes, windows.texts))
    covered = np.zeros(len(found.starts) + 1, dtype=np.int64)
    np.add.at(covered, windows.starts[repeated], 1)
    np.add.at(covered, windows.starts[repeated] + window, -1)
    kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    kept_counts = np.diff(np.searchsorted(kept, found.offsets))
    # Take the bytes of the kept words, and the byte after each but the last of its text as a blank.
    rows = np.searchsorted(found.offsets, kept, "right") - 1
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = rows[1:] != rows[:-1]
    data = found.data.copy()
    data[found.ends[kept[~last]]] = 32
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[found.starts[kept]] += 1
    change[found.ends[kept] + ~last] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    _, places = texts.text_buffers(column)
    lengths = np.concatenate([[0], np.cumsum(taken)])[places].astype(np.int64)
    left = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(lengths), pa.py_buffer(data[taken]))
    return [left, found.counts, found.counts - kept_counts]


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Reduce ``text`` to the words outside repeated windows and add ``n_words`` and ``n_removed``.

    A window of ``window`` words is repeated when the same words also start
    earlier: in a document with a smaller ``doc_id``, or before it in the same
    one.  The words left are joined by single blanks.  A null text has no words
    and becomes empty.  Rows that share an id count as the same place, so
    repeated rows give equal results; documents without an id come first.
    """
    slim = documents.select("doc_id", "text")
    suspects = _suspects(slim, window)
    same = F.col("doc_id").eqNullSafe(F.col("suspect_id"))
    firsts = _first_holders(slim.join(suspects, same).select("doc_id", "text", "_counters"), window)
    marked = documents.join(suspects, same, "left").join(
        firsts, F.col("doc_id").eqNullSafe(F.col("holder_id")), "left").drop("suspect_id", "holder_id")
    return texts.add_columns(
        marked, "text string, n_words bigint, n_removed bigint",
        lambda *columns: _without_repeats(*columns, window), drop=("_counters", "_firsts"),
        reads=("text", "_counters", "_firsts"))
