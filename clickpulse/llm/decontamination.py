"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

The patterns are windows of consecutive words of the items.  A shift table,
indexed by the hash of a block of two words, says how far the search may move
on when that block ends at the current word: no window can end before that.
Where the shift is zero, buckets keyed by a window's last and first block name
the few windows that can end there, and their words are compared one by one.
All texts of a batch are searched side by side, each stretch of text with a
position of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import work_root
from clickpulse.llm import texts

WINDOW = 13
# Benchmark text handled in one pass over the documents; the tables take some ten times as much memory.
BLOCK_BYTES = 8 << 20
# Words of a document searched by one moving position.
STRETCH = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of digits, letters a-z and non-ASCII characters.
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[48:58] = _INSIDE[97:123] = _INSIDE[128:] = True
_HITS = "array<struct<item: string, start: int, end: int>>"


def plain_words(column: pa.Array) -> texts.Words:
    """Lower-cased words of texts, without punctuation."""
    data, places = texts.text_buffers(column)
    return texts.find_words(_LOWER[data], places, _INSIDE)


class WindowSearch:
    """Search tables for all windows of one length."""

    def __init__(self, length: int, words: list[bytes], starts: np.ndarray, items: np.ndarray, hashes: np.ndarray):
        """``words`` and ``hashes`` of all items in a row; windows begin at ``starts`` and belong to ``items``."""
        self.length, self.block = length, min(2, length)
        blocks = texts.ngram_hashes(hashes, self.block)
        last = starts + length - self.block
        order = np.argsort(self._key(blocks[starts], blocks[last]), kind="stable")
        self.keys = self._key(blocks[starts], blocks[last])[order]
        self.items = items[order]
        self.windows = [b" ".join(words[start : start + length]) for start in starts[order].tolist()]
        size = 1 << max(12, int(8 * len(starts)).bit_length())
        self.mask = np.uint64(size - 1)
        self.shifts = np.full(size, length - self.block + 1, dtype=np.int32)
        for place in range(length - self.block + 1):
            np.minimum.at(self.shifts, blocks[starts + place] & self.mask, length - self.block - place)

    @staticmethod
    def _key(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return texts.mix(first) + last

    def occurrences(self, found: texts.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in the words of a batch, and the item of each."""
        nothing = np.zeros(0, dtype=np.int64)
        blocks = texts.ngram_hashes(hashes, self.block)
        if not len(blocks):
            return nothing, nothing
        # Position p stands for the block that begins at word p and ends a window.
        firsts, ends = found.offsets[:-1] + self.length - self.block, found.offsets[1:] - self.block + 1
        stretches = np.maximum(0, -(-(ends - firsts) // STRETCH))
        text = np.repeat(np.arange(len(firsts)), stretches)
        rank = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = firsts[text] + rank * STRETCH
        stop = np.minimum(at + STRETCH, ends[text])
        candidates = []
        while len(at):
            shift = self.shifts[blocks[at] & self.mask]
            candidates.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        begins = np.concatenate(candidates or [nothing]) - (self.length - self.block)
        keys = self._key(blocks[begins], blocks[begins + self.length - self.block])
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        starts, items = [], []
        data, word_starts, word_ends = found.data, found.starts, found.ends
        for k in np.flatnonzero(high > low).tolist():
            begin = int(begins[k])
            own = b" ".join(data[s:e].tobytes() for s, e in zip(
                word_starts[begin : begin + self.length].tolist(), word_ends[begin : begin + self.length].tolist(),
                strict=True))
            for window in range(int(low[k]), int(high[k])):
                if self.windows[window] == own:
                    starts.append(begin)
                    items.append(int(self.items[window]))
        return np.array(starts, dtype=np.int64), np.array(items, dtype=np.int64)


class PassageSearch:
    """Find the windows of a set of benchmark items; an item shorter than a window is one window."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        items = list(items)
        self.names = [name for name, _ in items]
        found = plain_words(pa.array([text for _, text in items], pa.string()))
        hashes = found.hashes()
        words = [found.data[s:e].tobytes() for s, e in zip(found.starts.tolist(), found.ends.tolist(), strict=True)]
        rows, lengths = found.rows(), np.minimum(found.counts, window)
        at = np.arange(len(words))
        fits = at + lengths[rows] <= found.offsets[1:][rows]
        self.searches = [
            WindowSearch(int(length), words, at[chosen], rows[chosen], hashes)
            for length in np.unique(lengths[lengths > 0])
            if len(chosen := np.flatnonzero(fits & (lengths[rows] == length)))]

    def find(self, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """For each text its number of words, and the word ranges that each item's windows cover."""
        found = plain_words(column)
        hashes = found.hashes()
        hits: list[list[dict]] = [[] for _ in range(len(column))]
        for search in self.searches:
            starts, items = search.occurrences(found, hashes)
            order = np.lexsort((starts, items))
            texts_of = np.searchsorted(found.offsets, starts, "right") - 1
            open_hit, open_key = None, None
            for k in order.tolist():
                text, start = int(texts_of[k]), int(starts[k] - found.offsets[texts_of[k]])
                if open_key == (text, items[k]) and start <= open_hit["end"]:
                    open_hit["end"] = start + search.length
                    continue
                open_key = (text, items[k])
                open_hit = {"item": self.names[items[k]], "start": start, "end": start + search.length}
                hits[text].append(open_hit)
        return found.counts, hits


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterable[list[tuple]]:
    """The benchmark in blocks of bounded size, each small enough for every worker's memory."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        own = F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block
        yield [tuple(row) for row in items.where(own).collect()]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words`` and ``hits``, the word ranges of each document that benchmark items cover.

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Every occurrence of ``window`` consecutive item words counts; an item with
    fewer words counts as a whole.  A benchmark larger than ``block_bytes`` is
    searched block by block, each pass adding to ``hits``.  Null and empty texts
    have no words and no hits; repeated rows are searched like any other; an
    item without an id still marks words, with a null ``item``.
    """
    found = None
    for items in _item_blocks(benchmark, block_bytes):
        if found is not None:
            # One pass at a time keeps a single block in each worker's memory.
            work_root(documents.sparkSession)
            found = found.withColumnRenamed("hits", "_hits").checkpoint()
        search = documents.sparkSession.sparkContext.broadcast(PassageSearch(items, window))
        found = texts.add_columns(documents if found is None else found, f"n_words bigint, hits {_HITS}",
                                  lambda column, search=search: search.value.find(column))
        if "_hits" in found.columns:
            found = found.withColumn("hits", F.concat("_hits", "hits")).drop("_hits")
    return found


def judge_contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``hits`` and ``contaminated``.

    A document is contaminated when benchmark passages cover at least
    ``percent`` percent of its words.  See ``find_passages`` for odd rows.
    """
    spans = F.array_sort(F.transform("hits", lambda hit: F.struct(hit["start"], hit["end"])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end")),
        lambda done: done["n"].cast("bigint"))
    return (
        find_passages(documents, benchmark)
        .withColumn("n_hit", covered)
        .withColumn("items", F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda hit: hit["item"])))))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    marked = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_input"), "text")
    return judge_contamination(marked, benchmark).where("NOT contaminated").select("_input.*")
