"""A Katz back-off language model of word pairs, counted over a whole corpus.

The probability of a word after another one comes from their pair, its count
lowered by the Good-Turing discount.  What the discounts free goes to the words
never seen there, by their own probabilities, through a back-off weight that
makes each history's probabilities sum to one exactly.

Scores are sums of logarithms, so a text's score is that of its single words,
plus each history's back-off weight, plus a gain for each known pair: what the
pair adds to backing off.  Anything unknown adds zero.  The most frequent words
and pairs go to all workers in tables of bounded size; rarer ones, down to those
seen once, are looked up by a join, and counts of all sizes stay in tables
partitioned by order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import run_folder
from clickpulse.llm import texts

# Most words, and most pairs of them (12 bytes each), that workers hold in memory.
MAX_WORDS = 1 << 22
MAX_HELD_PAIRS = 1 << 24
# Those seen once, mostly the larger part, are held only where all pairs are this few.
MAX_ALL_HELD = 1 << 20
# Counts of pairs up to this one are discounted.
MOST_DISCOUNTED = 5
# Pairs are added up over texts of about this many bytes before they are shuffled.
COUNTED_BYTES = 1 << 22
# Stands for the beginning and the end of a text.
BOUNDARY = 0

def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the texts they belong to; every text has one end.

    What stands before a token is the one at the place before it: before the
    first word of a text that is the end of another, which is the same boundary.
    """
    found = texts.find_words(*_lowered(column))
    return np.insert(found.hashes(), found.offsets[1:], BOUNDARY), np.repeat(np.arange(len(column)), found.counts + 1)


def _look_up(find: Callable[[np.ndarray], np.ndarray], keys: np.ndarray) -> np.ndarray:
    """``find`` for many keys: each distinct one is looked up once, in order, which suits large sorted tables."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return find(distinct)[inverse]


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, places = texts.text_buffers(column)
    return np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint8), places


@dataclass
class Vocabulary:
    """The words that workers hold, sorted by hash, with their counts; a word's id is its place."""

    codes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words, -1 for others."""
        at = np.minimum(np.searchsorted(self.codes, hashes), len(self.codes) - 1)
        return np.where(self.codes[at] == hashes, at, -1) if len(self.codes) else np.full(len(hashes), -1)

    def log_share(self, counts: np.ndarray) -> np.ndarray:
        """Logarithm of a single word's probability; unknown words have count 0."""
        return np.log10((counts + 1) / (self.total + self.distinct + 1))


def _pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Both ids in one integer, for neighbours that are in the vocabulary."""
    known = (before >= 0) & (after >= 0)
    return np.where(known, before << 32 | after, -1)


def _rare_pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keys of pairs by the hashes of both words, above all keys made of ids."""
    return (texts.ngram_hashes(np.stack([before, after], axis=1).ravel(), 2)[::2] >> np.uint64(2) | np.uint64(1 << 62)).view(np.int64)


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind; their results are stored or collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _least_count(counted: DataFrame, most: int) -> int:
    """The smallest count from which on at most ``most`` rows remain."""
    left, least = 0, None
    for n, rows in sorted(counted.groupBy("n").count().collect(), reverse=True):
        left += rows
        if left > most:
            return least or n + 1
        least = n
    return 1


def _columns(frame: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in frame.toArrow().columns]


class KatzModel:
    """Counts in tables by order below ``folder``, and the bounded part of them that every worker gets."""

    def __init__(self, documents: DataFrame, max_words: int = MAX_WORDS, max_held_pairs: int = MAX_HELD_PAIRS):
        self.spark = documents.sparkSession
        self.folder = run_folder(self.spark, "language_model")
        self.words = self._count_words(documents)
        total, distinct = self.words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.common = _least_count(self.words, max_words)
        codes, counts = _columns(self.words.where(F.col("n") >= self.common))
        order = np.argsort(codes.view(np.uint64))
        self.vocabulary = Vocabulary(codes.view(np.uint64)[order], counts[order], total, distinct)
        self.shared = self.spark.sparkContext.broadcast(self.vocabulary)
        self.pairs = self._count_pairs(documents)
        self.rare_pairs = self._count_rare_pairs(documents) if self.common > 1 else None
        self.discounts = self._discounts()
        self.back_off = self._back_off()
        self.held_from = max(_least_count(self.pairs, max_held_pairs), min(2, _least_count(self.pairs, MAX_ALL_HELD)))
        self.held = self._held_pairs()

    def _store(self, counted: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        with _freed_shuffles(self.spark):
            counted.write.parquet(path)
        return self.spark.read.schema(counted.schema).parquet(path)

    def _count_words(self, documents: DataFrame) -> DataFrame:
        def count(piece: pa.RecordBatch) -> list:
            codes, counts = np.unique(_sequence(piece.column("text"))[0], return_counts=True)
            return [codes.view(np.int64), counts]

        counted = texts.rows_from_texts(documents.select("text"), "code bigint, n bigint", count)
        return self._store(counted.groupBy("code").agg(F.sum("n").alias("n")), "order=1")

    def _count_pairs(self, documents: DataFrame) -> DataFrame:
        """All pairs of held words."""
        shared = self.shared

        def count(piece: pa.RecordBatch) -> list:
            after = _look_up(shared.value.ids, _sequence(piece.column("text"))[0])
            pairs, counts = np.unique(_pairs(np.roll(after, 1), after), return_counts=True)
            return [pairs[pairs >= 0], counts[pairs >= 0]]

        counted = texts.rows_from_texts(documents.select("text"), "pair bigint, n bigint", count, COUNTED_BYTES)
        return self._store(counted.groupBy("pair").agg(F.sum("n").alias("n")), "order=2")

    def _count_rare_pairs(self, documents: DataFrame) -> DataFrame:
        """The same for pairs with a word that workers don't hold, by the words' hashes and with their counts."""
        shared = self.shared

        def count(piece: pa.RecordBatch) -> list:
            after, _ = _sequence(piece.column("text"))
            unknown = _look_up(shared.value.ids, after) < 0
            rare = np.roll(unknown, 1) | unknown
            before, after = np.roll(after, 1)[rare], after[rare]
            _, first, counts = np.unique(_rare_pair_keys(before, after), return_index=True, return_counts=True)
            return [before[first].view(np.int64), after[first].view(np.int64), counts]

        counted = (
            texts.rows_from_texts(documents.select("text"), "before bigint, after bigint, n bigint", count)
            .groupBy("before", "after").agg(F.sum("n").alias("n"))
            .join(self.words.toDF("before", "n_before"), "before").join(self.words.toDF("after", "n_after"), "after")
            .select("before", "after", "n", "n_before", "n_after")
        )
        return self._store(counted, "rare_pairs")

    def _discounts(self) -> np.ndarray:
        """The share of each count up to ``MOST_DISCOUNTED`` that pairs keep, after Katz; half a count is
        taken where the counts of counts are too few to tell."""
        counts = self.pairs.select("n")
        if self.rare_pairs is not None:
            counts = counts.union(self.rare_pairs.select("n"))
        seen = dict(counts.where(F.col("n") <= MOST_DISCOUNTED + 1).groupBy("n").count().collect())
        kept = np.ones(MOST_DISCOUNTED + 1)
        common = (MOST_DISCOUNTED + 1) * seen.get(MOST_DISCOUNTED + 1, 0) / max(seen.get(1, 0), 1)
        for n in range(1, MOST_DISCOUNTED + 1):
            turing = (n + 1) * seen.get(n + 1, 0) / (n * max(seen.get(n, 0), 1))
            share = (turing - common) / (1 - common) if common < 1 else 0
            kept[n] = share if 0 < share < 1 else 1 - 0.5 / n
        return kept

    def _share(self, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Discounted probability of pairs after their first word, which was seen ``before`` times; one count is
        always left for unseen words."""
        kept = np.where(counts <= MOST_DISCOUNTED, self.discounts[np.minimum(counts, MOST_DISCOUNTED)], 1.0)
        return kept * counts / (before + 1)

    def _gain(self, pairs: np.ndarray, counts: np.ndarray, back_off: np.ndarray) -> np.ndarray:
        """What pairs of held words add to the logarithm of backing off."""
        words, before = self.shared.value, pairs >> 32
        return (np.log10(self._share(words.counts[before], counts)) - back_off[before]
                - words.log_share(words.counts[pairs & 0xFFFFFFFF])).astype(np.float32)

    def __getstate__(self):
        """What tasks need of the model."""
        return {"shared": self.shared, "discounts": self.discounts}

    def _back_off(self) -> Broadcast:
        """Logarithms of the back-off weights of all words that workers hold."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, counts = (column.to_numpy() for column in batch.columns)
                before, inverse = np.unique(pairs >> 32, return_inverse=True)
                words = self.shared.value
                single = 10 ** words.log_share(words.counts[pairs & 0xFFFFFFFF])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before), pa.array(np.bincount(inverse, self._share(words.counts[pairs >> 32], counts), len(before))),
                     pa.array(np.bincount(inverse, single, len(before)))], ["before", "used", "known"])

        shares = self.pairs.mapInArrow(sums, "before bigint, used double, known double")
        if self.rare_pairs is not None:
            shares = shares.union(self._rare_shares(self.rare_pairs.where(F.col("n_before") >= self.common), held=True))
        with _freed_shuffles(self.spark):
            before, found = _columns(_weights(shares))
        weights = np.zeros(len(self.vocabulary.codes))
        weights[before] = found
        return self.spark.sparkContext.broadcast(weights)

    def _rare_shares(self, rare_pairs: DataFrame, held: bool) -> DataFrame:
        """For each rare pair its first word, the probability that the pair uses and that of its second word by
        itself.  Words that workers hold are named by their ids, others by their hashes."""

        def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, n, before, after = (batch.column(name).to_numpy() for name in ("before", "n", "n_before", "n_after"))
                words = self.shared.value
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.ids(first.view(np.uint64)) if held else first), pa.array(self._share(before, n)),
                     pa.array(10 ** words.log_share(after))], ["before", "used", "known"])

        return rare_pairs.mapInArrow(shares, "before bigint, used double, known double")

    def _rare_back_off(self) -> DataFrame:
        """Logarithms of the back-off weights of words that workers don't hold."""
        return _weights(self._rare_shares(self.rare_pairs.where(F.col("n_before") < self.common), held=False))

    def _rare_gains(self, weights: DataFrame) -> DataFrame:
        """What each rare pair adds to the logarithm of backing off."""
        back_off = self.back_off

        def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, after = (batch.column(name).to_numpy().view(np.uint64) for name in ("before", "after"))
                n, n_before, n_after = (batch.column(name).to_numpy() for name in ("n", "n_before", "n_after"))
                words, weight = self.shared.value, batch.column("weight").to_numpy().copy()
                ids = words.ids(before)
                weight[ids >= 0] = back_off.value[ids[ids >= 0]]
                gain = np.log10(self._share(n_before, n)) - weight - words.log_share(n_after)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_rare_pair_keys(before, after)), pa.array(gain.astype(np.float32))], ["pair", "gain"])

        return self.rare_pairs.join(weights, "before", "left").withColumn(
            "weight", F.coalesce("weight", F.lit(0.0))).mapInArrow(gains, "pair bigint, gain float")

    def _gains(self, pairs: DataFrame) -> DataFrame:
        """What each pair adds to the logarithm of backing off."""
        back_off = self.back_off

        def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, counts = (column.to_numpy() for column in batch.columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(self._gain(own, counts, back_off.value))], ["pair", "gain"])

        return pairs.mapInArrow(gains, "pair bigint, gain float")

    def _held_pairs(self, slices: int = 12) -> list[Broadcast]:
        """The frequent pairs in order, with their gains.  They go to the workers slice by slice, so the driver
        never holds them all."""
        frequent = self.pairs.where(F.col("n") >= self.held_from)
        edges = [len(self.vocabulary.codes) * k // slices << 32 for k in range(slices + 1)]
        held = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            pairs, gains = _columns(self._gains(frequent.where((F.col("pair") >= low) & (F.col("pair") < high))))
            order = np.argsort(pairs)
            if len(order):
                held.append(self.spark.sparkContext.broadcast((pairs[order], gains[order])))
        return held

    def _rare(self) -> DataFrame | None:
        """Values of the words and pairs that workers don't hold; None if they hold all.

        Keys of pairs are positive, those of words negative.  A word stands before another as often as after
        one, so its back-off weight is a second value of its key.
        """
        tables = []
        if self.common > 1:
            tables.append(self.words.where(F.col("n") < self.common).select(
                _word_key(F.col("code")).alias("key"), F.log10(F.col("n") + 1).alias("value"), F.lit(1).alias("known")))
            weights = self._rare_back_off()
            for rare in (weights.select(_word_key(F.col("before")), "weight"), self._rare_gains(weights)):
                tables.append(rare.toDF("key", "value").select("key", F.col("value").cast("double"), F.lit(0).alias("known")))
        if self.held_from > 1:
            tables.append(self._gains(self.pairs.where(F.col("n") < self.held_from)).select(
                F.col("pair").alias("key"), F.col("gain").cast("double").alias("value"), F.lit(0).alias("known")))
        return reduce(DataFrame.unionByName, tables) if tables else None


def _weights(shares: DataFrame) -> DataFrame:
    """Logarithms of back-off weights: what the known pairs of a word leave, by what their second words leave."""
    return shares.groupBy("before").agg(F.log10((1 - F.sum("used")) / (1 - F.sum("known"))).alias("weight"))


def _word_key(code: Column) -> Column:
    return code.bitwiseOR(F.lit(-(1 << 63)))


def _held_gains(pairs: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Gains of pairs, and whether workers hold them; each slice of ``held`` answers for its own range."""
    distinct, inverse = np.unique(pairs, return_inverse=True)
    gains, found = np.zeros(len(distinct), dtype=np.float32), np.zeros(len(distinct), dtype=bool)
    for own, own_gains in held:
        low, high = np.searchsorted(distinct, own[0]), np.searchsorted(distinct, own[-1], "right")
        at = np.searchsorted(own, distinct[low:high])
        found[low:high] = own[at] == distinct[low:high]
        gains[low:high] = np.where(found[low:high], own_gains[at], 0)
    return gains[inverse], found[inverse]


def _held_scores(column: pa.Array, learnt: pa.Array, model: KatzModel, back_off: np.ndarray,
                 held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list, np.ndarray, np.ndarray]:
    """Sums over each text from what workers hold, and the keys it lacks with the texts they belong to.

    In texts marked as ``learnt``, pairs that workers lack were seen once.
    """
    words = model.shared.value
    after, rows = _sequence(column)
    after_ids = _look_up(words.ids, after)
    before, before_ids = np.roll(after, 1), np.roll(after_ids, 1)
    known = after_ids >= 0
    base = words.log_share(np.where(known, words.counts[after_ids], 0) if len(words.codes) else np.zeros(len(after)))
    pairs = _pairs(before_ids, after_ids)
    gain, found = _held_gains(pairs, held)
    once = ~found & (pairs >= 0) & learnt.to_numpy(zero_copy_only=False)[rows]
    gain[once] = model._gain(pairs[once], np.ones(once.sum(), dtype=np.int64), back_off)
    found |= once
    gain = gain + np.where(before_ids >= 0, back_off[before_ids], 0) if len(words.codes) else gain
    sums = [np.bincount(rows, own, len(column)) for own in (known, base, base + gain)]
    rare = pairs < 0
    keys = np.concatenate([pairs[~found & ~rare], _rare_pair_keys(before[rare], after[rare]),
                           (after[~known] | np.uint64(1 << 63)).view(np.int64)])
    return [np.bincount(rows, minlength=len(column)), sums[0].astype(np.int64), *sums[1:]], keys, np.concatenate(
        [rows[~found & ~rare], rows[rare], rows[~known]])


def score_documents(documents: DataFrame, model: KatzModel, learnt: Column | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``, in logarithms of base 10; drop ``text``.

    Tokens are lower-cased words and one end for each text; ``n_known`` counts
    those seen in training.  ``base_score`` takes each token by itself, with one
    added to its count; ``score`` is the model's.  A null or empty text is just
    its end.  Repeated rows get equal scores.

    ``learnt`` may tell which rows the model was made from.  Each of their pairs
    was seen, so those seen once need no looking up; the scores are the same.
    """
    back_off, held = model.back_off, model.held
    # Where workers also lack pairs seen more often, all are looked up.
    once = F.coalesce(learnt, F.lit(False)) if learnt is not None and model.held_from == 2 else F.lit(False)
    keyed = documents.withColumns({"_document": F.xxhash64("doc_id", "text", once), "_learnt": once})
    scores = lambda column, marks: _held_scores(column, marks, model, back_off.value, [own.value for own in held])
    scored = texts.add_columns(
        keyed, "n_tokens bigint, n_known bigint, base_score double, score double",
        lambda column, marks: scores(column, marks)[0], drop=("text", "_learnt"), reads=("text", "_learnt"))
    rare = model._rare()
    if rare is None:
        return scored.drop("_document")

    all_words = model.common == 1

    def lacking(piece: pa.RecordBatch) -> list:
        _, keys, rows = scores(piece.column("text"), piece.column("_learnt"))
        if all_words:
            # Words that workers lack were never seen, nor were their pairs.
            seen = (keys >= 0) & (keys < 1 << 62)
            keys, rows = keys[seen], rows[seen]
        return [keys, piece.column("_document").take(pa.array(rows))]

    # Workers that hold all words lack nothing of learnt texts.
    asking = keyed.where(~F.col("_learnt")) if all_words else keyed
    found = (
        texts.rows_from_texts(asking.select("_document", "_learnt", "text"), "key bigint, _own bigint", lacking).join(rare, "key")
        .groupBy("_own").agg(F.sum("known").alias("_known"), F.sum(F.when(F.col("known") == 1, F.col("value"))).alias("_base"),
                             F.sum("value").alias("_value"))
    )
    # Repeated rows asked once each; every one of them gets its own share.
    copies = asking.groupBy(F.col("_document").alias("_same")).agg(F.count("*").alias("_copies"))
    found = found.join(copies, F.col("_own") == F.col("_same"))
    share = lambda name: F.coalesce(F.col(name) / F.col("_copies"), F.lit(0.0))
    return (
        scored.join(found, F.col("_document") == F.col("_own"), "left")
        .withColumn("n_known", (F.col("n_known") + share("_known")).cast("bigint"))
        .withColumn("base_score", F.col("base_score") + share("_base"))
        .withColumn("score", F.col("score") + share("_value"))
        .drop("_document", "_own", "_same", "_known", "_base", "_value", "_copies")
    )
