"""Language identification by compression: prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to four bytes with the symbols
that followed them.  A text's code length is the number of bits that this tree
needs for it: the longest known context predicts the next byte, and where it
never saw that byte, an escape hands over to the context one byte shorter,
which then leaves out the symbols already ruled out.  The statistics are frozen
after training, so the probabilities of all next bytes sum to one and code
lengths are exact.  The language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm import texts

ORDER = 4
# Distinct labelled texts learnt from each language: more of them barely change the statistics.
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def context_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``ORDER`` bytes before it, packed in one integer, and the texts' places.

    Bytes before the beginning of a text are zero.
    """
    data, places = texts.text_buffers(column)
    data = _LOWER[data]
    strings = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), dtype=np.uint64)
        earlier[back:] = data[:-back]
        for near in range(back):
            first = places[:-1] + near
            earlier[first[first < len(data)]] = 0
        strings |= earlier << np.uint64(8 * back)
    return strings, places


def _last_bytes(strings: np.ndarray, n: int) -> np.ndarray:
    return strings & np.uint64((1 << 8 * n) - 1)


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


class ContextTree:
    """Frozen statistics of one language; level ``k`` holds the contexts of ``k`` bytes."""

    def __init__(self, strings: np.ndarray):
        self.levels = []
        for k in range(ORDER + 1):
            seen, counts = np.unique(_last_bytes(strings, k + 1), return_counts=True)
            contexts, first = np.unique(seen >> np.uint64(8), return_index=True)
            total, distinct = np.add.reduceat(counts, first), np.diff([*first, len(seen)])
            covered = np.zeros(len(contexts), dtype=np.int64)
            if k:
                shorter_seen, shorter_counts = self.levels[-1][:2]
                at, _ = _find(shorter_seen, _last_bytes(seen, k))
                covered = np.add.reduceat(shorter_counts[at], first)
            self.levels.append((seen, counts, contexts, total, distinct, covered))

    def code_lengths(self, strings: np.ndarray) -> np.ndarray:
        """Bits needed for the last byte of each string after the bytes before it."""
        bits = np.zeros(len(strings))
        left = np.arange(len(strings))
        # What the longer context has ruled out: occurrences and distinct symbols.
        gone, gone_symbols = np.zeros(len(strings), dtype=np.int64), np.zeros(len(strings), dtype=np.int64)
        for k in range(ORDER, -1, -1):
            seen, counts, contexts, total, distinct, covered = self.levels[k]
            own = strings[left]
            node, known = _find(contexts, _last_bytes(own, k + 1) >> np.uint64(8))
            at, follows = _find(seen, _last_bytes(own, k + 1))
            symbols = np.where(known, distinct[node] - gone_symbols, 0)
            weight = np.where(known, total[node] - gone, 0) + symbols
            open_ = weight > 0
            chosen = np.where(follows, counts[at], symbols)
            bits[left[open_]] += np.log2(weight[open_] / chosen[open_])
            gone = np.where(known, covered[node], 0)[~follows]
            gone_symbols = np.where(known, distinct[node], 0)[~follows]
            left = left[~follows]
        bits[left] += np.log2(256 - len(self.levels[0][0]))
        return bits


class LanguageModel:
    """Context trees of several languages, and the code lengths of all strings that any of them saw."""

    def __init__(self, labelled: dict[str, list[str]]):
        # A language with only empty texts has no statistics.
        self.languages = sorted(lang for lang, own in labelled.items() if any(own))
        strings = [context_strings(pa.array(labelled[lang], pa.large_string()))[0] for lang in self.languages]
        self.trees = [ContextTree(own) for own in strings]
        self.known = np.unique(np.concatenate([*strings, np.zeros(1, dtype=np.uint64)]))
        self.bits = self._code_lengths(self.known)

    def _code_lengths(self, strings: np.ndarray) -> np.ndarray:
        return np.array([tree.code_lengths(strings) for tree in self.trees], dtype=np.float32)

    def text_bits(self, column: pa.Array) -> np.ndarray:
        """Code length of each text (columns) in each language (rows)."""
        strings, places = context_strings(column)
        distinct, inverse = np.unique(strings, return_inverse=True)
        at, known = _find(self.known, distinct)
        bits = self.bits[:, at]
        bits[:, ~known] = self._code_lengths(distinct[~known])
        rows = np.repeat(np.arange(len(column)), np.diff(places))
        return np.array([np.bincount(rows, own[inverse], minlength=len(column)) for own in bits])

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the probability over all learnt languages."""
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        bits = self.text_bits(column)
        best = bits.argmin(axis=0)
        score = 1 / np.exp2(np.minimum(bits.min(axis=0) - bits, 0)).sum(axis=0)
        names = [self.languages[k] if letter else UNKNOWN for k, letter in zip(best.tolist(), lettered, strict=True)]
        return names, np.where(lettered, score, 0.0)


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to whole texts with a ``lang``, at most ``per_language`` distinct ones of each.

    The texts with the smallest hashes are taken, so the sample is the same
    whatever the order or the number of copies.  Rows without text or language
    teach nothing.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("code"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("code"))
    chosen = rows.select("lang", "code").distinct().select("lang", "code", place.alias("place")).where(
        F.col("place") <= per_language)
    sample: dict[str, list[str]] = {}
    for lang, text in rows.join(F.broadcast(chosen), ["lang", "code"]).groupBy("lang", "code").agg(
            F.min("text").alias("text")).select("lang", "text").collect():
        sample.setdefault(lang, []).append(text)
    return LanguageModel(sample)


def predict_language(documents: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from the whole ``text`` alone.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text when nothing was learnt.  Rows are judged one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return texts.add_columns(documents, "lang_pred string, score double",
                             lambda column: shared.value.predict(column), drop=() if keep_text else ("text",))
