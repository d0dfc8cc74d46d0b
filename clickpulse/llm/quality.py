"""Document quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a ratio of counts that Spark's own functions take from the
text, so a document is judged inside the JVM, in its own row, without a
shuffle.  A rule names a measure and the range it may have; a document is kept
when it breaks none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish, as written inside a sentence.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "de", "des", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Measures are ratios, so a rule means the same for a short note and a long book.
RULES = (
    Rule("word_length", "mean_word_length", least=2.0, most=20.0),
    Rule("symbols", "symbols_per_word", most=0.3),
    Rule("stop_words", "stop_word_share", least=0.03),
    Rule("repeated_lines", "duplicate_line_share", most=0.5),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` refers to it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def _neighbours(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join(a, b)`` for each element of an array and the next one; null after the last."""
    return F.zip_with(values, F.slice(values, F.lit(2), F.greatest(F.size(values), F.lit(1))), join)


def _repeated_window_words(words: Column) -> Column:
    """Number of words inside a three-word window that the text holds at least twice.

    A window becomes one integer, its hash above its position.  Sorted, equal
    windows are neighbours, so the cost stays near-linear in a long text.  The
    position leaves less room for the hash the longer a text is, so windows that
    look equal are compared word by word.
    """

    def windows(codes: Column, bits: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 2, F.lit(0))),
            lambda code, i: F.call_function(
                "shiftleft", F.xxhash64(code, F.get(codes, i + 1), F.get(codes, i + 2)), bits).bitwiseOR(i)))

    def equal(codes: Column, a: Column, b: Column) -> Column:
        same = [F.get(codes, a.cast("int") + k) == F.get(codes, b.cast("int") + k) for k in range(3)]
        return same[0] & same[1] & same[2]

    def places(sorted_windows: Column, bits: Column, codes: Column) -> Column:
        """The positions of all windows that equal a neighbour."""
        position = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        pairs = _neighbours(sorted_windows, lambda a, b: F.when(
            (F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0)
            & equal(codes, a.bitwiseAND(position), b.bitwiseAND(position)),
            F.shiftleft(a.bitwiseAND(position), 31).bitwiseOR(b.bitwiseAND(position))))
        both = F.transform(F.array_compact(pairs), lambda pair: F.array(
            F.shiftright(pair, 31), pair.bitwiseAND(F.lit((1 << 31) - 1))))
        return F.sort_array(F.array_distinct(F.flatten(both)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            _neighbours(starts, lambda at, after: F.least(F.lit(3), F.coalesce(after - at, F.lit(3)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n)

    return _let(F.length(F.bin(F.size(words))), lambda bits: _let(
        F.transform(words, lambda word: F.xxhash64(word)), lambda codes: _let(
            windows(codes, bits), lambda found: _let(places(found, bits, codes), covered))))


def _stop_words_apply(documents: DataFrame) -> Column:
    """Whether the list of stop words may cover a document's language, by its ``lang`` if there is one."""
    if "lang" not in documents.columns:
        return F.lit(True)
    return F.coalesce(F.substring(F.lower(F.col("lang").cast("string")), 1, 2).isin(*STOP_WORD_LANGUAGES), F.lit(True))


def measures(text: Column, stop_words_apply: Column) -> Column:
    """All counts that rules and results are made of, as one structure."""
    text = F.coalesce(text, F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = {
        "n_words": lambda w, _: F.size(w),
        "word_chars": lambda w, _: F.char_length(F.array_join(w, "")),
        "n_symbols": lambda *_: F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": lambda _, own: F.size(own) - F.size(F.array_distinct(own)),
        "n_repeat_words": lambda w, _: _repeated_window_words(w),
        "n_lines": lambda _, own: F.size(own),
        "n_foreign": lambda *_: F.regexp_count(text, F.lit(r"[^\x00-\x7F]")),
        "n_stop_words": lambda w, _: F.size(F.filter(w, lambda word: word.isin(*STOP_WORDS))),
    }
    return _let(words, lambda w: _let(lines, lambda own: F.struct(
        *[count(w, own).cast("bigint").alias(name) for name, count in counts.items()],
        stop_words_apply.alias("stop_words_apply"))))


def _ratios(found: Column) -> dict[str, Column]:
    """The measures that rules may name, from the counts of a document."""
    words = F.greatest(found["n_words"], F.lit(1))
    # The languages of the list are written in Latin letters, few of which are outside ASCII.
    covered = 2 * found["n_foreign"] <= found["word_chars"]
    return {
        "mean_word_length": found["word_chars"] / words,
        "symbols_per_word": found["n_symbols"] / words,
        "stop_word_share": F.when(covered & found["stop_words_apply"], found["n_stop_words"] / words),
        "duplicate_line_share": found["n_dup_lines"] / F.greatest(found["n_lines"], F.lit(1)),
    }


def compile_rules(found: Column, rules: Sequence[Rule]) -> Column:
    """One expression giving the names of the rules that a measured document breaks."""
    ratios = _ratios(found)
    broken = []
    for rule in rules:
        value, outside = ratios[rule.measure], F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def _base_failed(found: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def judge_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure every document and add its counts, ``broken_rules``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and texts with
    more than ``MAX_REPEATED_PERCENT`` percent of their words in repeated
    three-word windows.  The rule on stop words holds only for languages that its
    list covers: those with another ``lang``, if that column is there, and texts
    mostly in other letters are not judged by it.  An input column with the name of
    a result is replaced.  A null or empty text has no words and fails; rows are
    judged one by one, so repeated rows get the same verdict and an empty table
    gives an empty result.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_foreign", "n_stop_words",
               "stop_words_apply", "broken_rules", "base_failed", "kept")
    keep = [F.col(f"`{name}`") for name in documents.columns if name.lower() not in results]
    found = F.col("_measures")
    return documents.select(*keep, measures(F.col("text"), _stop_words_apply(documents)).alias("_measures")).select(
        *keep, "_measures.*", compile_rules(found, rules).alias("broken_rules"), _base_failed(found).alias("base_failed"),
        (~_base_failed(found) & (F.size(compile_rules(found, rules)) == 0)).alias("kept"))


def keep_good_documents(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule; see ``judge_quality`` for odd rows."""
    return documents.where(_let(measures(F.col("text"), _stop_words_apply(documents)), lambda found: ~_base_failed(found) & (
        F.size(compile_rules(found, rules)) == 0)))
