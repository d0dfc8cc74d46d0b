"""Word splitting and counting over text lines.

Words are the tokens of a line split on the single space U+0020 with JVM
``String.split`` rules: leading and inner empty tokens are kept (a doubled space
yields ``""``), trailing ones dropped, a line of only spaces yields nothing and
an empty line yields one ``""``.  Tabs are not separators; comparison is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import split_keep_inner


def words(value: Column | str = "value") -> Column:
    """The tokens of a line as ``array<string>``."""
    return split_keep_inner(value, " ")


def tokenize_lines(lines: DataFrame, keep: Sequence[str] = ("arrival_ts",)) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``word`` and 0-based ``position``."""
    return lines.select(*keep, F.posexplode(words("value")).alias("position", "word")).select(
        *keep, "word", F.col("position").cast("int").alias("position")
    )


def word_count(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct word, optionally within extra grouping columns ``keys``.

    Counting is a partial aggregate, so a hot word costs one row per partition in
    the shuffle.
    """
    exploded = lines.select(*keys, F.explode(words("value")).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))



def slot_word_counts(lines: DataFrame, slot_s: int) -> DataFrame:
    """Word counts per (``slot_us``, ``word``): epoch-aligned ``slot_s``-second arrival slots."""
    step = slot_s * 1_000_000
    slot = (F.floor(F.unix_micros("arrival_ts") / F.lit(step)) * F.lit(step)).cast("bigint")
    return word_count(lines.select(slot.alias("slot_us"), "value"), ["slot_us"])


def slots_to_windows(counts: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Spread per-slot word counts (slots one slide long) over the windows holding each slot."""
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    k = F.explode(F.sequence(F.lit(0), F.lit(length_s // slide_s - 1))).alias("_k")
    start = F.col("slot_us") - F.col("_k").cast("bigint") * F.lit(slide_s * 1_000_000)
    return counts.select("*", k).select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + F.lit(length_s * 1_000_000)).alias("window_end"),
        "word",
        "count",
    )


def windowed_word_count(lines: DataFrame, length_s: int = 4, slide_s: int | None = 2) -> DataFrame:
    """Word counts per arrival-time window; ``slide_s=None`` gives tumbling windows.

    Lines are counted per (slide-long slot, word) first, so only those counts,
    not every word occurrence, are spread over the windows and summed.
    """
    slide_s = slide_s or length_s
    if length_s % slide_s:
        # Windows that do not tile by the slide (e.g. 6 s every 4 s) are assigned directly.
        w = F.window("arrival_ts", f"{length_s} seconds", f"{slide_s} seconds")
        return word_count(lines.select(w.alias("w"), "value"), ["w"]).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
        )
    spread = slots_to_windows(slot_word_counts(lines, slide_s), length_s, slide_s)
    return spread.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


# Equivalent SQL (DuckDB, over ``socket_lines``) ----------------------------------------------------

def _tokens_sql() -> str:
    from clickpulse.functions.text import sql_split

    return sql_split("value", " ")


WORD_COUNT_SQL = f"""
WITH words AS (SELECT unnest({_tokens_sql()}) AS word FROM socket_lines)
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
WITH t AS (SELECT arrival_ts, {_tokens_sql()} AS ws FROM socket_lines)
SELECT arrival_ts, ws[i] AS word, (i - 1)::INTEGER AS position
FROM t, range(1, len(ws) + 1) AS r(i)
"""


def _windowed_sql(length_s: int, slide_s: int) -> str:
    n = length_s // slide_s
    return f"""
WITH words AS (
    SELECT epoch_us(arrival_ts) AS us, unnest({_tokens_sql()}) AS word FROM socket_lines),
windows AS (
    SELECT word, (us // {slide_s * 1_000_000}) * {slide_s * 1_000_000} - k * {slide_s * 1_000_000} AS start_us
    FROM words, range(0, {n}) AS r(k))
SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + {length_s * 1_000_000}) AS window_end,
    word, count(*)::BIGINT AS count
FROM windows GROUP BY ALL
"""


WINDOWED_WORD_COUNT_SQL = _windowed_sql(4, 2)
TUMBLING_WORD_COUNT_SQL = _windowed_sql(4, 4)

BATCH_WORD_COUNT_SQL = f"""
WITH words AS (SELECT epoch_us(arrival_ts) AS us, unnest({_tokens_sql()}) AS word FROM socket_lines)
SELECT make_timestamptz((us // 3000000) * 3000000) AS batch_start, word, count(*)::BIGINT AS count
FROM words GROUP BY ALL
"""

# Lines read back from text files: a value holding line breaks becomes its separate lines.
TEXT_ROUNDTRIP_SQL = r"""
SELECT unnest(string_split(regexp_replace(value, '\r\n|\r', chr(10), 'g'), chr(10))) AS value FROM socket_lines
"""
