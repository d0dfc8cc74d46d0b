"""Splitting text the way JVM ``String.split`` does, as Spark column expressions.

``String.split(sep)`` keeps leading and inner empty tokens, drops trailing empty
tokens, turns a separator-only string into no tokens and an empty string into one
empty token.  Spark's ``split`` keeps trailing empties, so trailing separators
are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(sep: str) -> str:
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    return re.escape(sep)


def split_keep_inner(c: Column | str, sep: str) -> Column:
    """Split on the literal single-character ``sep``, dropping trailing empty tokens.

    ``"a  b  "`` on a space gives ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``,
    ``""`` gives ``[""]`` and ``"  "`` gives ``[]``.  NULL stays NULL.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    col = _col(c)
    trimmed = F.rtrim(col, F.lit(sep))
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _pattern(sep), -1))
    )


def is_long_text(c: Column | str) -> Column:
    """True when the text is a base-10 integer that fits in 64 bits (optional sign)."""
    col = _col(c)
    return F.coalesce(
        col.rlike(r"^[+-]?[0-9]+\z") & col.try_cast("bigint").isNotNull(),
        F.lit(False),
    )


def present_list(c: Column | str) -> Column:
    """True when a logged id list is present: neither NULL nor the text ``null``."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit("null"))


def id_list(c: Column | str) -> Column:
    """A logged comma list of ids as ``array<string>``; NULL or ``null`` gives NULL."""
    col = _col(c)
    return F.when(present_list(col), split_keep_inner(col, ","))


def sql_split(expr: str, sep: str) -> str:
    """The same splitting rule as SQL text for DuckDB, used by the equivalent SQL of the queries."""
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END)"
    )


def sql_is_long(expr: str) -> str:
    """DuckDB text of the 64-bit base-10 integer check."""
    return f"(coalesce(regexp_full_match({expr}, '[+-]?[0-9]+'), false) AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"
