"""Lookups against small tables, and global totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickpulse.config import bounded_broadcast


def broadcast_lookup(left: DataFrame, lookup: DataFrame, key: str, value: str, out: str,
                     position: str | None = None, default=0) -> DataFrame:
    """Attach ``lookup.value`` to each ``left`` row by ``key`` as column ``out``.

    A row never multiplies: the lookup is first reduced to one value per key,
    the one with the greatest ``position`` (the last match) when a position
    column is given, else the greatest value.  Rows without a match get
    ``default``.  The reduced lookup is broadcast only behind a row-count check.
    """
    pick = F.max_by(value, position) if position else F.max(value)
    reduced = lookup.groupBy(key).agg(pick.alias(out))
    joined = left.join(bounded_broadcast(reduced), key, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def global_sum(df: DataFrame, column: str, out: str = "total") -> DataFrame:
    """One row with the sum of ``column``; 0 for no rows."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias(out))


def with_observed_sum(df: DataFrame, column: str, name: str = "side_total") -> tuple[DataFrame, Observation]:
    """``df`` unchanged plus an ``Observation`` that holds the sum of ``column`` once an action ran.

    The sum is gathered as a side metric of whatever job consumes ``df``, without
    a second pass over the data.
    """
    obs = Observation(name)
    return df.observe(obs, F.coalesce(F.sum(column), F.lit(0)).alias("total")), obs


def mean_of(c: Column | str) -> Column:
    """Mean of the non-NULL values as a column: sum over count, NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col))
