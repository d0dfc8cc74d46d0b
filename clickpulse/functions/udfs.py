"""User-defined functions callable from SQL.

``upper_text`` is a vectorised scalar function (Arrow batches, not rows) that
upper-cases with the Unicode default full case mapping, locale-independent, so
``ß`` becomes ``SS``.  ``mean_value`` is a grouped aggregate returning the mean
of the non-NULL inputs, NULL when there is none.  ``city_remark`` describes how
the clicks of a group are spread over cities.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.formatting import OTHER_LABEL


@F.pandas_udf(T.StringType())
def upper_text(s: pd.Series) -> pd.Series:
    return s.str.upper()


@F.pandas_udf(T.DoubleType())
def mean_value(v: pd.Series) -> float | None:
    v = v.dropna()
    if v.empty:
        return None
    return float(v.astype("float64").mean())


@F.pandas_udf(T.StringType())
def city_remark(names: pd.Series, clicks: pd.Series = None) -> str:
    """The two cities with most clicks and the share of the others, like ``Alpha:50.00%, Beta:25.00%, 其他:25.00%``.

    ``clicks`` are counts to be added up by name, so a query can count clicks
    per city first, which Spark does before its shuffle, and hand over a few
    rows for each group.  Without it every row is one click.  Cities with equal
    clicks are listed by name; rows without a name are left out.
    """
    counts = (pd.Series(1, names.index) if clicks is None else clicks).groupby(names).sum()
    total, rest, items = counts.sum(), 1.0, []
    for name, count in sorted(counts.items(), key=lambda city: (-city[1], city[0]))[:2]:
        rest -= count / total
        items.append(f"{name}:{count / total * 100:.2f}%")
    if len(counts) > 2:
        items.append(f"{OTHER_LABEL}:{rest * 100:.2f}%")
    return ", ".join(items)


def register(spark: SparkSession, upper_name: str = "to_upper", mean_name: str = "mean_of",
             remark_name: str = "city_remark") -> None:
    """Register the functions under SQL names in the session."""
    from clickpulse.config import ship_package

    ship_package(spark)
    spark.udf.register(upper_name, upper_text)
    spark.udf.register(mean_name, mean_value)
    spark.udf.register(remark_name, city_remark)
