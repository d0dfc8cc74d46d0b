"""Text formatting of ratios and city-share remarks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of the remainder item in a city-share remark ("other").
OTHER_LABEL = "其他"


def percent(ratio: Column) -> Column:
    """A ratio as a percentage with two decimals, rounded half to even: 1/32 -> ``3.12%``."""
    return F.call_function("format_number", ratio, F.lit("0.00%"))


def share_remark(counts: Column, total: Column, top: int = 2) -> Column:
    """Remark from an array of ``struct(neg, name, n)`` sorted by count desc, name asc.

    The first ``top`` items print as ``name:P`` with P = n / total; when there are
    more items, a final ``其他:P`` carries 1 - r1 - r2 - ... from unrounded ratios.
    Items are joined by ``", "``.
    """
    head = F.slice(counts, 1, top)
    items = F.transform(
        head, lambda x: F.concat(x["name"], F.lit(":"), percent(x["n"].cast("double") / total))
    )
    rest = F.aggregate(
        head, F.lit(1.0).cast("double"), lambda acc, x: acc - x["n"].cast("double") / total
    )
    other = F.concat(F.lit(OTHER_LABEL + ":"), percent(rest))
    return F.array_join(
        F.when(F.size(counts) > top, F.concat(items, F.array(other))).otherwise(items), ", "
    )
