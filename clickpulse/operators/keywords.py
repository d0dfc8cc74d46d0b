"""Search keywords and order-list totals from the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import id_list
from clickpulse.operators.ranking import top_per_group


def _searches(actions: DataFrame) -> DataFrame:
    kw = F.col("search_keyword")
    return actions.where(kw.isNotNull() & (kw != "null")).select("search_keyword")


def keyword_frequency(actions: DataFrame) -> DataFrame:
    """Searches per distinct keyword, compared exactly as stored (nothing trimmed or folded)."""
    return _searches(actions).groupBy("search_keyword").agg(F.count(F.lit(1)).alias("search_count"))


def top_search_keywords(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords, ties by keyword in code-point order, with ``rank``."""
    return top_per_group(
        keyword_frequency(actions), [], [F.col("search_count").desc(), F.col("search_keyword").asc()], n
    ).select("search_keyword", "search_count", F.col("rank").cast("int").alias("rank"))


def total_ordered_items(actions: DataFrame) -> DataFrame:
    """Total number of entries over all ``order_product_ids`` lists (0 for no rows)."""
    sizes = F.coalesce(F.size(id_list("order_product_ids")), F.lit(0)).cast("bigint")
    return actions.agg(F.coalesce(F.sum(sizes), F.lit(0)).cast("bigint").alias("total_items"))


# Equivalent SQL (DuckDB, over the raw ``user_actions`` table) --------------------------------------

KEYWORD_FREQUENCY_SQL = """
SELECT search_keyword, count(*)::BIGINT AS search_count FROM user_actions
WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY search_keyword
"""

TOP_SEARCH_KEYWORDS_SQL = """
WITH counts AS (
    SELECT search_keyword, count(*)::BIGINT AS search_count FROM user_actions
    WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY search_keyword),
ranked AS (SELECT *, row_number() OVER (ORDER BY search_count DESC, search_keyword) AS rnk FROM counts)
SELECT search_keyword, search_count, rnk::INTEGER AS rank FROM ranked WHERE rnk <= 10
"""


def _total_items_sql() -> str:
    from clickpulse.functions.text import sql_split

    return f"""
SELECT coalesce(sum(CASE WHEN order_product_ids IS NULL OR order_product_ids = 'null' THEN 0
                         ELSE len({sql_split('order_product_ids', ',')}) END), 0)::BIGINT AS total_items
FROM user_actions
"""


TOTAL_ORDERED_ITEMS_SQL = _total_items_sql()
