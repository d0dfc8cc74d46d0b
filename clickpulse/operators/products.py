"""Product clicks joined to the city and product dimensions.

A product click is an action with ``click_product_id > -1``.  The dimensions
(``city_info``, ``product_info``) are small and do not grow with the log; they
are broadcast behind a row-count check and joined before any aggregation, so
the whole count runs in one map stage plus one shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import bounded_broadcast
from clickpulse.functions.formatting import share_remark
from clickpulse.functions.udfs import register
from clickpulse.operators.ranking import top_per_group_with_ties


def _product_clicks(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("click_product_id") > -1)


def _unique_cities(cities: DataFrame) -> DataFrame:
    # One row per city id, so a lookup can never multiply an action.
    return cities.groupBy("city_id").agg(
        F.min(F.struct("city_name", "area")).alias("_c")
    ).select("city_id", "_c.city_name", "_c.area")


def enrich_actions_with_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Every action once, with the ``city_name`` and ``area`` of its city (NULL when unknown)."""
    return actions.select("session_id", "action_time", "page_id", "city_id").join(
        bounded_broadcast(_unique_cities(cities)), "city_id", "left"
    ).select("session_id", "action_time", "page_id", "city_id", "city_name", "area")


def enrich_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Product clicks with city, area and product name; clicks without both matches drop."""
    return (
        _product_clicks(actions)
        .select("session_id", "action_time", "city_id", F.col("click_product_id").alias("product_id"))
        .join(bounded_broadcast(cities.select("city_id", "city_name", "area")), "city_id", "inner")
        .join(bounded_broadcast(products.select("product_id", "product_name")), "product_id", "inner")
        .select("session_id", "action_time", "city_id", "city_name", "area", "product_id", "product_name")
    )


def _remarks(per_city: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group: total clicks and the city-share remark from per-city counts."""
    return per_city.groupBy(*keys).agg(
        F.sum("n").alias("click_count"),
        F.array_sort(
            F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("city_name").alias("name"), "n"))
        ).alias("_cities"),
    ).select(*keys, "click_count", share_remark(F.col("_cities"), F.col("click_count")).alias("city_remark"))


def area_city_share(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Per area: product clicks and a remark with the two largest city shares and the rest.

    The collected list per area holds one entry per city name, so its size is
    bounded by the city dimension, not by the number of clicks.
    """
    per_city = (
        _product_clicks(actions)
        .select("city_id")
        .join(bounded_broadcast(cities.select("city_id", "city_name", "area")), "city_id", "inner")
        .groupBy("area", "city_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _remarks(per_city, ["area"])


def top_products_by_area(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Top ``n`` product names per area by clicks (ties kept) with a city-share remark."""
    per_city = (
        _product_clicks(actions)
        .select("city_id", F.col("click_product_id").alias("product_id"))
        .join(bounded_broadcast(cities.select("city_id", "city_name", "area")), "city_id", "inner")
        .join(bounded_broadcast(products.select("product_id", "product_name")), "product_id", "inner")
        .groupBy("area", "product_name", "city_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_product = _remarks(per_city, ["area", "product_name"])
    return top_per_group_with_ties(
        per_product, ["area"], [F.col("click_count").desc()], n
    ).select("area", "product_name", "click_count", "city_remark", F.col("rank").cast("int").alias("rank"))


def top_products_overall(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Product names ranked by clicks over the whole log, keeping ties (``rank <= n``).

    ``rank`` over a global order is planned with a partial group limit, so each
    partition forwards only its leading rows (and their ties) to the final rank.
    """
    counts = (
        _product_clicks(actions)
        .select(F.col("click_product_id").alias("product_id"))
        .join(bounded_broadcast(products.select("product_id", "product_name")), "product_id", "inner")
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    return top_per_group_with_ties(counts, [], [F.col("click_count").desc()], n).select(
        "product_name", "click_count", F.col("rank").cast("int").alias("rank")
    )



# Each query reads the views of those before it.
_AREA_RANKING_SQL = {
    "by_city": """
        SELECT c.area, p.product_name, c.city_name, count(*) AS clicks
        FROM {actions} a
        JOIN {cities} c ON a.city_id = c.city_id
        JOIN {products} p ON a.click_product_id = p.product_id
        WHERE a.click_product_id > -1
        GROUP BY c.area, p.product_name, c.city_name""",
    "by_area": """
        SELECT area, product_name, sum(clicks) AS click_count FROM {by_city} GROUP BY area, product_name""",
    "leading": """
        SELECT * FROM (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank FROM {by_area})
        WHERE rank <= {n}""",
    "remarked": """
        SELECT l.area, l.product_name, l.click_count, city_remark(b.city_name, b.clicks) AS city_remark, l.rank
        FROM {leading} l JOIN {by_city} b ON l.area <=> b.area AND l.product_name <=> b.product_name
        GROUP BY l.area, l.product_name, l.click_count, l.rank""",
}


def top_products_by_area_sql(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3, prefix: str = "area_rank"
) -> DataFrame:
    """The same ranking as ``top_products_by_area``, written as chained Spark SQL over temporary views.

    The inputs are registered as views (the dimensions keep their checked
    broadcast marks).  Clicks are counted per city, ranked and cut; only the
    leading products then get their remark from the ``city_remark`` aggregate.
    """
    spark = actions.sparkSession
    register(spark)
    steps = ["actions", "cities", "products", *_AREA_RANKING_SQL]
    views = {step: f"{prefix}_{step}" for step in steps}
    actions.createOrReplaceTempView(views["actions"])
    bounded_broadcast(cities).createOrReplaceTempView(views["cities"])
    bounded_broadcast(products).createOrReplaceTempView(views["products"])
    for step, query in _AREA_RANKING_SQL.items():
        spark.sql(query.format(n=int(n), **views)).createOrReplaceTempView(views[step])
    return spark.table(views["remarked"])


# Equivalent SQL (DuckDB, over ``user_actions``, ``city_info`` and ``product_info``) ---------------

def _remark_sql(cities: str, total: str) -> str:
    return f"""array_to_string(
        list_transform({cities}[1:2], lambda x: x.name || ':' || printf('%.2f%%', (x.n / {total}) * 100))
        || CASE WHEN len({cities}) > 2
                THEN ['其他:' || printf('%.2f%%', ((1.0 - {cities}[1].n / {total}) - {cities}[2].n / {total}) * 100)]
                ELSE []::VARCHAR[] END,
        ', ')"""


TOP_PRODUCTS_BY_AREA_SQL = f"""
WITH per_city AS (
    SELECT c.area, p.product_name, c.city_name, count(*) AS n
    FROM user_actions a
    JOIN city_info c ON a.city_id = c.city_id
    JOIN product_info p ON a.click_product_id = p.product_id
    WHERE a.click_product_id > -1
    GROUP BY ALL),
per_product AS (
    SELECT area, product_name, sum(n)::BIGINT AS click_count,
        list({{'name': city_name, 'n': n}} ORDER BY n DESC, city_name) AS cities
    FROM per_city GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rnk FROM per_product)
SELECT area, product_name, click_count, {_remark_sql('cities', 'click_count')} AS city_remark,
    rnk::INTEGER AS rank
FROM ranked WHERE rnk <= 3
"""

AREA_CITY_SHARE_SQL = f"""
WITH per_city AS (
    SELECT c.area, c.city_name, count(*) AS n
    FROM user_actions a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > -1
    GROUP BY ALL),
per_area AS (
    SELECT area, sum(n)::BIGINT AS click_count,
        list({{'name': city_name, 'n': n}} ORDER BY n DESC, city_name) AS cities
    FROM per_city GROUP BY ALL)
SELECT area, click_count, {_remark_sql('cities', 'click_count')} AS city_remark FROM per_area
"""

TOP_PRODUCTS_OVERALL_SQL = """
WITH counts AS (
    SELECT p.product_name, count(*)::BIGINT AS click_count
    FROM user_actions a JOIN product_info p ON a.click_product_id = p.product_id
    WHERE a.click_product_id > -1 GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (ORDER BY click_count DESC) AS rnk FROM counts)
SELECT product_name, click_count, rnk::INTEGER AS rank FROM ranked WHERE rnk <= 10
"""

ENRICH_CLICKS_SQL = """
SELECT a.session_id, a.action_time, a.city_id, c.city_name, c.area,
    a.click_product_id AS product_id, p.product_name
FROM user_actions a
JOIN city_info c ON a.city_id = c.city_id
JOIN product_info p ON a.click_product_id = p.product_id
WHERE a.click_product_id > -1
"""

ENRICH_ACTIONS_WITH_CITY_SQL = """
SELECT a.session_id, a.action_time, a.page_id, a.city_id, c.city_name, c.area
FROM user_actions a LEFT JOIN city_info c ON a.city_id = c.city_id
"""
