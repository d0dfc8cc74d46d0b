"""Orders and payments of products: what is still unpaid, and what is ordered together.

Product ids are text, exactly as logged in the comma lists of an action; empty
elements name no product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import bounded_broadcast
from clickpulse.functions.text import present_list


def listed_products(column: str) -> Column:
    """The distinct products of a logged list; NULL when no list was logged."""
    return F.when(present_list(column), F.array_distinct(F.filter(F.split(column, ","), lambda product: product != "")))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products that users ordered and haven't paid for since, with the first and last such order.

    A payment settles all orders of the same user and product up to its own
    time, in any session.  So an order is open exactly when it is later than the
    user's last payment of the product, and no order is paired with payments.
    Orders and payments of one second are merged before they are shuffled by
    user and product.
    """
    nothing = F.array().cast("array<string>")

    def events(column: str, ordered: bool) -> Column:
        return F.transform(F.coalesce(listed_products(column), nothing),
                           lambda product: F.struct(product.alias("product_id"), F.lit(ordered).alias("ordered")))

    event = F.explode(F.concat(events("order_product_ids", True), events("pay_product_ids", False))).alias("_event")
    moments = actions.select("user_id", "action_time", event).groupBy("user_id", "_event.product_id", "action_time").agg(
        F.bool_or("_event.ordered").alias("_ordered"), F.bool_and("_event.ordered").alias("_unpaid"))
    last_paid = F.max(F.when(~F.col("_unpaid"), F.col("action_time"))).over(Window.partitionBy("user_id", "product_id"))
    open_orders = moments.withColumn("_last_paid", last_paid).where(
        F.col("_ordered") & (F.col("_last_paid").isNull() | (F.col("action_time") > F.col("_last_paid"))))
    return open_orders.groupBy("user_id", "product_id").agg(
        F.min("action_time").alias("open_since"), F.max("action_time").alias("last_order_time"))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with ``order_count`` and ``lift``.

    Lift compares the shared orders with those expected if both products were
    ordered independently.  A list is opened twice, one product at a time, so
    even a very long order never holds all its pairs in one row, and pairs are
    counted before they are shuffled.
    """
    orders = actions.select(listed_products("order_product_ids").alias("_products")).where(F.size("_products") > 0)
    opened = orders.select("_products", F.explode("_products").alias("product_a"))
    later = F.filter("_products", lambda product: product > F.col("product_a"))
    pairs = opened.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("order_count"))
    single = bounded_broadcast(orders.select(F.explode("_products").alias("_product")).groupBy("_product").agg(
        F.count("*").cast("double").alias("_orders")))
    total = orders.agg(F.count("*").cast("double").alias("_total"))
    counted = (
        pairs.join(single.toDF("product_a", "_orders_a"), "product_a").join(single.toDF("product_b", "_orders_b"), "product_b")
        .join(F.broadcast(total))  # one row
    )
    lift = F.col("order_count") * F.col("_total") / (F.col("_orders_a") * F.col("_orders_b"))
    return counted.select("product_a", "product_b", "order_count", lift.alias("lift"))


# Equivalent SQL (DuckDB, over the raw ``user_actions`` table) --------------------------------------


def _events_sql(column: str) -> str:
    return f"""(SELECT DISTINCT user_id, action_time, unnest(string_split({column}, ',')) AS product_id FROM user_actions
    WHERE {column} IS NOT NULL AND {column} <> 'null')"""


UNPAID_ORDERS_SQL = f"""
WITH orders AS (SELECT * FROM {_events_sql('order_product_ids')} WHERE product_id <> ''),
pays AS (SELECT * FROM {_events_sql('pay_product_ids')} WHERE product_id <> '')
SELECT user_id, product_id, min(action_time) AS open_since, max(action_time) AS last_order_time
FROM orders o WHERE NOT EXISTS (
    SELECT 1 FROM pays p
    WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.action_time >= o.action_time)
GROUP BY user_id, product_id
"""

PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH lists AS (
    SELECT row_number() OVER () AS id, order_product_ids AS ids FROM user_actions
    WHERE order_product_ids IS NOT NULL AND order_product_ids <> 'null'),
items AS (
    SELECT DISTINCT id, product FROM (SELECT id, unnest(string_split(ids, ',')) AS product FROM lists) WHERE product <> ''),
singles AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count
    FROM items a JOIN items b ON a.id = b.id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, order_count,
    order_count * (SELECT count(DISTINCT id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b
"""
