"""Category analytics over the action log: events, counts, rankings and funnels.

Every action counts as at most one kind, tested in the order click, order, pay:
a click on ``click_category_id`` (anything but ``-1``), else one order per
element of ``order_category_ids``, else one payment per element of
``pay_category_ids``.  Lists split on commas with trailing empty elements
dropped; repeated elements and repeated rows all count; category ids are kept
as text.  The counts come from one ``explode`` and one conditional aggregate,
which Spark computes partially on the map side, so the shuffle carries one row
per category and partition whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import bounded_broadcast
from clickpulse.functions.text import id_list, present_list
from clickpulse.operators.ranking import top_per_group

KINDS = ("click", "order", "pay")

def _rank_order():
    return [
    F.col("click_count").desc(),
    F.col("order_count").desc(),
    F.col("pay_count").desc(),
    F.col("category_id").asc(),
]


def _is_click():
    return F.col("click_category_id") != F.lit(-1)


def action_kind() -> Column:
    """What an action counts as: ``click``, ``order``, ``pay`` or NULL."""
    return (
        F.when(_is_click(), F.lit("click"))
        .when(present_list("order_category_ids"), F.lit("order"))
        .when(present_list("pay_category_ids"), F.lit("pay"))
    )


def category_action_events(actions: DataFrame, keep=("session_id", "action_time", "page_id")) -> DataFrame:
    """One row per counted unit: the ``keep`` columns, ``category_id`` (text) and ``kind``."""
    ids = (
        F.when(_is_click(), F.array(F.col("click_category_id").cast("string")))
        .when(present_list("order_category_ids"), id_list("order_category_ids"))
        .when(present_list("pay_category_ids"), id_list("pay_category_ids"))
    )
    return actions.select(*keep, F.explode(ids).alias("category_id"), action_kind().alias("kind")).select(
        *keep, "category_id", "kind"
    )


def _count_kinds(events: DataFrame, keys) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts of every category with at least one count."""
    return _count_kinds(category_action_events(actions, keep=()), ["category_id"])


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories by clicks, orders, pays (descending), then id.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top ``n``
    and only those rows reach the final merge.
    """
    return category_counts(actions).orderBy(*_rank_order()).limit(n)


def top_categories_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of each ``action_date`` (as stored), with ``rank``."""
    counts = _count_kinds(category_action_events(actions, keep=("action_date",)),
                          ["action_date", "category_id"])
    return top_per_group(counts, ["action_date"], _rank_order(), n).select(
        "action_date", "category_id", "click_count", "order_count", "pay_count",
        F.col("rank").cast("int").alias("rank"),
    )


def top_categories_by_area(actions: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of each area; actions without a known city drop.

    The city dimension is a map-side broadcast lookup on the expanded events,
    so counting by (area, category) takes a single shuffle of partial counts.
    """
    events = category_action_events(actions, keep=("city_id",))
    areas = bounded_broadcast(cities.select("city_id", "area"))
    counts = _count_kinds(events.join(areas, "city_id", "inner"), ["area", "category_id"])
    return top_per_group(counts, ["area"], _rank_order(), n).select(
        "area", "category_id", "click_count", "order_count", "pay_count",
        F.col("rank").cast("int").alias("rank"),
    )


def category_funnel_rates(actions: DataFrame) -> DataFrame:
    """Category counts with ``order_rate`` = orders/clicks and ``pay_rate`` = pays/orders."""
    c = category_counts(actions)
    return c.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.col("click_count")).alias("order_rate"),
        F.try_divide(F.col("pay_count").cast("double"), F.col("order_count")).alias("pay_rate"),
    )


def category_clicks(actions: DataFrame) -> DataFrame:
    """Click rows as (``category_id`` text, ``session_id``)."""
    return actions.where(_is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id"
    )


def clicks_in_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Every click action whose category is among the ``n`` top categories, columns unchanged.

    The top list has at most ``n`` rows, so broadcasting it is bounded by ``n``.
    """
    top = top_categories(actions, n).select(F.col("category_id").alias("_top_id"))
    return actions.where(_is_click()).join(
        F.broadcast(top), F.col("click_category_id").cast("string") == F.col("_top_id"), "left_semi"
    )


# Equivalent SQL (DuckDB, over the raw ``user_actions`` table) --------------------------------------

def _events_sql(keep: str) -> str:
    from clickpulse.functions.text import sql_split

    return f"""
    ev AS (
        SELECT {keep}
            CASE WHEN click_category_id <> -1 THEN [CAST(click_category_id AS VARCHAR)]
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null'
                      THEN {sql_split('order_category_ids', ',')}
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null'
                      THEN {sql_split('pay_category_ids', ',')} END AS ids,
            CASE WHEN click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END AS kind
        FROM user_actions),
    events AS (SELECT *, unnest(ids) AS category_id FROM ev)"""


_KIND_COUNTS = """
        count(*) FILTER (WHERE kind = 'click')::BIGINT AS click_count,
        count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_count,
        count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pay_count"""

CATEGORY_ACTION_EVENTS_SQL = f"""
WITH {_events_sql('session_id, action_time, page_id,')}
SELECT session_id, action_time, page_id, category_id, kind FROM events
"""

CATEGORY_COUNTS_SQL = f"""
WITH {_events_sql('')}
SELECT category_id, {_KIND_COUNTS}
FROM events GROUP BY category_id
"""

TOP_CATEGORIES_SQL = f"""
WITH {_events_sql('')}
SELECT category_id, {_KIND_COUNTS}
FROM events GROUP BY category_id
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
"""

TOP_CATEGORIES_PER_DAY_SQL = f"""
WITH {_events_sql('action_date,')},
counts AS (SELECT action_date, category_id, {_KIND_COUNTS} FROM events GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY action_date
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rnk
    FROM counts)
SELECT action_date, category_id, click_count, order_count, pay_count, rnk::INTEGER AS rank
FROM ranked WHERE rnk <= 10
"""

TOP_CATEGORIES_BY_AREA_SQL = f"""
WITH {_events_sql('city_id,')},
counts AS (
    SELECT c.area, e.category_id,
        count(*) FILTER (WHERE kind = 'click')::BIGINT AS click_count,
        count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_count,
        count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pay_count
    FROM events e JOIN city_info c ON e.city_id = c.city_id GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rnk
    FROM counts)
SELECT area, category_id, click_count, order_count, pay_count, rnk::INTEGER AS rank
FROM ranked WHERE rnk <= 10
"""

CATEGORY_FUNNEL_RATES_SQL = f"""
WITH {_events_sql('')},
counts AS (SELECT category_id, {_KIND_COUNTS} FROM events GROUP BY category_id)
SELECT category_id, click_count, order_count, pay_count,
    CASE WHEN click_count = 0 THEN NULL ELSE order_count / click_count END AS order_rate,
    CASE WHEN order_count = 0 THEN NULL ELSE pay_count / order_count END AS pay_rate
FROM counts
"""

CLICKS_IN_TOP_CATEGORIES_SQL = f"""
WITH {_events_sql('')},
top AS (
    SELECT category_id, {_KIND_COUNTS} FROM events GROUP BY category_id
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10)
SELECT * FROM user_actions
WHERE click_category_id <> -1 AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
"""
