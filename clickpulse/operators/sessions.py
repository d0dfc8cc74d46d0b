"""Session rankings inside categories.

Clicks are counted per (category, session) with a partial aggregate, so a
session that holds a large share of all rows still reaches the shuffle as one
row per category and partition.  Ranking numbers sessions by click count
descending, then session id ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.categories import category_clicks, top_categories
from clickpulse.operators.ranking import number_within_groups, top_per_group

def _session_order():
    return [F.col("click_count").desc(), F.col("session_id").asc()]


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (``category_id``, ``session_id``)."""
    return category_clicks(actions).groupBy("category_id", "session_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def _ranked(counts: DataFrame, n_sessions: int | None) -> DataFrame:
    if n_sessions is None:
        # Every session of a category: numbered across many tasks, whatever the category's size.
        ranked = number_within_groups(counts, ["category_id"], _session_order())
    else:
        ranked = top_per_group(counts, ["category_id"], _session_order(), n_sessions)
    return ranked.select("category_id", "session_id", "click_count", F.col("rank").cast("int").alias("rank"))


def top_sessions(
    actions: DataFrame, n_categories: int | None = 10, n_sessions: int | None = 10
) -> DataFrame:
    """The ``n_sessions`` sessions that clicked most in each of the ``n_categories`` top categories.

    ``n_categories=None`` ranks sessions in every clicked category and
    ``n_sessions=None`` keeps every session.  The top-category list holds at
    most ``n_categories`` rows, so its broadcast is bounded by that parameter.
    """
    clicks = category_clicks(actions)
    if n_categories is not None:
        top = top_categories(actions, n_categories).select("category_id")
        clicks = clicks.join(F.broadcast(top), "category_id", "left_semi")
    counts = clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    return _ranked(counts, n_sessions)


def approx_distinct_sessions_per_category(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per clicked category.

    Each category keeps a fixed-size sketch whatever its number of clicks; the
    sketches merge across partitions, so the estimate never needs the sessions
    of a category in one place.  ``rsd`` is the target relative standard deviation.
    """
    return category_clicks(actions).groupBy("category_id").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("distinct_sessions")
    )



def hot_sessions(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sessions holding at least ``min_share`` of all actions, such as crawlers.

    Columns: ``session_id``, ``actions``, ``share`` of all actions,
    ``first_action_time`` and ``last_action_time`` (as stored) and
    ``distinct_pages``.  The total is a scalar subquery, computed once and
    handed to the filter, so no row is joined to it.
    """
    total = actions.select(F.count(F.lit(1))).scalar()
    per_session = actions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.min("action_time").alias("first_action_time"),
        F.max("action_time").alias("last_action_time"),
        F.count_distinct("page_id").alias("distinct_pages"),
    )
    return per_session.select(
        "session_id", "actions", (F.col("actions") / total).alias("share"),
        "first_action_time", "last_action_time", "distinct_pages",
    ).where(F.col("share") >= F.lit(min_share))


def daily_activity(actions: DataFrame) -> DataFrame:
    """Per ``action_date`` (as stored): actions, distinct sessions, distinct users, clicks, searches."""
    kw = F.col("search_keyword")
    return actions.groupBy("action_date").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("click_category_id") != -1).alias("clicks"),
        F.count_if(kw.isNotNull() & (kw != "null")).alias("searches"),
    )

# Equivalent SQL (DuckDB, over the raw ``user_actions`` table) --------------------------------------

def _ranked_sessions_sql(top_filter: str, limit_filter: str) -> str:
    from clickpulse.operators.categories import _KIND_COUNTS, _events_sql

    return f"""
WITH {_events_sql('')},
top AS (
    SELECT category_id, {_KIND_COUNTS} FROM events GROUP BY category_id
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
clicks AS (
    SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id
    FROM user_actions WHERE click_category_id <> -1),
counts AS (
    SELECT category_id, session_id, count(*)::BIGINT AS click_count FROM clicks
    WHERE {top_filter} GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rnk
    FROM counts)
SELECT category_id, session_id, click_count, rnk::INTEGER AS rank FROM ranked WHERE {limit_filter}
"""


TOP_CATEGORY_SESSIONS_SQL = _ranked_sessions_sql("category_id IN (SELECT category_id FROM top)", "rnk <= 10")
TOP_CATEGORY_SESSIONS_ALL_SQL = _ranked_sessions_sql("category_id IN (SELECT category_id FROM top)", "true")
TOP_SESSIONS_EVERY_CATEGORY_SQL = _ranked_sessions_sql("true", "rnk <= 10")

SESSION_CATEGORY_CLICKS_SQL = """
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*)::BIGINT AS click_count
FROM user_actions WHERE click_category_id <> -1 GROUP BY ALL
"""

HOT_SESSIONS_SQL = """
WITH per_session AS (
    SELECT session_id, count(*)::BIGINT AS actions, min(action_time) AS first_action_time,
        max(action_time) AS last_action_time, count(DISTINCT page_id)::BIGINT AS distinct_pages
    FROM user_actions GROUP BY session_id)
SELECT session_id, actions, actions / (SELECT count(*) FROM user_actions) AS share,
    first_action_time, last_action_time, distinct_pages
FROM per_session WHERE actions / (SELECT count(*) FROM user_actions) >= 0.01
"""

DAILY_ACTIVITY_SQL = """
SELECT action_date, count(*)::BIGINT AS actions, count(DISTINCT session_id)::BIGINT AS sessions,
    count(DISTINCT user_id)::BIGINT AS users,
    count(*) FILTER (WHERE click_category_id <> -1)::BIGINT AS clicks,
    count(*) FILTER (WHERE search_keyword IS NOT NULL AND search_keyword <> 'null')::BIGINT AS searches
FROM user_actions GROUP BY action_date
"""
