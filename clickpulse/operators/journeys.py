"""What sessions and users do over time: funnel depth, landing pages, searches that lead on, and returning users.

Every job first reduces the log to small facts per session or user that merge
in any order (the earliest row, the latest action of a kind, the pages seen in
an hour), so a crawler session that holds a large share of all rows is spread
over many tasks and reaches the second step as a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import bounded_broadcast
from clickpulse.functions.text import present_list
from clickpulse.functions.times import wall_seconds
from clickpulse.operators.categories import action_kind
from clickpulse.operators.pages import CHUNK_PREFIX, FUNNEL_PAGES

HOUR_PREFIX = 13  # 'yyyy-MM-dd HH'


def session_funnel_depth(actions: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """The furthest of the funnel ``pages`` that each session reaches in order (``session_id``, ``furthest_page``).

    Other pages may lie between, and 0 means that the first page was never
    visited.  Rows are ordered by ``action_time``, then ``page_id``.  Each hour
    of a session becomes a small table that tells, for every depth reached
    before the hour, the depth reached after it.  Applying the tables one after
    another gives the session's depth, so no task has to hold a session's rows.
    """
    if len(set(pages)) != len(pages):
        raise ValueError("a page can be in the funnel only once")
    depths = F.array(*[F.lit(int(page)).cast("bigint") for page in pages])
    step = F.struct("action_time", "page_id", F.array_position(depths, F.col("page_id")).cast("int").alias("depth"))
    hours = actions.groupBy("session_id", F.substring("action_time", 1, HOUR_PREFIX).alias("_hour")).agg(
        F.array_sort(F.collect_set(F.when(F.col("page_id").isin(list(pages)), step))).alias("_steps"))

    def after(before: Column) -> Column:
        return F.aggregate("_steps", before.cast("int"), lambda depth, s: F.when(s["depth"] == depth + 1, depth + 1).otherwise(depth))

    reached = F.transform(F.sequence(F.lit(0), F.lit(len(pages))), after)
    tables = hours.select("session_id", "_hour", F.when(F.size("_steps") > 0, reached).alias("_reached"))
    depth = F.aggregate(
        F.array_sort(F.collect_list(F.when(F.col("_reached").isNotNull(), F.struct("_hour", "_reached")))),
        F.lit(0), lambda before, hour: F.element_at(hour["_reached"], before + 1))
    return tables.groupBy("session_id").agg(depth.alias("_depth")).select(
        "session_id", F.when(F.col("_depth") > 0, F.element_at(depths, F.col("_depth"))).otherwise(0).alias("furthest_page"))


def landing_page_report(actions: DataFrame) -> DataFrame:
    """Sessions per page on which they begin, with those that bounce or pay, and their mean length in seconds.

    A session begins on the page of its earliest row, the smallest one among
    ties.  It bounces when it never shows another page, and pays when a row that
    is neither a click nor an order holds a payment.
    """
    sessions = actions.groupBy("session_id").agg(
        F.min(F.struct("action_time", "page_id")).alias("_first"), F.max("action_time").alias("_last"),
        (F.min("page_id") == F.max("page_id")).alias("_bounced"), F.bool_or(action_kind().eqNullSafe("pay")).alias("_paid"))
    seconds = wall_seconds(F.col("_last")) - wall_seconds(F.col("_first.action_time"))
    pages = sessions.groupBy(F.col("_first.page_id").alias("landing_page")).agg(
        F.count("*").alias("sessions"), F.count_if("_bounced").alias("bounced_sessions"),
        F.count_if("_paid").alias("paying_sessions"), F.avg(seconds).alias("mean_seconds"))
    return pages.select("landing_page", "sessions", "bounced_sessions", "paying_sessions",
                        (F.col("bounced_sessions") / F.col("sessions")).alias("bounce_rate"),
                        (F.col("paying_sessions") / F.col("sessions")).alias("pay_rate"), "mean_seconds")


def search_conversion(actions: DataFrame) -> DataFrame:
    """For each search keyword, the sessions that searched it and those that later clicked, ordered or paid.

    A session follows up a keyword when its last action of a kind isn't earlier
    than its first search for the keyword, so only these two times are compared.
    """
    keyword = F.when(present_list("search_keyword"), F.col("search_keyword"))
    kinds = ("click", "order", "pay")
    times = actions.groupBy("session_id", keyword.alias("search_keyword")).agg(
        F.min("action_time").alias("_searched"),
        *[F.max(F.when(action_kind() == kind, F.col("action_time"))).alias(f"_{kind}") for kind in kinds])
    session = Window.partitionBy("session_id")
    searches = times.select("search_keyword", *[
        (F.max(f"_{kind}").over(session) >= F.col("_searched")).alias(kind) for kind in kinds]).where("search_keyword IS NOT NULL")
    counts = searches.groupBy("search_keyword").agg(
        F.count("*").alias("search_sessions"), *[F.count_if(kind).alias(f"{kind}_sessions") for kind in kinds])
    return counts.withColumn("pay_rate", F.col("pay_sessions") / F.col("search_sessions"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many are active ``day_number`` days later.

    The day is the date of ``action_time``.  A user's days are gathered as a
    set, which the length of the log bounds.  Day 0 counts the whole cohort.
    """
    day = F.try_to_date(F.substring("action_time", 1, 10), "yyyy-MM-dd")
    users = actions.groupBy("user_id").agg(F.collect_set(day).alias("_days"))
    active = users.select(F.array_min("_days").alias("first_day"), F.explode("_days").alias("_day")).groupBy(
        "first_day", F.date_diff("_day", "first_day").alias("day_number")).agg(F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return active.withColumn("cohort_users", cohort).select(
        "first_day", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"))


def user_visits(actions: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits of every user: runs of actions with at most ``pause_minutes`` between neighbours, in any session.

    Actions of one minute always belong together, so each minute first becomes
    one row with its ends, its count and its pages and sessions.  Only these rows
    are put in order for a user, which keeps even a crawler's visits small.
    """
    if pause_minutes < 1:
        raise ValueError("a pause must be at least a minute")
    minutes = actions.groupBy("user_id", F.substring("action_time", 1, CHUNK_PREFIX).alias("_minute")).agg(
        F.min("action_time").alias("_start"), F.max("action_time").alias("_end"), F.count("*").alias("_actions"),
        F.collect_set("page_id").alias("_pages"), F.collect_set("session_id").alias("_sessions"))
    in_order = Window.partitionBy("user_id").orderBy("_minute")
    pause = wall_seconds(F.col("_start")) - wall_seconds(F.lag("_end").over(in_order))
    visits = minutes.withColumn("_new", F.coalesce((pause > 60 * pause_minutes).cast("int"), F.lit(0))).withColumn(
        "_visit", F.sum("_new").over(in_order))

    def distinct(column: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(column)))).cast("bigint")

    return visits.groupBy("user_id", "_visit").agg(
        F.min("_start").alias("visit_start"), F.max("_end").alias("visit_end"), F.sum("_actions").alias("action_count"),
        distinct("_pages").alias("page_count"), distinct("_sessions").alias("session_count")).drop("_visit")


def user_activity_profiles(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per user: when and how much they are active, their favourite category and their home city.

    Both favourites are the most frequent value, the first one among equals;
    only cities of the city table count.  They are chosen from counts per user
    and value, never from single actions.
    """
    users = actions.groupBy("user_id").agg(
        F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"),
        F.count_distinct("session_id").alias("session_count"),
        *[F.count_if(action_kind() == kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")])

    def most_frequent(rows: DataFrame, value: Column, name: str) -> DataFrame:
        counts = rows.groupBy("user_id", value.alias("_value")).agg((-F.count("*")).alias("_count"))
        return counts.groupBy("user_id").agg(F.min(F.struct("_count", "_value")).alias("_first")).select(
            "user_id", F.col("_first._value").alias(name))

    clicks = actions.where(action_kind() == "click")
    at_home = actions.join(bounded_broadcast(cities.select("city_id").distinct()), "city_id", "left_semi")
    return (
        users.join(most_frequent(clicks, F.col("click_category_id").cast("string"), "favourite_category"), "user_id", "left")
        .join(most_frequent(at_home, F.col("city_id"), "home_city_id"), "user_id", "left")
    )


# Equivalent SQL (DuckDB, over the raw ``user_actions`` table) --------------------------------------

_KIND_SQL = """CASE WHEN click_category_id <> -1 THEN 'click'
    WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
    WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END"""

SESSION_FUNNEL_DEPTH_SQL = """
SELECT session_id, list_reduce(
    list_prepend(0::BIGINT, list(page_id ORDER BY action_time, page_id)),
    lambda reached, page: CASE WHEN page = reached + 1 AND page <= 7 THEN page ELSE reached END) AS furthest_page
FROM user_actions GROUP BY session_id
"""

LANDING_PAGE_REPORT_SQL = f"""
WITH ranked AS (
    SELECT *, {_KIND_SQL} AS kind, row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS place
    FROM user_actions),
facts AS (
    SELECT session_id, max(page_id) FILTER (WHERE place = 1) AS landing_page, count(DISTINCT page_id) = 1 AS bounced,
        count(*) FILTER (WHERE kind = 'pay') > 0 AS paid,
        epoch(CAST(max(action_time) AS TIMESTAMP)) - epoch(CAST(min(action_time) AS TIMESTAMP)) AS seconds
    FROM ranked GROUP BY session_id)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (WHERE bounced) AS bounced_sessions,
    count(*) FILTER (WHERE paid) AS paying_sessions, bounced_sessions / sessions AS bounce_rate,
    paying_sessions / sessions AS pay_rate, avg(seconds) AS mean_seconds
FROM facts GROUP BY landing_page
"""

SEARCH_CONVERSION_SQL = f"""
WITH kinds AS (SELECT session_id, action_time, {_KIND_SQL} AS kind FROM user_actions),
searches AS (
    SELECT search_keyword, session_id, min(action_time) AS searched FROM user_actions
    WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY ALL),
followed AS (
    SELECT search_keyword, session_id, count(*) FILTER (WHERE kind = 'click') > 0 AS clicked,
        count(*) FILTER (WHERE kind = 'order') > 0 AS ordered, count(*) FILTER (WHERE kind = 'pay') > 0 AS paid
    FROM searches LEFT JOIN kinds USING (session_id) WHERE action_time >= searched GROUP BY ALL)
SELECT search_keyword, count(*) AS search_sessions, count(*) FILTER (WHERE clicked) AS click_sessions,
    count(*) FILTER (WHERE ordered) AS order_sessions, count(*) FILTER (WHERE paid) AS pay_sessions,
    pay_sessions / search_sessions AS pay_rate
FROM followed GROUP BY search_keyword
"""

USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(substr(action_time, 1, 10) AS DATE) AS day FROM user_actions),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS day_number, any_value(cohort_users) AS cohort_users,
    count(*) AS active_users, active_users / any_value(cohort_users) AS rate
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY ALL
"""

USER_VISITS_SQL = """
WITH gaps AS (
    SELECT *, coalesce(CAST(action_time AS TIMESTAMP) - lag(CAST(action_time AS TIMESTAMP)) OVER own
                       > INTERVAL 30 MINUTE, false) AS starts
    FROM user_actions WINDOW own AS (PARTITION BY user_id ORDER BY action_time)),
visits AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY action_time RANGE UNBOUNDED PRECEDING) AS visit
    FROM gaps)
SELECT user_id, min(action_time) AS visit_start, max(action_time) AS visit_end, count(*) AS action_count,
    count(DISTINCT page_id) AS page_count, count(DISTINCT session_id) AS session_count
FROM visits GROUP BY user_id, visit
"""

USER_ACTIVITY_PROFILES_SQL = f"""
WITH kinds AS (SELECT *, {_KIND_SQL} AS kind FROM user_actions),
categories AS (
    SELECT user_id, CAST(click_category_id AS VARCHAR) AS category, count(*) AS n FROM kinds WHERE kind = 'click' GROUP BY ALL),
favourites AS (
    SELECT user_id, first(category ORDER BY n DESC, category) AS favourite_category FROM categories GROUP BY user_id),
places AS (
    SELECT user_id, city_id, count(*) AS n FROM user_actions WHERE city_id IN (SELECT city_id FROM city_info) GROUP BY ALL),
homes AS (SELECT user_id, first(city_id ORDER BY n DESC, city_id) AS home_city_id FROM places GROUP BY user_id)
SELECT user_id, min(action_time) AS first_time, max(action_time) AS last_time, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (WHERE kind = 'click') AS click_count, count(*) FILTER (WHERE kind = 'order') AS order_count,
    count(*) FILTER (WHERE kind = 'pay') AS pay_count, any_value(favourite_category) AS favourite_category,
    any_value(home_city_id) AS home_city_id
FROM kinds LEFT JOIN favourites USING (user_id) LEFT JOIN homes USING (user_id) GROUP BY user_id
"""
