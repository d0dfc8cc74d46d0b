"""Batch jobs over a data folder; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import run_folder
from clickpulse.operators import (
    ads,
    categories,
    journeys,
    keywords,
    lookup,
    orders,
    pages,
    partitions,
    products,
    profiles as profile_ops,
    sessions,
    words,
)
from clickpulse.plans.tables import read_table
from clickpulse.sources import action_log, ad_log, ad_topic, catalog, landing, profiles, text
from clickpulse.schemas import ACTION_LOG_FIELDS, PROFILES


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_actions")


# Action log -------------------------------------------------------------------------------------


def ingest_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``action_lines``, land typed rows and rejects in one pass, return the typed table."""
    out = run_folder(spark, "action_log")
    parsed = action_log.parse_action_lines(read_table(spark, folder, "action_lines"))
    landing.land(parsed, out)
    return landing.read_valid(spark, out, ACTION_LOG_FIELDS, parsed.schema)


def action_log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw action-log lines per validation outcome."""
    return action_log.quality_report(read_table(spark, folder, "action_lines"))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading categories by clicks, then orders, then payments."""
    return categories.top_categories(_actions(spark, folder), 10)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Click, order and payment counts of every category in the action log."""
    return categories.category_counts(_actions(spark, folder))


def top_categories_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading categories of each logged day, with their rank."""
    return categories.top_categories_per_day(_actions(spark, folder), 10)


def top_categories_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading categories of each area of the city dimension, with their rank."""
    return categories.top_categories_by_area(_actions(spark, folder), read_table(spark, folder, "city_info"), 10)


def category_funnel_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Category counts with order-per-click and pay-per-order ratios."""
    return categories.category_funnel_rates(_actions(spark, folder))


def category_action_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per category an action touches, labelled click, order or pay."""
    return categories.category_action_events(_actions(spark, folder))


def clicks_in_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The click actions whose category is among the ten leading ones."""
    return categories.clicks_in_top_categories(_actions(spark, folder), 10)


def top_category_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sessions that clicked most in each of the ten leading categories."""
    return sessions.top_sessions(_actions(spark, folder), 10, 10)


def top_category_sessions_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every session of each of the ten leading categories, numbered by clicks."""
    return sessions.top_sessions(_actions(spark, folder), 10, None)


def top_sessions_every_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sessions that clicked most in every clicked category."""
    return sessions.top_sessions(_actions(spark, folder), None, 10)


def session_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (category, session)."""
    return sessions.session_category_clicks(_actions(spark, folder))


def approx_distinct_sessions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions per clicked category (HyperLogLog++)."""
    return sessions.approx_distinct_sessions_per_category(_actions(spark, folder))


def hot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions holding at least 1% of all actions, such as crawlers."""
    return sessions.hot_sessions(_actions(spark, folder), 0.01)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Actions, sessions, users, clicks and searches per logged day."""
    return sessions.daily_activity(_actions(spark, folder))


def session_funnel_depth(spark: SparkSession, folder: str) -> DataFrame:
    """The furthest funnel page that each session reaches in order."""
    return journeys.session_funnel_depth(_actions(spark, folder))


def landing_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per page on which they begin, how many bounce or pay, and how long they last."""
    return journeys.landing_page_report(_actions(spark, folder))


def search_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that searched each keyword, and those that went on to click, order or pay."""
    return journeys.search_conversion(_actions(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users first seen on each day who come back days later."""
    return journeys.user_retention(_actions(spark, folder))


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits rebuilt from the pauses between each user's actions."""
    return journeys.user_visits(_actions(spark, folder))


def user_activity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """When and how much each user is active, with favourite category and home city."""
    return journeys.user_activity_profiles(_actions(spark, folder), read_table(spark, folder, "city_info"))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered products that their users haven't paid for since."""
    return orders.unpaid_orders(_actions(spark, folder))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return orders.products_ordered_together(_actions(spark, folder))


def page_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per page."""
    return pages.page_visits(_actions(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every direct page-to-page step inside each session."""
    return pages.page_transitions(_actions(spark, folder))


def page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rates along the funnel pages 1 to 7."""
    return pages.page_conversion(_actions(spark, folder))


def page_conversion_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel conversion rates for pages 1 to 7, per calendar day."""
    return pages.page_conversion_by_day(_actions(spark, folder))


def page_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Hops, visits and rates of every observed page-to-page step."""
    return pages.page_transition_matrix(_actions(spark, folder))


def session_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's pages in visiting order."""
    return pages.session_page_paths(_actions(spark, folder))


def session_page_path_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's pages in visiting order, one row per minute of the session."""
    return pages.session_page_path_chunks(_actions(spark, folder))


def keyword_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per distinct keyword, compared exactly."""
    return keywords.keyword_frequency(_actions(spark, folder))


def top_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most searched keywords."""
    return keywords.top_search_keywords(_actions(spark, folder), 10)


def total_ordered_items(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of product entries over all order lists."""
    return keywords.total_ordered_items(_actions(spark, folder))


def catalog_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the action log as a catalog table and read it back by its qualified name."""
    return catalog.save_and_read(_actions(spark, folder), "clickstream", "user_actions_copy")


# Products and cities ----------------------------------------------------------------------------


def enrich_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Product clicks with city, area and product name."""
    return products.enrich_clicks(
        _actions(spark, folder), read_table(spark, folder, "city_info"), read_table(spark, folder, "product_info")
    )


def enrich_actions_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every action with its city name and area (NULL when unknown)."""
    return products.enrich_actions_with_city(_actions(spark, folder), read_table(spark, folder, "city_info"))


def area_city_share(spark: SparkSession, folder: str) -> DataFrame:
    """Product clicks per area with the two largest city shares and the rest as text."""
    return products.area_city_share(_actions(spark, folder), read_table(spark, folder, "city_info"))


def top_products_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The three most clicked product names per area (ties kept) with city-share remarks."""
    return products.top_products_by_area(
        _actions(spark, folder), read_table(spark, folder, "city_info"), read_table(spark, folder, "product_info"), 3
    )


def top_products_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The most clicked product names overall, ties kept."""
    return products.top_products_overall(_actions(spark, folder), read_table(spark, folder, "product_info"), 10)


# Batch ad log -----------------------------------------------------------------------------------


def ingest_ad_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the batch ad log, land typed rows and rejects in one pass, return the typed table."""
    out = run_folder(spark, "ad_log")
    parsed = ad_log.parse_ad_log(read_table(spark, folder, "ad_log_lines"))
    landing.land(parsed, out)
    return landing.read_valid(spark, out, ad_log.AD_LOG_COLUMNS, parsed.schema)


def province_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and ad of the batch ad log."""
    return ads.province_ad_counts(ad_log.ad_log_fields(read_table(spark, folder, "ad_log_lines")))


def top_ads_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """The three most clicked ads of each province."""
    return ads.top_ads_by_province(ad_log.ad_log_fields(read_table(spark, folder, "ad_log_lines")), 3)


# Ad-click topic (batch backfills) ---------------------------------------------------------------


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ad_topic.ad_clicks(read_table(spark, folder, "ad_stream"))


def ingest_ad_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ad-click topic dump, land clicks and malformed messages, return the clicks."""
    out = run_folder(spark, "ad_topic")
    parsed = ad_topic.parse_messages(read_table(spark, folder, "ad_stream"))
    landing.land(parsed, out)
    return landing.read_valid(spark, out, [*ad_topic.TOPIC_COLUMNS, *ad_topic.CLICK_COLUMNS], parsed.schema)


def daily_top_ads_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the top three ads per day, area and city over the whole topic dump."""
    return ads.daily_top_ads(_clicks(spark, folder), 3)


def ad_click_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, its click counts in 10-second buckets as one ordered list."""
    return ads.ad_click_series(_clicks(spark, folder))


def approx_distinct_users_per_ad_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per ad and UTC day (HyperLogLog++)."""
    return ads.approx_distinct_users_per_ad_day(_clicks(spark, folder))


def windowed_ad_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per ad over one-hour windows sliding by a minute."""
    return ads.windowed_ad_reach(_clicks(spark, folder), 3600, 60)


def topic_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: deliveries, repeats, malformed messages and late clicks."""
    return ads.topic_delivery_report(ad_topic.parse_messages(read_table(spark, folder, "ad_stream")))


def kafka_publish_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The messages a publish writes: each valid click as an unkeyed comma-separated value."""
    return ad_topic.click_messages(_clicks(spark, folder))


# Profiles ---------------------------------------------------------------------------------------


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profiles(read_table(spark, folder, "profile_json"))


def ingest_profiles_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse profile JSON Lines with a declared schema, land rows and rejects, return the rows."""
    out = run_folder(spark, "profiles")
    parsed = profiles.parse_json_lines(read_table(spark, folder, "profile_json"))
    landing.land(parsed, out)
    return landing.read_valid(spark, out, PROFILES.fieldNames(), parsed.schema)


def infer_profile_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with columns and types inferred from the records themselves."""
    return profiles.read_with_inferred_schema(read_table(spark, folder, "profile_json"))


def filter_adult_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of users older than nineteen."""
    return profile_ops.adult_profiles(_profiles(spark, folder))


def mean_profile_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age over all profiles."""
    return profile_ops.mean_age(_profiles(spark, folder))


def sql_mean_age_function(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age through a user-defined aggregate called from SQL."""
    return profile_ops.mean_age_sql(_profiles(spark, folder))


def sql_upper_function(spark: SparkSession, folder: str) -> DataFrame:
    """Profile names upper-cased through a user-defined function called from SQL."""
    return profile_ops.upper_names_sql(_profiles(spark, folder))


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty profiles, for inspection."""
    return partitions.preview(_profiles(spark, folder), 20)


def partition_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Student rows tagged with the index of the partition holding them."""
    return partitions.tag_partitions(read_table(spark, folder, "student"))


# Text lines -------------------------------------------------------------------------------------


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return words.word_count(read_table(spark, folder, "socket_lines"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with its position in the line."""
    return words.tokenize_lines(read_table(spark, folder, "socket_lines"))


def text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the text lines to a new folder of text files and read them back."""
    lines = read_table(spark, folder, "socket_lines").select("value")
    return text.text_roundtrip(lines, run_folder(spark, "text_lines"))


def top_products_by_area_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The top three products of each area, as chained Spark SQL over named views."""
    return products.top_products_by_area_sql(
        _actions(spark, folder), read_table(spark, folder, "city_info"), read_table(spark, folder, "product_info"))


def ad_clicks_with_city_id(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of the ad topic with the id of the city they name: the last id of a shared name, 0 for unknown ones."""
    clicks = ad_topic.ad_clicks(read_table(spark, folder, "ad_stream"))
    cities = read_table(spark, folder, "city_info").select(
        F.col("city_name").alias("city"), "city_id", F.col("city_id").alias("position"))
    found = lookup.broadcast_lookup(clicks, cities, "city", "city_id", "city_id", position="position")
    return found.select("kafka_partition", "kafka_offset", "ts_ms", "city", "user_id", "ad_id", "city_id")
