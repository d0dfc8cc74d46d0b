"""Every batch job against an independent DuckDB formulation of the same question.

The equivalent SQL constants live beside each operator; here both engines run
over the same Parquet tables and must return the same multiset of rows.
"""

from __future__ import annotations

import os

import pytest

from clickpulse.operators import ads, categories, journeys, keywords, orders, pages, products, sessions, words
from clickpulse.plans import batch, streams
from clickpulse.sources import action_log, ad_log, profiles

from .conftest import data_root, duck_rows, duck_views, spark_rows

CASES = {
    "top_categories": (batch.top_categories, categories.TOP_CATEGORIES_SQL),
    "category_counts": (batch.category_counts, categories.CATEGORY_COUNTS_SQL),
    "top_categories_per_day": (batch.top_categories_per_day, categories.TOP_CATEGORIES_PER_DAY_SQL),
    "top_categories_by_area": (batch.top_categories_by_area, categories.TOP_CATEGORIES_BY_AREA_SQL),
    "category_funnel_rates": (batch.category_funnel_rates, categories.CATEGORY_FUNNEL_RATES_SQL),
    "category_action_events": (batch.category_action_events, categories.CATEGORY_ACTION_EVENTS_SQL),
    "clicks_in_top_categories": (batch.clicks_in_top_categories, categories.CLICKS_IN_TOP_CATEGORIES_SQL),
    "top_category_sessions": (batch.top_category_sessions, sessions.TOP_CATEGORY_SESSIONS_SQL),
    "top_category_sessions_all": (batch.top_category_sessions_all, sessions.TOP_CATEGORY_SESSIONS_ALL_SQL),
    "top_sessions_every_category": (batch.top_sessions_every_category, sessions.TOP_SESSIONS_EVERY_CATEGORY_SQL),
    "session_category_clicks": (batch.session_category_clicks, sessions.SESSION_CATEGORY_CLICKS_SQL),
    "hot_sessions": (batch.hot_sessions, sessions.HOT_SESSIONS_SQL),
    "daily_activity": (batch.daily_activity, sessions.DAILY_ACTIVITY_SQL),
    "topic_delivery_report": (batch.topic_delivery_report, ads.TOPIC_DELIVERY_REPORT_SQL),
    "session_funnel_depth": (batch.session_funnel_depth, journeys.SESSION_FUNNEL_DEPTH_SQL),
    "landing_page_report": (batch.landing_page_report, journeys.LANDING_PAGE_REPORT_SQL),
    "search_conversion": (batch.search_conversion, journeys.SEARCH_CONVERSION_SQL),
    "user_retention": (batch.user_retention, journeys.USER_RETENTION_SQL),
    "user_visits": (batch.user_visits, journeys.USER_VISITS_SQL),
    "user_activity_profiles": (batch.user_activity_profiles, journeys.USER_ACTIVITY_PROFILES_SQL),
    "unpaid_orders": (batch.unpaid_orders, orders.UNPAID_ORDERS_SQL),
    "products_ordered_together": (batch.products_ordered_together, orders.PRODUCTS_ORDERED_TOGETHER_SQL),
    "page_visits": (batch.page_visits, pages.PAGE_VISITS_SQL),
    "page_transitions": (batch.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    "page_transition_matrix": (batch.page_transition_matrix, pages.PAGE_TRANSITION_MATRIX_SQL),
    "page_conversion": (batch.page_conversion, pages.PAGE_CONVERSION_SQL),
    "page_conversion_by_day": (batch.page_conversion_by_day, pages.PAGE_CONVERSION_BY_DAY_SQL),
    "session_page_paths": (batch.session_page_paths, pages.SESSION_PAGE_PATHS_SQL),
    "session_page_path_chunks": (batch.session_page_path_chunks, pages.SESSION_PAGE_PATH_CHUNKS_SQL),
    "top_products_by_area": (batch.top_products_by_area, products.TOP_PRODUCTS_BY_AREA_SQL),
    "area_city_share": (batch.area_city_share, products.AREA_CITY_SHARE_SQL),
    "top_products_overall": (batch.top_products_overall, products.TOP_PRODUCTS_OVERALL_SQL),
    "enrich_clicks": (batch.enrich_clicks, products.ENRICH_CLICKS_SQL),
    "enrich_actions_with_city": (batch.enrich_actions_with_city, products.ENRICH_ACTIONS_WITH_CITY_SQL),
    "keyword_frequency": (batch.keyword_frequency, keywords.KEYWORD_FREQUENCY_SQL),
    "top_search_keywords": (batch.top_search_keywords, keywords.TOP_SEARCH_KEYWORDS_SQL),
    "total_ordered_items": (batch.total_ordered_items, keywords.TOTAL_ORDERED_ITEMS_SQL),
    "province_ad_counts": (batch.province_ad_counts, ads.PROVINCE_AD_COUNTS_SQL),
    "top_ads_by_province": (batch.top_ads_by_province, ads.TOP_ADS_BY_PROVINCE_SQL),
    "ingest_ad_log": (batch.ingest_ad_log, ad_log.INGEST_AD_LOG_SQL),
    "ingest_ad_stream": (batch.ingest_ad_stream, ads.INGEST_AD_STREAM_SQL),
    "daily_top_ads_batch": (batch.daily_top_ads_batch, ads.DAILY_TOP_ADS_SQL),
    "ad_click_series": (batch.ad_click_series, ads.AD_CLICK_SERIES_SQL),
    "kafka_publish_ad_clicks": (batch.kafka_publish_ad_clicks, ads.KAFKA_PUBLISH_AD_CLICKS_SQL),
    "action_log_quality_report": (batch.action_log_quality_report, action_log.ACTION_LOG_QUALITY_SQL),
    "ingest_action_log": (batch.ingest_action_log, action_log.INGEST_ACTION_LOG_SQL),
    "ingest_profiles_json": (batch.ingest_profiles_json, profiles.PROFILES_SQL),
    "filter_adult_profiles": (batch.filter_adult_profiles, profiles.ADULT_PROFILES_SQL),
    "mean_profile_age": (batch.mean_profile_age, profiles.MEAN_PROFILE_AGE_SQL),
    "sql_mean_age_function": (batch.sql_mean_age_function, profiles.MEAN_PROFILE_AGE_SQL),
    "word_count": (batch.word_count, words.WORD_COUNT_SQL),
    "stream_ingest_ad_clicks": (streams.stream_ingest_ad_clicks, ads.LANDED_AD_CLICKS_SQL),
    "daily_top_ads_stream": (streams.daily_top_ads_stream, ads.DAILY_TOP_ADS_SQL),
    "running_ad_counts_stream": (streams.running_ad_counts_stream, ads.DAILY_AD_COUNTS_SQL),
    "daily_ad_counts_upsert": (streams.daily_ad_counts_upsert, ads.DAILY_AD_COUNTS_SQL),
    "ad_click_trend_stream": (streams.ad_click_trend_stream, ads.AD_CLICK_TREND_SQL),
    "hourly_ad_click_trend_stream": (streams.hourly_ad_click_trend_stream, ads.HOURLY_AD_CLICK_TREND_SQL),
    "batch_word_count_stream": (streams.batch_word_count_stream, words.BATCH_WORD_COUNT_SQL),
    "windowed_word_count_stream": (streams.windowed_word_count_stream, words.WINDOWED_WORD_COUNT_SQL),
    "tumbling_word_count_stream": (streams.tumbling_word_count_stream, words.TUMBLING_WORD_COUNT_SQL),
    "running_word_count_stream": (streams.running_word_count_stream, words.WORD_COUNT_SQL),
    "top_products_by_area_sql": (batch.top_products_by_area_sql, products.TOP_PRODUCTS_BY_AREA_SQL),
    "ad_clicks_with_city_id": (batch.ad_clicks_with_city_id, ads.AD_CLICKS_WITH_CITY_ID_SQL),
    "ad_click_arrival_trend_stream": (streams.ad_click_arrival_trend_stream, ads.AD_CLICK_ARRIVAL_TREND_SQL),
    "ad_counts_watermarked_stream": (streams.ad_counts_watermarked_stream, ads.PUNCTUAL_AD_COUNTS_SQL),
    "billable_ad_clicks_stream": (streams.billable_ad_clicks_stream, ads.BILLABLE_AD_CLICKS_SQL),
    "text_roundtrip": (batch.text_roundtrip, words.TEXT_ROUNDTRIP_SQL),
    "tokenize_lines": (batch.tokenize_lines, words.TOKENIZE_LINES_SQL),
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, dataset, name):
    folder, con = dataset
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL {len(want)}"
    assert got == want
