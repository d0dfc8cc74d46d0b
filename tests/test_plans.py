"""Plan shapes and independence from input order and partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import ads, categories, pages, products, sessions, words
from clickpulse.plans import batch
from clickpulse.plans.tables import read_table
from clickpulse.sources import ad_log, ad_topic

from .conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def core_jobs(spark, folder):
    actions = read_table(spark, folder, "user_actions")
    cities, prods = read_table(spark, folder, "city_info"), read_table(spark, folder, "product_info")
    clicks = ad_topic.ad_clicks(read_table(spark, folder, "ad_stream"))
    lines = read_table(spark, folder, "socket_lines")
    return {
        "top_categories": categories.top_categories(actions),
        "top_sessions": sessions.top_sessions(actions),
        "page_conversion": pages.page_conversion(actions),
        "top_products_by_area": products.top_products_by_area(actions, cities, prods),
        "top_ads_by_province": ads.top_ads_by_province(ad_log.ad_log_fields(read_table(spark, folder, "ad_log_lines"))),
        "daily_top_ads": ads.daily_top_ads(clicks),
        "ad_click_trend": ads.ad_click_trend(clicks),
        "word_count": words.word_count(lines),
        "windowed_word_count": words.windowed_word_count(lines),
    }


def test_core_jobs_run_without_python_or_cross_products(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for name, df in core_jobs(spark, folder).items():
        text = plan_text(df)
        assert not any(f in text for f in FORBIDDEN), name


def test_top_k_operators(spark):
    folder = os.path.join(data_root(), "sf0.001")
    jobs = core_jobs(spark, folder)
    assert "TakeOrderedAndProject" in plan_text(jobs["top_categories"])
    assert "WindowGroupLimit" in plan_text(jobs["top_sessions"])
    assert "WindowGroupLimit" in plan_text(jobs["top_ads_by_province"])
    assert "BroadcastHashJoin" in plan_text(jobs["top_products_by_area"])
    for name in ("top_categories", "word_count", "daily_top_ads"):
        assert "partial_count" in plan_text(jobs[name]), name


def test_scans_read_only_the_needed_columns(spark):
    df = batch.top_search_keywords(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<search_keyword:string>" in text
    assert "PushedFilters: [IsNotNull(search_keyword), Not(EqualTo(search_keyword,null))]" in text


@pytest.mark.parametrize("name", ["top_categories", "top_sessions", "page_conversion", "top_products_by_area",
                                  "daily_top_ads", "ad_click_trend"])
def test_results_do_not_depend_on_order_or_partitioning(spark, name):
    folder = os.path.join(data_root(), "odd")
    base = sorted(map(tuple, core_jobs(spark, folder)[name].collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for t in ("user_actions", "ad_stream", "ad_log_lines", "socket_lines"):
            df = read_table(spark, folder, t)
            df.orderBy(F.rand(7)).repartition(5).createOrReplaceTempView(f"shuffled_{t}")
        shuffled = _with_shuffled_tables(spark, folder, name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == sorted(map(tuple, shuffled), key=repr)


def _with_shuffled_tables(spark, folder, name):
    actions = spark.table("shuffled_user_actions")
    cities, prods = read_table(spark, folder, "city_info"), read_table(spark, folder, "product_info")
    clicks = ad_topic.ad_clicks(spark.table("shuffled_ad_stream"))
    jobs = {
        "top_categories": lambda: categories.top_categories(actions),
        "top_sessions": lambda: sessions.top_sessions(actions),
        "page_conversion": lambda: pages.page_conversion(actions),
        "top_products_by_area": lambda: products.top_products_by_area(actions, cities, prods),
        "daily_top_ads": lambda: ads.daily_top_ads(clicks),
        "ad_click_trend": lambda: ads.ad_click_trend(clicks),
    }
    return jobs[name]().collect()


def test_skew_designs_show_in_the_plans(spark):
    folder = os.path.join(data_root(), "sf0.001")
    actions = read_table(spark, folder, "user_actions")
    steps = plan_text(pages.page_steps(actions))
    # The row-level window is keyed by (session, chunk); only chunk boundaries see a per-session window.
    first_window = [line for line in steps.splitlines() if "Window [lead(_p" in line]
    assert first_window and all("_chunk" in line for line in first_window)
    overall = plan_text(products.top_products_overall(actions, read_table(spark, folder, "product_info")))
    assert "WindowGroupLimit" in overall and "Partial" in overall
