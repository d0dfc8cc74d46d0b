"""Distinct-count estimates against exact counts on the test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickpulse.operators import ads, categories, sessions
from clickpulse.plans.tables import read_table
from clickpulse.sources import ad_topic

from .conftest import data_root


def _within(est, exact, tol=0.05):
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= tol * v, (k, est[k], v)


def test_distinct_sessions_per_category(spark):
    actions = read_table(spark, os.path.join(data_root(), "sf0.01"), "user_actions")
    est = {r.category_id: r.distinct_sessions for r in sessions.approx_distinct_sessions_per_category(actions).collect()}
    exact = {
        r.category_id: r.n
        for r in categories.category_clicks(actions).groupBy("category_id")
        .agg(F.countDistinct("session_id").alias("n")).collect()
    }
    _within(est, exact)


def test_distinct_users_per_ad_day(spark):
    clicks = ad_topic.ad_clicks(read_table(spark, os.path.join(data_root(), "sf0.01"), "ad_stream"))
    est = {(r.day, r.ad_id): r.distinct_users for r in ads.approx_distinct_users_per_ad_day(clicks).collect()}
    exact = {
        (r.day, r.ad_id): r.n
        for r in clicks.groupBy(F.to_date("event_time").alias("day"), "ad_id")
        .agg(F.countDistinct("user_id").alias("n")).collect()
    }
    _within(est, exact)


def test_windowed_reach_within_tolerance(spark):
    clicks = ad_topic.ad_clicks(read_table(spark, os.path.join(data_root(), "sf0.01"), "ad_stream"))
    est = {(r.window_start, r.ad_id): r.distinct_users for r in ads.windowed_ad_reach(clicks, 3600, 600).collect()}
    w = F.window("event_time", "3600 seconds", "600 seconds")
    exact = {
        (r.w.start, r.ad_id): r.n
        for r in clicks.groupBy(w.alias("w"), "ad_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    _within(est, exact)
