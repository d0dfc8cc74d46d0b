"""Lookups, totals, frequency maps, the SQL area ranking and trend parameters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickpulse.operators import ads, lookup, products, words
from clickpulse.plans.tables import read_table
from clickpulse.sources import ad_topic

from .conftest import data_root
from .helpers import ACTION_LINES, raw_actions


def test_broadcast_lookup_last_match_wins_and_defaults(spark):
    left = spark.createDataFrame([(1, 2), (2, 3)], "key int, value int")
    table = spark.createDataFrame([(1, 3), (2, 4)], "key int, value int")
    got = sorted(tuple(r) for r in lookup.broadcast_lookup(left, table, "key", "value", "v2").collect())
    assert got == [(1, 2, 3), (2, 3, 4)]
    left = spark.createDataFrame([(1, 2), (5, 6)], "key int, v1 int")
    table = spark.createDataFrame([(1, 9, 0), (1, 3, 1)], "key int, value int, position int")
    got = sorted(tuple(r) for r in lookup.broadcast_lookup(left, table, "key", "value", "v2", "position").collect())
    assert got == [(1, 2, 3), (5, 6, 0)]


def test_global_sum_and_observation(spark):
    pairs = spark.createDataFrame([("a", i) for i in range(1, 6)], "key string, value int")
    assert lookup.global_sum(pairs, "value").collect()[0].total == 15
    assert lookup.global_sum(pairs.limit(0), "value").collect()[0].total == 0
    observed, obs = lookup.with_observed_sum(pairs, "value")
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["total"] == 15


def test_mean_of_skips_nulls(spark):
    df = spark.createDataFrame([(18,), (19,), (20,), (None,)], "age bigint")
    assert df.agg(lookup.mean_of("age").alias("m")).collect()[0].m == 19.0
    assert df.where("age is null").agg(lookup.mean_of("age").alias("m")).collect()[0].m is None


def test_sql_area_ranking_matches_the_dataframe_version(spark):
    folder = os.path.join(data_root(), "sf0.01")
    actions = read_table(spark, folder, "user_actions")
    cities, prods = read_table(spark, folder, "city_info"), read_table(spark, folder, "product_info")
    a = sorted(map(tuple, products.top_products_by_area(actions, cities, prods).collect()), key=repr)
    b = sorted(map(tuple, products.top_products_by_area_sql(actions, cities, prods).collect()), key=repr)
    assert a == b and len(a) > 15


def test_sql_area_ranking_on_the_small_log(spark):
    cities = spark.createDataFrame([(1, "Alpha", "North"), (2, "Beta", "North"), (3, "Gamma", "North")],
                                   "city_id bigint, city_name string, area string")
    prods = spark.createDataFrame([(60, "rug"), (70, "lamp"), (71, "lamp"), (80, "desk")],
                                  "product_id bigint, product_name string")
    got = sorted(tuple(r) for r in products.top_products_by_area_sql(raw_actions(spark, ACTION_LINES), cities, prods).collect())
    assert got == [("North", "desk", 1, "Alpha:100.00%", 2),
                   ("North", "lamp", 4, "Alpha:50.00%, Beta:25.00%, 其他:25.00%", 1)]


def test_trend_parameters_match_direct_windows(spark):
    clicks = ad_topic.ad_clicks(read_table(spark, os.path.join(data_root(), "sf0.01"), "ad_stream"))
    for length, slide in [(60, 10), (120, 30), (30, 30)]:
        got = ads.ad_click_trend(clicks, length, slide)
        want = clicks.groupBy(
            F.window("event_time", f"{length} seconds", f"{slide} seconds").alias("w"), "ad_id",
            F.date_format("event_time", "mm:ss").substr(1, 4).alias("b"),
        ).count().select("w.start", "w.end", "ad_id", F.concat("b", F.lit("0")), "count")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_windows_that_do_not_tile(spark):
    df = spark.createDataFrame([("a b", 1), ("a", 5)], "value string, s int").select(
        "value", F.timestamp_seconds("s").alias("arrival_ts"))
    got = sorted((r.window_start.second, r.word, r["count"]) for r in words.windowed_word_count(df, 6, 4).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (4, "a", 1), (56, "a", 1), (56, "b", 1)]


def test_trend_on_arrival_time_matches_direct_windows(spark):
    clicks = ad_topic.ad_clicks(read_table(spark, os.path.join(data_root(), "odd"), "ad_stream"))
    got = ads.ad_click_trend(clicks, 60, 10, window_on="kafka_timestamp")
    want = clicks.groupBy(
        F.window("kafka_timestamp", "60 seconds", "10 seconds").alias("w"), "ad_id",
        F.date_format("event_time", "mm:ss").substr(1, 4).alias("b"),
    ).count().select("w.start", "w.end", "ad_id", F.concat("b", F.lit("0")), "count")
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
