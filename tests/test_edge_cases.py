"""Edge cases of text handling in the rankings and parsers, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clickpulse.operators import categories, keywords
from clickpulse.schemas import RAW_ACTIONS
from clickpulse.sources import profiles

from .conftest import data_root


def _actions(spark, rows):
    base = ("2024-03-01", 1, "s", 1, "2024-03-01 10:00:00", "null", -1, -1, "null", "null", "null", "null", 1)
    out = []
    for changes in rows:
        r = list(base)
        for i, v in changes.items():
            r[i] = v
        out.append(tuple(r))
    return spark.createDataFrame(out, RAW_ACTIONS)


def test_keywords_rank_by_count_then_code_point(spark):
    # Made-up searches: case, blanks and accents make distinct keywords.
    words = ["z", "é", "Z", "é", "z ", "a", "a", "null", None]
    actions = _actions(spark, [{5: w} for w in words])
    got = [(r.search_keyword, r.search_count, r.rank) for r in keywords.top_search_keywords(actions).collect()]
    assert sorted(got, key=lambda t: t[2]) == [("a", 2, 1), ("é", 2, 2), ("Z", 1, 3), ("z", 1, 4), ("z ", 1, 5)]


def test_empty_list_elements_are_categories(spark):
    # Order lists with inner, leading and only-empty elements; trailing ones are dropped.
    lists = ["7,,8", ",9", "", ",", "7,"]
    actions = _actions(spark, [{8: v} for v in lists])
    got = {r.category_id: r.order_count for r in categories.category_counts(actions).collect()}
    assert got == {"7": 2, "": 3, "8": 1, "9": 1}


def test_non_object_and_blank_json_lines_are_quarantined(spark):
    # Made-up lines: only JSON objects are profiles.
    lines = ['{"id": 1}', "  ", "", '"text"', "3", "null", '{"id": 2, "name": "x", "age": -4}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = profiles.parse_json_lines(df)
    good = sorted(tuple(r) for r in parsed.where("status = 'valid'").select("id", "name", "age").collect())
    assert good == [(1, None, None), (2, "x", -4)]
    assert parsed.where("status = 'quarantined'").count() == 5


def test_extreme_times_pass_through_every_ad_job(spark, tmp_path):
    from clickpulse.plans import batch
    from clickpulse.schemas import TOPIC_MESSAGES

    when = dt.datetime(2024, 3, 1, 12)
    rows = [(0, n, when, None, f"{ms},North,Alpha,1,1") for n, ms in enumerate(
        [9223372036854775807, -9223372036854775808, 1709294400000])]
    spark.createDataFrame(rows, TOPIC_MESSAGES).write.parquet(str(tmp_path / "ad_stream.parquet"))
    for job in (batch.ingest_ad_stream, batch.kafka_publish_ad_clicks):
        assert job(spark, str(tmp_path)).count() == 3
    assert sum(r.click_count for r in batch.daily_top_ads_batch(spark, str(tmp_path)).collect()) == 3
    for job in (batch.ad_click_series, batch.approx_distinct_users_per_ad_day, batch.windowed_ad_reach,
                batch.topic_delivery_report):
        assert job(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("table, job", [("action_lines", "ingest_action_log"), ("ad_log_lines", "ingest_ad_log"),
                                        ("ad_stream", "ingest_ad_stream"), ("profile_json", "ingest_profiles_json")])
def test_ingests_return_typed_tables_for_empty_inputs(spark, tmp_path, table, job):
    from clickpulse.plans import batch

    full = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
    full.limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = getattr(batch, job)(spark, str(tmp_path))
    assert got.collect() == [] and len(got.columns) >= 3


def test_typed_profiles_reorder_and_cast(spark):
    from clickpulse.operators.profiles import typed_profiles

    got = typed_profiles(spark.createDataFrame([("Ann", 31, 7)], "name string, age int, id int"))
    assert [tuple(r) for r in got.collect()] == [(7, "Ann", 31)]
    assert [kind for _, kind in got.dtypes] == ["bigint", "string", "bigint"]
