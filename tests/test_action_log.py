"""Action-log parsing, validation and the category, session and page operators on small inputs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickpulse.operators import categories, keywords, pages, products, sessions
from clickpulse.sources import action_log

from .helpers import ACTION_LINES, raw_actions


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_valid_lines_parse_to_typed_rows(spark):
    parsed = action_log.parse_action_lines(lines_df(spark, ACTION_LINES))
    typed = action_log.valid_actions(parsed).orderBy("action_time").collect()
    assert len(typed) == 9
    first = typed[0]
    assert first.search_keyword == "lamp" and first.click_category_id is None
    second = typed[1]
    assert second.click_category_id == 7 and second.order_category_ids is None
    order = [r for r in typed if r.order_category_ids is not None]
    assert sorted(map(tuple, (r.order_category_ids for r in order))) == [("7", "7", "8"), ("9",)]
    pay = [r for r in typed if r.pay_category_ids is not None][0]
    assert pay.pay_category_ids == ["8"]


def test_invalid_lines_are_quarantined_with_reasons(spark):
    # Deliberately broken lines, made up for the test.
    bad = [
        "2024-03-01_1_aa-01_1_2024-03-01 10:00:00_lamp_-1_-1_null_null_null",  # 12 fields
        "2024-03-01_x1_aa-01_1_2024-03-01 10:00:00_lamp_-1_-1_null_null_null_null_1",  # user id
        "2024-03-01_1_aa-01_1_2024-03-01 10:00:00_desk_lamp_-1_-1_null_null_null_null_1",  # '_' in keyword
        "2024-02-30_1_aa-01_1_2024-03-01 10:00:00_null_-1_-1_null_null_null_null_1",  # impossible date
        "2024-03-01_1_aa-01_1_2024-03-01T10:00:00_null_-1_-1_null_null_null_null_1",  # 'T' in the time
        "2024-03-01_1_aa-01_1_2024-03-01 10:00:00_null_-1_-1_null_null_null_null_1 ",  # blank after city
        "",
        "2024-03-01_1_aa-01_1_2024-03-01 10:00:00_null_-1_-1_null_null_null_null_",  # trailing empty field
    ]
    parsed = action_log.parse_action_lines(lines_df(spark, ACTION_LINES[:1] + bad))
    q = {r.value: r.reason for r in action_log.quarantined_lines(parsed).collect()}
    assert [q[b] for b in bad] == [
        "too_few_fields", "bad_integer", "bad_integer", "bad_date", "bad_time", "bad_integer",
        "too_few_fields", "too_few_fields",
    ]
    report = {r.reason: r.line_count for r in action_log.quality_report(lines_df(spark, ACTION_LINES[:1] + bad)).collect()}
    assert report == {"valid": 1, "too_few_fields": 3, "bad_integer": 3, "bad_date": 1, "bad_time": 1}
    assert action_log.valid_actions(parsed).count() == 1


def test_strict_mode_fails_on_an_invalid_line(spark):
    parsed = action_log.parse_action_lines(lines_df(spark, ACTION_LINES + ["broken"]), strict=True)
    with pytest.raises(PySparkException):
        action_log.valid_actions(parsed).collect()


def test_top_categories(spark):
    got = [tuple(r) for r in categories.top_categories(raw_actions(spark, ACTION_LINES)).collect()]
    assert got == [("7", 4, 2, 0), ("8", 1, 1, 1), ("6", 1, 0, 0)]


def test_category_events_label_one_kind_per_action(spark):
    ev = categories.category_action_events(raw_actions(spark, ACTION_LINES))
    kinds = sorted((r.category_id, r.kind) for r in ev.collect())
    assert kinds.count(("7", "order")) == 2 and ("9", "order") not in kinds and ("8", "pay") in kinds


def test_funnel_rates_null_when_denominator_is_zero(spark):
    rates = {r.category_id: r for r in categories.category_funnel_rates(raw_actions(spark, ACTION_LINES)).collect()}
    assert rates["7"].order_rate == 0.5 and rates["7"].pay_rate == 0.0
    assert rates["8"].pay_rate == 1.0 and rates["6"].pay_rate is None


def test_top_sessions(spark):
    actions = raw_actions(spark, ACTION_LINES)
    got = sorted(tuple(r) for r in sessions.top_sessions(actions).collect())
    assert got == sorted([("7", "aa-02", 2, 1), ("7", "aa-01", 1, 2), ("7", "bb-01", 1, 3),
                          ("8", "bb-01", 1, 1), ("6", "bb-01", 1, 1)])
    small = sorted(tuple(r) for r in sessions.top_sessions(actions, 2, 1).collect())
    assert small == [("7", "aa-02", 2, 1), ("8", "bb-01", 1, 1)]


def test_page_conversion(spark):
    got = sorted(tuple(r) for r in pages.page_conversion(raw_actions(spark, ACTION_LINES)).collect())
    assert got == [(1, 2, 2, 4, 0.5), (2, 3, 1, 3, 1 / 3)]


def test_steps_link_chunks_of_a_long_session(spark):
    # One session over three hours with same-second ties: the step list must not depend on chunking.
    lines = [
        f"2024-03-01_1_s-1_{p}_2024-03-01 {h:02d}:{m:02d}:00_null_-1_-1_null_null_null_null_1"
        for h, m, p in [(9, 59, 1), (10, 0, 2), (10, 0, 1), (10, 59, 3), (11, 5, 3), (12, 0, 4), (12, 0, 4)]
    ]
    actions = raw_actions(spark, lines)
    steps = [(r.from_page, r.to_page) for r in pages.page_steps(actions).collect()]
    assert sorted(steps) == [(1, 1), (1, 2), (2, 3), (3, 3), (3, 4), (4, 4)]
    path = pages.session_page_paths(actions).collect()[0].pages
    assert path == [1, 1, 2, 3, 3, 4, 4]
    chunks = sorted((r.chunk, r.pages) for r in pages.session_page_path_chunks(actions).collect())
    assert [c for c, _ in chunks] == ["2024-03-01 09:59", "2024-03-01 10:00", "2024-03-01 10:59",
                                      "2024-03-01 11:05", "2024-03-01 12:00"]
    assert [p for _, ps in chunks for p in ps] == path


def test_top_products_by_area_and_remarks(spark):
    cities = spark.createDataFrame([(1, "Alpha", "North"), (2, "Beta", "North"), (3, "Gamma", "North")],
                                   "city_id bigint, city_name string, area string")
    prods = spark.createDataFrame([(60, "rug"), (70, "lamp"), (71, "lamp"), (80, "desk")],
                                  "product_id bigint, product_name string")
    got = sorted(tuple(r) for r in products.top_products_by_area(raw_actions(spark, ACTION_LINES), cities, prods).collect())
    assert got == [("North", "desk", 1, "Alpha:100.00%", 2),
                   ("North", "lamp", 4, "Alpha:50.00%, Beta:25.00%, 其他:25.00%", 1)]


def test_rank_keeps_ties_and_percent_rounds_half_even(spark):
    from clickpulse.functions.formatting import percent
    from clickpulse.operators.ranking import top_per_group_with_ties

    counts = spark.createDataFrame([("a", n) for n in (5, 4, 3, 3, 1)], "g string, n bigint")
    ranks = sorted(r.rank for r in top_per_group_with_ties(counts, ["g"], [F.col("n").desc()], 3).collect())
    assert ranks == [1, 2, 3, 3]
    shares = spark.createDataFrame([(1 / 32,), (0.125,), (2 / 3,)], "x double")
    assert [r.p for r in shares.select(percent(F.col("x")).alias("p")).collect()] == ["3.12%", "12.50%", "66.67%"]


def test_keywords_and_order_totals(spark):
    actions = raw_actions(spark, ACTION_LINES)
    assert [tuple(r) for r in keywords.keyword_frequency(actions).collect()] == [("lamp", 1)]
    assert keywords.total_ordered_items(actions).collect()[0].total_items == 4
    empty = actions.limit(0)
    assert keywords.total_ordered_items(empty).collect()[0].total_items == 0
