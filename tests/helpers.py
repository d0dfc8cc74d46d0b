"""Building small input tables for tests."""

from __future__ import annotations

from clickpulse.schemas import ACTION_LOG_FIELDS, RAW_ACTIONS

_INT_FIELDS = {"user_id", "page_id", "click_category_id", "click_product_id", "city_id"}


def raw_actions(spark, lines: list[str]):
    """A raw ``user_actions`` table from action-log lines (first 13 fields)."""
    rows = []
    for line in lines:
        f = line.split("_")[:13]
        rows.append(tuple(int(v) if n in _INT_FIELDS else v for n, v in zip(ACTION_LOG_FIELDS, f)))
    return spark.createDataFrame(rows, RAW_ACTIONS)


# A small action log made up for the tests: a search, an out-of-order order with a repeated category, a click that also
# orders, a detour off the funnel, a trailing comma, a reload from an unknown city and a surplus field.
ACTION_LINES = [
    "2024-03-01_1_aa-01_1_2024-03-01 10:00:00_lamp_-1_-1_null_null_null_null_1",
    "2024-03-01_1_aa-01_3_2024-03-01 10:00:20_null_-1_-1_7,7,8_70,71,80_null_null_1",
    "2024-03-01_1_aa-01_2_2024-03-01 10:00:10_null_7_70_null_null_null_null_1",
    "2024-03-01_2_aa-02_1_2024-03-01 10:01:00_null_7_70_9_90_null_null_2",
    "2024-03-01_2_aa-02_9_2024-03-01 10:01:10_null_7_70_null_null_null_null_3",
    "2024-03-01_2_aa-02_2_2024-03-01 10:01:20_null_-1_-1_null_null_8,_80_2",
    "2024-03-01_3_bb-01_1_2024-03-01 10:02:00_null_8_80_null_null_null_null_1",
    "2024-03-01_3_bb-01_1_2024-03-01 10:02:10_null_6_60_null_null_null_null_99",
    "2024-03-01_3_bb-01_2_2024-03-01 10:02:20_null_7_71_null_null_null_null_1_extra",
]
