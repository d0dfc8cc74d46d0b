"""Declared schemas of the raw inputs and typed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one action-log line, in their on-disk order.
ACTION_LOG_FIELDS = [
    "action_date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

_IDS = T.ArrayType(T.StringType())

# The typed action table produced by action-log ingest.
TYPED_ACTIONS = T.StructType(
    [
        T.StructField("action_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampNTZType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", _IDS),
        T.StructField("order_product_ids", _IDS),
        T.StructField("pay_category_ids", _IDS),
        T.StructField("pay_product_ids", _IDS),
        T.StructField("city_id", T.LongType()),
    ]
)

# The action table as landed raw: strings for dates, times and lists, sentinels for absence.
RAW_ACTIONS = T.StructType(
    [
        T.StructField("action_date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType())]
)

# A dump of the ad-click topic: one row per delivered message.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])

TIMED_LINES = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("arrival_ts", T.TimestampType())]
)

PROFILES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
    ]
)

STUDENTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
