"""Ad-click analytics over the batch ad log and the ad-click topic.

Counting is always a partial aggregate before any ranking, so a hot ad or city
reaches the shuffle as one row per partition; rankings then work on counts
whose number depends on distinct keys, not on clicks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.times import (
    instant_from_millis,
    ten_second_label,
    truncate_millis,
    utc_date,
    utc_day_text,
)
from clickpulse.operators.ranking import top_per_group

def _ad_order():
    return [F.col("click_count").desc(), F.col("ad_id").asc()]


def province_ad_counts(fields: DataFrame) -> DataFrame:
    """Clicks per (``province``, ``ad_id``) of the batch ad log."""
    return fields.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def top_ads_by_province(fields: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` ads with most clicks per province; ties by ``ad_id`` as text."""
    return top_per_group(province_ad_counts(fields), ["province"], _ad_order(), n).select(
        "province", "ad_id", "click_count", F.col("rank").cast("int").alias("rank")
    )


def with_day(clicks: DataFrame) -> DataFrame:
    """Clicks with ``day``, the UTC date of the event as ``yyyy-MM-dd``."""
    return clicks.withColumn("day", utc_day_text(F.col("ts_ms")))


def daily_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (``day``, ``area``, ``city``, ``ad_id``); late clicks count on their own day."""
    return with_day(clicks).groupBy("day", "area", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def rank_daily_ads(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` leading ads per (day, area, city) from daily counts, with ``rank``."""
    return top_per_group(counts, ["day", "area", "city"], _ad_order(), n).select(
        "day", "area", "city", "ad_id", "click_count", F.col("rank").cast("int").alias("rank")
    )


def daily_top_ads(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per day, area and city over all clicks."""
    return rank_daily_ads(daily_ad_counts(clicks), n)


def _slot(ms: Column, slot_ms: int) -> Column:
    """Start of the epoch-aligned slot of ``slot_ms`` milliseconds that holds an instant."""
    return (ms - F.pmod(ms, F.lit(slot_ms))).alias("slot_ms")


def slot_counts(clicks: DataFrame, slot_ms: int, also: Sequence[Column] = ()) -> DataFrame:
    """Clicks per ``ad_id`` and ``slot_ms``, the slot of the event time, and further keys if given."""
    return clicks.where(F.col("event_time").isNotNull()).groupBy("ad_id", _slot(F.col("ts_ms"), slot_ms), *also).agg(
        F.count(F.lit(1)).alias("click_count"))


def slots_to_windows(counts: DataFrame, length_ms: int, slide_ms: int, bucket) -> DataFrame:
    """Spread per-slot counts over the sliding windows that contain each slot.

    Windows start at multiples of ``slide_ms``; the slot length must divide the
    slide and the slide must divide the length.  Then every click of a slot lies
    in the same ``length_ms / slide_ms`` windows, so the per-slot count is the
    window's count for that (ad, bucket) and no second aggregation is needed.
    """
    if length_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    k = F.explode(F.sequence(F.lit(0), F.lit(length_ms // slide_ms - 1))).alias("_k")
    spread = counts.select("*", k)
    first = F.floor(F.col("slot_ms") / F.lit(slide_ms)) * F.lit(slide_ms)
    start = (first - F.col("_k").cast("bigint") * F.lit(slide_ms)).cast("bigint")
    return spread.select(
        instant_from_millis(start).alias("window_start"),
        instant_from_millis(start + F.lit(length_ms)).alias("window_end"),
        "ad_id",
        bucket(F.col("slot_ms")).alias("bucket"),
        "click_count",
    )


def ad_click_trend(clicks: DataFrame, length_s: int = 60, slide_s: int = 10,
                   window_on: str = "event_time") -> DataFrame:
    """Clicks per (sliding window, ad, 10-second ``mm:s0`` bucket).

    Windows follow event time by default, which makes replays reproducible;
    ``window_on="kafka_timestamp"`` places clicks by arrival instead, while the
    bucket label still comes from the event time.  Clicks are first counted per
    (ad, slide-long slot[, bucket]); only those counts are spread over the
    ``length_s / slide_s`` windows of each slot.  ``length_s`` must be a multiple
    of ``slide_s``, and for event-time windows ``slide_s`` a multiple of 10.
    """
    if window_on == "event_time":
        if slide_s % 10:
            raise ValueError("the slide must be a multiple of the 10-second bucket")
        return slots_to_windows(slot_counts(clicks, 10_000), length_s * 1000, slide_s * 1000, ten_second_label)
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    return arrival_slots_to_windows(arrival_slot_counts(clicks, slide_s * 1000), length_s * 1000, slide_s * 1000)


def arrival_slot_counts(clicks: DataFrame, slot_ms: int, also: Sequence[Column] = ()) -> DataFrame:
    """Clicks per (``ad_id``, arrival slot ``slot_ms``, ten-second ``bucket`` of the event time) and further keys."""
    return clicks.groupBy(
        "ad_id", _slot(F.unix_millis("kafka_timestamp"), slot_ms), ten_second_label(F.col("ts_ms")).alias("bucket"), *also
    ).agg(F.count(F.lit(1)).alias("click_count"))


def arrival_slots_to_windows(counts: DataFrame, length_ms: int, slide_ms: int) -> DataFrame:
    """Spread arrival slots over their sliding windows; a bucket's clicks may come from several slots."""
    return slots_to_windows(counts, length_ms, slide_ms, lambda _: F.col("bucket")).groupBy(
        "window_start", "window_end", "ad_id", "bucket").agg(F.sum("click_count").alias("click_count"))


def hourly_ad_click_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per (1-hour window sliding by 1 minute, ad, minute ``bucket``) on event time."""
    return slots_to_windows(slot_counts(clicks, 60_000), 3_600_000, 60_000, instant_from_millis)


def ad_click_series(clicks: DataFrame, bucket_ms: int = 10_000) -> DataFrame:
    """Per ad, its click counts per ``bucket_ms`` bucket as one list sorted by ``bucket_start``.

    Counts are reduced per (ad, bucket) first, so the list of an ad has one entry
    per active bucket however many clicks the ad has.
    """
    per_bucket = clicks.groupBy(
        "ad_id", truncate_millis(F.col("ts_ms"), bucket_ms).alias("bucket_start")
    ).agg(F.count(F.lit(1)).alias("click_count"))
    return per_bucket.groupBy("ad_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket_start", "click_count"))).alias("series")
    )


def approx_distinct_users_per_ad_day(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (UTC ``day``, ``ad_id``)."""
    return clicks.groupBy(utc_date(F.col("ts_ms")).alias("day"), "ad_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("distinct_users")
    )



def _merged_ahead(sketches: DataFrame, count: int, step_ms: int) -> DataFrame:
    """For each ad and start, the union of the sketches at this and the next ``count - 1`` steps."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.col("slot_ms") - k.cast("bigint") * step_ms)
    return sketches.select("ad_id", "_sketch", F.explode(starts).alias("slot_ms")).groupBy("ad_id", "slot_ms").agg(
        F.hll_union_agg("_sketch").alias("_sketch"))


def windowed_ad_reach(clicks: DataFrame, length_s: int = 3600, slide_s: int = 60, lg_k: int = 12) -> DataFrame:
    """Estimated distinct users per ad over sliding event-time windows.

    Users are folded into one HyperLogLog sketch per (ad, slide-long slot), so
    no window re-reads clicks and a hot ad costs one sketch per slot.  Slots are
    merged into runs, which neighbouring windows share, and runs into windows:
    an hour of minutes copies each sketch 6 and then 10 times instead of 60.
    ``lg_k`` sets the sketch size (2^lg_k buckets, about 1.6% error at 12).
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    slots, slide_ms = length_s // slide_s, slide_s * 1000
    run = max(n for n in range(1, math.isqrt(slots) + 1) if slots % n == 0)
    sketches = clicks.where(F.col("event_time").isNotNull()).groupBy("ad_id", _slot(F.col("ts_ms"), slide_ms)).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
    windows = _merged_ahead(_merged_ahead(sketches, run, slide_ms), slots // run, run * slide_ms)
    return windows.select(
        instant_from_millis(F.col("slot_ms")).alias("window_start"),
        instant_from_millis(F.col("slot_ms") + F.lit(length_s * 1000)).alias("window_end"),
        "ad_id", F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_users"))


def topic_delivery_report(parsed_messages: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Delivery health per topic partition, from ``sources.ad_topic.parse_messages`` output.

    Columns: ``messages`` delivered, ``distinct_offsets``, ``repeated_deliveries``
    (messages beyond one per offset), ``malformed`` messages, ``late_clicks``
    (valid clicks arriving more than ``late_after_s`` seconds after their event
    time) and ``max_lateness_seconds``.  One partial aggregate per partition key.
    """
    valid = F.col("status") == "valid"
    lateness = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return parsed_messages.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("kafka_offset").alias("distinct_offsets"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & (lateness > late_after_s)).alias("late_clicks"),
        F.max(F.when(valid, lateness)).alias("max_lateness_seconds"),
    ).select(
        "kafka_partition", "messages", "distinct_offsets",
        (F.col("messages") - F.col("distinct_offsets")).alias("repeated_deliveries"),
        "malformed", "late_clicks", "max_lateness_seconds",
    )

# Equivalent SQL (DuckDB, over ``ad_log_lines`` and ``ad_stream``) ----------------------------------

def _ad_log_sql() -> str:
    from clickpulse.functions.text import sql_split

    return f"""
fields AS (SELECT {sql_split('value', ' ')} AS f FROM ad_log_lines WHERE value IS NOT NULL),
clicks AS (SELECT f[2] AS province, f[5] AS ad_id FROM fields WHERE len(f) >= 5)"""


def _topic_clicks_sql() -> str:
    from clickpulse.functions.text import sql_is_long, sql_split

    return f"""
msgs AS (
    SELECT kafka_partition, kafka_offset, kafka_timestamp, {sql_split('msg_value', ',')} AS f
    FROM ad_stream WHERE msg_value IS NOT NULL),
clicks AS (
    SELECT kafka_partition, kafka_offset, kafka_timestamp, CAST(f[1] AS BIGINT) AS ts_ms,
        f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
    FROM msgs WHERE len(f) >= 5 AND {sql_is_long('f[1]')})"""


PROVINCE_AD_COUNTS_SQL = f"""
WITH {_ad_log_sql()}
SELECT province, ad_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY ALL
"""

TOP_ADS_BY_PROVINCE_SQL = f"""
WITH {_ad_log_sql()},
counts AS (SELECT province, ad_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, ad_id) AS rnk FROM counts)
SELECT province, ad_id, click_count, rnk::INTEGER AS rank FROM ranked WHERE rnk <= 3
"""

INGEST_AD_STREAM_SQL = f"""
WITH {_topic_clicks_sql()}
SELECT kafka_partition, kafka_offset, kafka_timestamp, ts_ms, epoch_ms(ts_ms) AS event_time,
    area, city, user_id, ad_id
FROM clicks
"""

DAILY_AD_COUNTS_SQL = f"""
WITH {_topic_clicks_sql()}
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS day, area, city, ad_id, count(*)::BIGINT AS click_count
FROM clicks GROUP BY ALL
"""

DAILY_TOP_ADS_SQL = f"""
WITH {_topic_clicks_sql()},
counts AS (
    SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS day, area, city, ad_id, count(*)::BIGINT AS click_count
    FROM clicks GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, area, city ORDER BY click_count DESC, ad_id) AS rnk
    FROM counts)
SELECT day, area, city, ad_id, click_count, rnk::INTEGER AS rank FROM ranked WHERE rnk <= 3
"""

AD_CLICK_TREND_SQL = f"""
WITH {_topic_clicks_sql()},
windows AS (
    SELECT ad_id, ts_ms, (ts_ms // 10000) * 10000 - k * 10000 AS start_ms,
        printf('%02d:%d0', (ts_ms // 60000) % 60, (ts_ms // 10000) % 6) AS bucket
    FROM clicks, range(0, 6) AS r(k))
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end, ad_id, bucket,
    count(*)::BIGINT AS click_count
FROM windows GROUP BY ALL
"""

HOURLY_AD_CLICK_TREND_SQL = f"""
WITH {_topic_clicks_sql()},
windows AS (
    SELECT ad_id, (ts_ms // 60000) * 60000 - k * 60000 AS start_ms, (ts_ms // 60000) * 60000 AS bucket_ms
    FROM clicks, range(0, 60) AS r(k))
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 3600000) AS window_end, ad_id,
    epoch_ms(bucket_ms) AS bucket, count(*)::BIGINT AS click_count
FROM windows GROUP BY ALL
"""

AD_CLICK_SERIES_SQL = f"""
WITH {_topic_clicks_sql()},
per_bucket AS (
    SELECT ad_id, (ts_ms // 10000) * 10000 AS b, count(*)::BIGINT AS click_count FROM clicks GROUP BY ALL)
SELECT ad_id, list({{'bucket_start': epoch_ms(b), 'click_count': click_count}} ORDER BY b) AS series
FROM per_bucket GROUP BY ad_id
"""

KAFKA_PUBLISH_AD_CLICKS_SQL = f"""
WITH {_topic_clicks_sql()}
SELECT NULL::VARCHAR AS key, concat_ws(',', CAST(ts_ms AS VARCHAR), area, city, user_id, ad_id) AS value
FROM clicks
"""

# Exact counts that the distinct-count estimates are checked against.
EXACT_DISTINCT_USERS_PER_AD_DAY_SQL = f"""
WITH {_topic_clicks_sql()}
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, ad_id, count(DISTINCT user_id)::DOUBLE AS distinct_users
FROM clicks GROUP BY ALL
"""

LANDED_AD_CLICKS_SQL = f"""
WITH {_topic_clicks_sql()}
SELECT kafka_partition, kafka_offset, ts_ms, epoch_ms(ts_ms) AS event_time, area, city, user_id, ad_id
FROM clicks
"""

TOPIC_DELIVERY_REPORT_SQL = f"""
WITH {_topic_clicks_sql()},
all_msgs AS (SELECT kafka_partition, kafka_offset FROM ad_stream),
per_partition AS (
    SELECT kafka_partition, count(*)::BIGINT AS messages, count(DISTINCT kafka_offset)::BIGINT AS distinct_offsets
    FROM all_msgs GROUP BY kafka_partition),
valid AS (
    SELECT kafka_partition, count(*) AS n_valid,
        count(*) FILTER (WHERE (epoch_us(kafka_timestamp) - ts_ms * 1000) / 1e6 > 60)::BIGINT AS late_clicks,
        max((epoch_us(kafka_timestamp) - ts_ms * 1000) / 1e6)::DOUBLE AS max_lateness_seconds
    FROM clicks GROUP BY kafka_partition)
SELECT p.kafka_partition, p.messages, p.distinct_offsets, p.messages - p.distinct_offsets AS repeated_deliveries,
    (p.messages - coalesce(v.n_valid, 0))::BIGINT AS malformed, coalesce(v.late_clicks, 0)::BIGINT AS late_clicks,
    v.max_lateness_seconds
FROM per_partition p LEFT JOIN valid v ON p.kafka_partition IS NOT DISTINCT FROM v.kafka_partition
"""

AD_CLICKS_WITH_CITY_ID_SQL = f"""
WITH {_topic_clicks_sql()},
cities AS (SELECT city_name, max(city_id) AS city_id FROM city_info GROUP BY city_name)
SELECT kafka_partition, kafka_offset, ts_ms, city, user_id, ad_id, coalesce(c.city_id, 0)::BIGINT AS city_id
FROM clicks LEFT JOIN cities c ON city = c.city_name
"""

AD_CLICK_ARRIVAL_TREND_SQL = f"""
WITH {_topic_clicks_sql()},
windows AS (
    SELECT ad_id, (epoch_ms(kafka_timestamp) // 10000) * 10000 - k * 10000 AS start_ms,
        printf('%02d:%d0', (ts_ms // 60000) % 60, (ts_ms // 10000) % 6) AS bucket
    FROM clicks, range(0, 6) AS r(k))
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end, ad_id, bucket,
    count(*)::BIGINT AS click_count
FROM windows GROUP BY ALL
"""

BILLABLE_AD_CLICKS_SQL = f"""
WITH {_topic_clicks_sql()},
once AS (SELECT DISTINCT kafka_partition, kafka_offset, ts_ms, user_id, ad_id FROM clicks),
users AS (SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, ad_id, user_id, count(*) AS n FROM once GROUP BY ALL)
SELECT day, ad_id, sum(n)::BIGINT AS click_count, coalesce(sum(n) FILTER (WHERE n > 5), 0)::BIGINT AS blocked_count,
    coalesce(sum(n) FILTER (WHERE n <= 5), 0)::BIGINT AS billable_count
FROM users GROUP BY ALL
"""

# Clicks that arrive at most an hour after their own time.
PUNCTUAL_AD_COUNTS_SQL = f"""
WITH {_topic_clicks_sql()}
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS day, area, city, ad_id, count(*)::BIGINT AS click_count
FROM clicks WHERE epoch_us(kafka_timestamp) <= (ts_ms + 3600000) * 1000 GROUP BY ALL
"""
