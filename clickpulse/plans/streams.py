"""Stream jobs replayed over a data folder; each takes ``(spark, folder)`` and returns a DataFrame.

The folder's ``ad_stream`` and ``socket_lines`` tables are replayed as streams
with an ``availableNow`` trigger: the job consumes everything present, stops,
and the result is read back from its sink.  Every call uses fresh checkpoint
and output folders below the session's work root.  A table may be one file or a
folder of part files: the path pattern makes Spark list what it finds in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.config import run_folder
from clickpulse.functions.times import instant_from_millis
from clickpulse.schemas import TIMED_LINES
from clickpulse.sources import ad_topic, landing, text
from clickpulse.sources.line_feed import register_line_feed
from clickpulse.streaming import ads as ad_streams
from clickpulse.streaming import runner
from clickpulse.streaming import words as word_streams

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return ad_topic.topic_dump_stream(spark, f"{folder}/ad_stream.parque[t]")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.timed_lines_stream(spark, f"{folder}/socket_lines.parque[t]")


def _run(spark: SparkSession, name: str, start) -> str:
    run = run_folder(spark, name)
    runner.run_to_end(start(f"{run}/out", f"{run}/checkpoint"))
    return f"{run}/out"


def stream_ingest_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic dump as a stream and land its clicks exactly once."""
    out = _run(spark, "ad_clicks", lambda o, c: ad_streams.land_clicks(
        _messages(spark, folder), o, c, runner.AVAILABLE_NOW))
    return landing.read_valid(spark, out, ad_streams.LANDED_CLICK_COLUMNS,
                              ad_topic.parse_messages(_messages(spark, folder)).schema)


def daily_top_ads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live top three ads per day, area and city, re-ranked after every batch."""
    out = _run(spark, "daily_top_ads", lambda o, c: ad_streams.daily_top_ads(
        _messages(spark, folder), o, c, 3, runner.AVAILABLE_NOW))
    return ad_streams.read_daily_top_ads(spark, out)


def running_ad_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running click counts per day, area, city and ad kept in stream state."""
    out = _run(spark, "running_ad_counts", lambda o, c: ad_streams.running_ad_counts(
        _messages(spark, folder), o, c, runner.AVAILABLE_NOW))
    return ad_streams.read_running_ad_counts(spark, out)


def daily_ad_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ad click counts merged batch by batch into a table, safe to replay."""
    out = _run(spark, "daily_ad_counts", lambda o, c: ad_streams.daily_counts_upsert(
        _messages(spark, folder), o, c, runner.AVAILABLE_NOW))
    return ad_streams.read_daily_counts(spark, out)


def ad_click_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute windows every ten seconds: clicks per ad and 10-second bucket."""
    out = _run(spark, "ad_click_trend", lambda o, c: ad_streams.click_trend(
        _messages(spark, folder), o, c, trigger=runner.AVAILABLE_NOW))
    return ad_streams.read_click_trend(spark, out)


def ad_click_arrival_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that arrived in one-minute windows every ten seconds, per ad and bucket of their own time."""
    out = _run(spark, "ad_click_arrival_trend", lambda o, c: ad_streams.click_trend(
        _messages(spark, folder), o, c, window_on="kafka_timestamp", trigger=runner.AVAILABLE_NOW))
    return ad_streams.read_click_trend(spark, out, window_on="kafka_timestamp")


def hourly_ad_click_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour windows every minute: clicks per ad and minute bucket."""
    out = _run(spark, "hourly_ad_click_trend", lambda o, c: ad_streams.click_trend(
        _messages(spark, folder), o, c, slot_s=60, trigger=runner.AVAILABLE_NOW))
    return ad_streams.read_click_trend(spark, out, 3600, 60, bucket=instant_from_millis)


def ad_counts_watermarked_stream(spark: SparkSession, folder: str, lateness: str = "1 hour") -> DataFrame:
    """Running daily ad counts without clicks that arrive more than ``lateness`` after their time."""
    out = _run(spark, "ad_counts_watermarked", lambda o, c: ad_streams.watermarked_counts(
        _messages(spark, folder), o, c, lateness, runner.AVAILABLE_NOW))
    return ad_streams.read_watermarked_counts(spark, out)


def billable_ad_clicks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks to be billed per day and ad, without redelivered messages and suspiciously frequent users."""
    out = _run(spark, "billable_clicks", lambda o, c: ad_streams.billable_clicks(
        _messages(spark, folder), o, c, trigger=runner.AVAILABLE_NOW))
    return ad_streams.read_billable_clicks(spark, out)


def batch_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each 3-second arrival interval, never carried forward."""
    out = _run(spark, "batch_word_counts", lambda o, c: word_streams.batch_word_counts(
        _lines(spark, folder), o, c, 3, runner.AVAILABLE_NOW))
    return word_streams.read_batch_word_counts(spark, out)


def windowed_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 4-second windows sliding every 2 seconds."""
    out = _run(spark, "windowed_word_counts", lambda o, c: word_streams.windowed_word_counts(
        _lines(spark, folder), o, c, 4, 2, runner.AVAILABLE_NOW))
    return word_streams.read_windowed_word_counts(spark, out)


def tumbling_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over non-overlapping 4-second windows."""
    out = _run(spark, "tumbling_word_counts", lambda o, c: word_streams.windowed_word_counts(
        _lines(spark, folder), o, c, 4, None, runner.AVAILABLE_NOW))
    return word_streams.read_windowed_word_counts(spark, out)


def running_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts accumulated from the start of the line stream."""
    out = _run(spark, "running_word_counts", lambda o, c: word_streams.running_word_counts(
        _lines(spark, folder), o, c, runner.AVAILABLE_NOW))
    return word_streams.read_running_word_counts(spark, out)


def socket_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every line of the feed with its arrival time, exactly once."""
    out = _run(spark, "landed_lines", lambda o, c: word_streams.land_lines(
        _lines(spark, folder), o, c, runner.AVAILABLE_NOW))
    return spark.read.schema(TIMED_LINES).parquet(out)


def stream_console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print and keep the first ten lines of every micro-batch."""
    out = _run(spark, "line_preview", lambda o, c: word_streams.recorded_preview(
        _lines(spark, folder), o, c, 10, runner.AVAILABLE_NOW))
    return word_streams.read_preview(spark, out)


def line_feed_ingest(spark: SparkSession, spool: str) -> DataFrame:
    """Land every line of a spool folder of UTF-8 text files through the ``linefeed`` source."""
    register_line_feed(spark)
    run = run_folder(spark, "line_feed")
    source = spark.readStream.format("linefeed").option("path", spool).load()
    query = word_streams.land_lines(source, f"{run}/out", f"{run}/checkpoint", runner.AVAILABLE_NOW,
                                    columns=("value",))
    runner.run_to_end(query)
    return spark.read.schema("value string").parquet(f"{run}/out")
