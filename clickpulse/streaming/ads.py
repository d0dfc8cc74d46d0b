"""Stream jobs over the ad-click topic.

Every job takes a stream of topic messages (from Kafka or a replayed dump),
parses it with the same rules as the batch backfills, writes each micro-batch
below ``out`` and keeps its progress in ``checkpoint``.  Started again with the
same two folders, a job resumes where it stopped: sources replay from the
checkpointed offsets, state is restored from the state store, and a batch that
is written again replaces itself.  Jobs that count hand over only the keys a
batch changed; the ``read_...`` function beside each job gives the current table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.times import ten_second_label, utc_date
from clickpulse.operators import ads
from clickpulse.sources import ad_topic
from clickpulse.streaming import runner
from clickpulse.streaming.sinks import BatchSink, read_batches, read_last, read_totals

DAY_KEYS = ["day", "area", "city", "ad_id"]
LANDED_CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "ts_ms", "event_time", "area", "city", "user_id", "ad_id"]

_COUNTS = "day string, area string, city string, ad_id string, click_count bigint"
_USER_COUNTS = "day date, user_id string, ad_id string, click_count bigint"


def land_clicks(messages: DataFrame, out: str, checkpoint: str, trigger: dict = runner.every(5)) -> StreamingQuery:
    """Append parsed clicks and quarantined messages to one Parquet table partitioned by status.

    The file sink commits each batch in its metadata log, so a restart neither
    loses nor repeats rows; readers of ``out`` see only committed files.
    """
    parsed = ad_topic.parse_messages(messages).select(
        *LANDED_CLICK_COLUMNS, "value", "reason", "status"
    )
    writer = parsed.writeStream.format("parquet").partitionBy("status").outputMode("append")
    return runner.start(writer, checkpoint, trigger, path=out)


def daily_top_ads(messages: DataFrame, out: str, checkpoint: str, n: int = 3,
                  trigger: dict = runner.every(3)) -> StreamingQuery:
    """The top ``n`` ads per day, area and city, ranked anew after every batch.

    Complete mode hands every batch all counts so far, whose number depends on
    days, cities and ads, not on clicks.  Each batch holds a whole ranking; read
    the current one with ``read_daily_top_ads``.
    """
    counts = ads.daily_ad_counts(ad_topic.ad_clicks(messages))
    sink = BatchSink(out, transform=lambda batch: ads.rank_daily_ads(batch, n))
    return runner.start(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger)


def read_daily_top_ads(spark: SparkSession, out: str) -> DataFrame:
    """The ranking after the last batch of ``daily_top_ads``."""
    return read_last(spark, out, f"{_COUNTS}, rank int")


def running_ad_counts(messages: DataFrame, out: str, checkpoint: str,
                      trigger: dict = runner.every(3)) -> StreamingQuery:
    """Running clicks per (day, area, city, ad); late clicks count on their own day.

    Each batch writes the keys it touched with their new totals; read the
    current ones with ``read_running_ad_counts``.
    """
    counts = ads.daily_ad_counts(ad_topic.ad_clicks(messages))
    return runner.start(counts.writeStream.outputMode("update").foreachBatch(BatchSink(out)), checkpoint, trigger)


def read_running_ad_counts(spark: SparkSession, out: str) -> DataFrame:
    """Clicks per (day, area, city, ad) so far."""
    return read_totals(spark, out, _COUNTS, "click_count")


def daily_counts_upsert(messages: DataFrame, out: str, checkpoint: str,
                        trigger: dict = runner.every(3)) -> StreamingQuery:
    """Stateless stream: each batch adds its own clicks per key to the stored table.

    No state is kept in the stream: ``read_daily_counts`` merges the batches by
    key, and a batch written again replaces itself.
    """
    sink = BatchSink(out, transform=lambda batch: batch.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("click_count")))
    clicks = ads.with_day(ad_topic.ad_clicks(messages))
    return runner.start(clicks.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The table that ``daily_counts_upsert`` maintains: one row per (day, area, city, ad)."""
    return read_batches(spark, out, _COUNTS).groupBy(*DAY_KEYS).agg(F.sum("click_count").alias("click_count"))


def _clocked(clicks: DataFrame, lateness: str) -> DataFrame:
    """Clicks behind a watermark that a click stamped in the future can't move.

    A click can't have happened after it arrived, so the earlier of both times
    drives the watermark.
    """
    return clicks.withColumn("clock", F.least("event_time", "kafka_timestamp")).withWatermark("clock", lateness)


def _seen() -> Column:
    """The day on which a key's state may be dropped; it keeps its default name, to which the watermark is bound."""
    return F.window("clock", "1 day")


def click_trend(messages: DataFrame, out: str, checkpoint: str, slot_s: int = 10, window_on: str = "event_time",
                trigger: dict | None = None, lateness: str | None = None) -> StreamingQuery:
    """Clicks per ad and ``slot_s``-second slot, from which ``read_click_trend`` makes sliding trends.

    The state and the stored batches hold one count per (ad, slot), however many
    windows a slot belongs to.  Slots follow the event time, or with
    ``window_on="kafka_timestamp"`` the arrival, and then keep the ten-second
    label of the event time.  By default no click is dropped for lateness and
    slots live as long as the query; ``lateness`` (e.g. ``"2 hours"``) bounds the
    state by dropping days that so late a click could no longer reach.
    """
    clicks = ad_topic.ad_clicks(messages)
    also = []
    if lateness:
        clicks, also = _clocked(clicks, lateness), [_seen()]
    by_event = window_on == "event_time"
    count = ads.slot_counts if by_event else ads.arrival_slot_counts
    counts = count(clicks, slot_s * 1000, also)
    return runner.start(counts.writeStream.outputMode("update").foreachBatch(BatchSink(out)), checkpoint,
                        trigger or runner.every(slot_s))


def _added(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Totals without the days on which they were counted."""
    return totals.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))


_SEEN = "window struct<start: timestamp, end: timestamp>"


def read_click_trend(spark: SparkSession, out: str, length_s: int = 60, slide_s: int = 10,
                     window_on: str = "event_time", bucket=ten_second_label) -> DataFrame:
    """Clicks per (sliding window, ad, ``bucket``) from the slots that ``click_trend`` keeps.

    ``slide_s`` must be a multiple of the slot length and divide ``length_s``.
    """
    if window_on == "event_time":
        totals = read_totals(spark, out, f"ad_id string, slot_ms bigint, {_SEEN}, click_count bigint", "click_count")
        return ads.slots_to_windows(_added(totals, ["ad_id", "slot_ms"]), length_s * 1000, slide_s * 1000, bucket)
    totals = read_totals(spark, out, f"ad_id string, slot_ms bigint, bucket string, {_SEEN}, click_count bigint", "click_count")
    return ads.arrival_slots_to_windows(_added(totals, ["ad_id", "slot_ms", "bucket"]), length_s * 1000, slide_s * 1000)


def watermarked_counts(messages: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour",
                       trigger: dict = runner.every(3)) -> StreamingQuery:
    """Running clicks per (day, area, city, ad), without those that arrive more than ``lateness`` after their time.

    Each click is judged by its own arrival, so the counts don't depend on how
    the stream is cut into batches.  The watermark only clears the state of days
    that can't change any more.  Read the counts with ``read_watermarked_counts``.
    """
    punctual = F.col("kafka_timestamp") <= F.col("event_time") + F.expr(f"INTERVAL '{lateness}'")
    clicks = ads.with_day(_clocked(ad_topic.ad_clicks(messages).where(punctual), lateness))
    counts = clicks.groupBy(_seen(), *DAY_KEYS).agg(F.count(F.lit(1)).alias("click_count"))
    return runner.start(counts.writeStream.outputMode("update").foreachBatch(BatchSink(out)), checkpoint, trigger)


def read_watermarked_counts(spark: SparkSession, out: str) -> DataFrame:
    """Punctual clicks per (day, area, city, ad) so far."""
    return _added(read_totals(spark, out, f"{_SEEN}, {_COUNTS}", "click_count"), DAY_KEYS)


def billable_clicks(messages: DataFrame, out: str, checkpoint: str, limit: int = 5,
                    trigger: dict = runner.every(10)) -> StreamingQuery:
    """Clicks per day, user and ad for billing, each redelivered message once.

    A user who clicks an ad more than ``limit`` times in a day is blocked there,
    with all clicks of that day.  ``<out>/clicks`` gets the running totals that a
    batch changed, and ``<out>/blocked`` those of them that are over the limit, so
    a block can be acted on as soon as it happens.  Both keep a stream's whole
    past, because a message may be delivered again at any time.
    """
    clicks = ad_topic.ad_clicks(messages).dropDuplicates(["kafka_partition", "kafka_offset"])
    counts = clicks.groupBy(utc_date(F.col("ts_ms")).alias("day"), "user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"))
    totals, blocked = BatchSink(f"{out}/clicks"), BatchSink(f"{out}/blocked")

    def write(batch: DataFrame, batch_id: int) -> None:
        totals(batch, batch_id)
        written = batch.sparkSession.read.schema(_USER_COUNTS).parquet(totals.path(batch_id))
        blocked(written.where(F.col("click_count") > limit), batch_id)

    return runner.start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def read_blocked_clicks(spark: SparkSession, out: str) -> DataFrame:
    """The blocked combinations of day, user and ad with their clicks."""
    return read_totals(spark, f"{out}/blocked", _USER_COUNTS, "click_count")


def read_billable_clicks(spark: SparkSession, out: str, limit: int = 5) -> DataFrame:
    """Per (day, ad): all clicks, the blocked ones and those to be billed."""
    totals = read_totals(spark, f"{out}/clicks", _USER_COUNTS, "click_count")
    blocked = F.coalesce(F.sum(F.when(F.col("click_count") > limit, F.col("click_count"))), F.lit(0))
    return totals.groupBy("day", "ad_id").agg(
        F.sum("click_count").alias("click_count"), blocked.alias("blocked_count"),
        (F.sum("click_count") - blocked).alias("billable_count"))
