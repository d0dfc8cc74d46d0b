"""The ad-click topic: messages ``ts_ms,area,city_name,user_id,ad_id``.

Messages come from Kafka (``kafka_source``) or from a Parquet dump of the topic
(``topic_dump``/``topic_dump_stream``); both yield the columns
``kafka_partition, kafka_offset, kafka_timestamp, msg_key, msg_value`` so the
same parser serves batch backfills and live streams.  Keys are ignored.

A message is valid when its value is not NULL, splits on ``,`` (trailing empty
fields dropped) into at least five fields, and the first field is a 64-bit
base-10 integer; surplus fields are ignored and text fields are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import is_long_text, split_keep_inner
from clickpulse.functions.times import instant_from_millis
from clickpulse.schemas import TOPIC_MESSAGES
from clickpulse.sources import landing

CLICK_COLUMNS = ["ts_ms", "event_time", "area", "city", "user_id", "ad_id"]
TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp"]


def kafka_options(brokers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> dict[str, str]:
    """Reader options for subscribing to ``topic`` on ``brokers``."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        **{k: str(v) for k, v in extra.items()},
    }


def kafka_source(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest",
                 **options: str) -> DataFrame:
    """A live stream of the topic with the dump's column names (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(brokers, topic, starting_offsets, **options))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dump of the topic as a batch table."""
    return spark.read.schema(TOPIC_MESSAGES).parquet(path)


def topic_dump_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Replay Parquet dump files of the topic found in ``folder`` as a stream.

    Files are taken oldest first; with ``max_files_per_trigger`` each
    micro-batch reads that many files, and ``recursive`` also finds files in
    sub-folders.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Topic coordinates, typed click columns, raw ``value``, ``reason`` and ``status``."""
    value = F.col("value")
    f = split_keep_inner(value, ",")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(f) < 5, F.lit("too_few_fields"))
        .when(~is_long_text(F.get(f, 0)), F.lit("bad_timestamp"))
        .otherwise(F.lit("valid"))
    )
    staged = (
        messages.select(*TOPIC_COLUMNS, F.col("msg_value").alias("value"))
        .withColumn("_f", f)
        .withColumn("reason", reason)
    )
    valid = F.col("reason") == "valid"
    ts = F.when(valid, F.get("_f", 0).cast("bigint"))
    return staged.select(
        *TOPIC_COLUMNS,
        ts.alias("ts_ms"),
        instant_from_millis(ts).alias("event_time"),
        *[F.when(valid, F.get("_f", i)).alias(n) for i, n in [(1, "area"), (2, "city"), (3, "user_id"), (4, "ad_id")]],
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
        F.when(valid, F.lit(landing.VALID)).otherwise(F.lit(landing.QUARANTINED)).alias("status"),
    )


def ad_clicks(messages: DataFrame) -> DataFrame:
    """The valid clicks of a message stream or table, with their topic coordinates."""
    return parse_messages(messages).where(F.col("status") == landing.VALID).select(
        *TOPIC_COLUMNS, *CLICK_COLUMNS
    )


def click_messages(clicks: DataFrame) -> DataFrame:
    """Clicks as unkeyed topic messages: ``key`` NULL, ``value`` the five fields joined by ``,``."""
    return clicks.select(
        F.lit(None).cast("string").alias("key"),
        F.concat_ws(",", F.col("ts_ms").cast("string"), "area", "city", "user_id", "ad_id").alias("value"),
    )


def publish_options(brokers: str, topic: str) -> dict[str, str]:
    """Writer options for publishing to ``topic`` on ``brokers``."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def publish(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write ``key``/``value`` messages to a Kafka topic (needs the Kafka connector)."""
    messages.write.format("kafka").options(**publish_options(brokers, topic)).save()


def publish_stream(messages: DataFrame, brokers: str, topic: str, checkpoint: str,
                   trigger_seconds: int = 5):
    """Continuously publish a message stream to a Kafka topic."""
    return (
        messages.writeStream.format("kafka")
        .options(**publish_options(brokers, topic))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
