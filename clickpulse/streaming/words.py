"""Stream jobs over text-line feeds (socket, spool folder or replayed table).

Lines carry their ``arrival_ts``; windows and batch intervals are taken on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import words
from clickpulse.streaming import runner
from clickpulse.streaming.sinks import BatchSink, read_batches, read_totals


def batch_word_counts(lines: DataFrame, out: str, checkpoint: str, interval_s: int = 3,
                      trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each ``interval_s`` arrival interval, never carried forward.

    No state is kept: every micro-batch counts its own lines per (interval, word)
    and appends them.  With a processing-time trigger of the same interval a
    micro-batch is exactly one interval; a replay may split an interval across
    micro-batches, and readers add such parts up (``read_batch_word_counts``).
    """
    trigger = trigger or runner.every(interval_s)

    def count(batch: DataFrame) -> DataFrame:
        keyed = batch.withColumn("batch_start", F.window("arrival_ts", f"{interval_s} seconds").start)
        return words.word_count(keyed, ["batch_start"])

    return runner.start(lines.writeStream.foreachBatch(BatchSink(out, transform=count)), checkpoint, trigger)


def read_batch_word_counts(spark, out: str) -> DataFrame:
    """Per (batch_start, word) counts written by ``batch_word_counts``."""
    parts = read_batches(spark, out, "batch_start timestamp, word string, count bigint")
    return parts.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def windowed_word_counts(lines: DataFrame, out: str, checkpoint: str, length_s: int = 4,
                         slide_s: int | None = 2, trigger: dict = runner.every(2)) -> StreamingQuery:
    """Word counts per arrival-time window; ``slide_s=None`` gives tumbling windows.

    Window state is checkpointed, and each batch writes the windows it touched
    with their new totals; read the current ones with ``read_windowed_word_counts``.
    """
    length = f"{length_s} seconds"
    w = F.window("arrival_ts", length, f"{slide_s} seconds") if slide_s else F.window("arrival_ts", length)
    counts = words.word_count(lines.select(w.alias("w"), "value"), ["w"]).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )
    return runner.start(counts.writeStream.outputMode("update").foreachBatch(BatchSink(out)), checkpoint, trigger)


def read_windowed_word_counts(spark, out: str) -> DataFrame:
    """The newest count of every window and word."""
    return read_totals(spark, out, "window_start timestamp, window_end timestamp, word string, count bigint", "count")


def running_word_counts(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict = runner.every(3)) -> StreamingQuery:
    """Word counts accumulated from the start of the stream in checkpointed state.

    Each batch writes only the words it changed, with their new totals; read the
    current ones with ``read_running_word_counts``.
    """
    writer = words.word_count(lines).writeStream.outputMode("update").foreachBatch(BatchSink(out))
    return runner.start(writer, checkpoint, trigger)


def read_running_word_counts(spark, out: str) -> DataFrame:
    """The newest total of every word."""
    return read_totals(spark, out, "word string, count bigint", "count")


def land_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict = runner.every(3),
               columns=("value", "arrival_ts")) -> StreamingQuery:
    """Append every line (with its arrival time) to a Parquet table, exactly once."""
    writer = lines.select(*columns).writeStream.format("parquet").outputMode("append")
    return runner.start(writer, checkpoint, trigger, path=out)


def console_preview(lines: DataFrame, checkpoint: str, rows: int = 10,
                    trigger: dict = runner.every(3)) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console."""
    writer = lines.writeStream.format("console").option("numRows", rows).option("truncate", False)
    return runner.start(writer, checkpoint, trigger)


def recorded_preview(lines: DataFrame, out: str, checkpoint: str, rows: int = 10,
                     trigger: dict = runner.every(3)) -> StreamingQuery:
    """Like ``console_preview`` but also keeps each batch's previewed rows under ``out``."""

    def show_and_keep(batch: DataFrame) -> DataFrame:
        # Taken once, so that the printed and the kept rows are the same.
        head = batch.sparkSession.createDataFrame(batch.take(rows), batch.schema)
        head.show(rows, truncate=False)
        return head

    return runner.start(lines.writeStream.foreachBatch(BatchSink(out, transform=show_and_keep)),
                        checkpoint, trigger)


def read_preview(spark, out: str) -> DataFrame:
    """The lines that ``recorded_preview`` printed, of all batches."""
    return read_batches(spark, out, "value string, arrival_ts timestamp").drop("batch_id")
