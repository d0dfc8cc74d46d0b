"""Plain text lines: folders of UTF-8 text files and live socket feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one UTF-8 line per row into a new folder; fails when the folder exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file in a folder (or of one file) as ``value``; only line feeds end a line."""
    return spark.read.option("lineSep", "\n").text(path)


def text_roundtrip(lines: DataFrame, path: str, column: str = "value") -> DataFrame:
    """Write lines to a new text folder and read them back.

    A value holding a line break comes back as the separate lines it contains.
    """
    write_lines(lines, path, column)
    return read_lines(lines.sparkSession, path)


def socket_options(host: str, port: int) -> dict[str, str]:
    """Reader options for a socket line feed that stamps each line with its arrival time."""
    return {"host": host, "port": str(port), "includeTimestamp": "true"}


def socket_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A live text-line feed from a socket with each line's ``arrival_ts``.

    The socket source keeps no replayable offsets, so it suits demonstrations;
    production feeds should land in a durable log first.
    """
    return (
        spark.readStream.format("socket")
        .options(**socket_options(host, port))
        .load()
        .select("value", F.col("timestamp").alias("arrival_ts"))
    )


def timed_lines_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet files of (``value``, ``arrival_ts``) lines in ``folder`` as a stream."""
    from clickpulse.schemas import TIMED_LINES

    reader = spark.readStream.schema(TIMED_LINES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
