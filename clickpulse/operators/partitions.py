"""Partition-level views of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_partitions(df: DataFrame, column: str = "partition_id") -> DataFrame:
    """Every row with the index of the partition that holds it (layout-dependent)."""
    return df.withColumn(column, F.spark_partition_id())


def partition_sizes(df: DataFrame, column: str = "partition_id") -> DataFrame:
    """Row count of every non-empty partition, to inspect how a table is spread."""
    return tag_partitions(df, column).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table for inspection, without reading the rest."""
    return df.limit(n)


def show_preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows on the console; only those rows are computed."""
    df.show(n, truncate=False)
