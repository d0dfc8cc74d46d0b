"""Named tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpulse.config import run_folder


def save_and_read(df: DataFrame, database: str, table: str) -> DataFrame:
    """Save ``df`` as ``database.table`` (created or replaced) and read it back by that name.

    The rows go to a new folder each time, so files that another session's
    catalog left in the warehouse are never in the way.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    df.write.mode("overwrite").format("parquet").option("path", run_folder(spark, table)).saveAsTable(qualified)
    return spark.table(qualified)


def read_table(spark, database: str, table: str) -> DataFrame:
    """A catalog table by its qualified name."""
    return spark.table(f"`{database}`.`{table}`")
