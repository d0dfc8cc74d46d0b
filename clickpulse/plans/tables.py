"""Reading the named tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse import schemas

_SCHEMAS = {
    "user_actions": schemas.RAW_ACTIONS,
    "city_info": schemas.CITY_INFO,
    "product_info": schemas.PRODUCT_INFO,
    "ad_stream": schemas.TOPIC_MESSAGES,
    "action_lines": schemas.TEXT_LINES,
    "ad_log_lines": schemas.TEXT_LINES,
    "profile_json": schemas.TEXT_LINES,
    "socket_lines": schemas.TIMED_LINES,
    "student": schemas.STUDENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so a scan never depends on inference."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
