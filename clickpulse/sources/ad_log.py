"""The space-separated batch ad-click log: ``ts_ms province city user_id ad_id``.

Lines split on a single space with JVM ``String.split`` rules, so a doubled
space shifts later fields; surplus fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import is_long_text, split_keep_inner
from clickpulse.functions.times import instant_from_millis
from clickpulse.sources import landing

AD_LOG_COLUMNS = ["ts_ms", "event_time", "province", "city", "user_id", "ad_id"]


def ad_log_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines with at least five fields as text: ``ts``, ``province``, ``city``, ``user_id``, ``ad_id``."""
    f = split_keep_inner(F.col(column), " ")
    return lines.select(f.alias("_f")).where(F.size("_f") >= 5).select(
        *[F.get("_f", i).alias(n) for i, n in enumerate(["ts", "province", "city", "user_id", "ad_id"])]
    )


def parse_ad_log(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed rows plus ``value``, ``reason`` and ``status`` for landing.

    A line is valid with at least five fields and an epoch-millisecond first
    field that is a 64-bit base-10 integer.
    """
    value = F.col(column)
    f = split_keep_inner(value, " ")
    reason = (
        F.when(value.isNull() | (F.size(f) < 5), F.lit("too_few_fields"))
        .when(~is_long_text(F.get(f, 0)), F.lit("bad_timestamp"))
        .otherwise(F.lit("valid"))
    )
    staged = lines.select(value.alias("value"), f.alias("_f")).withColumn("reason", reason)
    valid = F.col("reason") == "valid"
    ts = F.when(valid, F.get("_f", 0).cast("bigint"))
    return staged.select(
        ts.alias("ts_ms"),
        instant_from_millis(ts).alias("event_time"),
        *[F.when(valid, F.get("_f", i)).alias(n) for i, n in [(1, "province"), (2, "city"), (3, "user_id"), (4, "ad_id")]],
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
        F.when(valid, F.lit(landing.VALID)).otherwise(F.lit(landing.QUARANTINED)).alias("status"),
    )


def valid_ad_clicks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == landing.VALID).select(*AD_LOG_COLUMNS)


# Equivalent SQL (DuckDB, over ``ad_log_lines``) ----------------------------------------------------

def _ingest_sql() -> str:
    from clickpulse.functions.text import sql_is_long, sql_split

    return f"""
WITH fields AS (SELECT {sql_split('value', ' ')} AS f FROM ad_log_lines WHERE value IS NOT NULL)
SELECT CAST(f[1] AS BIGINT) AS ts_ms, epoch_ms(CAST(f[1] AS BIGINT)) AS event_time,
    f[2] AS province, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
FROM fields WHERE len(f) >= 5 AND {sql_is_long('f[1]')}
"""


INGEST_AD_LOG_SQL = _ingest_sql()
