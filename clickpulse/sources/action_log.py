"""Ingest of the raw underscore-separated action log.

A line holds 13 ``_``-separated fields (surplus fields are ignored).  Validation
runs in a fixed order and the first failing check names the line's reason:
``too_few_fields``, ``bad_date``, ``bad_integer``, ``bad_time``; a line passing
all of them is ``valid``.  Valid lines become typed rows with the log's sentinels
(``null`` text, ``-1``) turned into SQL NULL; the others are quarantined with
their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import id_list, is_long_text, split_keep_inner
from clickpulse.schemas import ACTION_LOG_FIELDS
from clickpulse.sources import landing

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_INTEGER_POSITIONS = (1, 3, 6, 7, 12)  # user, page, clicked category, clicked product, city


def _is_date(c: Column) -> Column:
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(c, DATE_FORMAT).isNotNull()


def _is_time(c: Column) -> Column:
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & F.try_to_timestamp(
        c, F.lit(TIME_FORMAT)
    ).isNotNull()


def line_reason(value: Column) -> Column:
    """The validation outcome of one raw action-log line (see module doc)."""
    return _reason(value, split_keep_inner(value, "_"))


def _reason(value: Column, fields: Column) -> Column:
    f = [F.get(fields, i) for i in range(len(ACTION_LOG_FIELDS))]
    ints_ok = is_long_text(f[_INTEGER_POSITIONS[0]])
    for i in _INTEGER_POSITIONS[1:]:
        ints_ok = ints_ok & is_long_text(f[i])
    return (
        F.when(value.isNull() | (F.size(fields) < len(ACTION_LOG_FIELDS)), F.lit("too_few_fields"))
        .when(~F.coalesce(_is_date(f[0]), F.lit(False)), F.lit("bad_date"))
        .when(~ints_ok, F.lit("bad_integer"))
        .when(~F.coalesce(_is_time(f[4]), F.lit(False)), F.lit("bad_time"))
        .otherwise(F.lit("valid"))
    )


def _typed_fields(fields: Column, valid: Column) -> list[Column]:
    f = [F.get(fields, i) for i in range(len(ACTION_LOG_FIELDS))]

    def guarded(c: Column) -> Column:
        return F.when(valid, c)

    return [
        guarded(F.to_date(f[0], DATE_FORMAT)).alias("action_date"),
        guarded(f[1].cast("bigint")).alias("user_id"),
        guarded(f[2]).alias("session_id"),
        guarded(f[3].cast("bigint")).alias("page_id"),
        guarded(F.to_timestamp_ntz(f[4], F.lit(TIME_FORMAT))).alias("action_time"),
        guarded(F.nullif(f[5], F.lit("null"))).alias("search_keyword"),
        guarded(F.nullif(f[6].cast("bigint"), F.lit(-1))).alias("click_category_id"),
        guarded(F.nullif(f[7].cast("bigint"), F.lit(-1))).alias("click_product_id"),
        guarded(id_list(f[8])).alias("order_category_ids"),
        guarded(id_list(f[9])).alias("order_product_ids"),
        guarded(id_list(f[10])).alias("pay_category_ids"),
        guarded(id_list(f[11])).alias("pay_product_ids"),
        guarded(f[12].cast("bigint")).alias("city_id"),
    ]


def parse_action_lines(lines: DataFrame, column: str = "value", strict: bool = False) -> DataFrame:
    """Parse raw lines into typed columns plus ``value``, ``reason`` and ``status``.

    With ``strict`` the job fails on the first invalid line it meets instead of
    quarantining it; the failure is raised inside the tasks, so no line travels
    to the driver.
    """
    value = F.col(column)
    staged = lines.select(value.alias("value"), split_keep_inner(value, "_").alias("_f")).withColumn(
        "reason", _reason(F.col("value"), F.col("_f"))
    )
    if strict:
        staged = staged.where(
            F.coalesce(
                F.when(
                    F.col("reason") != "valid",
                    F.raise_error(F.concat(F.lit("invalid action-log line ("), F.col("reason"),
                                           F.lit("): "), F.col("value"))),
                ).cast("boolean"),
                F.lit(True),
            )
        )
    valid = F.col("reason") == "valid"
    return staged.select(
        *_typed_fields(F.col("_f"), valid),
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
        F.when(valid, F.lit(landing.VALID)).otherwise(F.lit(landing.QUARANTINED)).alias("status"),
    )


def valid_actions(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of a parsed action log."""
    return parsed.where(F.col("status") == landing.VALID).select(*ACTION_LOG_FIELDS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Raw text and reason of the lines that failed validation."""
    return parsed.where(F.col("status") == landing.QUARANTINED).select("value", "reason")


def quality_report(lines: DataFrame, column: str = "value") -> DataFrame:
    """Number of lines per validation outcome (``reason``, ``line_count``)."""
    return lines.groupBy(line_reason(F.col(column)).alias("reason")).agg(
        F.count(F.lit(1)).alias("line_count")
    )


# Equivalent SQL (DuckDB, over ``action_lines``) ----------------------------------------------------

def _lines_sql() -> str:
    from clickpulse.functions.text import sql_is_long, sql_split

    ints = " AND ".join(sql_is_long(f"f[{i + 1}]") for i in _INTEGER_POSITIONS)
    return f"""
lines AS (SELECT value, {sql_split('value', '_')} AS f FROM action_lines),
judged AS (
    SELECT value, f,
        CASE WHEN value IS NULL OR len(f) < 13 THEN 'too_few_fields'
             WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                               AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
             WHEN NOT ({ints}) THEN 'bad_integer'
             WHEN NOT coalesce(regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                               AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_time'
             ELSE 'valid' END AS reason
    FROM lines)"""


def _list_sql(i: int) -> str:
    from clickpulse.functions.text import sql_split

    return f"CASE WHEN f[{i}] = 'null' THEN NULL ELSE {sql_split(f'f[{i}]', ',')} END"


ACTION_LOG_QUALITY_SQL = f"""
WITH {_lines_sql()}
SELECT reason, count(*)::BIGINT AS line_count FROM judged GROUP BY reason
"""

INGEST_ACTION_LOG_SQL = f"""
WITH {_lines_sql()}
SELECT CAST(f[1] AS DATE) AS action_date, CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id,
    CAST(f[4] AS BIGINT) AS page_id, CAST(strptime(f[5], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS action_time,
    nullif(f[6], 'null') AS search_keyword,
    nullif(CAST(f[7] AS BIGINT), -1) AS click_category_id, nullif(CAST(f[8] AS BIGINT), -1) AS click_product_id,
    {_list_sql(9)} AS order_category_ids, {_list_sql(10)} AS order_product_ids,
    {_list_sql(11)} AS pay_category_ids, {_list_sql(12)} AS pay_product_ids,
    CAST(f[13] AS BIGINT) AS city_id
FROM judged WHERE reason = 'valid'
"""
