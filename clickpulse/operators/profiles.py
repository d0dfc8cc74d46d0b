"""Queries over user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import udfs
from clickpulse.operators.lookup import mean_of


def typed_profiles(df: DataFrame) -> DataFrame:
    """The frame as ``(id bigint, name string, age bigint)`` records, reordering and casting columns."""
    from clickpulse.schemas import PROFILES

    return df.to(PROFILES)


def adult_profiles(profiles: DataFrame, min_age_exclusive: int = 19) -> DataFrame:
    """Profiles with ``age`` above the limit; a NULL age never passes."""
    return typed_profiles(profiles).where(F.col("age") > min_age_exclusive)


def mean_age(profiles: DataFrame) -> DataFrame:
    """One row: the mean of the non-NULL ages (NULL when there is none)."""
    return profiles.agg(mean_of("age").alias("mean_age"))


def mean_age_sql(profiles: DataFrame, function_name: str = "mean_of", view: str = "profiles") -> DataFrame:
    """The mean age through a user-defined aggregate registered under ``function_name``.

    A Python aggregate has no partial step, so the query applies it per input
    partition (a bounded amount of rows each) and combines the partial means
    weighted by their counts; no task ever receives the whole column.
    """
    spark = profiles.sparkSession
    udfs.register(spark, mean_name=function_name)
    profiles.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        WITH parts AS (SELECT age, spark_partition_id() AS part FROM {view}),
             means AS (SELECT part, {function_name}(age) AS part_mean FROM parts GROUP BY part),
             sizes AS (SELECT part, count(age) AS part_n FROM parts GROUP BY part)
        SELECT try_divide(sum(part_mean * part_n), sum(part_n)) AS mean_age
        FROM means JOIN sizes USING (part)
        """
    )


def upper_names_sql(profiles: DataFrame, function_name: str = "to_upper", view: str = "profiles") -> DataFrame:
    """``id``, ``name`` and ``name_upper`` through a scalar function registered for SQL."""
    spark = profiles.sparkSession
    udfs.register(spark, upper_name=function_name)
    profiles.createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name, {function_name}(name) AS name_upper FROM {view}")
