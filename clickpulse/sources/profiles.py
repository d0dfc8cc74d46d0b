"""User profiles from JSON Lines.

Each line that is one JSON object gives a profile; any other line, also one with
anything after its object, is malformed and quarantined.  An object that repeats
a key has its last value.  Fields are typed strictly against the declared schema: a
missing key, a JSON null or a value of another JSON type (a string where an
integer is declared, a fraction, ...) gives NULL instead of being coerced.
Lines are parsed once into Spark's binary VARIANT form, which keeps each
value's JSON type so the checks stay in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schemas import PROFILES
from clickpulse.sources import landing

# JSON value kinds (as ``schema_of_variant`` names them) accepted for each declared type.
_ACCEPTED_KINDS = {
    T.LongType: (["BIGINT"], "bigint"),
    T.StringType: (["STRING"], "string"),
    T.BooleanType: (["BOOLEAN"], "boolean"),
    T.DoubleType: (["BIGINT", "DOUBLE", "DECIMAL"], "double"),
}


def _typed_field(v: Column, name: str, dtype: T.DataType) -> Column:
    if type(dtype) not in _ACCEPTED_KINDS:
        raise TypeError(f"unsupported declared type for {name}: {dtype.simpleString()}")
    kinds, sql_type = _ACCEPTED_KINDS[type(dtype)]
    path = f"$.{name}"
    kind = F.regexp_extract(F.schema_of_variant(F.variant_get(v, path, "variant")), r"^[A-Z]+", 0)
    return F.when(kind.isin(kinds), F.try_variant_get(v, path, sql_type))


def _one_object(lines: DataFrame, column: str, *columns: Column) -> DataFrame:
    """``columns`` and ``_v``: the line as a VARIANT if it is one JSON object, else NULL.

    The parser stops after the first complete value.  Set into a list and into
    an object, a line parses in both only if nothing follows its own value: a
    bracket that ends one of them early is an error in the other.
    """
    line, conf, setting = F.col(column), lines.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        # The setting is read while a frame is made, not when it runs.
        listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
        named = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
        parsed = lines.select(*columns, F.variant_get(listed, "$[0]", "variant").alias("_v"), named.isNotNull().alias("_whole"))
    finally:
        conf.set(setting, before)
    whole = F.col("_whole") & F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    return parsed.withColumn("_v", F.when(whole, F.col("_v"))).drop("_whole")


def parse_json_lines(lines: DataFrame, schema: T.StructType = PROFILES, column: str = "value") -> DataFrame:
    """Typed columns of ``schema`` plus ``value``, ``reason`` and ``status`` for landing."""
    valid = F.col("_v").isNotNull()
    return _one_object(lines, column, F.col(column).alias("value")).select(
        *[F.when(valid, _typed_field(F.col("_v"), f.name, f.dataType)).alias(f.name) for f in schema.fields],
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("malformed")).alias("reason"),
        F.when(valid, F.lit(landing.VALID)).otherwise(F.lit(landing.QUARANTINED)).alias("status"),
    )


def profiles(lines: DataFrame, column: str = "value") -> DataFrame:
    """Profiles (``id``, ``name``, ``age``) of the well-formed lines."""
    return parse_json_lines(lines, PROFILES, column).where(F.col("status") == landing.VALID).select(
        *PROFILES.fieldNames()
    )


def inferred_schema(lines: DataFrame, column: str = "value") -> str:
    """The schema the JSON objects themselves imply, as a DDL string.

    Inference is a distributed aggregate (``schema_of_variant_agg``) over all
    object lines; only the merged schema text reaches the driver.
    """
    objects = _one_object(lines, column).where("_v IS NOT NULL")
    ddl = objects.agg(F.schema_of_variant_agg("_v").alias("s")).first()["s"]
    return ddl


def read_with_inferred_schema(lines: DataFrame, column: str = "value") -> DataFrame:
    """Object lines as columns whose names and types are taken from the records."""
    ddl = inferred_schema(lines, column)
    if not ddl or not ddl.startswith("OBJECT<"):
        return lines.sparkSession.createDataFrame([], T.StructType([]))
    # Fields whose records disagree on a type come back as text, as JSON inference does.
    struct_ddl = "STRUCT<" + ddl[len("OBJECT<"):]
    struct_ddl = re.sub(r"(:\s*)VARIANT\b", r"\1STRING", struct_ddl)
    return (
        _one_object(lines, column)
        .where("_v IS NOT NULL")
        .select(F.try_variant_get("_v", "$", struct_ddl).alias("_r"))
        .select("_r.*")
    )


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files with the schema Spark infers from them (malformed lines land in ``_corrupt_record``)."""
    return spark.read.option("mode", "PERMISSIVE").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = PROFILES) -> DataFrame:
    """Read JSON Lines files with a declared schema, keeping each line's text for quarantine."""
    return parse_json_lines(spark.read.text(path), schema)


# Equivalent SQL (DuckDB, over ``profile_json``) ----------------------------------------------------

_PROFILES_SQL = """
objects AS (
    SELECT value FROM profile_json
    WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
profiles AS (
    SELECT
        CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS id,
        CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
        CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(value, '$.age') AS BIGINT) END AS age
    FROM objects)"""

PROFILES_SQL = f"WITH {_PROFILES_SQL} SELECT id, name, age FROM profiles"
ADULT_PROFILES_SQL = f"WITH {_PROFILES_SQL} SELECT id, name, age FROM profiles WHERE age > 19"
MEAN_PROFILE_AGE_SQL = f"WITH {_PROFILES_SQL} SELECT avg(age)::DOUBLE AS mean_age FROM profiles"
UPPER_NAMES_SQL = f"WITH {_PROFILES_SQL} SELECT id, name, upper(name) AS name_upper FROM profiles"
