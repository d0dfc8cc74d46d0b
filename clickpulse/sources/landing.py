"""Land parsed rows and their rejects in one pass.

Each parser yields a frame with a ``status`` column (``valid`` or
``quarantined``).  Landing writes it once, partitioned by status, so the typed
table and the quarantine are produced by a single scan of the raw input; the
two partitions are then read back as separate tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VALID = "valid"
QUARANTINED = "quarantined"


def land(parsed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a parsed frame (typed columns, raw columns, ``reason``, ``status``) under ``path``."""
    parsed.write.mode(mode).partitionBy("status").parquet(path)


def read_valid(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType) -> DataFrame:
    """The typed table of a landing with the parsed frame's ``schema``: valid rows with their typed columns."""
    return spark.read.schema(schema).parquet(path).where(F.col("status") == VALID).select(*columns)


def read_quarantine(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rejected inputs of a landing with the reason each one failed."""
    return (
        spark.read.parquet(path).where(F.col("status") == QUARANTINED).select(*columns, "reason")
    )
