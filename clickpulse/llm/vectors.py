"""Vectors of whole numbers, and the comparison of some of them with all others block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickpulse.config import ship_package

# Vectors that one task holds at a time: queries, and rows that they are compared with.
QUERY_BLOCK = 16_384
ROW_BLOCK = 65_536
# Scores of larger components might not fit in 64 bits.
LARGEST = 1 << 26


def whole_vectors(embeddings: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` and the columns ``others`` of all rows with a usable ``embedding``.

    Each component x becomes ``floor(scale * x)``.  Rows without a vector, with a
    null, infinite or undefined component, or with one beyond ``LARGEST`` after
    scaling are left out.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Not-a-number is greater than any number, so the comparison drops it too.
    usable = F.forall("_scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return embeddings.select("vec_id", scaled.alias("_scaled"), *others).where(usable).select(
        "vec_id", F.transform("_scaled", lambda x: F.floor(x).cast("int")).alias("vector"), *others)


def matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy()[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    width = max(int(lengths.max(initial=0)), width or 0)
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    full = np.zeros((len(lengths), width), dtype=values.dtype)
    full[np.arange(width) < lengths[:, None]] = values
    return full


def exact_type(*vectors: np.ndarray) -> type:
    """The fastest number type in which inner products of these vectors are exact."""
    longest = max((float(np.square(v, dtype=np.float64).sum(axis=1).max(initial=0)) for v in vectors), default=0)
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64


def joined(parts: list[tuple], *names: str) -> pa.Table:
    """A table of 64-bit columns from parts that each hold one array for every name."""
    columns = [np.concatenate([part[at] for part in parts]) for at in range(len(names))]
    return pa.table([pa.array(column, pa.int64()) for column in columns], names=list(names))


def compare_in_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                      columns: str) -> DataFrame:
    """Let every query meet every row: ``compare(queries, rows)`` gets one block of each at a time.

    Blocks are dealt by a hash of ``vec_id``, so they are even.  Queries are few
    next to rows, so rows are cut finer: a copy of each query goes to each block
    of rows, and a row is copied only once there are more queries than one block
    holds.  ``columns`` is the DDL of the tables that ``compare`` returns.
    """
    spark = rows.sparkSession
    ship_package(spark)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    row_blocks = max(-(-rows.count() // ROW_BLOCK), 2 * spark.sparkContext.defaultParallelism)

    def dealt(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def each(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = queries.withColumn("_query_block", dealt(query_blocks)).withColumn("_row_block", each(row_blocks))
    right = rows.withColumn("_row_block", dealt(row_blocks)).withColumn("_query_block", each(query_blocks))
    keys = ["_query_block", "_row_block"]
    nothing = to_arrow_schema(StructType.fromDDL(columns)).empty_table()

    def run(asked: pa.Table, block: pa.Table) -> pa.Table:
        return compare(asked, block) if asked.num_rows and block.num_rows else nothing

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, columns)
