"""Top-k helpers.

``top_per_group`` numbers rows inside each group with ``row_number`` and keeps
the first k; Spark plans this as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it, so no group ever sends more than k rows per
input partition across the network.  ``top_per_group_with_ties`` does the same
with ``rank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` and keep the first ``k``.

    ``order`` must be a total order inside a group (end it with a unique key) so the
    result is deterministic.  ``k=None`` keeps every row.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def top_per_group_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep rows whose ``rank`` (1 + rows strictly ahead) is at most ``k``; ties are kept."""
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row 1, 2, ... within its group in ``order``, with no limit, at any group size.

    A window per group would sort a whole group in one task.  Instead the rows
    are range-partitioned on (group, order), which splits a large group across
    many tasks, and checkpointed so partition contents stay fixed.  Each
    partition's rows of a group are consecutive, so a row's number is the count
    of the group's rows in earlier partitions plus its place in its own.  Only
    the per-(partition, group) row counts, at most partitions + groups rows, are
    combined and broadcast back.

    ``order`` must be a total order within a group.  Lineage is cut with
    ``checkpoint()``, so the session needs a checkpoint folder.
    """
    from clickpulse.config import bounded_broadcast, work_root

    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    ordered = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    stats = ordered.groupBy("_pid", *group_cols).agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
        "_first_row",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per (partition, group): at most partitions + groups rows, independent of the row count;
    # with very many groups the size check falls back to a shuffle join.
    # Group keys match null-safely, so a NULL group is numbered like any other.
    cond = [F.col("_pid") == F.col("_o_pid")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(group_cols)
    ]
    numbered = ordered.join(bounded_broadcast(offsets), cond, "inner")
    return numbered.withColumn(rank_col, F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).drop("_pid", "_row", "_first_row", "_offset", "_o_pid", *[f"_o_{i}" for i in range(len(group_cols))])
