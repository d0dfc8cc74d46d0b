"""Row numbering within groups, including a group far larger than the others."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators.ranking import number_within_groups, top_per_group


def test_numbering_spreads_a_hot_group_and_matches_a_window(spark):
    # Group "hot" holds most rows and spans many range partitions; ties on n are broken by id.
    rows = [("hot", i, i % 7) for i in range(3000)] + [("cold", i, i % 3) for i in range(20)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "g string, id bigint, n bigint")
    order = [F.col("n").desc(), F.col("id").asc()]
    got = number_within_groups(df, ["g"], order, partitions=16)
    assert got.select(F.spark_partition_id()).distinct().count() > 4
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "id", "n", "rank").collect()), key=repr) == sorted(
        map(tuple, want.select("g", "id", "n", "rank").collect()), key=repr
    )


def test_top_per_group_keeps_k(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "g string, v bigint")
    got = top_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.v, r.rank) for r in got) == [("a", 7, 3), ("a", 8, 2), ("a", 9, 1), ("b", 1, 1)]
