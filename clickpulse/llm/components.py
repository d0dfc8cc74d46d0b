"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as a table in the session's shared folder and read it again.

    That cuts the lineage as ``checkpoint()`` does, in compressed columns.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``(node, component)``.

    ``links`` has two comparable columns, ``a`` and ``b``.  In turns, every node
    hands its larger and then its smaller neighbours to the smallest one, until
    all links lead to the smallest node of their component.  Only minima and
    links are shuffled, so a node with very many neighbours is no more work
    than its links.
    """
    links = stored(_distinct_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = _distinct_links(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(_distinct_links(
            links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
        ), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
