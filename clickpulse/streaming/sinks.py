"""``foreachBatch`` sink that keeps every micro-batch as plain Parquet, and its readers.

``BatchSink`` writes a batch to ``<root>/batch_id=<n>``.  A batch that is
replayed after a failure replaces its own folder, so nothing counts twice.
Nothing is merged on writing: a batch holds only the keys it changed, and a
reader takes the newest total of every key (``read_totals``) or only the last
batch (``read_last``) with an ordinary Spark query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "batch_id="
_OWNER = "_query"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """The batches below ``root``, in order."""
    return sorted(int(name[len(_PREFIX):]) for name in _children(spark, root) if name.startswith(_PREFIX))


class BatchSink:
    """Writes each batch, changed by ``transform`` if given, to its own folder below ``root``."""

    def __init__(self, root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root
        self.transform = transform
        self._claimed = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._claim(batch.sparkSession)
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(self.path(batch_id))

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id}"

    def _claim(self, spark: SparkSession) -> None:
        """Refuse the output of a query with another checkpoint: its batches would be replaced, not continued."""
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self._claimed or not query:
            return
        owners = _children(spark, f"{self.root}/{_OWNER}")
        if owners and query not in owners:
            raise ValueError(f"{self.root} was written by a query with another checkpoint; "
                             "restart with that checkpoint, or give the new one a new output folder")
        if not owners:
            fs, path = _file_system(spark, f"{self.root}/{_OWNER}/{query}")
            fs.mkdirs(path)
        self._claimed = True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all batches below ``root`` with their ``batch_id``; none before the first batch."""
    if not batch_ids(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(root)


def read_last(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of the newest batch, for results that every batch states in full."""
    newest = max(batch_ids(spark, root), default=-1)
    return read_batches(spark, root, schema).where(F.col("batch_id") == newest).drop("batch_id")


def read_totals(spark: SparkSession, root: str, schema: str, total: str) -> DataFrame:
    """The newest ``total`` of every key (all other columns); running totals never fall, so it is the greatest one."""
    batches = read_batches(spark, root, schema).drop("batch_id")
    return batches.groupBy(*[c for c in batches.columns if c != total]).agg(F.max(total).alias(total))
