"""Session-level settings shared by jobs: the work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a lookup side is never broadcast; beyond it Spark plans a shuffle join.
DEFAULT_BROADCAST_ROWS = 200_000


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and lineage cuts all live below it, so
    on a cluster it must be a shared file system (HDFS, S3, ...).  When the
    session has none and runs in local mode, a fresh scratch folder is created
    and registered as the context's checkpoint folder; a cluster session
    without the setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return str(root).rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return str(registered).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for this cluster"
        )
    root = tempfile.mkdtemp(prefix="clickpulse-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app] = root
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    side turns out to be large; in that case the frame is returned unmarked and
    Spark plans a shuffle join (adaptive execution may still broadcast it).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``clickpulse`` importable in Python workers (UDFs, Python data sources).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which copies it to every executor, including ones that join
    later.  Installing the package on the cluster's Python makes this a no-op.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="clickpulse-pkg-"), "clickpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
