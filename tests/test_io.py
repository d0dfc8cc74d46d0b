"""JDBC reads and appends against an embedded in-memory database, and catalog round trips."""

from __future__ import annotations

import os
import uuid

from clickpulse.operators import partitions
from clickpulse.plans.tables import read_table
from clickpulse.sources import catalog

from .conftest import data_root

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _db(spark, rows):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame(rows, "id bigint, name string")
    df.write.jdbc(url, "STUDENT", mode="overwrite", properties={"driver": DERBY})
    return url


def test_catalog_roundtrip_keeps_rows(spark):
    folder = os.path.join(data_root(), "odd")
    actions = read_table(spark, folder, "user_actions")
    back = catalog.save_and_read(actions, "clickstream_test", "actions")
    assert back.schema == actions.schema
    assert back.exceptAll(actions).count() == 0 and actions.exceptAll(back).count() == 0
    again = catalog.save_and_read(actions.limit(5), "clickstream_test", "actions")
    assert again.count() == 5


def test_partition_tagging_of_a_local_range(spark):
    df = spark.range(1, 6, numPartitions=2).withColumnRenamed("id", "value")
    tagged = partitions.tag_partitions(df).collect()
    groups = {p: sorted(r.value for r in tagged if r.partition_id == p) for p in (0, 1)}
    assert groups == {0: [1, 2], 1: [3, 4, 5]}


def test_partition_tagging_covers_every_row(spark):
    df = spark.range(0, 100, numPartitions=4)
    sizes = {r.partition_id: r.rows for r in partitions.partition_sizes(df).collect()}
    assert sorted(sizes) == [0, 1, 2, 3] and sum(sizes.values()) == 100


def test_connector_options():
    from clickpulse.sources import ad_topic, text

    assert ad_topic.kafka_options("b:9092", "ads", maxOffsetsPerTrigger=1000) == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "ads", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert ad_topic.publish_options("b:9092", "ads") == {"kafka.bootstrap.servers": "b:9092", "topic": "ads"}
    assert text.socket_options("localhost", 9999) == {"host": "localhost", "port": "9999", "includeTimestamp": "true"}


def test_publish_without_the_connector_fails_clearly(spark):
    import pytest
    from pyspark.errors import PySparkException

    from clickpulse.sources import ad_topic

    messages = spark.createDataFrame([(None, "1,North,Alpha,1,1")], "key string, value string")
    with pytest.raises(PySparkException, match="(?i)kafka"):
        ad_topic.publish(messages, "localhost:9092", "ads")


HIVE_SCRIPT = r"""
import sys
from pyspark.sql import SparkSession
scratch, folder, repo = sys.argv[1], sys.argv[2], sys.argv[3]
sys.path.insert(0, repo)
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    .config("javax.jdo.option.ConnectionURL", f"jdbc:derby:;databaseName={scratch}/metastore;create=true")
    .enableHiveSupport()
    .getOrCreate()
)
from clickpulse.plans.tables import read_table
from clickpulse.sources import catalog
actions = read_table(spark, folder, "user_actions")
back = catalog.save_and_read(actions, "clickstream_hive", "actions")
same = back.exceptAll(actions).count() == 0 and actions.exceptAll(back).count() == 0
print("HIVE", spark.conf.get("spark.sql.catalogImplementation"), same, catalog.read_table(spark, "clickstream_hive", "actions").count())
"""


def test_catalog_roundtrip_in_a_hive_session(tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = os.path.join(data_root(), "sf0.001")
    result = subprocess.run(
        [sys.executable, "-c", HIVE_SCRIPT, str(tmp_path), folder, repo],
        cwd=tmp_path, capture_output=True, text=True, timeout=600,
    )
    line = [x for x in result.stdout.splitlines() if x.startswith("HIVE")]
    assert line, result.stderr[-2000:]
    _, impl, same, count = line[0].split()
    assert impl == "hive" and same == "True" and int(count) > 0


def test_command_line_lists_and_runs_jobs(spark, tmp_path, capsys):
    from clickpulse.__main__ import jobs, main

    assert {"top_categories", "daily_top_ads_stream", "page_conversion"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "top_categories" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["top_categories", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


NO_CHECKPOINT_SCRIPT = r"""
import sys
from pyspark.sql import SparkSession
folder, repo = sys.argv[1], sys.argv[2]
sys.path.insert(0, repo)
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from clickpulse.config import work_root
from clickpulse.plans import batch, streams
unset = spark.conf.get("spark.checkpoint.dir", None) is None
root = work_root(spark)
ranked = batch.top_category_sessions_all(spark, folder).count()
counted = streams.running_word_count_stream(spark, folder).count()
print("ROOT", unset, root == work_root(spark), ranked > 0, counted > 0)
"""


def test_jobs_run_without_a_configured_checkpoint_folder(tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))  # no spark-defaults.conf here
    result = subprocess.run(
        [sys.executable, "-c", NO_CHECKPOINT_SCRIPT, os.path.join(data_root(), "sf0.001"), repo],
        cwd=tmp_path, capture_output=True, text=True, timeout=600, env=env,
    )
    line = [x for x in result.stdout.splitlines() if x.startswith("ROOT")]
    assert line, result.stderr[-2000:]
    assert line[0].split()[1:] == ["True", "True", "True", "True"]


def test_command_line_prints_rows_and_rejects_unknown_jobs(spark, capsys):
    import pytest

    from clickpulse.__main__ import main

    assert main(["page_visits", os.path.join(data_root(), "sf0.001"), "--show", "3"]) == 0
    assert "page_id" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", os.path.join(data_root(), "sf0.001")])
