"""Stream jobs over several micro-batches, with restarts from the checkpoint and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.operators import ads
from clickpulse.plans import streams
from clickpulse.sources import ad_topic, landing, text
from clickpulse.sources.line_feed import register_line_feed
from clickpulse.streaming import ads as ad_streams
from clickpulse.streaming import runner, sinks
from clickpulse.streaming import words as word_streams

from .conftest import data_root, spark_rows

# Two micro-batches of ad clicks, made up for the tests: the second starts exactly at
# midnight and then brings two late clicks for the day before.
BATCH_1 = [
    "1709337588000,North,Alpha,100,1",
    "1709337591000,North,Alpha,101,1",
    "1709337592000,North,Alpha,100,2",
    "1709337599999,North,Alpha,102,3",
]
BATCH_2 = [
    "1709337600000,North,Alpha,100,1",
    "1709337595000,North,Alpha,103,4",
    "1709337596000,North,Alpha,104,4",
]
_TOPIC = pa.schema([
    ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
    ("kafka_timestamp", pa.timestamp("us", tz="UTC")), ("msg_key", pa.string()), ("msg_value", pa.string()),
])
_offset = [0]


def write_messages(folder, name, values):
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    base = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    offsets = list(range(_offset[0], _offset[0] + n))
    _offset[0] += n
    table = pa.table({
        "kafka_partition": pa.array([0] * n, pa.int32()),
        "kafka_offset": pa.array(offsets, pa.int64()),
        "kafka_timestamp": pa.array([base + dt.timedelta(seconds=o) for o in offsets], pa.timestamp("us", tz="UTC")),
        "msg_key": pa.array([None] * n, pa.string()),
        "msg_value": pa.array(values, pa.string()),
    }, schema=_TOPIC)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)  # distinct modification times keep the files in arrival order


def replay(spark, folder):
    return ad_topic.topic_dump_stream(spark, folder, max_files_per_trigger=1)


def run(query):
    runner.run_to_end(query, timeout_s=300)


def test_daily_top_ads_resume_and_rerank(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    run(ad_streams.daily_top_ads(replay(spark, src), out, ck, 3, runner.AVAILABLE_NOW))
    first = sorted((r.day, r.ad_id, r.click_count, r.rank) for r in ad_streams.read_daily_top_ads(spark, out).collect())
    assert first == [("2024-03-01", "1", 2, 1), ("2024-03-01", "2", 1, 2), ("2024-03-01", "3", 1, 3)]
    write_messages(src, "b2", BATCH_2)
    run(ad_streams.daily_top_ads(replay(spark, src), out, ck, 3, runner.AVAILABLE_NOW))
    after = sorted((r.day, r.ad_id, r.click_count, r.rank) for r in ad_streams.read_daily_top_ads(spark, out).collect())
    assert after == [("2024-03-01", "1", 2, 1), ("2024-03-01", "2", 1, 3), ("2024-03-01", "4", 2, 2),
                     ("2024-03-02", "1", 1, 1)]


WANT_COUNTS = [("2024-03-01", "1", 2), ("2024-03-01", "2", 1), ("2024-03-01", "3", 1), ("2024-03-01", "4", 2),
               ("2024-03-02", "1", 1)]


def test_running_counts_resume_without_recounting(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    run(ad_streams.running_ad_counts(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    write_messages(src, "b2", BATCH_2)
    run(ad_streams.running_ad_counts(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    got = sorted((r.day, r.ad_id, r.click_count) for r in ad_streams.read_running_ad_counts(spark, out).collect())
    assert got == WANT_COUNTS


def test_upsert_is_idempotent_on_batch_id(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    write_messages(src, "b2", BATCH_2)
    run(ad_streams.daily_counts_upsert(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    got = sorted((r.day, r.ad_id, r.click_count) for r in ad_streams.read_daily_counts(spark, out).collect())
    assert got == WANT_COUNTS
    # Replaying the last batch, as after a failure before the checkpoint commit, changes nothing.
    last = sinks.batch_ids(spark, out)[-1]
    batch = ads.with_day(ad_topic.ad_clicks(ad_topic.topic_dump(spark, os.path.join(src, "b2.parquet"))))
    sink = sinks.BatchSink(out, transform=lambda b: b.groupBy(*ad_streams.DAY_KEYS).count().withColumnRenamed("count", "click_count"))
    sink(batch, last)
    again = sorted((r.day, r.ad_id, r.click_count) for r in ad_streams.read_daily_counts(spark, out).collect())
    assert again == WANT_COUNTS


def test_landed_clicks_exactly_once_across_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1 + ["17093375x,North,Alpha,1,1", None])
    run(ad_streams.land_clicks(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    run(ad_streams.land_clicks(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    write_messages(src, "b2", BATCH_2)
    run(ad_streams.land_clicks(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    valid = landing.read_valid(
        spark, out, ad_streams.LANDED_CLICK_COLUMNS, ad_topic.parse_messages(replay(spark, src)).schema).collect()
    assert sorted(r.ts_ms for r in valid) == sorted(int(v.split(",")[0]) for v in BATCH_1 + BATCH_2)
    bad = landing.read_quarantine(spark, out, ["kafka_offset", "value"]).collect()
    assert sorted(r.reason for r in bad) == ["bad_timestamp", "null_value"]


def test_click_trend_windows(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    write_messages(src, "b2", BATCH_2)
    run(ad_streams.click_trend(replay(spark, src), out, ck, trigger=runner.AVAILABLE_NOW))
    rows = ad_streams.read_click_trend(spark, out).collect()
    assert len(rows) == 36
    start = dt.datetime(2024, 3, 1, 23, 59, 10)
    one = sorted((r.ad_id, r.bucket, r.click_count) for r in rows if r.window_start == start)
    assert one == [("1", "00:00", 1), ("1", "59:40", 1), ("1", "59:50", 1), ("2", "59:50", 1),
                   ("3", "59:50", 1), ("4", "59:50", 2)]
    batch = ads.ad_click_trend(ad_topic.ad_clicks(ad_topic.topic_dump(spark, src)))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, rows))


def test_clicks_count_only_if_they_arrive_within_the_limit(spark, tmp_path):
    # write_messages stamps arrivals in 2024-03-02 00:00 plus one second for each message so far.
    src = str(tmp_path / "in")
    start = _offset[0]
    arrival = 1709337600000 + start * 1000
    late, early = f"{arrival - 5001},North,Alpha,1,1", f"{arrival + 1000 - 5000},North,Alpha,1,1"
    write_messages(src, "b1", [late, early])
    write_messages(src, "b2", [f"{arrival + 7_200_000},North,Alpha,1,2", f"{arrival - 2000},North,Alpha,1,3"])
    for cut, files in ((1, "one"), (2, "both")):
        out, ck = str(tmp_path / f"out-{files}"), str(tmp_path / f"ck-{files}")
        stream = ad_topic.topic_dump_stream(spark, src, max_files_per_trigger=cut)
        run(ad_streams.watermarked_counts(stream, out, ck, "5 seconds", runner.AVAILABLE_NOW))
        got = sorted((r.ad_id, r.click_count) for r in ad_streams.read_watermarked_counts(spark, out).collect())
        assert got == [("1", 1), ("2", 1), ("3", 1)]


def _fail_after_commit(monkeypatch):
    """Let every write finish and then fail, as when a process dies before its checkpoint is written."""
    plain = sinks.BatchSink.__call__

    def crash(self, batch, batch_id):
        plain(self, batch, batch_id)
        raise RuntimeError("simulated crash")

    monkeypatch.setattr(sinks.BatchSink, "__call__", crash)


@pytest.mark.parametrize("job, read", [
    (ad_streams.running_ad_counts, ad_streams.read_running_ad_counts),
    (ad_streams.daily_top_ads, ad_streams.read_daily_top_ads),
    (ad_streams.daily_counts_upsert, ad_streams.read_daily_counts),
    (ad_streams.watermarked_counts, ad_streams.read_watermarked_counts),
])
def test_jobs_survive_a_crash_between_sink_and_checkpoint(spark, tmp_path, monkeypatch, job, read):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    with monkeypatch.context() as patch:
        _fail_after_commit(patch)
        with pytest.raises(Exception):
            run(job(replay(spark, src), out, ck, trigger=runner.AVAILABLE_NOW))
    write_messages(src, "b2", BATCH_2)
    run(job(replay(spark, src), out, ck, trigger=runner.AVAILABLE_NOW))
    got = sorted((r.day, r.ad_id, r.click_count) for r in read(spark, out).collect())
    # The ranking keeps three ads of a day: the fourth is the one with the last id among equals.
    assert got == (WANT_COUNTS if read != ad_streams.read_daily_top_ads else [row for row in WANT_COUNTS if row[1] != "3"])


def test_a_new_checkpoint_on_old_output_is_refused(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_messages(src, "b1", BATCH_1)
    run(ad_streams.daily_counts_upsert(replay(spark, src), out, str(tmp_path / "ck1"), runner.AVAILABLE_NOW))
    with pytest.raises(Exception, match="another checkpoint"):
        run(ad_streams.daily_counts_upsert(replay(spark, src), out, str(tmp_path / "ck2"), runner.AVAILABLE_NOW))


def test_batches_hold_only_what_they_changed(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    write_messages(src, "b2", ["1709341300000,North,Alpha,1,1"])
    run(ad_streams.click_trend(replay(spark, src), out, ck, trigger=runner.AVAILABLE_NOW))
    stored = sinks.read_batches(spark, out, "ad_id string, slot_ms bigint, click_count bigint").where("batch_id = 1")
    assert [tuple(r)[:3] for r in stored.collect()] == [("1", 1709341300000, 1)]


@pytest.mark.parametrize("window_on", ["event_time", "kafka_timestamp"])
def test_a_click_stamped_in_the_future_drops_no_others(spark, tmp_path, window_on):
    src = str(tmp_path / "in")
    start = 1709337600000 + _offset[0] * 1000
    days = 86_400_000
    write_messages(src, "b1", [f"{start + 3 * days},North,Alpha,1,9", f"{start},North,Alpha,1,1"])
    write_messages(src, "b2", [f"{start},North,Alpha,1,1", f"{start},North,Alpha,1,2"])
    write_messages(src, "b3", [f"{start + 3 * days},North,Alpha,1,9"])
    out, ck = str(tmp_path / "counts"), str(tmp_path / "counts-ck")
    run(ad_streams.watermarked_counts(replay(spark, src), out, ck, "10 seconds", runner.AVAILABLE_NOW))
    got = sorted((r.ad_id, r.click_count) for r in ad_streams.read_watermarked_counts(spark, out).collect())
    assert got == [("1", 2), ("2", 1), ("9", 2)]
    out, ck = str(tmp_path / "trend"), str(tmp_path / "trend-ck")
    run(ad_streams.click_trend(replay(spark, src), out, ck, window_on=window_on, lateness="10 seconds",
                               trigger=runner.AVAILABLE_NOW))
    got = ad_streams.read_click_trend(spark, out, 10, 10, window_on=window_on).groupBy("ad_id").agg(F.sum("click_count"))
    assert sorted(map(tuple, got.collect())) == [("1", 2), ("2", 1), ("9", 2)]


def test_billing_revokes_frequent_users_and_survives_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def bill():
        run(ad_streams.billable_clicks(replay(spark, src), out, ck, 2, runner.AVAILABLE_NOW))
        return sorted(tuple(r)[1:] for r in ad_streams.read_billable_clicks(spark, out, 2).collect())

    click = "1709337588000,North,Alpha,{},{}"
    write_messages(src, "b1", [click.format(7, 1), click.format(7, 1), click.format("", 1), click.format(8, 2)])
    assert bill() == [("1", 3, 0, 3), ("2", 1, 0, 1)]
    assert ad_streams.read_blocked_clicks(spark, out).collect() == []
    # The third click of user 7 blocks the first two, and messages delivered again change nothing.
    again = os.path.join(src, "b1.parquet")
    pq.write_table(pq.read_table(again), os.path.join(src, "b2.parquet"))
    write_messages(src, "b3", [click.format(7, 1)])
    assert bill() == bill() == [("1", 4, 3, 1), ("2", 1, 0, 1)]
    blocked = ad_streams.read_blocked_clicks(spark, out).collect()
    assert [tuple(r) for r in blocked] == [(dt.date(2024, 3, 1), "7", "1", 3)]


def test_periodic_trigger_picks_up_new_files(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_messages(src, "b1", BATCH_1)
    query = ad_streams.running_ad_counts(replay(spark, src), out, ck, runner.every(0.5))
    try:
        query.processAllAvailable()
        write_messages(src, "b2", BATCH_2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r.day, r.ad_id, r.click_count) for r in ad_streams.read_running_ad_counts(spark, out).collect())
    assert got == WANT_COUNTS


@pytest.mark.parametrize("job", [streams.running_ad_counts_stream, streams.running_word_count_stream,
                                 streams.socket_line_ingest, streams.stream_ingest_ad_clicks])
def test_tables_may_be_files_or_folders(spark, tmp_path, job):
    for name in ("ad_stream", "socket_lines"):
        table = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    from_file = job(spark, os.path.join(data_root(), "sf0.001"))
    assert spark_rows(job(spark, str(tmp_path))) == spark_rows(from_file)


def _lines_file(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"value": pa.array([v for v, _ in rows], pa.string()),
                      "arrival_ts": pa.array([t for _, t in rows], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)


T0 = dt.datetime(2024, 3, 14, 18, 0, 0, tzinfo=dt.timezone.utc)


def sec(s):
    return T0 + dt.timedelta(seconds=s)


def test_batch_word_counts_do_not_accumulate(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _lines_file(src, "a", [("a b", sec(0.5)), ("a", sec(2.9))])
    _lines_file(src, "b", [("a", sec(2.95)), ("b  c", sec(3.1))])
    lines = text.timed_lines_stream(spark, src, max_files_per_trigger=1)
    run(word_streams.batch_word_counts(lines, out, ck, 3, runner.AVAILABLE_NOW))
    got = sorted((r.batch_start.second, r.word, r["count"]) for r in word_streams.read_batch_word_counts(spark, out).collect())
    assert got == [(0, "a", 3), (0, "b", 1), (3, "", 1), (3, "b", 1), (3, "c", 1)]


def test_running_and_windowed_word_counts_resume(spark, tmp_path):
    src = str(tmp_path / "in")
    _lines_file(src, "a", [("x y", sec(1)), ("x", sec(3))])

    def lines():
        return text.timed_lines_stream(spark, src, max_files_per_trigger=1)

    run(word_streams.running_word_counts(lines(), str(tmp_path / "r"), str(tmp_path / "rc"), runner.AVAILABLE_NOW))
    run(word_streams.windowed_word_counts(lines(), str(tmp_path / "w"), str(tmp_path / "wc"), 4, 2, runner.AVAILABLE_NOW))
    _lines_file(src, "b", [("x", sec(5))])
    run(word_streams.running_word_counts(lines(), str(tmp_path / "r"), str(tmp_path / "rc"), runner.AVAILABLE_NOW))
    run(word_streams.windowed_word_counts(lines(), str(tmp_path / "w"), str(tmp_path / "wc"), 4, 2, runner.AVAILABLE_NOW))
    running = sorted(tuple(r) for r in word_streams.read_running_word_counts(spark, str(tmp_path / "r")).collect())
    assert running == [("x", 3), ("y", 1)]
    windowed = sorted((r.window_start.second, r.word, r["count"]) for r in word_streams.read_windowed_word_counts(spark, str(tmp_path / "w")).collect())
    assert windowed == [(0, "x", 2), (0, "y", 1), (2, "x", 2), (4, "x", 1), (58, "x", 1), (58, "y", 1)]


def test_line_feed_reads_every_line_once_across_ranges_and_restarts(spark, tmp_path):
    spool, out, ck = tmp_path / "spool", str(tmp_path / "out"), str(tmp_path / "ck")
    spool.mkdir()
    (spool / "001.txt").write_bytes("alpha\n\nbeta gamma\nδέλτα\n".encode())
    (spool / "002.txt").write_bytes(b"last line without newline\r")
    register_line_feed(spark)

    def ingest():
        source = spark.readStream.format("linefeed").option("path", str(spool)).option("splitBytes", 5).load()
        run(word_streams.land_lines(source, out, ck, runner.AVAILABLE_NOW, columns=("value",)))

    ingest()
    (spool / "003.txt").write_bytes("x\ny\n".encode())
    ingest()
    ingest()
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == sorted(["alpha", "", "beta gamma", "δέλτα", "last line without newline\r", "x", "y"])


def test_line_feed_refuses_a_file_that_sorts_before_those_read(spark, tmp_path):
    spool, out, ck = tmp_path / "spool", str(tmp_path / "out"), str(tmp_path / "ck")
    spool.mkdir()
    register_line_feed(spark)

    def ingest():
        source = spark.readStream.format("linefeed").option("path", str(spool)).load()
        run(word_streams.land_lines(source, out, ck, runner.AVAILABLE_NOW, columns=("value",)))

    (spool / "002.txt").write_text("b\n")
    ingest()
    (spool / "001.txt").write_text("a\n")
    (spool / "003.txt").write_text("c\n")
    with pytest.raises(Exception, match="sorts before"):
        ingest()


def test_running_counts_on_the_rocksdb_state_store(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        write_messages(src, "b1", BATCH_1)
        run(ad_streams.running_ad_counts(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
        write_messages(src, "b2", BATCH_2)
        run(ad_streams.running_ad_counts(replay(spark, src), out, ck, runner.AVAILABLE_NOW))
    finally:
        spark.conf.unset(key)
    got = sorted((r.day, r.ad_id, r.click_count) for r in ad_streams.read_running_ad_counts(spark, out).collect())
    assert got == WANT_COUNTS


def test_a_batch_written_again_replaces_itself(spark, tmp_path):
    out = str(tmp_path / "table")
    schema = "day string, ad_id string, click_count bigint"

    def write(rows, batch_id):
        sinks.BatchSink(out)(spark.createDataFrame(rows, schema), batch_id)

    def totals():
        return {tuple(r) for r in sinks.read_totals(spark, out, schema, "click_count").collect()}

    assert totals() == set() and sinks.read_last(spark, out, schema).collect() == []
    write([("d1", "1", 2), ("d1", "2", 1)], 0)
    write([("d2", "1", 5)], 1)
    for _ in range(2):
        write([("d1", "1", 12), (None, "1", 1)], 2)
    assert totals() == {("d1", "1", 12), ("d1", "2", 1), ("d2", "1", 5), (None, "1", 1)}
    assert sinks.batch_ids(spark, out) == [0, 1, 2]
    assert len(sinks.read_last(spark, out, schema).collect()) == 2
