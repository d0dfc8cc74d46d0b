"""Jobs whose result SQL cannot state, checked by brute force or round trips on the test tables."""

from __future__ import annotations

import json
import os
from collections import Counter

from clickpulse.plans import batch, streams
from clickpulse.plans.tables import read_table
from clickpulse.sources import profiles

from .conftest import data_root


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_preview_rows_come_from_the_profiles(spark):
    folder = _folder()
    shown = [tuple(r) for r in batch.batch_preview(spark, folder).collect()]
    every = Counter(tuple(r) for r in profiles.profiles(read_table(spark, folder, "profile_json")).collect())
    assert len(shown) == 20
    assert not Counter(shown) - every


def test_stream_preview_keeps_at_most_ten_lines_per_batch(spark):
    folder = _folder()
    kept = [(r.value, r.arrival_ts) for r in streams.stream_console_preview(spark, folder).collect()]
    lines = Counter((r.value, r.arrival_ts) for r in read_table(spark, folder, "socket_lines").collect())
    # The table is one file, so the replay is one micro-batch and keeps its first ten lines.
    assert len(kept) == 10
    assert not Counter(kept) - lines


def test_upper_case_names_match_python(spark):
    rows = batch.sql_upper_function(spark, _folder()).collect()
    assert rows and all(r.name_upper == (r.name.upper() if r.name is not None else None) for r in rows)


def test_inferred_columns_agree_with_the_raw_records(spark):
    folder = _folder()
    inferred = batch.infer_profile_json_schema(spark, folder)
    assert {"id", "name", "age"} <= set(inferred.columns)
    raw = []
    for r in read_table(spark, folder, "profile_json").collect():
        try:
            obj = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(obj, dict):
            raw.append((obj.get("id"), obj.get("name")))
    got = Counter((r.id, r.name) for r in inferred.collect())
    assert got == Counter(raw)
