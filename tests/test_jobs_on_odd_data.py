"""Every batch and stream job runs over the odd data set (nulls, repeated rows and keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from clickpulse.plans import batch, streams

from .conftest import data_root


def _jobs(module):
    return sorted(
        name for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


@pytest.mark.parametrize("name", _jobs(batch) + _jobs(streams))
def test_job_runs_on_odd_rows(spark, name):
    job = getattr(batch, name, None) or getattr(streams, name)
    df = job(spark, os.path.join(data_root(), "odd"))
    rows = df.collect()
    assert isinstance(rows, list)
    assert len(df.columns) == len(set(df.columns))
