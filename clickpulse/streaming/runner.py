"""Starting stream queries with a chosen trigger and running replays to completion."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def every(seconds: float) -> dict:
    """A periodic processing-time trigger."""
    return {"processingTime": f"{seconds} seconds"}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict, name: str | None = None,
          path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder and trigger."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has consumed its input, surfacing its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
