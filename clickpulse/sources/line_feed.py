"""``linefeed``: a resumable stream source of UTF-8 lines from a spool folder.

Producers drop complete text files into a folder, named so that later files
sort after earlier ones (for example by timestamp).  The source's offset is a
position in that order, ``{"file": name, "pos": byte}``: every file named
before ``file`` is consumed, and ``file`` is consumed up to ``pos``.  Spark
checkpoints the offsets, so a restarted query continues exactly where the last
committed batch ended.

Each batch is split into byte ranges read in parallel.  A line belongs to the
range in which it starts (a range skips the tail of a line begun in the range
before it and reads past its own end to finish its last line), so every line
is read exactly once however the ranges fall.  Lines are split on ``\\n`` only;
other bytes, ``\\r`` included, are kept as they are.  Files are opened through
``pyarrow.fs``, so the spool may be local, HDFS or object storage.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

DEFAULT_SPLIT_BYTES = 32 << 20
_READ_AHEAD = 1 << 16


class ByteRange(InputPartition):
    """Lines starting in ``[start, end)`` of one file."""

    def __init__(self, path: str, start: int, end: int):
        self.path = path
        self.start = start
        self.end = end


def _filesystem(folder: str):
    from urllib.parse import urlparse

    from pyarrow import fs as pafs

    if folder.startswith("file:"):
        folder = urlparse(folder).path  # a local URI as Spark writes it: file:/path
    return pafs.FileSystem.from_uri(folder)


def _spool_files(folder: str) -> list[tuple[str, str, int]]:
    """(name, path, size) of the visible files in the spool, in name order."""
    from pyarrow import fs as pafs

    fs, base = _filesystem(folder)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    files = [
        (i.base_name, i.path, i.size)
        for i in infos
        if i.type == pafs.FileType.File and not i.base_name.startswith((".", "_"))
    ]
    return sorted(files)


def read_range(folder: str, part: ByteRange) -> list[str]:
    """The lines that start inside ``part``."""
    fs, _ = _filesystem(folder)
    with fs.open_input_file(part.path) as f:
        size = f.size()
        begin = part.start
        if begin > 0:
            f.seek(begin - 1)
            if f.read(1) != b"\n":
                # Skip the rest of a line that began in the previous range.
                while begin < size:
                    chunk = f.read(_READ_AHEAD)
                    if not chunk:
                        begin = size
                        break
                    nl = chunk.find(b"\n")
                    if nl >= 0:
                        begin += nl + 1
                        break
                    begin += len(chunk)
        if begin >= part.end:
            return []
        f.seek(begin)
        data = f.read(part.end - begin)
        if not data.endswith(b"\n"):
            # Finish the last line, which may run past the end of the range.
            tail = []
            while True:
                chunk = f.read(_READ_AHEAD)
                if not chunk:
                    break
                nl = chunk.find(b"\n")
                if nl >= 0:
                    tail.append(chunk[: nl + 1])
                    break
                tail.append(chunk)
            data += b"".join(tail)
    if data.endswith(b"\n"):
        data = data[:-1]
    return [line.decode("utf-8", errors="replace") for line in data.split(b"\n")]


class LineFeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.split_bytes = int(options.get("splitBytes", DEFAULT_SPLIT_BYTES))

    def initialOffset(self) -> dict:
        return {"file": "", "pos": 0, "files": 0}

    def latestOffset(self) -> dict:
        files = _spool_files(self.folder)
        if not files:
            return self.initialOffset()
        name, _, size = files[-1]
        return {"file": name, "pos": size, "files": len(files)}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        parts: list[ByteRange] = []
        files = _spool_files(self.folder)
        if sum(name <= start["file"] for name, _, _ in files) > start["files"]:
            raise ValueError(f"a file was added to {self.folder} whose name sorts before {start['file']}, "
                             "which was already read; give new files greater names")
        for name, path, size in files:
            if name < start["file"] or name > end["file"]:
                continue
            lo = start["pos"] if name == start["file"] else 0
            hi = end["pos"] if name == end["file"] else size
            for a in range(lo, hi, self.split_bytes):
                parts.append(ByteRange(path, a, min(a + self.split_bytes, hi)))
        return parts

    def read(self, partition: ByteRange) -> Iterator[tuple]:
        import pyarrow as pa

        lines = read_range(self.folder, partition)
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["value"])

    def commit(self, end: dict) -> None:
        pass


class LineFeedSource(DataSource):
    """Streams the lines of a spool folder (option ``path``; optional ``splitBytes``)."""

    @classmethod
    def name(cls) -> str:
        return "linefeed"

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema) -> LineFeedStreamReader:
        return LineFeedStreamReader(self.options)


def register_line_feed(spark: SparkSession) -> None:
    """Make ``spark.readStream.format("linefeed")`` available in the session.

    The source's code is pickled by value, so the Python processes that plan and
    read it need no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LineFeedSource)
