"""Whole texts as flat numpy arrays: words, their hashes and n-gram hashes for a batch of documents.

Arrow hands a column of strings to Python as one byte buffer.  The functions
here find the words of all its texts at once, so the cost per word is a few
array operations and no Python object is made for a word.  Words are runs of
bytes outside a set of ASCII separators, which is exact for UTF-8 because no
byte of a longer character is an ASCII byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickpulse.config import ship_package

# Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
# Texts are handled in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over the whole range (the finaliser of splitmix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, length: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < length:
        size = max(length, PIECE_BYTES)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size == PIECE_BYTES:
            _POWERS[int(base)] = known
    return known[:length]


@dataclass
class Words:
    """The words of a run of texts; word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets[d]:offsets[d + 1]`` are the words of text ``d``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers(_MULTIPLIER, len(self.data)), out=sums[1:])
        own = sums[self.ends] - sums[self.starts]
        own *= _powers(_INVERSE, len(self.data) + 1)[self.starts]
        return mix(own)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each one begins (one more offset than texts); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[places[0] : places[-1]], places - places[0]


def separator_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


BLANK_SEPARATED = separator_table(BLANKS)


def find_words(data: np.ndarray, places: np.ndarray, inside: np.ndarray = BLANK_SEPARATED) -> Words:
    """Split texts into runs of bytes that ``inside`` allows; no run crosses the end of a text."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    begins = word[1:-1] & ~word[:-2]
    closes = word[1:-1] & ~word[2:]
    full = places[:-1] < places[1:]
    first, last = places[:-1][full], places[1:][full] - 1
    begins[first] = word[first + 1]
    closes[last] = word[last + 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, places))


def pieces(batches: Iterable[pa.RecordBatch], column: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``piece_bytes`` of text, whatever the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        piece = text_buffers(batch.column(column))[1][1:] // piece_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, built by doubling; ``max(0, len - n + 1)`` values."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    power, width, done, result = words, 1, 0, None
    while True:
        if n & width:
            if result is None:
                result = power
            else:
                keep = len(words) - (done + width) + 1
                result = result[:keep] * np.uint64(pow(int(_MULTIPLIER), width, 1 << 64)) + power[done : done + keep]
            done += width
        if done == n:
            return mix(result)
        keep = len(power) - width
        power = power[:keep] * np.uint64(pow(int(_MULTIPLIER), width, 1 << 64)) + power[width : width + keep]
        width *= 2


def add_columns(documents: DataFrame, columns: str, compute: Callable[..., list], drop: Sequence[str] = (),
                reads: Sequence[str] = ("text",)) -> DataFrame:
    """Add columns that ``compute`` derives from each document's ``text``.

    ``columns`` is their DDL.  ``compute`` gets the columns named in ``reads``
    for about ``PIECE_BYTES`` of text and returns one array for each new column.
    Rows stay where they are; an input column with the name of a new one is
    replaced, those in ``drop`` are left out of the result.
    """
    ship_package(documents.sparkSession)
    added = StructType.fromDDL(columns)
    gone = {name.lower() for name in (*added.fieldNames(), *drop)} - {name.lower() for name in reads}
    documents = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() not in gone])
    kept = [c for c in documents.columns if c not in drop and c not in added.fieldNames()]
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            made = _arrays(compute(*[piece.column(c) for c in reads]), types)
            yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in kept], *made], [*kept, *types.names])

    return documents.mapInArrow(run, StructType([documents.schema[c] for c in kept] + added.fields))


def rows_from_texts(documents: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list],
                    piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """New rows made from documents: ``compute`` turns about ``piece_bytes`` of text into equally long arrays."""
    ship_package(documents.sparkSession)
    made = StructType.fromDDL(columns)
    types = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", piece_bytes):
            yield pa.RecordBatch.from_arrays(_arrays(compute(piece), types), types.names)

    return documents.mapInArrow(run, made)


def _arrays(values: list, types: pa.Schema) -> list[pa.Array]:
    return [own.cast(kind) if isinstance(own, pa.Array) else pa.array(own, kind)
            for own, kind in zip(values, types.types, strict=True)]
