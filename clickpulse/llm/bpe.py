"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid encoding, so it is enough
to remember the last token of each.  A token can follow another one when the
merge rules, applied to the bytes of both, give back these two tokens.  Bytes
appended to a string leave all earlier entries as they are, and an edit only
needs new entries from the edited place to where the old ones hold again.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickpulse.llm import texts

# The published split pattern of the byte-level vocabularies: pieces of text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Encoded pieces that a worker remembers, in each of two generations.
REMEMBERED = 200_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file; the default one lies in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Recent(dict):
    """A dictionary of the most recently used entries, computed when missing."""

    def __init__(self, compute, size: int = REMEMBERED):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairEncoder:
    """Encode and decode with the tokens of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.prepare()

    def __getstate__(self):
        return self.ranks, self.pattern

    def __setstate__(self, state):
        self.__init__(*state)

    def prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.halves = Recent(self._halves, len(self.tokens))
        self.follows = Recent(self._follows, 5 * REMEMBERED)
        self.pieces = Recent(lambda piece: np.array(self.encode_piece(piece.encode()), dtype="<u4").tobytes())

    def merge(self, data: bytes, least: int = 1) -> list[int]:
        """The encoding by its definition: join the neighbours of lowest rank until none can be joined.

        It stops early when ``least`` tokens are left.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in
                           enumerate(zip(parts[:-1], parts[1:], strict=True)))
            if rank == len(self.tokens):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> list[int] | None:
        """The two tokens that make a token in its last merge; None if merging its bytes never gives it."""
        halves = self.merge(self.tokens[token], 2)
        return halves if len(halves) == 2 else None

    def _follows(self, pair: int) -> bool:
        """Whether a token may come after another one (-1: at the beginning).

        Merges happen in the order of their ranks.  So the merges of both tokens
        are undone from the last one on, and at each step the neighbours at the
        border must not have a merge of their own that comes first.
        """
        before, token = divmod(pair, len(self.tokens))
        if len(self.tokens[token]) > 1 and self.halves[token] is None:
            return False
        if before < 0:
            return True
        left_until = right_until = len(self.tokens)
        while True:
            joined = self.ranks.get(self.tokens[before] + self.tokens[token])
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            if before > token and len(self.tokens[before]) > 1:
                left_until, before = before, self.halves[before][1]
            elif len(self.tokens[token]) > 1:
                right_until, token = token, self.halves[token][0]
            elif len(self.tokens[before]) > 1:
                left_until, before = before, self.halves[before][1]
            else:
                return True

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """For each prefix of ``data`` the last token of its encoding; entry 0 stands for the empty prefix.

        ``known`` holds the entries of a prefix that was encoded before.
        """
        last = list(known or [-1])
        ranks, follows, size = self.ranks, self.follows, len(self.tokens)
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while (token := ranks.get(data[start:end])) is None or not follows[last[start] * size + token]:
                start -= 1
            last.append(token)
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` and renew only the entries that the change affects."""
        changed = data[:start] + new + data[end:]
        renewed, shift, same = last[: start + 1], len(new) - (end - start), 0
        while len(renewed) <= len(changed):
            place = len(renewed)
            renewed = self.last_tokens(changed[:place], renewed)
            old = place - shift
            same = same + 1 if old > end and last[old] == renewed[place] else 0
            if same >= self.longest:
                return changed, renewed + last[old + 1 :]
        return changed, renewed

    def trace(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return found[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.trace(self.last_tokens(piece))

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        known = self.pieces
        return b"".join([known[piece] for piece in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int] | None = None, keep_text: bool = True,
                     decode: bool = True) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``decoded`` to documents with a ``text`` column.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the
    layout of training files; ``decoded`` holds the bytes that these ids decode
    to, and is left out without ``decode``.  Null and empty texts have no tokens; repeated rows get equal tokens.
    The vocabulary is broadcast: a fixed file, whatever the size of the corpus.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks or read_ranks()))

    def compute(column: pa.Array) -> list:
        own = encoder.value
        ids = [own.encode(text) if text else b"" for text in column.to_pylist()]
        found = [[len(each) // 4 for each in ids], ids]
        return [*found, [own.decode(each) for each in ids]] if decode else found

    return texts.add_columns(documents, "n_tokens bigint, token_ids binary" + ", decoded binary" * decode, compute,
                             drop=() if keep_text else ("text",))
