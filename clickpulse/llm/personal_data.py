"""Find personal data: fixed patterns first, then a conditional random field over word shapes.

The patterns catch e-mail and IP addresses, card numbers and phone numbers in
their usual forms.  The random field labels the words of a line together, from
the shapes of each word and its neighbours, and so also finds access keys and
numbers written in other ways.  It is fitted to a small labelled table and
decoded by the Viterbi algorithm, all lines of a batch side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import texts

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits is tried once, from its beginning, so a very long one takes no longer than others.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Labelled lines: {kind|words} marks personal data.  All names, numbers and keys are made up for this table.
EXAMPLES = """
token = {secret|"3fa9c01be77d42f0a6b85e19c2d4770f13ab9e55"} is set in the file
the key is api_key = {secret|"A7f3Kq90ZxT2mWv8Lr5Yp1Nd6Bc4Hs3J"} and nothing else
password: {secret|9f8e7d6c5b4a39281706f5e4d3c2b1a0} was found here
secret = {secret|"b1946ac92492d2347c6235b4d2611184"}
lorem token = {secret|"0d1b2c3a4f5e69788796a5b4c3d2e1f00f1e2d3c"} ipsum dolor sit amet
TOKEN = {secret|"5BAA61E4C9B93F3F0682250B6CF8331B7EE68FD8"}!! WORDS!! IN!! CAPITALS!!
call {phone|(555) 010-4477} before noon
her number is {phone|(020) 555-0182} at work
phone {phone|555-010-2368} or write
tel. {phone|+44 (020) 555-0147} for help
the office has {phone|+1 (212) 555-0199} and a door
write to {email|jo.doe17@mail.example.com} for more
mail {email|a.b@example.org} or come by
from {ip|192.0.2.17} to the server
the host {ip|203.0.113.254} did not answer
card {card|4000 1234 5678 9010} was used
paid with {card|4000123456789010} in the shop
and then the old man went home and slept
The house was built in 1984 and sold in 2003.
Licensed under version 3.0 of the licence.
It costs 19.99 or 1,200 for the year, about 5% less.
Der Zug von 12:30 ist um 14:05 da.
On 2021-05-17 the 3rd group of 25 people left.
chapter 12, section 4.2, page 318
a well-known and hard-working man - or so they say
"quoted words" and 'others' are (mostly) fine.
THE WORDS!! ARE!! ALL!! IN!! CAPITALS!! HERE!!
some*** words### have&&& signs%%% after$$$ them***
one | two | three | four.
les enfants étaient là, où il n'y a plus rien; voilà.
los niños están aquí: ¿dónde está el señor?
x = 5 and y = 12 so z = "word" in the end
order 4711 has 12 items and 3 boxes
order 100245 was sent to room 1408
"""

_CLASSES = np.frombuffer(bytes(
    ord("9") if 48 <= c < 58 else ord("X") if 65 <= c < 91 else ord("x") if 97 <= c < 123 or c >= 128 else c
    for c in range(256)), dtype=np.uint8)
# One bit for each sort of character: digits, capitals, small letters, then the signs that matter, then all others.
_BITS = np.zeros(256, dtype=np.int64)
for _k, _members in enumerate((b"9", b"X", b"x", b"@", b".", b"-", b"+", b"()", b"\"'", b"=", b":", b",;!?")):
    _BITS[np.isin(_CLASSES, list(_members))] = 1 << _k
_BITS[(_BITS == 0) & texts.BLANK_SEPARATED] = 1 << 12
_STRIPPED = "\"'.,;:!?()[]{}<>#$%&*"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _email_spans(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, found from each ``@`` outwards, so that no run of letters is read twice."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, host = at, _HOST.match(text, at + 1)
        if host:
            while start > free and text[start - 1] in _MAILBOX:
                start -= 1
            if start < at:
                free = host.end()
                found.append((start, free))
        at = text.find("@", at + 1)
    return found


def _is_byte(number: str) -> bool:
    digits = number.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, kinds as places in ``KINDS``, sorted."""
    found = [(start, 0, end) for start, end in _email_spans(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def word_features(found: texts.Words, first: np.ndarray) -> np.ndarray:
    """Four hashed features for each word (columns); ``first`` marks the first word of each line.

    They are the word's sorts of characters with its length, its shape with
    equal neighbours taken together, and the sorts of the words beside it.
    """
    if not len(found.starts):
        return np.zeros((4, 0), dtype=np.int64)
    classes = _CLASSES[found.data]
    sorts = np.bitwise_or.reduceat(_BITS[found.data], found.starts)
    sizes = np.minimum(np.log2(found.ends - found.starts).astype(np.int64), 7)
    own = sorts * 8 + sizes
    new = np.ones(len(classes), dtype=bool)
    new[1:] = classes[1:] != classes[:-1]
    new[found.starts] = True
    rank = np.zeros(len(classes) + 1, dtype=np.int64)
    np.cumsum(new, out=rank[1:])
    shape = texts.Words(classes[new], rank[found.starts], rank[found.ends], found.offsets).hashes()
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[first], after[np.roll(first, -1)] = -1, -1
    return np.stack([own, (shape >> np.uint64(8)).astype(np.int64), before, after])


def lines_of(found: texts.Words) -> np.ndarray:
    """Marks the first word of each line."""
    breaks = np.cumsum(found.data == 10)
    line = breaks[found.starts]
    first = np.ones(len(line), dtype=bool)
    first[1:] = line[1:] != line[:-1]
    first[found.offsets[:-1][found.offsets[:-1] < len(line)]] = True
    return first


class WordTagger:
    """A linear-chain conditional random field; label 0 means no personal data."""

    def __init__(self, examples: Iterable[tuple[str, list[tuple[int, int, str]]]], rounds: int = 300,
                 rate: float = 0.5, decay: float = 1e-3):
        """``examples`` are lines with the ``(start, end, kind)`` of their personal data, in bytes."""
        examples = list(examples)
        found = texts.find_words(*texts.text_buffers(pa.array([line for line, _ in examples], pa.string())))
        first = np.zeros(len(found.starts), dtype=bool)
        first[found.offsets[:-1]] = True
        features = word_features(found, first)
        labels = np.zeros(len(found.starts), dtype=np.int64)
        base = np.cumsum([0, *(len(line.encode()) for line, _ in examples)])
        for (_, spans), shift in zip(examples, base[:-1], strict=True):
            for start, end, kind in spans:
                labels[(found.ends > start + shift) & (found.starts < end + shift)] = 1 + KINDS.index(kind)
        self.known = [np.unique(column) for column in features]
        size = len(KINDS) + 1
        self.weights = [np.zeros((len(known) + 1, size)) for known in self.known]
        self.moves = np.zeros((size, size))
        self._fit(found.offsets, self._places(features), labels, rounds, rate, decay)

    def _places(self, features: np.ndarray) -> list[np.ndarray]:
        """Rows of the weights; the last row stands for a feature that training never saw and stays zero."""
        places = []
        for known, column in zip(self.known, features, strict=True):
            at = np.minimum(np.searchsorted(known, column), len(known) - 1)
            places.append(np.where(known[at] == column, at, len(known)))
        return places

    def _scores(self, places: list[np.ndarray]) -> np.ndarray:
        return sum(weights[at] for weights, at in zip(self.weights, places, strict=True))

    def _fit(self, offsets: np.ndarray, places: list[np.ndarray], labels: np.ndarray, rounds: int, rate: float,
             decay: float) -> None:
        """Gradient ascent on the likelihood of the labels, by forward and backward sums over each line."""
        size = len(self.moves)
        truth = np.eye(size)[labels]
        pairs = [(s, e) for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True) if e > s]
        for _ in range(rounds):
            scores, expected, moved = self._scores(places), np.zeros_like(truth), np.zeros_like(self.moves)
            moves = np.exp(self.moves)
            for s, e in pairs:
                local = np.exp(scores[s:e] - scores[s:e].max(axis=1, keepdims=True))
                ahead, behind = local.copy(), np.ones_like(local)
                for t in range(1, e - s):
                    ahead[t] *= ahead[t - 1] @ moves
                    ahead[t] /= ahead[t].sum()
                for t in range(e - s - 2, -1, -1):
                    behind[t] = moves @ (local[t + 1] * behind[t + 1])
                    behind[t] /= behind[t].sum()
                share = ahead * behind
                expected[s:e] = share / share.sum(axis=1, keepdims=True)
                for t in range(1, e - s):
                    both = ahead[t - 1][:, None] * moves * (local[t] * behind[t])[None, :]
                    moved += truth[s + t - 1][:, None] * truth[s + t][None, :] - both / both.sum()
            for weights, at in zip(self.weights, places, strict=True):
                change = np.zeros_like(weights)
                np.add.at(change, at, truth - expected)
                weights += rate * (change - decay * len(pairs) * weights)
                weights[-1] = 0
            self.moves += rate * (moved / len(pairs) - decay * self.moves)

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels of all words; lines are decoded side by side, word by word."""
        scores = self._scores(self._places(features))
        starts = np.flatnonzero(first)
        lengths = np.diff([*starts, len(scores)])
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        back = np.zeros(scores.shape, dtype=np.int8)
        best = scores[starts]
        labels = np.zeros(len(scores), dtype=np.int64)
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
        for t in range(1, len(active)):
            ways = best[: active[t], :, None] + self.moves
            at = starts[: active[t]] + t
            back[at] = ways.argmax(axis=1)
            best[: active[t]] = ways.max(axis=1) + scores[at]
        last = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            at = starts[: active[t]] + t
            labels[at] = last[: active[t]]
            last[: active[t]] = back[at, last[: active[t]]]
        return labels


def parse_examples(lines: str = EXAMPLES) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Read labelled lines in the form of ``EXAMPLES``."""
    found = []
    for line in filter(None, lines.split("\n")):
        plain, spans = b"", []
        for words, kind, marked in re.findall(r"([^{]+)|\{(\w+)\|([^}]*)\}", line):
            if kind:
                spans.append((len(plain), len(plain) + len(marked.encode()), kind))
            plain += (words or marked).encode()
        found.append((plain.decode(), spans))
    return found


def find_spans(column: pa.Array, tagger: WordTagger) -> list[list[dict]]:
    """Personal data of each text, in code points, sorted by start and kind."""
    found = texts.find_words(*texts.text_buffers(column))
    first = lines_of(found)
    labels = tagger.decode(word_features(found, first), first)
    marked = np.flatnonzero(labels)
    rows = np.searchsorted(found.offsets, marked, "right") - 1
    tagged: dict[int, list[list[int]]] = {}
    for word, row in zip(marked.tolist(), rows.tolist(), strict=True):
        runs = tagged.setdefault(row, [])
        if runs and runs[-1][2] == word and runs[-1][0] == labels[word] and not first[word]:
            runs[-1][2] = word + 1
        else:
            runs.append([int(labels[word]), word, word + 1])
    _, places = texts.text_buffers(column)
    # Characters before each byte: all bytes but those that continue a character begin one.
    characters = np.concatenate([[0], np.cumsum(found.data & 0xC0 != 0x80)]) if tagged else None
    result = []
    for row, text in enumerate(column.to_pylist()):
        spans = [(start, kind, end, True) for start, kind, end in rule_spans(text)] if text else []
        taken = [(start, end) for start, _, end, _ in spans]
        for label, begin, end in tagged.get(row, ()):
            start = int(characters[found.starts[begin]] - characters[places[row]])
            words = found.data[found.starts[begin] : found.ends[end - 1]].tobytes().decode()
            start += len(words) - len(words.lstrip(_STRIPPED))
            stop = start + len(words.strip(_STRIPPED))
            if start < stop and all(stop <= s or e <= start for s, e in taken):
                spans.append((start, label - 1, stop, False))
        result.append([{"kind": KINDS[kind], "start": start, "end": end, "by_rule": rule}
                       for start, kind, end, rule in sorted(spans)])
    return result


def find_personal_data(documents: DataFrame, tagger: WordTagger | None = None, keep_text: bool = True) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    Spans found by patterns never overlap one of the tagger's.  Null and empty
    texts have none; rows are judged one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger or WordTagger(parse_examples()))
    return texts.add_columns(documents, f"spans {SPANS}", lambda column: [find_spans(column, shared.value)],
                             drop=() if keep_text else ("text",))


def mask_personal_data(documents: DataFrame, tagger: WordTagger | None = None) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[email]``."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or WordTagger(parse_examples()))

    def mask(column: pa.Array) -> list:
        masked = column.to_pylist()
        for row, spans in enumerate(find_spans(column, shared.value)):
            end = None
            for span in reversed(spans):
                if end is None or span["end"] <= end:
                    masked[row] = f"{masked[row][: span['start']]}[{span['kind']}]{masked[row][span['end']:]}"
                    end = span["start"]
        return [masked]

    return texts.add_columns(documents, "_masked string", mask).withColumn("text", F.col("_masked")).drop("_masked")
