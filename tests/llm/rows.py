"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, hits int, score string, n_words string"
BLANK_WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Random words, a few of them very frequent, in lines of twelve."""
    pick = random.Random(seed)
    found = ["the" if pick.random() < 0.1 else f"w{pick.randrange(vocabulary)}é" for _ in range(words)]
    return "\n".join(" ".join(found[i : i + 12]) for i in range(0, words, 12))


def table(spark, rows):
    """Rows of ``(doc_id, text, lang, source)`` with columns whose names clash with results of operators."""
    return spark.createDataFrame([(*row, "x", 7, "y", "z") for row in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    """Null and empty texts, missing and repeated ids, blanks only, repeated rows and a long text."""
    long = prose(1, 6000)
    return [
        (1, prose(2, 80), "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \t\n ", "en", "b"),
        (None, prose(3, 60), "en", "b"), (5, prose(4, 70), "en", None), (5, prose(4, 70), "en", None),
        (6, long, "en", "c"), (7, "one", "en", "c"), (8, long + " end", "en", "d"), (None, None, "en", "d"),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(BLANK_WORD, text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
