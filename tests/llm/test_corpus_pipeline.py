"""The corpus pipeline, stage by stage, on a small folder of made-up documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

import corpus_pipeline
from clickpulse.llm import bpe

from .rows import prose, words

NOTICE = "This site and the pages below it use cookies to keep you signed in"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _page(seed: int, size: int = 90) -> str:
    """Prose with enough stop words, no repeated window and lines of its own."""
    own = words(prose(seed, size, 5000))
    return "\n".join(" ".join(["the", *own[at : at + 8], "and"]) for at in range(0, size, 8))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    item = " ".join(words(prose(900, 40, 5000)))
    rows = [(n, f"{_page(n)}\n{NOTICE}" if n < 12 else _page(n), "en", f"site{n}") for n in range(20)]
    rows += [(30, _page(3), "en", "x"), (31, _page(15) + "\none more line", "en", "x"), (32, f"{_page(32)}\n{item}", "en", "x"),
             (33, "too short", "en", "x"), (34, None, None, None), (35, "word " * 80, "en", "x")]
    spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), SCHEMA)
        kept.append({row.doc_id: row.text for row in docs.collect()})
    good, cleaned, single, clean = kept
    assert set(good) == {*range(20), 30, 31, 32}
    assert set(cleaned) == set(good) and not any(NOTICE in text for text in cleaned.values())
    assert all(cleaned[n] == _page(n) for n in range(20))
    assert set(single) == {*range(20), 32} and set(clean) == set(range(20))

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    encoder = bpe.BytePairEncoder(bpe.read_ranks())
    vocabulary = {rank: token for token, rank in encoder.ranks.items()}
    assert len(tokens) == 20
    for row in tokens:
        decoded = b"".join(vocabulary[n] for n in np.frombuffer(bytes(row.token_ids), "<u4").tolist())
        assert decoded.decode() == clean[row.doc_id]
        assert row.decoded_sha256 == hashlib.sha256(decoded).hexdigest()
    run = corpus_pipeline.run(spark, folder)
    assert sorted(map(repr, run.collect())) == sorted(map(repr, tokens))


def test_an_empty_table_passes_through(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
