"""The Merkle manifest against a plain tree built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import manifest

from .rows import odd_rows, table


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of some nodes, and all siblings of each one from the bottom upwards as one text."""
    proofs, below = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(start, min(start + 3, len(nodes))) for start in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf] += "".join(nodes[other] for other in run if other != own)
        below = [[leaf for own in run for leaf in below[own]] for run in runs]
        nodes = [_digest(*(nodes[own] for own in run)) for run in runs]
    return nodes[0], proofs


def _manifest(rows: list[tuple]) -> list[tuple]:
    """``(doc_id, leaf, subroot, root, digest of the witness)`` of rows ``(doc_id, text, lang, source)``."""
    leaves: dict = {}
    for doc_id, text, _, source in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)]
        leaves.setdefault(source, []).append((doc_id, _digest(*parts)))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        leaves[source].sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
    trees = [_tree([digest for _, digest in leaves[source]]) for source in order]
    root, above = _tree([subroot for subroot, _ in trees])
    return [(doc_id, digest, subroot, root, _digest(proof, top))
            for source, (subroot, proofs), top in zip(order, trees, above, strict=True)
            for (doc_id, digest), proof in zip(leaves[source], proofs, strict=True)]


def _built(frame, levels: int = 7) -> list:
    leaves = frame.withColumn("leaf", manifest.row_digest("doc_id", "text")).withColumn("root", F.lit(3))
    return manifest.build_manifest(leaves, levels).withColumn("proof", manifest.witness_digest(F.col("witness"))).withColumn(
        "folded", manifest.folded_root(F.col("leaf"), F.col("witness"))).collect()


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_tree(spark, levels):
    sizes = {"a": 1, "b": 3, "c": 4, "é": 9, "Z": 28, "": 2, "hot": 90}
    rows = [(100 * n + own, f"text {own}", "en", source) for n, (source, size) in enumerate(sizes.items()) for own in range(size)]
    rows += odd_rows()
    built = _built(table(spark, rows), levels)
    assert sorted(map(repr, ((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in built))) == sorted(map(repr, _manifest(rows)))
    assert all(r.folded == r.root and r.kept == "x" for r in built)


def test_a_changed_row_leads_elsewhere(spark):
    leaves = table(spark, [(n, f"text {n}", "en", "a") for n in range(5)]).withColumn("leaf", manifest.row_digest("text"))
    built = manifest.build_manifest(leaves)
    received = manifest.row_digest(F.when(F.col("doc_id") == 3, "text 4").otherwise(F.col("text")))
    wrong = built.where(manifest.folded_root(received, F.col("witness")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


def test_empty_table_and_single_row(spark):
    assert _built(table(spark, [])) == []
    only = _built(table(spark, [(1, "text", "en", None)]))[0]
    assert only.leaf == only.subroot == only.root and only.witness == []
