"""Operators that compare documents with each other, against plain Python versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import language_model, licences, repeated_passages
from clickpulse.llm.components import connected_components

from .rows import SCHEMA, lowered, odd_rows, prose, table, words


def _edited(text, seed, changes):
    own, pick = text.split(" "), random.Random(seed)
    for _ in range(changes):
        own[pick.randrange(len(own))] = f"new{pick.randrange(10**6)}"
    return " ".join(own)


def test_components_of_a_graph(spark):
    links = [(1, 2), (3, 2), (9, 8), (7, 8), (4, 4), (6, 1), *((100, n) for n in range(101, 140))]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {2: 1, 3: 1, 6: 1, 8: 7, 9: 7, **{n: 100 for n in range(101, 140)}}


def test_repeated_passages_match_a_plain_version(spark):
    shared, own = prose(7, 45), prose(8, 30)
    rows = [(4, f"{own}\n{shared} tail", "en", "a"), (2, shared, "en", "b"), (3, None, "en", "b"), (5, "", "en", "b"),
            (6, "la " * 50, "es", "a"), (7, " ".join(words(shared)[3:23]), "en", "a"), (8, own, "en", "a"), (9, own, "en", "a")]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table(spark, rows)).collect()}
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        found = words(text)
        covered = set()
        for start in range(len(found) - 19):
            window = tuple(found[start : start + 20])
            if window in seen:
                covered |= set(range(start, start + 20))
            seen.add(window)
        left = " ".join(w for i, w in enumerate(found) if i not in covered)
        assert (got[doc_id].text, got[doc_id].n_words, got[doc_id].n_removed) == (left, len(found), len(covered))


def test_repeated_rows_and_missing_ids_do_not_break_passage_removal(spark):
    got = repeated_passages.remove_repeated_passages(table(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows())
    assert len({(r.text, r.n_removed) for r in got if r.doc_id == 5}) == 1
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_files_inherit_the_nearest_licence(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "words"), ("a/b/y.txt", "more words"),
             ("a/b/LICENSE.md", "Licensed under the Apache License, Version 2.0."), ("c/z.txt", "words"),
             ("a/own.txt", "text\nLicensed under CC BY-NC 4.0.\ntext"), (None, "x"), ("a/n.txt", None)]
    got = {r.path: (r.licence, r.inherited_from) for r in licences.scan_licences(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/x.txt": ("MIT", "a"), "a/b/y.txt": ("Apache-2.0", "a/b"),
                   "a/b/LICENSE.md": ("Apache-2.0", None), "c/z.txt": (None, None), "a/own.txt": ("CC-BY-NC-4.0", None),
                   None: (None, None), "a/n.txt": ("MIT", "a")}


def test_a_whole_licence_as_a_comment_beats_its_own_lines(spark):
    texts = {path.stem: path.read_text() for path in Path(licences.__file__).with_name("licence_texts").glob("*.txt")}
    marks = ("# ", " * ", "// ")
    files = [(f"{mark.strip()}-{name}", "\n".join(mark + line for line in text.split("\n")) + "\nx = 1\nprint(x)")
             for mark in marks for name, text in texts.items()]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{mark.strip()}-{name}": name for mark in marks for name in texts}


def test_whole_licence_texts_and_headers_over_several_lines(spark):
    texts = {path.stem: path.read_text() for path in Path(licences.__file__).with_name("licence_texts").glob("*.txt")}
    # The holder and the program are made up for the test.
    files = [row for name, text in texts.items() for row in (
        (f"{name}/LICENSE", f"Copyright (c) 2020 Some Holder\n\n{text}"), (f"{name}/src/x.txt", "words"))]
    files.append(("header.c", "/* Some program\n *\n * This program is free software; you can redistribute it and/or modify\n"
                  " * it under the terms of the GNU General Public License as published by\n"
                  " * the Free Software Foundation; either version 2 of the License, or\n"
                  " * (at your option) any later version.\n */\nint main() {}"))
    got = {r.path: r.licence for r in licences.scan_licences(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(texts) == 8
    assert got == {"header.c": "GPL-2.0", **{path: path.split("/")[0] for path, _ in files[:-1]}}


def test_model_scores(spark):
    rows = [*odd_rows(), *((100 + n, prose(n, 200, 60), "en", "a") for n in range(12))]
    train, documents = table(spark, rows[:-3]), table(spark, rows)
    counts = Counter(t for _, text, *_ in rows[:-3] for t in [*words(lowered(text)), None])
    total, distinct = sum(counts.values()), len(counts)
    model = language_model.KatzModel(train)
    got = language_model.score_documents(documents, model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            own = [*words(lowered(text)), None]
            base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
            assert abs(by_id[doc_id].base_score - base) < 1e-6 and by_id[doc_id].n_known == sum(counts[t] > 0 for t in own)

    # The probabilities after the most frequent word, with those of unknown words, sum to one.
    known, (pairs, gains) = model.vocabulary, map(np.concatenate, zip(*[own.value for own in model.held], strict=True))
    before = int(np.argmax(known.counts))
    single = known.log_share(known.counts)
    after = single + model.back_off.value[before]
    own = pairs >> 32 == before
    after[pairs[own] & 0xFFFFFFFF] += gains[own]
    unknown = (1 - (10**single).sum()) * 10 ** model.back_off.value[before]
    assert abs((10**after).sum() + unknown - 1) < 1e-5

    # Rare words and pairs that workers don't hold are looked up, with the same result.
    small = language_model.score_documents(documents, language_model.KatzModel(train, max_held_pairs=5)).collect()
    for one, other in zip(sorted(got, key=repr), sorted(small, key=repr), strict=True):
        assert one.doc_id == other.doc_id and abs(one.score - other.score) < 1e-6
    few = language_model.score_documents(documents, language_model.KatzModel(train, max_words=10)).collect()
    for row in few:
        if row.doc_id is not None:
            assert abs(row.base_score - by_id[row.doc_id].base_score) < 1e-6 and row.n_known == by_id[row.doc_id].n_known
            assert abs(row.score - by_id[row.doc_id].score) < 1e-5


def _plain_katz(train, text):
    """The score of a text, pair by pair, after all pairs of ``train``, also those seen once."""
    tokens = lambda own: [None, *words(lowered(own)), None]
    single = Counter(t for own in train for t in tokens(own)[1:])
    pairs = Counter(pair for own in train for pair in itertools.pairwise(tokens(own)))
    seen, share = Counter(pairs.values()), lambda t: (single[t] + 1) / (single.total() + len(single) + 1)
    common = 6 * seen[6] / seen[1]
    kept = {n: ((n + 1) * seen[n + 1] / (n * max(seen[n], 1)) - common) / (1 - common) for n in range(1, 6)}
    kept = {n: own if 0 < own < 1 else 1 - 0.5 / n for n, own in kept.items()}
    used = lambda pair: kept.get(pairs[pair], 1) * pairs[pair] / (single[pair[0]] + 1)
    score = 0
    for before, after in itertools.pairwise(tokens(text)):
        if (before, after) in pairs:
            score += math.log10(used((before, after)))
        else:
            known = [pair for pair in pairs if pair[0] == before]
            score += math.log10(share(after) * (1 - sum(map(used, known))) / (1 - sum(share(t) for _, t in known)))
    return score


def test_model_scores_match_a_plain_model_with_pairs_seen_once(spark):
    rows = [(n, prose(n, 60, 40), "en", "a") for n in range(12)] + [(20, "only here once", "en", "a"), (21, None, "en", "a")]
    # The second copy of a learnt text isn't marked as learnt.
    asked = [*rows, (30, "only here w1é unknown once", "de", "a"), (31, prose(31, 50, 60), "de", "a"), (*rows[0][:2], "de", "a")]
    expected = {doc_id: _plain_katz([text for _, text, *_ in rows], text) for doc_id, text, *_ in asked}
    # Everything held by the workers, pairs seen once looked up, more pairs looked up, and rare words too.
    for held_from, limits in ((1, {}), (2, {"max_held_pairs": 150}), (3, {"max_held_pairs": 60}),
                              (2, {"max_words": 10, "max_held_pairs": 12})):
        model = language_model.KatzModel(table(spark, rows), **limits)
        assert model.held_from == held_from, (model.held_from, limits)
        for learnt in None, F.col("lang") == "en":
            got = language_model.score_documents(table(spark, asked), model, learnt).collect()
            assert sorted(r.doc_id for r in got) == sorted(doc_id for doc_id, *_ in asked)
            assert all(abs(r.score - expected[r.doc_id]) < 1e-4 for r in got), limits
