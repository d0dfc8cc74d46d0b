"""Operators that judge each document by itself, against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickpulse.llm import bpe, decontamination, language, personal_data, quality

from .rows import SCHEMA, lowered, odd_rows, prose, table, words


def test_quality_counts_match_a_plain_version(spark):
    repeated = "a b c d a b c\na b c\n\na b c\n# $x <y>"
    rows = [*odd_rows(), (9, repeated, "en", "a"), (10, "la " * 90, "es", "a")]
    got = quality.judge_quality(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        own = words(row.text)
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if words(line)]
        assert row.n_words == len(own) and row.word_chars == sum(map(len, own))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(covered)
        assert row.base_failed == (len(own) < 50 or 2 * len(covered) > len(own))
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_quality_filter_keeps_columns_and_agrees_with_the_verdict(spark):
    good = "the cat and the dog are in the house with a ball that is red and it was on the floor " * 4
    text = " ".join(f"{w}{i}" if i % 3 else w for i, w in enumerate(good.split()))
    documents = table(spark, [(1, text, "en", "a"), (2, text.upper(), "en", "a"), (3, "x*** " * 60, "en", "a")])
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns and [r.doc_id for r in kept.collect()] == [1]


def test_a_very_long_text_of_different_words_repeats_none(spark):
    text = spark.range(3_000_000).agg(F.array_join(F.collect_list(F.concat(F.lit("w"), F.hex("id"))), " ").alias("text"))
    row = quality.judge_quality(text).drop("text").first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (3_000_000, 0, False)


def test_stop_words_are_asked_only_of_covered_languages(spark):
    # Made-up prose: Russian by its letters, Polish by its language.
    russian = " ".join(f"слово{n} дом река{n}" for n in range(40))
    polish = " ".join(f"slowo{n} dom rzeka{n}" for n in range(40))
    rows = [(1, russian, None, "a"), (2, polish, "pl", "a"), (3, polish, "en", "a"), (4, polish, None, "a")]
    documents = table(spark, rows)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(documents).collect()}
    assert kept == {1: True, 2: True, 3: False, 4: False}
    assert sorted(r.doc_id for r in quality.keep_good_documents(documents).collect()) == [1, 2]


def _base_spans(text):
    """The patterns as plain regular expressions, with all failing matches dropped."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) <= 255 for n in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_base_spans_equal_those_of_the_plain_patterns():
    pick = random.Random(8)
    parts = ["a", "b.c", "@", "@x.yz", ".", "-", "+", "+1", " ", "é", "0", "25", "192.0.2.7", "256", "4000 0000 0000 0002", "(", "\n"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(25)))
        assert personal_data.rule_spans(text) == _base_spans(text), text


def test_very_long_runs_take_no_longer():
    digits, letters = "7" * 1_000_000, "x" * 1_000_000
    assert personal_data.rule_spans(f"{digits}.2.3.4 0{'0' * 5000}1.2.3.4") == [(1_000_007, 1, 1_005_015)]
    assert personal_data.rule_spans(f"{letters} {letters}@ a@b.org") == [(2_000_003, 0, 2_000_010)]


def _passages(text, items):
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    own, covered, found = plain(text), set(), set()
    for name, item in items:
        item = plain(item)
        size = min(13, len(item))
        for start in range(len(item) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == item[start : start + size]:
                    covered |= set(range(at, at + size))
                    found.add(name)
    return len(own), len(covered), found


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_passages_match_a_plain_search(spark, block_bytes):
    item = prose(50, 30)
    items = [("1", item), ("2", prose(51, 13)), ("3", "Short Item"), ("4", None), ("5", ""), ("1", item)]
    inside = " ".join(words(item)[5:22]).upper().replace("É", "é")
    rows = [*odd_rows(), (9, f"{prose(60, 30)}, {inside}! {prose(61, 9)}", "en", "a"),
            (10, "a short item, short ITEM here", "en", "a"), (11, item + " " + item, "en", "a")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_passages(table(spark, rows), benchmark, block_bytes=block_bytes).collect()
    assert len(found) == len(rows)
    for row in found:
        covered = {i for hit in row.hits for i in range(hit["start"], hit["end"])}
        assert (row.n_words, len(covered), {hit["item"] for hit in row.hits}) == _passages(row.text, items)


def test_contaminated_documents_are_dropped(spark):
    item = prose(70, 20)
    documents = table(spark, [(1, prose(71, 100) + " " + item, "en", "a"), (2, prose(72, 100), "en", "a"), (3, None, "en", "a")])
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    nothing = decontamination.drop_contaminated(documents, benchmark.limit(0))
    assert nothing.count() == 3


def test_context_trees_give_probabilities_that_sum_to_one():
    model = language.LanguageModel({"a": ["the cat sat on the mat"], "b": ["der hund und die katze", ""]})
    for tree in model.trees:
        for context in (b"the ", b"\0\0\0t", b"der ", b"zzzz"):
            strings = np.array([int.from_bytes(context + bytes([c]), "big") for c in range(256)], dtype=np.uint64)
            assert abs(np.exp2(-tree.code_lengths(strings)).sum() - 1) < 1e-9


def test_a_language_without_letters_is_not_learnt():
    model = language.LanguageModel({"a": ["the cat"], "b": ["", ""]})
    assert model.predict(pa.array(["the cat", "", None]))[0] == ["a", "und", "und"]


def test_languages_are_told_apart(spark):
    # Two invented languages that share an alphabet but not its use.
    text = lambda seed, stems: " ".join(np.random.default_rng(seed).choice(stems, 40))
    first, second = ["thing", "that", "other", "with"], ["schnee", "ich", "auch", "nicht"]
    labelled = [(n, text(n, first if n % 2 else second), "aa" if n % 2 else "bb", "s") for n in range(20)]
    model = language.learn_languages(table(spark, [*labelled, (99, None, "aa", "s"), (98, "x", None, "s")]))
    rows = [(1, text(91, first), None, "s"), (2, text(92, second), None, "s"), (3, None, None, "s"), (4, "12 !", "aa", "s")]
    got = {r.doc_id: r for r in language.predict_language(table(spark, rows), model).collect()}
    assert [got[n].lang_pred for n in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.learn_languages(table(spark, rows).limit(0))
    assert {r.lang_pred for r in language.predict_language(table(spark, rows), nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder(bpe.read_ranks())


def test_tokens_equal_those_of_the_public_library(spark, encoder):
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rows = [*odd_rows(), (20, "It's 2024!!   don't\n\n  été 北京 🙂 <|endoftext|> aaaaaaaaaa", "en", "a")]
    for row in bpe.encode_documents(table(spark, rows)).collect():
        ids = np.frombuffer(bytes(row.token_ids), "<u4").tolist()
        assert ids == public.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded) == (row.text or "").encode()


def test_appends_and_edits_renew_only_what_changes(encoder):
    pick = np.random.default_rng(5)
    draw = lambda most: bytes(pick.choice(list(b"abcdehinorst \xc3\xa9"), pick.integers(0, most)).tolist())
    for _ in range(300):
        data, more, new = draw(40) + b"x", draw(10), draw(6)
        last = encoder.last_tokens(data)
        assert encoder.trace(last) == encoder.merge(data)
        assert encoder.trace(encoder.last_tokens(data + more, last)) == encoder.merge(data + more)
        start = int(pick.integers(0, len(data)))
        changed, renewed = encoder.edit(data, last, start, min(len(data), start + 3), new)
        assert renewed == encoder.last_tokens(changed)


def test_personal_data_is_found_and_masked(spark):
    # All addresses, numbers and keys here are made up.
    text = ("Écrit à jo.doe@mail.example.com de 192.0.2.7 ou 300.1.1.1, carte 4000 0000 0000 0002,\n"
            "tel +1 (212) 555-0199. token = \"9f3a01be77d42f0a6b85e19c2d4770f13ab9e55c\" fin")
    rows = [*odd_rows(), (30, text, "fr", "a")]
    found = personal_data.find_personal_data(table(spark, rows)).collect()
    assert len(found) == len(rows) and all(not r.spans for r in found if r.doc_id != 30)
    (own,) = [r.spans for r in found if r.doc_id == 30]
    assert [(s["kind"], text[s["start"] : s["end"]], s["by_rule"]) for s in own] == [
        ("email", "jo.doe@mail.example.com", True), ("ip", "192.0.2.7", True), ("card", "4000 0000 0000 0002", True),
        ("phone", "+1 (212) 555-0199", True), ("secret", "9f3a01be77d42f0a6b85e19c2d4770f13ab9e55c", False)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, rows)).collect()}
    assert masked[30].startswith("Écrit à [email] de [ip] ou 300.1.1.1, carte [card],\ntel [phone]. token = \"[secret]\"")


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert quality.judge_quality(nothing).collect() == []
    assert personal_data.find_personal_data(nothing).collect() == []
    assert bpe.encode_documents(nothing).collect() == []


def test_luhn():
    assert personal_data.luhn("4000000000000002") and not personal_data.luhn("4000000000000003")
