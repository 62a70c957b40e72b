"""Passage removal against a brute-force count of every window."""

import random

import pytest

from kicksnap.llm import graph_dedup, suffix_dedup
from tests.llm.brute import without_repeats

SCHEMA = "doc_id long, text string, version string, start string"


def made_up_texts():
    """Invented texts: copies, shared and overlapping passages, periodic text, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, other = prose(60), prose(45)
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(rng.randint(0, 30))} {passage[rng.randint(0, 40):]}\t{prose(9)}" for _ in range(25)]
    texts += [f"{prose(5)}\n{other}  {passage} {prose(3)} {other}" for _ in range(4)]
    texts += [prose(70)] * 3 + ["a" * 700, "ab " * 300, "x " * 34, "x " * 35, "x " * 36, "", None, " \n", "é" * 100, "é" * 101]
    texts += [prose(4000)]
    return texts


@pytest.mark.parametrize("operator, window, by_word", [(suffix_dedup, 200, False), (graph_dedup, 35, True)])
@pytest.mark.parametrize("most", [3, 8000])
def test_matches_brute_force(spark, monkeypatch, operator, window, by_word, most):
    monkeypatch.setattr(suffix_dedup, "SHARD_STRETCHES", most)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) for r in operator.remove_repeats(docs, window).collect()}
    assert got == dict(enumerate(without_repeats(texts, window, by_word)))


@pytest.mark.parametrize("operator", [suffix_dedup, graph_dedup])
def test_repeated_rows_null_ids_and_empty_table(spark, operator):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, text), (2, None), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_units > 0, r.kept_text) for r in operator.remove_repeats(docs).collect())
    assert got == [(0, True, ""), (1, True, ""), (1, True, ""), (2, False, ""), (2, True, "short")]
    assert operator.remove_repeats(docs.limit(0)).count() == 0


def test_texts_without_repeats_keep_their_columns(spark):
    same = "é" * 150
    rows = [(1, f"one {same}", "x", 5), (2, f"{same} two", None, 6), (2, f"{same} two", None, 7), (3, None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, version string, of int")
    out = suffix_dedup.without_repeats(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.of or 0) for r in out.collect()) == [(1, "one ", 5), (2, "", 6), (2, "", 7), (3, "", 0)]
