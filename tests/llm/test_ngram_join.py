"""The prefix-tree join against every pair of sets."""

import random
import re

import numpy as np
import pytest

from kicksnap.llm import ngram_join as J


def plain_sets(texts, n):
    out = []
    for t in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        out.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return out


def plain_components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    return root


def made_up_texts():
    """Invented texts with near copies that lie close to the wanted similarity on either side."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 5)))
    texts = [None, "", "\t", "One", "one", "one two", "ONE TWO", "one two three", "é É", "É é"]
    for size in (12, 30, 80, 200):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(rng.randint(1, 8)):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 22))):
                    copy[rng.randrange(size)] = word()
                texts.append(rng.choice([" ", "\n", "  "]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_tree_join_equals_all_pairs(n, percent):
    sets = [s for s in plain_sets(made_up_texts(), n) if s]
    number = {g: i for i, g in enumerate(sorted(set().union(*sets)))}
    found = J.tree_join([np.array([number[g] for g in s]) for s in sets], percent)
    want = plain_components(sets, percent)
    assert len(set(zip(found.tolist(), want))) == len(set(found.tolist())) == len(set(want))


@pytest.mark.parametrize("most", [2, 4000])
def test_documents(spark, monkeypatch, most):
    monkeypatch.setattr(J, "TREE_SETS", most)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string, keys string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.link_documents(docs).collect()}
    sets = plain_sets(texts, 3)
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, plain_components(sets, 90)))}


def test_one_of_each_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, long + " end"), (3, "other text here"), (4, None), (4, None), (5, ""), (None, "lone row of text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = J.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]
    assert J.one_of_each(docs.limit(0)).count() == 0 == J.link_documents(docs.limit(0)).count()
