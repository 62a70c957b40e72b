"""Counts against plain Python on made-up texts; verdicts on made-up junk and prose."""

import random
import re

import numpy as np
import pytest

from kicksnap.llm.quality_rules import COUNTS, best_threshold, judge
from tests.llm.brute import WORD

LABELS = "doc_id long, trusted boolean, text string"


def plain_counts(text):
    text = text or ""
    words = [w.decode() for w in WORD.findall(text.encode())]
    lines = [line for line in text.split("\n") if WORD.search(line.encode())]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def made_up():
    rng = random.Random(5)
    phrase = "one two three four five six seven eight"
    texts = [None, "", " \n\t ", "a", "é  ü x <b>", f"{phrase} {phrase}", f"{phrase}\n{phrase} nine\n{phrase}\n", "w " * 9, "x\n\nx\n x\nx", "|||\n|||\n", "\n", "日本 語\x0b\x1f"]
    texts += ["".join(rng.choice("ab  \n") for _ in range(rng.randrange(120))) for _ in range(60)]
    return [*texts, "word " * 200_000, phrase]


def test_counts_equal_plain_python(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i // 2, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score string, kept double")
    out = judge(docs, spark.createDataFrame([], LABELS)).collect()
    short = [t for t in texts if len(t or "") < 1000]
    want = [(*c, c[0] < 20 or 100 * c[4] > 30 * c[0]) for c in map(plain_counts, short)] + [(200_000, 800_000, 0, 0, 200_000, True)]
    assert sorted(tuple(r[c] for c in [*COUNTS, "base_failed"]) for r in out) == sorted(want)
    assert all(r.kept != r.base_failed for r in out)
    assert judge(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(1)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(120))
    rows = [(i, prose()) for i in range(200)] + [(1000 + i, prose().upper().replace(" ", "!! ")) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i < 1000, "") for i, _ in rows if i % 2] + [(1, None, ""), (None, True, "")], LABELS)
    out = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert out == {i: i < 1000 for i, _ in rows}


def test_threshold_loses_least():
    score, trusted = np.array([0.1, 0.2, 0.3, 0.4, 0.5]), np.array([False, False, True, True, True])
    assert best_threshold(score, trusted) == pytest.approx(0.25)
    assert best_threshold(score, np.ones(5, bool)) == -np.inf == best_threshold(score[:0], trusted[:0])
    assert best_threshold(np.zeros(5), trusted) == 0
