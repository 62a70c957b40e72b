"""The audit against running the filters one after another, in every order."""

import re
from collections import defaultdict
from itertools import permutations

from kicksnap.llm.filter_audit import COUNTS, audit
from tests.llm.brute import WORD

DOCS = "doc_id long, source string, text string, part int"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    fails = []
    for doc_id, source, text, _ in docs:
        text = text or ""
        words = WORD.findall(text.encode())
        copies = [d for d, _, t, _ in docs if (t or "") == text and d is not None]
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and min(copies) < doc_id}
        own = [lab for lab in labels if lab[0] == doc_id and doc_id is not None]
        fails.append((source or "", {f for f in checks if checks[f]}, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    out, shapley = {}, defaultdict(int)
    for part in {f[0] for f in fails}:
        for order in permutations("ABCDE"):
            left, all_ = [f for f in fails if f[0] == part], [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = sum(name in f[1] for f in all_)
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f[1] == {name} for f in all_), sum(f[2] for f in gone), sum(f[3] for f in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_filters_run_in_turn(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = [(1, "a", clean, 0), (2, "b", clean, 0), (2, "b", clean, 0), (3, "a", clean + " #1", 0), (4, None, None, 0), (5, "", "", 0), (None, "a", clean, 0),
            (6, "a", clean.upper(), 0), (7, "a", "x y " * 50, 0), (8, "b", "é " * 20_000, 0), (9, "b", "A|B", 0), (9, "é", clean + " x", 0), (10, "é", "WORD " * 49, 0)]
    labels = [(1, 1, 0), (2, 1, 1), (3, None, 1), (3, 1, None), (6, 0, 1), (7, 1, 0), (None, 1, 1), (99, 1, 1)]
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    rows = audit(*frames).collect()
    want = plain_audit(docs, labels)
    assert len(rows) == len(want)
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows} == want
    assert audit(frames[0].limit(0), frames[1]).count() == 0
    assert {r.good_lost for r in audit(frames[0], frames[1].limit(0)).collect()} == {0}
