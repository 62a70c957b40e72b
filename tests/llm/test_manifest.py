"""Roots, proofs and folded roots against a tree built level by level."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from kicksnap.llm.manifest import address, prove_documents, sizes

DOCS = "doc_id long, source string, lang string, n_chars long, text string, root int, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and for each leaf the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - i % 3 : i], nodes[i + 1 : i - i % 3 + 3]))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def plain_proofs(docs, alter):
    out, sources = [], sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        rows = sorted((d for d in docs if d[1] == s), key=lambda d: (d[0] is not None, d[0] or 0, leaf(*d[:5])))
        trees.append((rows, *tree([leaf(*d[:5]) for d in rows])))
    root, over = tree([t[1] for t in trees])
    for (rows, subroot, paths), above in zip(trees, over):
        for d, path in zip(rows, paths):
            path, folded = path + above, leaf(*d[:4], alter(d))
            for before, after in path:
                folded = sha(*before, folded, *after)
            out.append((d[0], leaf(*d[:5]), subroot, root, sha(*(x for step in path for x in [*step[0], *step[1]])), folded, folded == root))
    return out


def check(spark, docs):
    broken = lambda d: d[4] and d[4].replace("\n", "") if d[0] is not None and d[0] % 2 == 0 else d[4]
    altered = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = [tuple(r) for r in prove_documents(spark.createDataFrame(docs, DOCS).repartition(3), altered).collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain_proofs(docs, broken)))


def test_equals_a_plain_tree(spark):
    docs = [(i, "big", "en", i % 7, f"line {i}\nend", 0, 0) for i in range(2300)]
    docs += [(i, f"s{i % 40}", None, None, None if i % 3 else "é\n", 0, 0) for i in range(130)]
    docs += [(1, None, "de", 5, "x\ny", 0, 0), (None, None, None, None, None, 0, 0), (2, "", "de", 5, "", 0, 0), (4, "Z", "", -1, "\n" * 9, 0, 0)]
    docs += [(7, "same", "en", 1, "a\n", 0, 0)] * 5 + [(7, "same", "en", 1, "b", 0, 0), (8, "é", "en", 1, "long\n" * 100_000, 0, 0)]
    check(spark, docs)


def test_small_tables(spark):
    check(spark, [(2, "only", "en", 1, "a\nb", 0, 0)])
    check(spark, [(i, "only", "en", 1, "a\nb", 0, 0) for i in range(4)])
    assert prove_documents(spark.createDataFrame([], DOCS), F.col("text")).count() == 0


def test_addresses_fill_a_tree_and_keep_halves_together():
    for height in range(1, 8):
        found = [address(height, depth, np.arange(3**depth)) for depth in range(height)]
        assert sorted(np.concatenate(found)) == list(range(sizes(height)))
    top = np.concatenate([address(6, depth, np.arange(3**depth)) for depth in range(3)])
    assert top.max() < sizes(3)
