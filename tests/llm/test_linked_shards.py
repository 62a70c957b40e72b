"""Shards: even counts, gapless slots, and linked documents that stay together."""

import zlib
from collections import Counter, defaultdict

from kicksnap.llm.linked_shards import shard_documents

SCHEMA = "doc_id long, text string, shard string, link string, row string"


def check(docs, rows, shards):
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted(
        (d[0] or -1, len((d[1] or "").encode()) + 1, zlib.crc32((d[1] or "").encode())) for d in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    counts = [len(slots[i]) for i in range(shards)]
    assert max(counts) - min(counts) <= 1


def test_equal_texts_stay_together(spark):
    texts = [f"lone {i}" for i in range(150)] + [f"copy {i // 3}" for i in range(200)] + ["often"] * 180 + [None] * 4 + ["", "é"]
    docs = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(7, "lone 7", "x", "y", "z"), (None, "copy 1", None, None, None)]
    rows = shard_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    check(docs, rows, 8)
    where = defaultdict(set)
    for r in rows:
        where[r.text_crc32].add(r.shard)
    split = [c for c, s in where.items() if len(s) > 1]
    assert zlib.crc32(b"often") in split and len(split) <= 8


def test_given_links(spark):
    """Twelve rings of thirty documents, where each is linked with the next, and some without links."""
    docs = [(i, f"text {i}") for i in range(400)]
    edges = [(30 * (i // 30) + (i + step) % 30, i) for i in range(360) for step in (0, 1)]
    links = spark.createDataFrame(edges, "doc_id long, link long")
    rows = shard_documents(spark.createDataFrame(docs, "doc_id long, text string"), 4, links).collect()
    check(docs, rows, 4)
    shard = {r.doc_id: r.shard for r in rows}
    ends = defaultdict(list)
    for doc, link in edges:
        ends[link].append(shard[doc])
    cut = sum(len(set(e)) > 1 for e in ends.values())
    assert cut < 0.6 * 0.75 * len(ends), "an even spread cuts three quarters of the links"


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert Counter(r.shard for r in shard_documents(docs).collect()) == {0: 1, 1: 1}
    assert shard_documents(docs.limit(0)).count() == 0
