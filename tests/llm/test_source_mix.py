"""Mixing against a step-by-step sharing of the words, and the totals that a mix must keep."""

from collections import defaultdict

import pytest

from kicksnap.llm import source_mix
from kicksnap.llm.source_mix import draw_slots, mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, size string, start string"


def shared_out(sizes, weights=(5, 2, 1), passes=3):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - passes * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= passes * sizes[s]:
                target[s] = passes * sizes[s]
                open_.discard(s)
    return target


def made_up(spark, scale=1):
    rows = [(i, "w " * (i * 7 % 90 * scale), "big", "x", "y") for i in range(300)]
    rows += [(1000 + i, "one two\tthree\n", "é", "x", "y") for i in range(20)]
    rows += [(2000, "a b", None, None, None), (2001, None, None, None, None), (2001, None, None, None, None), (2002, "", "empty", "x", "y")]
    rows += [(3000 + i, "w " * 40, name, "x", "y") for i, name in enumerate(["Z", "a", "b", "c"] * 5)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("scale", [1, 20])
def test_targets_and_totals(spark, scale):
    docs = made_up(spark, scale)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    want = shared_out(sizes)
    for source, size in sizes.items():
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 1
        assert {r.source_size for r in rows if r.source == source} == {size}
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_slots_take_every_block_once_a_pass(spark):
    sized = spark.createDataFrame([("a", 100_000), ("b", 900), ("c", 5)], "source string, size long")
    sources = source_targets(sized)
    slots = draw_slots(sources).collect()
    for s in sources.collect():
        own = sorted((r for r in slots if r.source_no == s.source_no), key=lambda r: r.slot)
        blocks = -(-s.source_size // 256)
        assert len({r.block for r in own[:blocks]}) == min(blocks, len(own))
        assert sum(r.words for r in own) == round(s.target)


def test_output_shards_get_what_was_drawn(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_BLOCKS", 40)
    docs = made_up(spark, 20)
    rows = mix_sources(docs).collect()
    got = defaultdict(int)
    for r in rows:
        assert r.taken == sum(s.words for s in r.output_shards)
        for s in r.output_shards:
            assert s.words > 0
            got[r.source, s.output_shard] += s.words
    sources = source_targets(docs.selectExpr("source", "cast(coalesce(regexp_count(text, '[^ \t\n]+'), 0) as long) as size"))
    name, drawn = {s.source_no: s.source for s in sources.collect()}, defaultdict(int)
    for s in draw_slots(sources).collect():
        drawn[name[s.source_no], s.output_shard] += s.words
    assert got == drawn and len({shard for _, shard in got}) > 5


def test_mixed_documents_follow_the_targets(spark):
    docs = made_up(spark, 20)
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    words = {r[0]: r[1] for r in out.selectExpr("source", "size(split(trim(text), '\\\\s+')) n").groupBy("source").sum("n").collect()}
    target = {r.source: r.target for r in mix_sources(docs).select("source", "target").distinct().collect()}
    assert words["big"] == pytest.approx(target["big"], rel=0.1)
    assert mix_sources(docs.limit(0)).count() == 0 == mixed_documents(docs.limit(0)).count()
