"""Join documents whose sets of word n-grams are nearly equal, with prefix trees.

The sets of a group are put into one global order and stored in a tree, where sets with the same
beginning share a path.  Walking it carries the overlap with every other set along: what is counted
once on a shared path holds for all sets below it, and a subtree is left as soon as the lengths that
remain cannot reach the wanted similarity.

Equal sets are joined before, by a hash of the set.  Which sets need to meet in one tree is found by
min-hash keys, of which two sets similar enough share one but for a chance of at most one in a
billion; the keys decide nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat
from kicksnap.llm.components import connected_components
from kicksnap.llm.repeats import DOC, versioned
from kicksnap.llm.work import same, stored, with_partner

PERCENT = 90
MISS = 1e-9
"""Largest chance that two sets which only just link share no key."""
TREE_SETS = 4_000
"""Sets in one tree, on average; larger groups are dealt to several."""
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def ngram_sets(data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word n-grams as sorted hashes, and where rows start in them.

    A row of fewer than ``n`` words has one gram, all its words; a row without words has none.
    """
    data = LOWER[data]
    first, end = flat.word_bounds(data, starts)
    word_at = np.searchsorted(first, starts)
    sums = flat.prefix_sums(flat.word_hashes(data, first, end))
    words = np.diff(word_at)
    many = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    row = np.repeat(np.arange(len(words)), many)
    begin = word_at[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    grams = flat.stretch_hash(sums, begin, begin + np.minimum(words[row], n))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])) if len(row) else np.zeros(0, bool)
    return grams[new], np.searchsorted(row[new], np.arange(len(words) + 1))


def key_shape(percent: int) -> tuple[int, int]:
    """How many keys a set needs, and from how many minima each is made."""
    alike = percent / 100
    hashes = max(1, math.floor(math.log(0.5) / math.log(alike))) if alike < 1 else 1
    return (math.ceil(math.log(MISS) / math.log(1 - alike**hashes)) if alike < 1 else 1), hashes


def minhash_keys(grams: np.ndarray, at: np.ndarray, keys: int, hashes: int) -> np.ndarray:
    """``keys`` numbers per non-empty row, each from ``hashes`` minima over the row's grams."""
    rng = np.random.default_rng(23)
    factor, shift = rng.integers(0, 1 << 32, (2, keys, hashes), dtype=np.uint64).astype(np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(at), keys), np.uint64)
    for k in range(keys):
        key = np.full(len(at), k, np.uint64)
        for j in range(hashes):
            least = np.minimum.reduceat(short * (factor[k, j] | np.uint32(1)) + shift[k, j], at)
            key = flat.mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        out[:, k] = key
    return out.view(np.int64)


def describe_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: n_shingles, set_key (a hash of the whole set) and its min-hash keys."""
    many, hashes = key_shape(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            grams, at = ngram_sets(data, starts, n)
            size = np.diff(at)
            full = np.flatnonzero(size)
            key, keys = np.zeros(len(batch), np.int64), np.zeros((len(batch), many), np.int64)
            if len(full):
                total = np.add.reduceat(flat.mix(grams * np.uint64(0xC2B2AE3D27D4EB4F)), at[full])
                key[full] = flat.mix(total + size[full].astype(np.uint64)).view(np.int64)
                keys[full] = minhash_keys(grams, at[full], many, hashes)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * many, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(size), pa.array(key), lists], [*DOC, "n_shingles", "set_key", "keys"])

    return docs.mapInArrow(describe, "doc_id long, version long, n_shingles long, set_key long, keys array<long>")


def tree_join(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number the sets by component, where two link if 100 * overlap >= ``percent`` * union.

    Sets already known to be connected are not compared again.
    """
    size = np.array([len(s) for s in sets])
    distinct, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(distinct), np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(distinct))
    owner = np.repeat(np.arange(len(sets)), size)
    tokens = place[which]
    by_token = np.argsort(tokens, kind="stable")
    holders, held = owner[by_token], np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=len(distinct)))])
    tokens = tokens[np.lexsort((tokens, owner))]
    at = np.concatenate([[0], np.cumsum(size)])
    paths = [tokens[a:b] for a, b in zip(at[:-1], at[1:])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, size_of = [paths[i] for i in order], size[order]
    group = np.arange(len(sets))
    everyone = np.arange(len(sets))
    stack = [(0, len(sets), 0, everyone, np.zeros(len(sets), np.int64))]
    while stack:
        low, high, depth, others, overlap = stack.pop()
        below = group[order[low:high]] if high - low > 1 else group[order[low]]
        if np.min(below) == np.max(below):
            apart = group[others] != np.min(below)
            others, overlap = others[apart], overlap[apart]
        if not len(others):
            continue
        a, b = paths[low][depth:], paths[high - 1][depth:]
        short = min(len(a), len(b))
        differs = np.flatnonzero(a[:short] != b[:short])
        step = int(differs[0]) if len(differs) else short
        if step:
            met = np.concatenate([holders[held[t] : held[t + 1]] for t in a[:step].tolist()])
            overlap = overlap + np.bincount(met, minlength=len(sets))[others]
        depth += step
        longest, shortest = int(size_of[low:high].max()), int(size_of[low:high].min())
        reach = overlap + np.minimum(size[others] - overlap, longest - depth)
        able = (100 + percent) * reach >= percent * (size[others] + shortest)
        others, overlap = others[able], overlap[able]
        ends = low
        while ends < high and size_of[ends] == depth:
            union = size[others] + depth - overlap
            linked = np.append(others[100 * overlap >= percent * union], order[ends])
            roots = np.unique(group[linked])
            group[np.isin(group, roots)] = roots[0]
            ends += 1
        if ends < high and len(others):
            heads = np.array([p[depth] for p in paths[ends:high]])
            cuts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) + ends
            stack += [(int(x), int(y), depth, others, overlap) for x, y in zip(cuts, np.append(cuts[1:], high))]
    return group


def tree_links(n: int, percent: int):
    """A function from a table of trees to links (a, b) that connect the linked sets of every tree."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tree", "ascending"), ("set_key", "ascending")])
        data, starts = flat.column(table["text"])
        sets = []
        for a, b in flat.slices(starts):
            grams, at = ngram_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], n)
            sets += [grams[x:y] for x, y in zip(at[:-1], at[1:])]
        tree, key = np.asarray(table["tree"]), np.asarray(table["set_key"])
        cuts = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
        root = np.concatenate([key[a:b][tree_join(sets[a:b], percent)] for a, b in zip(cuts, np.append(cuts[1:], len(tree)))])
        return pa.table({"a": key, "b": root}).filter(pa.array(key != root))

    return link


def set_links(docs: DataFrame, placed: DataFrame, n: int, percent: int) -> DataFrame:
    """Fetch the text of each set in ``placed`` (set_key, example, tree) and join every tree."""
    tasks = placed.count() // TREE_SETS + 1
    placed = placed.select("set_key", "tree", *(F.col(f"example.{c}").alias(c) for c in DOC))
    docs = with_partner(docs, placed, DOC)
    with_text = docs.join(placed, same(docs, placed, DOC)).select("tree", "set_key", "text")
    grouped = with_text.groupBy(F.pmod(F.xxhash64("tree"), F.lit(tasks)))
    return stored(grouped.applyInArrow(tree_links(n, percent), "a long, b long"), "set-links")


def similar_sets(docs: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """Components (node, root) of the distinct sets under similarity."""
    sets = described.where(F.col("n_shingles") * (100 - percent) >= percent).groupBy("set_key").agg(
        F.min(F.struct(*DOC)).alias("example"), F.first("keys").alias("keys"))
    sets = stored(sets, "sets")
    keyed = sets.select("set_key", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last")).where("first <> last")
    near = connected_components(keyed.join(shared, "key").select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    blocks = near.groupBy("root").agg(F.ceil(F.count("*") / TREE_SETS).alias("blocks"))
    members = near.join(blocks, "root").join(sets.select("set_key", "example"), F.col("node") == F.col("set_key")).select(
        "set_key", "example", F.col("root").alias("near"), "blocks", F.pmod(F.xxhash64("set_key"), "blocks").alias("block"))
    members = stored(members, "near-sets")
    links = set_links(docs, members.withColumn("tree", F.struct("near", "block", F.lit(0))).withColumn("tree", F.xxhash64("tree")), n, percent)
    found = connected_components(links)
    for last in (False, True):
        large = members.where("blocks > 1")
        large = large.join(found, F.col("set_key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_key"))
        split = large.groupBy("near").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("near")
        large = large.join(split, "near")
        if large.isEmpty():
            break
        if last:
            other = F.explode(F.expr("sequence(0L, blocks - 1)"))
            pairs = large.withColumn("other", other).where("other <> block")
            placed = pairs.withColumn("tree", F.xxhash64("near", F.least("block", "other"), F.greatest("block", "other")))
        else:
            placed = large.where("set_key = root").withColumn("tree", F.xxhash64("near", F.lit("firsts"), F.pmod(F.xxhash64("set_key", F.lit(1)), "blocks")))
        links = links.union(set_links(docs, placed, n, percent))
        found = connected_components(links)
    return found


def link_documents(docs: DataFrame, n: int = 3, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by 100 * intersection >= ``percent`` * union of their word n-gram sets.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Needs columns doc_id
    and text; others are ignored.  A null text, or one without words, has an empty set and links with
    nothing; a text of fewer than ``n`` words has one gram.  Rows that repeat are separate documents
    with equal sets, and an empty table gives an empty result.

    Returns doc_id, version (a hash of the text), n_shingles and component_id, the smallest doc_id
    that links reach.
    """
    docs = versioned(docs)
    described = stored(describe_sets(docs, n, percent), "described-sets")
    found = similar_sets(docs, described, n, percent)
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    sets = sets.join(found, F.col("set_key") == F.col("node"), "left").select("set_key", "first", F.coalesce("root", "set_key").alias("root"))
    first = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    named = sets.join(first, "root").select(F.col("set_key"), "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return described.drop("keys").join(named, "set_key", "left").select(*DOC, "n_shingles", alone.alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies: the first by doc_id, whole and unchanged."""
    linked = link_documents(docs, n, percent)
    own = [F.when(F.col("n_shingles") == 0, F.col(c)).alias(f"own_{c}") for c in DOC]
    first = linked.groupBy("component_id", *own).agg(F.min(F.struct(*DOC)).alias("first")).select("first.*")
    first = stored(first, "first-of-each")
    keyed = docs.withColumn("version", F.xxhash64("text"))
    kept = keyed.join(first, same(keyed, first, DOC)).select(*(keyed[c] for c in keyed.columns))
    again = linked.groupBy(*DOC).agg(F.count("*").alias("n")).where("n > 1").select(*DOC)
    if not again.isEmpty():
        again = stored(again, "repeated-rows")
        once = kept.join(again, same(kept, again, DOC), "left_semi").dropDuplicates(DOC)
        kept = kept.join(again, same(kept, again, DOC), "left_anti").union(once)
    return kept.select(*docs.columns)
