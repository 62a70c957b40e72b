"""Mix sources to target weights, in blocks of a fixed number of words.

The documents of a source, in a pseudorandom order, form one stream of words that is cut into
blocks.  A source's share of the mix becomes that many slots; a permutation of the block numbers
says which block each slot takes, so a source larger than its share is sampled evenly and a smaller
one is passed over again and again.  Each slot falls into an output shard by its own draw, which
makes the counts of sources in a shard multinomial.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicksnap.llm.work import running_total, same, stored

BLOCK = 256
"""Words in a block."""
SHARD_BLOCKS = 1 << 16
"""Blocks in an output shard, on average."""
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
MULTIPLIERS = (15485863, 32452843, 49979687)
"""Primes; at least one does not divide a given number of blocks, and then permutes them."""


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """One row per source: source, source_no, source_size and target (in words).

    Sources in code point order, null last, get the ``weights`` in turn.  All words are shared out
    by weight; no source gets more than ``passes`` times its own size, and what it cannot take goes
    to the others by weight.  With sources in order of how soon they are full, that is one level:
    the share per unit of weight that is left at the first source that does not fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    sources = sources.withColumn("weight", F.element_at(cycle, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
    most = F.col("source_size") * passes
    full_first = Window.orderBy(most / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.sum(most).over(full_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + most
    weight = F.sum("weight").over(full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(rest / weight <= most / F.col("weight"), rest / weight)
    sources = sources.withColumn("level", level)
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return sources.select("source", "source_no", "source_size", F.least(most.cast("double"), level * F.col("weight")).alias("target"))


def draw_slots(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every slot of the mix: source_no, slot, output_shard, the block it takes and how many words.

    A pass takes the full blocks in permuted order and then the rest of the stream; the last slot
    of a source takes only as many words as its target still wants.
    """
    full = F.expr(f"source_size div {block}")
    plan = sources.where("source_size > 0").withColumns({"want": F.round("target").cast("long"), "full": full})
    plan = plan.withColumns({
        "last_pass": F.col("want") % F.col("source_size"),
        "factor": F.coalesce(*(F.when(F.col("full") % p != 0, p) for p in MULTIPLIERS), F.lit(1)),
        "shift": F.when(F.col("full") > 0, F.pmod(F.xxhash64("source_no"), "full")).otherwise(0)})
    plan = plan.withColumn("slots", F.expr("want div source_size") * (F.col("full") + 1) + F.ceil(F.col("last_pass") / block))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS)
    plan = plan.withColumn("shards", F.greatest(shards, F.lit(1))).where("slots > 0")
    chunk = 4096
    chunks = plan.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {chunk})"))).repartition("source_no", "chunk")
    slots = chunks.withColumn("slot", F.explode(F.expr(f"sequence(chunk * {chunk}, least(slots, (chunk + 1) * {chunk}) - 1)")))
    slots = slots.withColumns({"pass": F.expr("slot div (full + 1)"), "place": F.expr("slot % (full + 1)")})
    slots = slots.withColumn("block", F.when(F.col("place") < F.col("full"), (F.col("place") * F.col("factor") + F.col("shift")) % F.col("full")).otherwise(F.col("full")))
    slots = slots.withColumn("length", F.when(F.col("place") < F.col("full"), F.lit(block).cast("long")).otherwise(F.col("source_size") - F.col("full") * block))
    words = F.when(F.expr("pass = want div source_size"), F.least("length", F.col("last_pass") - F.col("place") * block)).otherwise(F.col("length"))
    return slots.select("source_no", "slot", F.pmod(F.xxhash64("source_no", "slot"), "shards").alias("output_shard"), "block", "length", words.alias("words")).where("words > 0")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES, block: int = BLOCK) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, and which output shards get them.

    Needs columns doc_id, text and source; others are ignored.  A null text has no words, a null
    source is a source of its own, rows that repeat are separate documents, and an empty table gives
    an empty result.  The same table always gives the same mix.

    Returns doc_id, version (a hash of the text), source, size, source_size, target, taken and
    output_shards, a list of (output_shard, words) in order whose words add up to ``taken``.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", F.xxhash64("text").alias("version"), "source", size.alias("size")), "mix-sizes")
    sources = stored(source_targets(sized, weights, passes), "mix-sources")
    slots = draw_slots(sources, block).select("source_no", "block", "output_shard", "words")
    known = sized.join(sources, same(sized, sources, ["source"])).drop(sources["source"])
    filled = running_total(known.where("size > 0"), ["source_no"], ["doc_id", "version"], "size", "start")
    pieces = filled.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
    pieces = pieces.withColumns({
        "from": F.greatest(F.col("start") - F.col("block") * block, F.lit(0)),
        "to": F.least(F.col("start") + F.col("size") - F.col("block") * block, F.lit(block))})
    # a slot takes the first words of its block, nearly always all of them
    part = F.when(F.col("words").isNull(), 0).otherwise(F.greatest(F.least("to", "words") - F.col("from"), F.lit(0)))
    row = ["doc_id", "version", "source", "size", "source_size", "target"]
    shares = pieces.join(slots, ["source_no", "block"], "left").groupBy(*row, "start", "output_shard").agg(F.sum(part).alias("words"))
    share = F.when(F.col("words") > 0, F.struct("output_shard", "words"))
    taken = shares.groupBy(*row, "start").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(share)).alias("output_shards"))
    nothing = F.array().cast(taken.schema["output_shards"].dataType)
    return taken.select(*row, "taken", "output_shards").union(known.where("size = 0").select(*row, F.lit(0).cast("long"), nothing))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """``docs`` as whole documents in the mix: each row once for every pass that takes it.

    A document of which the last pass takes a part is kept in that pass with the probability of
    that part, by a repeatable draw.  Documents without words are left out.
    """
    mixed = mix_sources(docs, weights, passes).where("size > 0").groupBy("doc_id", "version").agg(
        (F.sum("taken") / F.sum("size")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", "version", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    mixed = mixed.select("doc_id", "version", F.floor(F.col("share") + draw).cast("int").alias("copies")).where("copies > 0")
    keyed = docs.withColumn("version", F.xxhash64("text"))
    joined = keyed.join(mixed, same(keyed, mixed, ["doc_id", "version"]))
    return joined.withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))).select(*(keyed[c] for c in docs.columns))
