"""Put linked documents into the same shard, by label propagation under quotas.

Documents that share a link belong together; equal texts share one unless other links are given.
Starting from an even spread, every document moves towards the shard where most of those it is
linked with lie, as far as that shard has room.  Who finds no room goes, next to its neighbours,
where there is some.  Rounds go on while fewer documents are apart from their neighbours.  Documents
without links fill the shards up, so that their counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicksnap.llm.work import running_total, same, stored


def place_on(rooms: list[int], position: Column) -> Column:
    """The shard of a place on a line on which the shards lie one after another, by their rooms."""
    ends = [sum(rooms[: i + 1]) for i in range(len(rooms))]
    return F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda end: end <= position)).cast("int")


def in_line(rows: DataFrame, by: list[str], out: str) -> DataFrame:
    """Add each row's place among the rows of the same ``by``, with those of one ``link`` in a row.

    Links are placed by their counts first, so a link that holds most rows is still spread.
    """
    groups = running_total(rows.groupBy(*by, "link").agg(F.count("*").alias("n")), by, ["link"], "n", "start").drop("n")
    ranked = running_total(rows.withColumn("one", F.lit(1)), [*by, "link"], ["doc_id", "row"], "one", "nth").drop("one")
    joined = ranked.join(groups, same(ranked, groups, [*by, "link"]))
    return joined.select(*(ranked[c] for c in rows.columns), (F.col("start") + F.col("nth")).alias(out))


def wishes(links: DataFrame, votes: DataFrame) -> DataFrame:
    """For each row the shard where most of its neighbours lie, and the link that speaks for it."""
    loudest = F.struct("n", F.xxhash64("link", "shard"))
    heard = votes.groupBy("link").agg(F.max_by("shard", loudest).alias("shard"), F.max("n").alias("n"))
    weighed = links.join(heard, "link").groupBy("row", "doc_id", "shard").agg(F.sum("n").alias("n"), F.min("link").alias("link"))
    best = weighed.groupBy("row", "doc_id").agg(F.max(F.struct("n", "shard", "link")).alias("best"))
    return best.select("row", "doc_id", "best.shard", "best.link")


def move(links: DataFrame, votes: DataFrame, rooms: list[int]) -> DataFrame:
    """One round: everyone to the shard it wishes for, first come first served, the others to the rest."""
    asked = stored(in_line(wishes(links, votes), ["shard"], "place"), "shard-wishes")
    room = F.element_at(F.array(*map(F.lit, rooms)), F.col("shard") + 1)
    came = {r["shard"]: r["count"] for r in asked.groupBy("shard").count().collect()}
    left = [room - min(room, came.get(i, 0)) for i, room in enumerate(rooms)]
    rest = in_line(asked.where(F.col("place") >= room).select("row", "doc_id", "link"), [], "place")
    stay = asked.where(F.col("place") < room).select("row", "shard")
    return stored(stay.union(rest.select("row", place_on(left, F.col("place")))), "linked-shards")


def count_votes(links: DataFrame, placed: DataFrame) -> DataFrame:
    return stored(links.join(placed, "row").groupBy("link", "shard").agg(F.count("*").alias("n")), "shard-votes")


def propagate(links: DataFrame, rooms: list[int]) -> DataFrame:
    """Shards (row, shard) for all rows of ``links`` (row, doc_id, link)."""
    even = F.pmod(F.xxhash64("doc_id", "row"), F.lit(len(rooms))).cast("int")
    votes = count_votes(links, links.select("row", even.alias("shard")).distinct())
    best, fewest = None, float("inf")
    while True:
        placed = move(links, votes, rooms)
        votes = count_votes(links, placed)
        by_link = votes.groupBy("link").agg((F.sum("n") - F.max("n")).alias("apart"))
        apart = by_link.agg(F.sum("apart")).first()[0] or 0
        if apart >= fewest:
            return best
        if not apart:
            return placed
        best, fewest = placed, apart


def shard_documents(docs: DataFrame, shards: int = 8, links: DataFrame | None = None) -> DataFrame:
    """Deal ``docs`` to ``shards`` of equal count (at most one apart), keeping linked documents together.

    Needs columns doc_id and text; others are ignored.  ``links`` (doc_id, link) may tell which
    documents belong together; by default, those of equal text do, null texts included.  Rows that
    repeat are separate documents.  An empty table gives an empty result.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard and slot (its place
    in the shard, gapless from 0).
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("link"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    count = rows.count()
    rooms = [count // shards + (i < count % shards) for i in range(shards)]
    if links is None:
        links = rows.select("row", "doc_id", "link")
    else:
        links = rows.select("row", "doc_id").join(links.select("doc_id", F.xxhash64("link").alias("link")), "doc_id").select("row", "doc_id", "link").distinct()
    shared = links.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    linked = propagate(stored(links.join(shared, "link").select("row", "doc_id", "link"), "shard-links"), rooms)
    taken = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    left = [room - taken.get(i, 0) for i, room in enumerate(rooms)]
    columns = ["doc_id", "size", "text_crc32", "row"]
    free = running_total(rows.join(linked, "row", "left_anti").select(*columns, F.lit(1).alias("one")), [], ["doc_id", "text_crc32"], "one", "place")
    both = rows.join(linked, "row").select(*columns, "shard").union(free.select(*columns, place_on(left, F.col("place")).alias("shard")))
    both = stored(both.withColumn("one", F.lit(1)), "shards")
    return running_total(both, ["shard"], ["doc_id", "text_crc32"], "one", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
