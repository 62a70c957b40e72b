"""Rebuild conversations from messages that quote each other, and take the quotes out.

Lines that begin with ``>`` quote another message; several marks quote what that one quoted.  The
paragraphs of each level are hashed, whatever their line breaks and case.  The message that wrote most
of what is quoted is taken, and among equals the one that itself quoted what stands at the next level.
The rarest paragraph leads to it first; a more frequent one is followed only if those from it on are
longer than what was found so far, so that greetings and signatures seldom are.  What a message quotes directly
is what it replies to; what it quotes at the next level is what that message replied to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm.work import stored

MARKS = re.compile(r"[ \t]*(?:>[ \t]?)+")
INTRODUCTION = re.compile(r"\b(wrote|writes|schrieb|escribió|a écrit)\s?:\s*$")
"""The line that names whom a message quotes, in common mail programs."""


def levels(text: str) -> list[tuple[int, str]]:
    """The paragraphs of a message with their quote levels, without lines that introduce a quote."""
    out: list[tuple[int, list[str]]] = []
    apart = True
    for line in text.splitlines():
        marks = MARKS.match(line)
        level, content = (marks[0].count(">"), line[marks.end():]) if marks else (0, line)
        if not content.strip():
            apart = True
            continue
        if out and level > out[-1][0] and INTRODUCTION.search(out[-1][1][-1]):
            out[-1][1].pop()
        if apart or level != out[-1][0]:
            out.append((level, []))
        out[-1][1].append(content)
        apart = False
    return [(level, "\n".join(lines)) for level, lines in out if lines]


def passage_key(paragraph: str) -> int:
    plain = " ".join(paragraph.casefold().split())
    return int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Per message: message_id, sent, role, its own text, and the passages (key, length) of each level.

    Level 0 is what it wrote itself.  Passages that repeat in a level count once.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, passages = [], []
            for text in batch["text"].to_pylist():
                found = levels(text or "")
                own.append(None if text is None else "\n\n".join(p for level, p in found if not level))
                each: dict[int, dict[int, int]] = {}
                for level, p in found:
                    each.setdefault(level, {})[passage_key(p)] = len(p)
                passages.append([{"level": level, "said": [{"key": k, "length": n} for k, n in sorted(said.items())]} for level, said in sorted(each.items())])
            kind = pa.list_(pa.struct([("level", pa.int32()), ("said", pa.list_(pa.struct([("key", pa.int64()), ("length", pa.int32())])))]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(own, pa.string()), pa.array(passages, kind)], ["message_id", "sent", "role", "text", "passages"])

    chosen = messages.select(F.col("message_id").cast("long").alias("message_id"), F.col("sent").cast("long").alias("sent"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(parse, "message_id long, sent long, role string, text string, passages array<struct<level:int,said:array<struct<key:long,length:int>>>>")


def quoted_messages(parsed: DataFrame) -> DataFrame:
    """For each message and quote level, the earlier message that it quotes most of.

    Messages that wrote and quoted the same are one writer, and quotations of the same are one
    question, so passages that very many write or quote don't make a pair for each two of them.  A
    passage quoted at the next level has the complement of its key.
    """
    rows = parsed.where("message_id is not null").select(F.struct(F.coalesce("sent", F.lit(0)).alias("sent"), "message_id").alias("message"), "passages")
    said = lambda level: f"coalesce(get(filter(passages, p -> p.level = {level}), 0).said, array())"
    above = lambda level: f"transform({said(level)}, s -> named_struct('key', ~s.key, 'length', s.length))"
    writers = rows.selectExpr("message", f"{said(0)}.key as wrote", f"{above(1)}.key as quoted").where("size(wrote) > 0")
    writers = stored(writers.groupBy("wrote", "quoted").agg(F.min("message").alias("original")), "writers")
    keys = writers.select("*", F.explode(F.concat("wrote", "quoted")).alias("key"))

    asked = rows.select("message", "passages", F.explode("passages.level").alias("level")).where("level > 0")
    asked = asked.selectExpr("message", "level", f"{said('level')} as own", f"{above('level + 1')} as next")
    alone = F.struct("own", F.slice("next", 1, 0).alias("next"))
    asked = asked.select("message", "level", F.explode(F.array_distinct(F.array(F.struct("own", "next"), alone))).alias("ask"))
    asked = stored(asked.select("message", "level", F.xxhash64("ask").alias("question"), "ask.*"), "quotations")
    questions = asked.groupBy("question").agg(F.first("own").alias("own"), F.first("next").alias("next"), F.min("message").alias("first"), F.max("message").alias("last"))

    quotes_nothing = F.when(F.size("quoted") == 0, F.col("original"))
    known = keys.groupBy("key").agg(F.count(F.lit(1)).alias("writers"), F.min("original").alias("earliest"), F.min(quotes_nothing).alias("starter"))
    lengths = F.expr("concat(transform(own, s -> struct(s.key, s.length as own, 0 as next)), transform(next, s -> struct(s.key, 0 as own, s.length as next)))")
    leads = questions.select("question", "first", "last", F.inline(lengths)).join(known, "key").where("earliest < last")
    leads = leads.groupBy("question", "first").agg(F.array_sort(F.collect_list(F.struct("writers", "key", "own", "next", "earliest", "starter"))).alias("leads"))
    rest = lambda part: F.expr(f"aggregate(slice(leads, place + 1, size(leads)), 0L, (n, s) -> n + s.{part})").alias(f"{part}_left")
    leads = leads.select("*", F.posexplode("leads").alias("place", "lead")).select(
        "question", "first", "place", (F.col("place") == F.size("leads") - 1).alias("at_end"), "lead.*", rest("own"), rest("next")).where("own_left > 0")
    leads = stored(leads, "leads")

    def weigh(leads: DataFrame) -> DataFrame:
        """How much the writers of each question's ``leads`` wrote of what it quotes.

        Whoever wrote its last, most frequent passage and no other is told by that alone."""
        pairs = leads.where("not at_end").select("question", "key").join(keys, "key").join(questions.select("question", "own", "next"), "question")
        shared = lambda asked, has: F.expr(f"aggregate(filter({asked}, s -> array_contains({has}, s.key)), 0L, (n, s) -> n + s.length)")
        found = pairs.select("question", "original", "quoted", shared("own", "wrote").alias("length"), shared("next", "quoted").alias("around")).where("length > 0")
        around = F.when((F.col("around") > 0) | (F.size("quoted") == 0), F.col("around")).otherwise(-1)
        only = leads.where("at_end and own > 0").selectExpr("question", "own as length", "inline(array(struct(-1L as around, earliest as original), struct(0L as around, starter as original)))")
        found = found.select("question", "length", around.alias("around"), "original").unionByName(only.where("original is not null"))
        return found.groupBy("question", "length", "around").agg(F.min("original").alias("original"))

    rarest = stored(weigh(leads.where("place = 0")), "rarest-leads")
    best = rarest.join(leads.where("place = 0").select("question", "first"), "question").where("original < first")
    best = best.groupBy("question").agg(F.max(F.struct("length", "around")).alias("best"))
    further = leads.where("place > 0").join(best, "question", "left").where(
        F.col("best").isNull() | (F.struct(F.col("own_left").alias("length"), F.col("next_left").alias("around")) >= F.col("best")))
    weighed = rarest.unionByName(weigh(further.drop("best")))

    matched = asked.select("message", "level", "question").join(weighed, "question").where("original < message")
    best = matched.groupBy("message", "level").agg(F.min(F.struct(-F.col("length"), -F.col("around"), "original")).alias("best"))
    return best.select("message", "level", "best.original")


def replies(quoted: DataFrame) -> DataFrame:
    """The message (message_id, parent_id) to which each one replies.

    That is the original at its lowest quote level.  A message that quotes nothing known is a reply
    all the same if a later one quotes it with what it replied to.
    """
    chain = quoted.groupBy("message").agg(F.array_sort(F.collect_list(F.struct("level", "original"))).alias("chain"))
    chain = chain.select("message", F.concat(F.array("message"), F.col("chain.original")).alias("chain"))
    steps = chain.select(F.posexplode(F.arrays_zip(
        F.slice("chain", 1, F.size("chain") - 1).alias("message"), F.slice("chain", 2, F.size("chain") - 1).alias("parent")))).select(
        F.col("pos").alias("level"), "col.message", "col.parent").where("parent < message")
    best = steps.groupBy("message").agg(F.min(F.struct("level", "parent")).alias("best"))
    return best.select("message.message_id", F.col("best.parent.message_id").alias("parent_id"))


def first_messages(links: DataFrame) -> DataFrame:
    """Where each reply chain begins: message_id, parent_id, conversation_id and turn, by doubling steps."""
    state = stored(links.select("message_id", "parent_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("turn")), "reply-steps")
    while True:
        above = state.select(F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("turn").alias("more"))
        if state.join(above, "up", "left_semi").isEmpty():
            return state.select("message_id", "parent_id", F.col("up").alias("conversation_id"), "turn")
        state = stored(state.join(above, "up", "left").select(
            "message_id", "parent_id", F.coalesce("further", "up").alias("up"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn")), "reply-steps")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link ``messages`` by what they quote, and order them by reply.

    Needs columns message_id, sent (any order in time; null counts as 0), role and text; others are
    ignored.  A message can only reply to an earlier one.  Where several wrote and quoted the same, the
    first stands for all.  Null and empty texts quote nothing, a row without an id stays alone, and rows
    that repeat an id share its place.  An empty table gives an empty result.

    Returns message_id, parent_id (null where a conversation begins), conversation_id (the message
    it began with), turn (how many messages led to this one), role and text, without quotes.
    """
    parsed = stored(parse_messages(messages), "parsed-messages")
    places = first_messages(stored(replies(quoted_messages(parsed)), "replies"))
    return parsed.join(places, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("conversation_id", "message_id").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "role", "text")
