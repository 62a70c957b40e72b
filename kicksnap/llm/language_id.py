"""Identify languages by prediction by partial matching over bytes.

Each language has a tree of the byte contexts seen in its sample.  A byte is coded in the longest
context that knows it; each longer context that does not adds the cost of an escape.  The statistics
stay frozen, so the cost of a byte depends only on the bytes just before it, and a whole text's exact
code length is a sum of looked-up costs.  The language with the shortest code is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicksnap.llm import flat

ORDER = 4
FIT_ROWS = 400
"""Labelled rows per language that a model learns from."""
FIT_BYTES = 1 << 16
"""Of longer texts, a stretch from the middle is learned from."""
GRAM_BITS = 8 * (ORDER + 1)
MODEL_GRAMS = 1 << 20
"""Bounds the grams per language of a model that learns from all texts."""
UNKNOWN = "und"
BENEFIT = 16
"""Bytes added to a text's length before its code length is judged, as a few bytes tell little."""
ALWAYS_FITS = 3.0
"""Bits per byte that any language allows, as held-out copies of learned texts show no range."""


@dataclass
class Costs:
    """Rows of bits per language for sorted keys; absent keys cost nothing here."""

    keys: np.ndarray
    bits: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


@dataclass
class LanguageModel:
    """Costs of grams and of escapes from contexts, by context length; ``languages`` names the columns."""

    languages: list[str]
    grams: list[Costs]
    escapes: list[Costs]

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram of ORDER + 1 bytes, per language."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            own = codes[left] & ((1 << 8 * (order + 1)) - 1)
            at, known = self.grams[order].find(own)
            out[left[known]] += self.grams[order].bits[at[known]]
            left, own = left[~known], own[~known]
            if not len(left):
                break
            at, known = self.escapes[order].find(own >> 8)
            out[left[known]] += self.escapes[order].bits[at[known]]
        return out


def grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every byte, it and the ORDER bytes before it as one number; zeros stand before a text."""
    out = data.astype(np.int64)
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.int64)
        before[back:] = data[:-back]
        out |= np.where(place >= back, before, 0) << (8 * back)
    return out


def learn(gram: np.ndarray, language: np.ndarray, count: np.ndarray, languages: list[str]) -> LanguageModel:
    """A model from counts of (gram of ORDER + 1 bytes, language number)."""
    n = len(languages)
    levels, escapes = [], []
    shorter = Costs(np.arange(1), np.full((1, n), 8.0))
    for order in range(ORDER + 1):
        keys, which = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        if order == 0:
            which, keys = keys[which], np.arange(256)
        seen = np.zeros((len(keys), n))
        np.add.at(seen, (which, language), count)
        context, parent = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.zeros((len(context), n)), np.zeros((len(context), n))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        room = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / room), 0)
        below = np.full((len(keys), n), 8.0) if order == 0 else shorter.bits[shorter.find(keys & ((1 << 8 * order) - 1))[0]]
        bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / room[parent]), escape[parent] + below)
        shorter = Costs(keys, bits)
        levels.append(Costs(keys, bits.astype(np.float32)))
        escapes.append(Costs(context, escape.astype(np.float32)))
    return LanguageModel(languages, levels, escapes)


def draw(labelled: DataFrame, rows: int = FIT_ROWS, longest: int = FIT_BYTES) -> DataFrame:
    """At most ``rows`` rows (lang, text) of each ``lang``, drawn by a hash of ``doc_id``.

    Of texts of more than ``longest`` bytes, a stretch from the middle is taken, which is no longer
    than that.  Null languages and texts without letters are passed over and take no places.
    Rows are counted first, so that only about twice as many as are drawn have to be ordered,
    however many there are.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("_draw", F.xxhash64("doc_id"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("_draw") / F.lit(2.0**64) + 0.5
    front = labelled.join(F.broadcast(sizes), "lang").where(share * F.col("_rows") <= 2 * rows + 100)
    characters = max(1, longest // 4)
    middle = F.substring("text", F.greatest(F.lit(1), ((F.length("text") - characters) / 2).cast("int")), F.lit(characters))
    front = front.select("lang", "_draw", F.when(F.octet_length("text") <= longest, F.col("text")).otherwise(middle).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_draw", "text"))
    return front.withColumn("_place", place).where(F.col("_place") <= rows).select("lang", "text")


def count_grams(texts: DataFrame) -> DataFrame:
    """How often (``n``) each ``gram`` stands in the texts of each ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            lang = batch["lang"].dictionary_encode()
            number = np.repeat(np.asarray(lang.indices).astype(np.int64), np.diff(starts))
            key, n = np.unique(grams(data, starts) | number << GRAM_BITS, return_counts=True)
            columns = [lang.dictionary.take(pa.array(key >> GRAM_BITS)), pa.array(key & ((1 << GRAM_BITS) - 1)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_counts(counts: DataFrame) -> LanguageModel:
    """A model from the result of ``count_grams``."""
    counts = counts.select("lang", "gram", "n").toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    number = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy()) if languages else np.zeros(0, np.int64)
    return learn(np.asarray(counts["gram"]), number, np.asarray(counts["n"]), languages)


def fit(labelled: DataFrame, rows: int = FIT_ROWS, longest: int = FIT_BYTES) -> LanguageModel:
    """Learn from the rows that ``draw`` takes."""
    return learn_counts(count_grams(draw(labelled, rows, longest)))


def fit_all(labelled: DataFrame, most: int = MODEL_GRAMS) -> LanguageModel:
    """Learn from every byte of all texts (lang, text) with a language and a letter.

    To keep the model small however much there is to learn from, a gram that makes up less than one
    in ``most`` of its language's bytes is counted with a shorter context, as if the text began there.
    Shorter contexts so keep their full counts, and a language has at most ``most`` + 256 grams.
    """
    texts = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("_size"))
    counts = count_grams(texts).join(F.broadcast(sizes), "lang")
    for context in range(ORDER - 1, -1, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (context + 1)) - 1))
        gram = F.when(F.col("n") * most < F.col("_size"), shorter).otherwise(F.col("gram"))
        counts = counts.groupBy("lang", "_size", gram.alias("gram")).agg(F.sum("n").alias("n"))
    return learn_counts(counts)


def measure(docs: DataFrame, shared: Broadcast[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``_rate`` to ``docs``, from the whole of ``text`` alone.

    ``score`` is the probability of that language, given equal odds before the text is read.  A text
    that is null or has no letter is ``und`` with score 0, as is every text under a model that
    learned no language; ties go to the first language by name.  ``_rate`` is the code length in that
    language in bits per byte, for a text longer by BENEFIT.
    """
    added = ["lang_pred", "score", "_rate"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, data, starts in flat.text_slices(batches, "text"):
            best, odds, rate = np.full(len(batch), -1), np.zeros(len(batch)), np.zeros(len(batch))
            full = np.flatnonzero(batch["_lettered"].to_numpy(zero_copy_only=False))
            if len(full) and model.languages:
                codes = grams(data, starts)
                bits = np.zeros((len(full), len(model.languages)))
                for a in range(0, len(data), flat.SLICE_BYTES):
                    row = np.searchsorted(starts[full], np.arange(a, min(len(data), a + flat.SLICE_BYTES)), "right") - 1
                    new = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                    bits[row[new]] += np.add.reduceat(model.bits(codes[a : a + flat.SLICE_BYTES]), new, axis=0, dtype=np.float64)
                best[full] = bits.argmin(axis=1)
                odds[full] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                rate[full] = bits.min(axis=1) / (np.diff(starts)[full] + BENEFIT)
            names = pa.array([model.languages[i] if i >= 0 else UNKNOWN for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names, pa.array(odds), pa.array(rate)], [*batch.schema.names[:-1], *added])

    kept = docs.drop(*added)
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "_rate": F.lit(0.0)}).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return kept.withColumn("_lettered", lettered).mapInArrow(score, schema)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, as ``measure`` finds them."""
    return measure(docs, docs.sparkSession.sparkContext.broadcast(model)).drop("_rate")


def highest_rates(labelled: DataFrame, shared: Broadcast[LanguageModel]) -> list[float]:
    """For each language of the model, the ``_rate`` above which a text is not written in it.

    That is twice as far above the language's median as 99 in 100 of the ``labelled`` documents lie,
    of that language or of all, whichever is more: a few documents don't show the whole range.  All of
    them are measured, and counted by their rate in thousandths of a bit.  The model must not have
    learned from them.  A language without any takes the highest rate of the others, or else 8 bits,
    with which nothing is gained over the plain text.
    """
    seen = measure(labelled.select("lang", "text"), shared).where("lang = lang_pred AND score > 0")
    seen = seen.groupBy("lang", F.round("_rate", 3).alias("rate")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    lang, rate, n = np.array(seen["lang"].to_pylist(), object), np.asarray(seen["rate"]), np.asarray(seen["n"])
    quantile = lambda values, share, of: np.quantile(values[of], share, weights=n[of], method="inverted_cdf")
    middle = {name: quantile(rate, 0.5, lang == name) for name in set(lang)}
    above = rate - np.array([middle[name] for name in lang])
    reach = lambda of: 2 * quantile(above, 0.99, of)
    highest = {name: max(ALWAYS_FITS, m + max(reach(n > 0), reach(lang == name))) for name, m in middle.items()}
    return [float(highest.get(name, max(highest.values(), default=8.0))) for name in shared.value.languages]


def held_out() -> F.Column:
    """A fifth of all documents, by the CRC-32 of ``doc_id`` as text, that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def identify(docs: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Learn from the documents of ``docs`` that are not held out, then predict for all of them.

    Returns every column of ``docs`` with held_out, lang_pred and score, replacing columns of those
    names.  Needs doc_id, text and lang; ``lang`` is read only to learn.
    """
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"), rows)
    return predict(docs.withColumn("held_out", held_out()), model)


def known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is recognised.

    Texts without letters go, as do texts that fit two languages equally badly and texts that even
    the best language codes worse than its own documents: those in languages that no label teaches,
    and lettered junk.  All labelled documents count: those held out set how badly a text may fit, and
    the model learns from the others.
    """
    labelled = docs.select("doc_id", "text", "lang")
    model = fit_all(labelled.where(~held_out()))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = measure(docs, shared).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    if model.languages:
        highest = F.array(*map(F.lit, highest_rates(labelled.where(held_out()), shared)))
        place = F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang_pred"))
        found = found.where(F.col("_rate") <= F.get(highest, (place - 1).cast("int")))
    return found.select(*docs.columns)
