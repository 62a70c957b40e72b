"""Quality rules: counts of words, lines and symbols, then likeness to trusted texts.

Likeness is a log-likelihood ratio.  The grams of every text are hashed into buckets; one multinomial
over the buckets describes the trusted texts, another the whole corpus, and a text's score is the mean
log ratio of the two over its grams.  A document is kept if its score reaches a threshold that the
labelled documents set, so the same table always gives the same verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat
from kicksnap.llm.counting import codes, codes_in_rows, first_of_each, row_sums, stretches
from kicksnap.llm.work import stored

GRAM = 4
"""Bytes in a gram."""
BUCKET_BITS = 14
FIT_ROWS = 20_000
"""Labelled documents that the trusted multinomial and the threshold are learned from."""
PRIOR = 1.0
"""Grams added to seen and to expected ones, so that rare buckets say little."""
FEWEST_WORDS = 20
MOST_REPEATED = 30
"""Percent of words in repeated windows."""
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words lie in a window of 8 words that starts twice or more in the same row.

    A window across rows equals no other, as each word's number also tells its row.
    """
    inside = np.zeros(len(word) + 1, np.int64)
    if len(word) < 8:
        return inside[:-1] > 0
    number = codes_in_rows(word, row)
    for span in (1, 2, 4):
        number = codes_in_rows(number[span:], number[:-span])
    again = np.flatnonzero(np.bincount(number)[number] > 1)
    inside[again] += 1
    np.subtract.at(inside, again + 8, 1)
    return np.cumsum(inside[:-1]) > 0


def repeated_lines(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the lines that hold a word and equal an earlier line; ``first`` has each word's place."""
    breaks = np.flatnonzero(data == 0x0A)
    opens, ends = np.sort(np.append(starts[:-1], breaks + 1)), np.sort(np.append(breaks, starts[1:]))
    line = codes(stretches(data[data != 0x0A], ends - opens))
    worded = np.searchsorted(first, ends) > np.searchsorted(first, opens)
    row, line = np.searchsorted(starts, opens[worded], "right") - 1, line[worded]
    again = ~first_of_each(codes_in_rows(line, row))
    return np.bincount(row[again], minlength=len(starts) - 1)


def count_texts(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS of every row."""
    rows = len(starts) - 1
    first, end = flat.word_bounds(data, starts)
    row = np.searchsorted(starts, first, "right") - 1
    inside = ~flat.SPACES[data]
    again = repeated_words(codes(stretches(data[inside], end - first)), row)
    return {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": row_sums(inside & (data & 0xC0 != 0x80), starts),
        "n_symbols": row_sums(SYMBOLS[data], starts),
        "n_dup_lines": repeated_lines(data, starts, first),
        "n_repeat_words": np.bincount(row[again], minlength=rows)}


def gram_buckets(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every gram that lies in one row, some at a time."""
    for a in range(0, len(data) - GRAM + 1, flat.SLICE_BYTES):
        b = min(a + flat.SLICE_BYTES, len(data) - GRAM + 1)
        gram = np.zeros(b - a, np.uint32)
        for i in range(GRAM):
            gram = gram << np.uint32(8) | data[a + i : b + i]
        gram *= np.uint32(0x9E3779B1)
        whole = np.maximum(starts[1:] - GRAM + 1, starts[:-1])
        row = np.repeat(np.arange(len(whole)), np.diff(np.clip(starts, a, b)))
        kept = np.arange(a, b) < whole[row]
        yield row[kept], (gram >> np.uint32(32 - BUCKET_BITS))[kept]


def count_grams(docs: DataFrame) -> np.ndarray:
    """How many grams of all ``docs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, data, starts in flat.text_slices(batches, "text"):
            for _, bucket in gram_buckets(data, starts):
                seen += np.bincount(bucket, minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(seen[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BUCKET_BITS, np.int64)
    out[np.asarray(found["bucket"])] = np.asarray(found["n"])
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, how much likelier a trusted text is to use it than the corpus."""
    expected = corpus * (trusted.sum() / max(1, corpus.sum()))
    return np.log((trusted + PRIOR) / (expected + PRIOR))


def measure(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` without text, with COUNTS, base_failed and ``score``, the mean log ratio of a text's grams."""
    kept = docs.drop("text", *COUNTS, "base_failed", "score")
    names, schema = kept.columns, kept.schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("score", "double")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            counts = count_texts(data, starts)
            failed = (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            total = np.zeros(len(batch))
            for row, bucket in gram_buckets(data, starts):
                total += np.bincount(row, ratios[bucket], len(batch))
            score = total / np.maximum(1, np.diff(starts) - GRAM + 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(score)], schema.names)

    return docs.select(*names, "text").mapInArrow(count, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts of about ``rows`` labelled documents (columns text and trusted), drawn by a hash of doc_id."""
    labels = labels.where("doc_id is not null and trusted is not null").groupBy("doc_id").agg(F.min("trusted").alias("trusted"))
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    total = labels.count()
    drawn = labels.where(share * total <= 2 * rows + 100).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "trusted")


def best_threshold(score: np.ndarray, trusted: np.ndarray) -> float:
    """The lowest score to keep, so that the shares of trusted documents lost and of others kept are least.

    Minus infinity unless there are both kinds.
    """
    if trusted.all() or not trusted.any():
        return -np.inf
    order = np.argsort(score, kind="stable")
    score, trusted = score[order], trusted[order]
    lost = np.append(0, np.cumsum(trusted)) / trusted.sum()
    kept = 1 - np.append(0, np.cumsum(~trusted)) / (~trusted).sum()
    cuts = np.append(True, score[1:] > score[:-1])
    best = int(np.argmin(np.where(cuts, (lost + kept)[:-1], np.inf)))
    return float(score[best] if best == 0 else (score[best] + score[best - 1]) / 2)


def judge(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Decide for every document whether to keep it.

    ``docs`` needs doc_id and text, ``labels`` doc_id and trusted (boolean); other columns are ignored,
    and of repeated labels the strictest holds.  Null texts have no words and fail the base rules, rows
    that repeat get equal verdicts, and an empty table gives an empty result.  Unless the labelled
    documents that pass the base rules are of both kinds, the base rules alone decide.

    Returns doc_id, COUNTS, base_failed, score and kept.
    """
    sample = stored(labelled_sample(docs, labels, rows), "labelled")
    ratios = log_ratios(count_grams(sample.where("trusted")), count_grams(docs))
    seen = measure(sample, ratios).where("not base_failed").select("trusted", "score").toArrow()
    threshold = best_threshold(np.asarray(seen["score"]), np.asarray(seen["trusted"]).astype(bool))
    return measure(docs.select("doc_id", "text"), ratios).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(threshold)))
