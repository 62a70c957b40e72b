"""Remove repeated word passages with a de Bruijn graph over the corpus.

Every ``window`` words in a row are an edge of the graph; the words that two neighbouring edges
share are the node between them.  Edges that follow each other in a document and share their least
gram form a path.  Paths that repeat unbranched from end to end are compacted: one join on the
path's hash settles all their edges.  Only where paths of one least gram differ, so that the graph
branches, are they opened into single edges, which are joined by their own hash.  The places where
edges start in their documents give back the repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicksnap.llm import flat, repeats
from kicksnap.llm.work import stored

GRAM = 8


def branch_edges(docs: DataFrame, judged: DataFrame, window: int) -> DataFrame:
    """One row per edge of each path that must be opened: doc_id, version, start, open, edge."""
    fields = ["first", "windows", "open"]

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in flat.text_slices(batches, "text"):
            words, word_at = repeats.word_units(data, starts)
            at, (first, edges, is_open) = repeats.list_rows(batch.column("of"))
            row = np.repeat(np.repeat(np.arange(len(batch)), np.diff(at)), edges)
            start = np.repeat(first, edges) + np.arange(len(row)) - np.repeat(np.cumsum(edges) - edges, edges)
            begin = word_at[row] + start
            edge = flat.stretch_hash(flat.prefix_sums(words), begin, begin + window).view(np.int64)
            ids = batch.select(repeats.DOC).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(start, pa.int32()), pa.array(np.repeat(is_open, edges)), pa.array(edge)],
                [*repeats.DOC, "start", "open", "edge"])

    return repeats.with_lists(docs, judged.where("open or example"), fields, "inner").mapInArrow(
        unfold, "doc_id long, version long, start int, open boolean, edge long")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Stretches (doc_id, version, start, stop; in words) covered by edges that occur twice or more."""
    judged = repeats.repeats(docs, repeats.word_units, window, GRAM, "graph")
    edges = stored(branch_edges(docs, judged, window), "graph-edges")
    again = edges.groupBy("edge").agg(F.count("*").alias("n")).where("n > 1").select("edge")
    branched = edges.where("open").join(again, "edge").select(*repeats.DOC, "start", (F.col("start") + window).alias("stop"))
    return repeats.whole_spans(judged, window).union(branched)


def remove_repeats(docs: DataFrame, window: int = 35, with_text: bool = True) -> DataFrame:
    """Remove every word of ``text`` covered by ``window`` words in a row that also start elsewhere.

    Words are runs of anything but ASCII white space.  The other start may lie in the same document
    or overlap; all copies go, and windows are judged on the texts as given.  Needs columns doc_id
    and text; others are ignored.  A null text has no words, shorter texts stay whole, rows that
    repeat are separate documents, and an empty table gives an empty result.

    Returns doc_id, version (a hash of the text), n_units (words), n_removed, n_spans, kept_sha256
    and kept_text (null unless ``with_text``), the kept words joined by one blank.
    """
    docs = repeats.versioned(docs)
    return repeats.cut_spans(docs, repeated_spans(docs, window), by_word=True, with_text=with_text)
