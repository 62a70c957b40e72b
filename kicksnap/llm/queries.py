"""The operators applied to whole tables: each query reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.llm import (
    filter_audit, graph_dedup, language_id, lattice_links, length_packing, linked_shards, manifest, nearest, ngram_join, quality_rules, source_mix,
    suffix_dedup)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice or more."""
    out = suffix_dedup.remove_repeats(documents(spark, folder), 200, with_text=False)
    return out.selectExpr("doc_id", "n_units as n_bytes", "n_removed", "n_spans", "kept_sha256")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models learned from four fifths of them."""
    return language_id.identify(documents(spark, folder)).select("doc_id", "held_out", "lang_pred", "score")


def graph_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur twice or more."""
    out = graph_dedup.remove_repeats(documents(spark, folder), 35, with_text=False)
    return out.selectExpr("doc_id", "n_units as n_words", "n_removed", "kept_sha256")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources weighted 5, 2, 1 takes of each document."""
    return source_mix.mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "output_shards")


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.link_documents(documents(spark, folder), 3, 90).select("doc_id", "n_shingles", "component_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048 tokens."""
    return length_packing.pack_documents(documents(spark, folder)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label and a cosine of 0.93 or more, as components."""
    return lattice_links.link_vectors(embeddings(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, by inner product."""
    return nearest.nearest(embeddings(spark, folder), "vec_id % 20 = 0", 20)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal document counts that keep equal texts together."""
    out = linked_shards.shard_documents(documents(spark, folder), 8)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: rules on words and lines, then likeness to good texts that are not toxic."""
    trusted = labels(spark, folder).selectExpr("doc_id", "case when quality = 0 then false when coalesce(toxic, 0) = 0 then quality = 1 end as trusted")
    out = quality_rules.judge(documents(spark, folder), trusted)
    return out.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "score")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes at each step of every order they could run in."""
    return filter_audit.audit(documents(spark, folder), labels(spark, folder))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each document, held against texts of which about half have lost their line breaks."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return manifest.prove_documents(documents(spark, folder), altered)
