"""From raw documents to packed training sequences.

Each stage works on what the one before it left, which is written as Parquet and read again, so that
no stage is computed twice and lost executors cost only their own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kicksnap.llm import language_id, length_packing, ngram_join, source_mix, suffix_dedup
from kicksnap.llm.work import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language_id.known_language(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_of_each(docs, 5, 80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that several documents share."""
    return suffix_dedup.without_repeats(docs, 200).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight in the mix asks for."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, one row for each piece of a document."""
    return length_packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_each),
    ("passage removal", remove_repeated_passages),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
