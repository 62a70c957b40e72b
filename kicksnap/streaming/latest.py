"""Latest scrape per product-day, maintained by a streaming aggregation.

The state of the aggregation is, per (trimmed id, day), the maximum of
``struct(loaded_at, url IS NULL, url, <other columns>)`` -- the same row the batch job keeps --
so arrival order and batch split never change the result and no watermark drops late scrapes.
That keeps one state entry per product-day for the life of the query (held in RocksDB by
``build_session``).
Each micro-batch's updated keys are written by ``foreachBatch`` into ``<out>/batch=<id>``,
replacing that folder, so a batch replayed after a restart rewrites the same files.  Readers take,
per key, the row of the highest batch.

``compact_batches`` folds every finished batch into one snapshot, ``<out>/_compacted/upto=<id>``
(Spark's partition discovery skips folders starting with ``_``).  Readers then read that snapshot
and only the batch folders after it (a partition filter), so the cost of a read follows the
number of product-days, not the number of micro-batches the stream has run.  Compaction writes a
new folder and deletes nothing; older batch and snapshot folders are no longer read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kicksnap.functions.normalize import snapshot_day, trim_id
from kicksnap.operators.dedup import latest_scrape_struct
from kicksnap.schemas import RAW_COLUMNS, RAW_SCHEMA
from kicksnap.sources.folders import numbered_subfolders

OTHER_COLUMNS = [c for c in RAW_COLUMNS if c not in ("id", "loaded_at", "url")]
LATEST_COLUMNS = ["id", "day"] + [c for c in RAW_COLUMNS if c != "id"]


def read_scrape_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Scrape files landing in ``folder`` (those matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def latest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: one row per (id, day) with the latest scrape's columns."""
    keyed = stream.select(trim_id("id").alias("id"), snapshot_day("loaded_at").alias("day"), latest_scrape_struct().alias("s"))
    agg = keyed.groupBy("id", "day").agg(F.max("s").alias("s"))
    return agg.select("id", "day", *[F.col(f"s.{c}").alias(c) for c in RAW_COLUMNS if c != "id"])


def start_batches(updates: DataFrame, out: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write each micro-batch's updated rows (optionally transformed) to ``out/batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


COMPACTED = "_compacted"


def latest_snapshot(spark: SparkSession, out: str) -> int | None:
    """The batch id the newest finished snapshot covers up to, or None before any compaction."""
    done = numbered_subfolders(spark, f"{out}/{COMPACTED}", "upto")
    return done[-1] if done else None


def read_latest_batches(spark: SparkSession, out: str, keys=("id", "day"), upto: int | None = None) -> DataFrame:
    """Current result: per key, the row from the highest batch that updated it.

    Starts from the newest snapshot and reads only the batches after it; ``upto`` stops at that
    batch."""
    rows = spark.read.parquet(out)
    base = latest_snapshot(spark, out)
    if upto is not None and base is not None and base > upto:
        base = None
    if base is not None:
        snapshot = spark.read.schema(rows.drop("batch").schema).parquet(f"{out}/{COMPACTED}/upto={base}")
        rows = rows.where(F.col("batch") > base).unionByName(snapshot.withColumn("batch", F.lit(base)))
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch")


def compact_batches(spark: SparkSession, out: str, keys=("id", "day")) -> int | None:
    """Fold all finished batches into one snapshot that later reads start from.

    Run it between triggers of an ``availableNow`` stream, or at any time while a continuous one
    runs: a batch still being written has no ``_SUCCESS`` marker yet and is left for the next
    compaction.  Returns the batch id the snapshot covers up to (None when there is no batch)."""
    finished = numbered_subfolders(spark, out, "batch")
    if not finished:
        return None
    upto = finished[-1]
    if upto == latest_snapshot(spark, out):
        return upto
    current = read_latest_batches(spark, out, keys, upto=upto)
    current.write.mode("overwrite").parquet(f"{out}/{COMPACTED}/upto={upto}")
    return upto


def run_latest_scrapes(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every scrape file available now, then return the latest scrape per product-day."""
    stream = read_scrape_stream(spark, folder, file_glob, max_files_per_trigger)
    query = start_batches(latest_state(stream), out, checkpoint)
    query.awaitTermination()
    return read_latest_batches(spark, out).select(*LATEST_COLUMNS)
