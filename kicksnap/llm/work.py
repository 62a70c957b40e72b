"""Work tables in the shared folder, and running totals that no single task has to gather."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kicksnap.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the folder named by ``spark.checkpoint.dir`` and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition in which NULL keys equal each other."""
    return reduce(Column.__and__, (left[k].eqNullSafe(right[k]) for k in keys))


def with_partner(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` occur in ``others``, and few more; a join can then tell exactly.

    Marks the hashes of the keys in bitmaps of 8 MB together, whatever the size of ``others``, so they
    can be sent to all tasks.  Long rows without a partner are then not shuffled for the join.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(1 << 26))
    number, bit = F.bitmap_bucket_number("_place"), F.bitmap_bit_position("_place")
    maps = others.select(place.alias("_place")).groupBy(number.alias("_number")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    marked = rows.withColumn("_place", place).join(F.broadcast(maps), number == F.col("_number"))
    byte = F.conv(F.hex(F.substring("_bits", F.expr("int(bitmap_bit_position(_place) div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    return marked.where(F.expr("1 << int(bitmap_bit_position(_place) % 8)").bitwiseAND(byte) != 0).select(*rows.columns)


def running_total(df: DataFrame, by: list[str], order: list[str], value: str, out: str, buckets: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``by`` that stand earlier.

    Rows stand in a pseudorandom but repeatable order, by a hash of the ``order`` columns, which
    should tell rows apart.  Hash buckets are summed first and only their sums are ordered, so a
    group that holds most rows is still spread over ``buckets`` small windows.
    """
    mark = F.xxhash64(*order)
    placed = df.withColumn("_mark", mark).withColumn("_bucket", F.pmod("_mark", F.lit(buckets)).cast("int"))
    sums = placed.groupBy(*by, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*by, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_bucket").orderBy("_mark", *order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = placed.join(sums, same(placed, sums, [*by, "_bucket"]))
    return joined.select(*(placed[c] for c in df.columns), (F.col("_before") + F.col("_inside")).cast("long").alias(out))
