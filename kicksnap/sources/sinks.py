"""Writers: full replacement, day-partition replacement and dated day exports.

Plain Parquet has no transactions.  Merges into a stored table therefore go through ``merges``, which
uses the writers here for its last step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kicksnap.schemas import PARTITION_COLUMNS
from kicksnap.session import new_work_dir


def write_clustered(df: DataFrame, target: str, cluster_by: Sequence[str] = ()) -> None:
    """Write a new table whose files each hold few values of ``cluster_by``, in order, so that
    filters on them skip most of the files' blocks."""
    if cluster_by:
        df = df.hint("rebalance", *cluster_by).sortWithinPartitions(*cluster_by)
    df.write.parquet(target)


def _writer(df: DataFrame, partition_by: Sequence[str]):
    if partition_by:
        # Rebalance on the partition columns: AQE splits a large day into several advisory-sized
        # tasks and packs small days together, so each day gets a few well-sized files instead of
        # one small file per upstream task.
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
        return df.write.partitionBy(*partition_by)
    return df.write


def write_full(df: DataFrame, target: str, partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Create or replace the whole table at ``target``."""
    (_writer(df, partition_by).mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(target))


def write_touched_partitions(df: DataFrame, target: str,
                             partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Replace only the partitions that occur in ``df``; all other partitions stay as they are."""
    (_writer(df, partition_by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(target))


def append_rows(df: DataFrame, target: str, partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Add rows to ``target`` as new files; what is stored stays as it is."""
    _writer(df, partition_by).mode("append").parquet(target)


def clear_partition(spark: SparkSession, target: str, schema: StructType, values: Sequence[int | None],
                    partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Overwrite one partition of ``target`` with no rows, so that it holds no data file.

    Replacing touched partitions leaves alone those that the new data has no row for."""
    names = (f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_by, values))
    nothing = spark.createDataFrame([], schema)
    (nothing.write.partitionBy(*partition_by).mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet("/".join([target.rstrip("/"), *names])))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, cutting its lineage.

    Used for a result that several later steps read (for example a batch that decides both the
    touched days and the merge), so it is computed once and survives lost executors."""
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def day_folder(dest: str, y: str, m: str, d: str) -> str:
    return f"{dest.rstrip('/')}/{y}/{m}/{d}"


def write_day_export(df: DataFrame, dest: str, y: str, m: str, d: str, fmt: str = "parquet") -> str:
    """Write one day's rows into ``dest/y/m/d``, replacing what was there."""
    path = day_folder(dest, y, m, d)
    df.write.mode("overwrite").format(fmt).save(path)
    return path
