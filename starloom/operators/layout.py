"""Physical table layout: co-location, sort order, replication and file parallelism.

These choices never change query results; they change which stages shuffle
and how much of a file a filter can skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_colocated(df: DataFrame, table: str, key: str | Sequence[str], buckets: int,
                    path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a catalog table bucketed on ``key``.

    Two tables bucketed on their join key into the same number of buckets join
    bucket by bucket, with no shuffle of either side. ``sort_by`` additionally
    sorts each bucket file, which tightens Parquet min/max statistics.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # Hash partitioning into as many partitions as buckets uses the bucket
    # hash, so each write task holds exactly one bucket and writes one file.
    writer = (df.repartition(buckets, *keys).write.mode("overwrite").format("parquet")
              .option("path", path))
    writer = writer.bucketBy(buckets, *keys)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def write_sorted(df: DataFrame, path: str, key: str | Sequence[str],
                 num_partitions: int | None = None) -> None:
    """Range-partition and sort on ``key`` so range filters skip files and row
    groups; without ``num_partitions`` adaptive execution sizes the ranges."""
    keys = [key] if isinstance(key, str) else list(key)
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


#: Stored bytes up to which a dimension is sent to every executor. Unpacked rows take a few times as much.
REPLICATED_BYTES = 16 << 20


def replicate(stored: DataFrame, limit: int = REPLICATED_BYTES) -> DataFrame:
    """A stored dimension, marked for sending whole to every executor if its files are small enough.

    The files' sizes are summed when this is called, whatever Spark estimates, so facts stay where they lie as
    long as the dimension fits. Beyond ``limit`` the join is left to Spark, which then shuffles both sides.
    """
    files = stored.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.sum("file_size")).first()[0] or 0
    return F.broadcast(stored) if size <= limit else stored


def rebalance(df: DataFrame, n: int | None = None, cols: Sequence[str] = ()) -> DataFrame:
    """Set the number of write tasks, optionally hash-partitioned on ``cols``."""
    if n is None:
        return df.repartition(*cols) if cols else df
    return df.repartition(n, *cols)


def reuse(df: DataFrame) -> DataFrame:
    """Keep a scanned table for several actions (memory, spilling to disk)."""
    return df.persist()


def to_columnar(spark: SparkSession, csv_path: str, schema: T.StructType, path: str,
                codec: str = "zstd", sep: str = ",", header: bool = True,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Compressed Parquet copy of delimited text, read back with its schema."""
    df = spark.read.schema(schema).option("header", header).option("sep", sep).option("escape", '"').csv(csv_path)
    writer = df.write.mode("overwrite").option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
