"""Store every event of arriving log files once.

Files repeat events, and later files deliver some again, however late. Copies
agree in every column but the file's name, so in their time as well: a batch is
compared only with stored events of the same days, which Parquet's statistics
find without reading the others. No state is kept besides the stored events.

Each batch becomes a part of the stored table and is published in one step, so
a batch that runs again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.published import WHOLE, Part, current_parts, publish, read_published, stage
from starloom.streaming.ingest import FILES_PER_BATCH, arriving_files

DAY_MS = 86_400_000


def new_events(batch: DataFrame, stored: DataFrame, time: str = "ts", file: str = "source_file") -> DataFrame:
    """The events of ``batch`` that ``stored`` lacks, each once and from the first file that has it.

    Events are equal when all columns but ``file`` are; NULL equals NULL.
    """
    columns = [c for c in batch.columns if c != file]
    once = batch.groupBy(*columns).agg(F.min(file).alias(file)).select(*batch.columns)
    days = [row[0] for row in batch.select(F.floor(F.col(time) / DAY_MS)).distinct().collect()]
    same_days = F.col(time).isNull() if None in days else F.lit(False)
    for day in days:
        if day is not None:
            same_days |= (F.col(time) >= day * DAY_MS) & (F.col(time) < (day + 1) * DAY_MS)
    # One comparison of whole events: with one for each column, planning takes longer than the join.
    digest, event = F.xxhash64(*columns), F.struct(*columns)
    known = stored.where(same_days).select(digest.alias("_digest"), event.alias("_event"))
    same = (F.col("_own") == F.col("_digest")) & event.eqNullSafe(F.col("_event"))
    return once.withColumn("_own", digest).join(known, same, "left_anti").drop("_own")


def store_events_once(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Add the events of every file that arrived under ``source`` since the last run to ``table``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if name not in current_parts(spark, table):
            found = stage(new_events(batch, read_published(spark, table, schema)), table)
            publish(spark, table, {name: found.get(WHOLE, Part(None))})

    stream = arriving_files(spark, source, schema, max_files_per_trigger=files_per_batch)
    query = (stream.writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
