"""Event-time counts per hour over arriving files.

A streaming aggregation over one-hour tumbling windows, with an event-time
watermark so that state is dropped once a window can no longer change. The
watermark delay is the allowed lateness plus one day: a row that arrives in a
file dated ``lateness_days`` after its event day must still find its window
open while the stream has already seen that later file's own events.

Updated window counts are written after each micro-batch into a folder of
that batch (rewritten as a whole if the batch is retried, so a restart never
counts twice); the current result is, per window, the count from the latest
batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import from_epoch_millis
from starloom.plans.weblogs import parsed_requests
from starloom.sources.published import matching_paths
from starloom.streaming.ingest import FILES_PER_BATCH, arriving_files


def hourly_counts(events: DataFrame, event_time: str, counts: dict[str, Column],
                  lateness_days: int) -> DataFrame:
    """Streaming counts per one-hour window of ``event_time`` with a bounded state."""
    delay = f"{lateness_days + 1} days"
    return (events.withWatermark(event_time, delay)
            .groupBy(F.window(event_time, "1 hour"))
            .agg(*[c.alias(n) for n, c in counts.items()])
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), *counts.keys()))


def run_hourly_counts(spark: SparkSession, source: str, schema: T.StructType,
                      prepare: Callable[[DataFrame], DataFrame], counts: dict[str, Column],
                      lateness_days: int, updates: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every file that arrived under ``source`` since the last run, in
    arrival order, ``files_per_batch`` at a time, and record
    the updated window counts of each batch under ``updates``.

    Larger batches never drop more late rows: the watermark only moves between
    batches."""
    stream = prepare(arriving_files(spark, source, schema, max_files_per_trigger=files_per_batch))
    agg = hourly_counts(stream, "event_time", counts, lateness_days)

    def record(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}"))

    query = (agg.writeStream.outputMode("update").foreachBatch(record)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_counts(spark: SparkSession, updates: str, count_cols: list[str]) -> DataFrame:
    """Per window, the counts written by the latest batch that updated it."""
    schema = "window_start timestamp, window_end timestamp, " + ", ".join(f"{c} long" for c in count_cols)
    if not matching_paths(spark, f"{updates}/batch_id=*"):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch_id long").parquet(updates)
    latest = F.max_by(F.struct("window_end", *count_cols), "batch_id").alias("_last")
    return (df.groupBy("window_start").agg(latest)
            .select("window_start", "_last.window_end", *[f"_last.{c}" for c in count_cols]))


def plays_per_hour_stream(spark: SparkSession, source: str, schema: T.StructType, updates: str,
                          checkpoint: str, lateness_days: int = 4,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Plays per hour of event time from activity-log files as they arrive."""
    def prepare(df: DataFrame) -> DataFrame:
        return (df.where(F.col("page") == "NextSong")
                .select(from_epoch_millis("ts").alias("event_time")))

    run_hourly_counts(spark, source, schema, prepare, {"plays": F.count(F.lit(1))},
                      lateness_days, updates, checkpoint, files_per_batch)
    return current_counts(spark, updates, ["plays"])


def requests_per_hour_stream(spark: SparkSession, source: str, schema: T.StructType, updates: str,
                             checkpoint: str, lateness_days: int = 2,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parsed requests and error responses (status 500 and above) per hour of
    request time from access-log files as they arrive."""
    def prepare(df: DataFrame) -> DataFrame:
        return (parsed_requests(df)
                .select(F.col("date_time").alias("event_time"), "response_code"))

    counts = {"requests": F.count(F.lit(1)),
              "errors": F.count(F.when(F.col("response_code") >= 500, 1))}
    run_hourly_counts(spark, source, schema, prepare, counts, lateness_days, updates, checkpoint,
                      files_per_batch)
    return current_counts(spark, updates, ["requests", "errors"])
