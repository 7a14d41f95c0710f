"""Keep a users table current file by file.

Each arriving activity-log file is one micro-batch and becomes one small part
of the stored table: a row for each user who plays in it, with the names and
gender of the user's first play there and the level of the last. Nothing else is
read or written, so the work for a file depends on the file alone. Readers
merge the parts: names come from a user's earliest file, the level from the
latest.

So that readers never merge many parts, every :data:`FAN` parts of one rank are
merged into one of the next rank. A user's row is therefore rewritten only as
often as the number of ranks, which grows with the logarithm of the number of
files.

Files, merged parts and the new state appear together in one step, and a
part's name says which batches it holds, so a batch that runs again after a
restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.published import (PART, WHOLE, Part, current_parts, publish, read_parts, read_published,
                                        remove_folders, stage)
from starloom.streaming.ingest import arriving_files

#: Parts of one rank that are merged into one.
FAN = 8
FILE_ORDER = ["ts", "sessionId", "itemInSession"]
LOG_COLUMNS = [*FILE_ORDER, "page", "userId", "firstName", "lastName", "gender", "level"]
NAMES = ["first_name", "last_name", "gender"]
#: A user's row in a part, with the first and last batch that it comes from.
USER_STATES = T.StructType(
    [T.StructField("user_id", T.LongType()), *[T.StructField(name, T.StringType()) for name in NAMES],
     T.StructField("level", T.StringType()), T.StructField("first_batch", T.LongType()),
     T.StructField("last_batch", T.LongType())])


def users_in_file(log: DataFrame, batch_id: int) -> DataFrame:
    """One row for each user who plays in the file."""
    order = F.struct(*FILE_ORDER)
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
    first = F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender"), order)
    batch = F.lit(batch_id).cast("bigint")
    return (plays.groupBy(F.col("userId").try_cast("bigint").alias("user_id"))
            .agg(first.alias("_first"), F.max_by("level", order).alias("level"))
            .select("user_id", "_first.*", "level", batch.alias("first_batch"), batch.alias("last_batch")))


def merged(states: DataFrame) -> DataFrame:
    """One row a user: names from the earliest row, the level from the latest."""
    return (states.groupBy("user_id")
            .agg(F.min_by(F.struct(*NAMES), "first_batch").alias("_first"), F.max_by("level", "last_batch").alias("level"),
                 F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch"))
            .select("user_id", "_first.*", "level", "first_batch", "last_batch"))


def _name(rank: int, batch_id: int) -> str:
    return f"{rank:02d}-{batch_id:012d}"


def _rank_and_batch(name: str) -> tuple[int, int]:
    rank, batch_id = name.split("-")
    return int(rank), int(batch_id)


def apply_file(spark: SparkSession, log: DataFrame, batch_id: int, table: str) -> list[str]:
    """Add one file to the users table, merging parts where enough of a rank have gathered.

    Returns the folders that this call wrote. A batch that the table holds already is left out.
    """
    parts = current_parts(spark, table)
    if batch_id <= max((_rank_and_batch(name)[1] for name in parts), default=-1):
        return []
    folder = stage(users_in_file(log, batch_id), table).get(WHOLE, Part(None)).folder
    parts[_name(0, batch_id)] = Part(folder)
    written, rank = [folder], 0
    while len(full := {name: part for name, part in parts.items() if _rank_and_batch(name)[0] == rank}) >= FAN:
        folder = stage(merged(read_parts(spark, table, full, USER_STATES).drop(PART)), table).get(WHOLE, Part(None)).folder
        parts = {name: part for name, part in parts.items() if name not in full}
        rank += 1
        parts[_name(rank, batch_id)] = Part(folder)
        written.append(folder)
    publish(spark, table, parts, only=True)
    return [folder for folder in written if folder]


def upsert_users_by_file(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str) -> None:
    """Apply every file that arrived under ``source`` since the last run, one file per batch in arrival order.

    At the end, parts that this run wrote and merged into others are removed.
    """
    written: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        written.extend(apply_file(spark, batch, batch_id, table))

    # A batch is read with all columns of its stream, so the stream has only those that users need.
    stream = arriving_files(spark, source, schema, max_files_per_trigger=1).select(*LOG_COLUMNS)
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    used = {part.folder for part in current_parts(spark, table).values()}
    remove_folders(spark, [folder for folder in written if folder not in used])


def current_users(spark: SparkSession, table: str) -> DataFrame:
    """The users after the last file that was applied."""
    return merged(read_published(spark, table, USER_STATES)).drop("first_batch", "last_batch")
