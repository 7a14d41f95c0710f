"""Erasing the personal data of listeners who cancelled their account.

The star's tables are stored in parts (a part is a month of songplays or times,
or all users). Only parts that hold an erased listener are written again, and
they replace the old ones in one step. The old files would still be readable, so
they have to go as well: the functions here name them, and a run deletes those
that it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import from_epoch_millis
from starloom.operators.aggregates import row_counts
from starloom.plans.music_star import (DIM_TIME_SQL, DIM_USERS_SQL, NEXT_SONG, PLAY_STAR_LAKE_BUILD_ROWS_SQL, dim_artists,
                                       dim_songs, dim_time, dim_users, songplays_lake, user_id)
from starloom.session import new_run_dir
from starloom.sources.published import (PART, Part, current_parts, publish, read_parts, read_published, remove_folders,
                                        stage)
from starloom.tables import read_table

CANCELLED = "Cancellation Confirmation"
#: Tables that hold listeners' data.
PERSONAL = ("songplays", "users", "time")


def store_star(log: DataFrame, catalog: DataFrame, star: str) -> dict[str, T.StructType]:
    """Store the five tables of the play star under ``star``, each replaced in one step; returns their schemas."""
    month = F.format_string("%s-%s", "year", "month")
    # Writers sort their rows by month. Dealt out evenly, the plays of a popular song don't meet in one of them.
    plays = songplays_lake(log, catalog).hint("rebalance", F.col("year"), F.col("month"))
    tables = {"songs": (dim_songs(catalog), None), "artists": (dim_artists(catalog), None), "users": (dim_users(log), None),
              "time": (dim_time(log), month), "songplays": (plays, month)}
    for name, (rows, part) in tables.items():
        publish(log.sparkSession, f"{star}/{name}", stage(rows, f"{star}/{name}", part), only=True)
    return {name: rows.schema for name, (rows, _) in tables.items()}


def cancelled_users(log: DataFrame) -> DataFrame:
    """Ids of the users who ever confirmed that they cancel."""
    return (log.where((F.col("page") == CANCELLED) & (F.col("userId") != ""))
            .select(user_id().alias("user_id")).dropna().distinct())


def erase_rows(spark: SparkSession, table: str, schema: T.StructType, gone: DataFrame) -> list[str]:
    """Take the rows that match ``gone`` in its one column out of a stored table; returns the replaced folders."""
    key, parts = gone.columns[0], current_parts(spark, table)
    hit = read_parts(spark, table, parts, schema).join(gone, key, "left_semi").select(PART).distinct()
    # One row for each part at most.
    old = {row[PART]: parts[row[PART]] for row in hit.collect()}
    if old:
        kept = stage(read_parts(spark, table, old, schema).join(gone, key, "left_anti"), table, F.col(PART))
        publish(spark, table, {name: kept.get(name, Part(None)) for name in old})
    return [part.folder for part in old.values()]


def erase_users(log: DataFrame, users: DataFrame, star: str, schemas: dict[str, T.StructType]) -> list[str]:
    """Erase ``users`` from the stored star of ``log``: their songplays, their names, and times at which only they played.

    Returns the folders that still hold their data and that nothing reads any more.
    """
    spark = log.sparkSession
    plays = log.where(F.col("page") == NEXT_SONG).select(user_id().alias("user_id"), from_epoch_millis("ts").alias("start_time"))
    theirs = plays.join(users, "user_id", "left_semi").select("start_time").distinct()
    others = plays.join(users, "user_id", "left_anti").select("start_time")
    gone = {"songplays": users, "users": users, "time": theirs.join(others, "start_time", "left_anti")}
    return [folder for name in PERSONAL for folder in erase_rows(spark, f"{star}/{name}", schemas[name], gone[name])]


def erase_cancelled_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the star, erase everyone who cancelled, delete the files this replaced, and count rows before and after."""
    log, catalog = read_table(spark, root, "play_log"), read_table(spark, root, "song_catalog")
    star = new_run_dir(spark, "erase_cancelled_listeners")
    schemas = store_star(log, catalog, star)

    def counts(name: str) -> DataFrame:
        rows = row_counts({table: read_published(spark, f"{star}/{table}", schemas[table]) for table in PERSONAL})
        return rows.select(F.col("table").alias("table_name"), F.col("rows").alias(name))

    # Counted now, as the files are deleted next; three rows.
    before = spark.createDataFrame(counts("rows_before").collect(), "table_name string, rows_before bigint")
    remove_folders(spark, erase_users(log, cancelled_users(log), star, schemas))
    return before.join(counts("rows_after"), "table_name")


_REMAINING = """(SELECT * FROM play_log WHERE coalesce(TRY_CAST(userId AS BIGINT) NOT IN (
    SELECT TRY_CAST(userId AS BIGINT) FROM play_log
    WHERE page = 'Cancellation Confirmation' AND TRY_CAST(userId AS BIGINT) IS NOT NULL), true))"""

ERASE_CANCELLED_LISTENERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({rows})) AS rows_before, "
    f"(SELECT count(*) FROM ({rows.replace('play_log', _REMAINING)})) AS rows_after"
    for name, rows in (("songplays", PLAY_STAR_LAKE_BUILD_ROWS_SQL), ("users", DIM_USERS_SQL), ("time", DIM_TIME_SQL)))
