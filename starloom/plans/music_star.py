"""Music play star: the activity log and song catalogue become a songplays fact
and users, songs, artists and time dimensions, loaded three ways:

* the lake build (:func:`build_play_star`): plays matched to the catalogue on
  title and artist name, written as partitioned Parquet;
* the warehouse load (:func:`warehouse_load`): staged feeds, plays matched on
  title, artist name and duration, start times in whole seconds;
* the keep-unmatched load (:func:`keep_unmatched_load`): every play once, with
  catalogue ids only where one catalogue row matches, and users upserted to
  their latest level.

Plus the questions asked of them (top songs and artists, daily series, match
audit) and the checks run over them.

Scale notes. A play matches the catalogue by text, so the match is a shuffle
join on (title, artist); where only the existence of a match matters it is a
semi join, which can never multiply plays. Catalogue reductions (one row per
song or artist id) are ``min_by`` / ``max_by`` aggregates, combined partially
before the shuffle, so the one artist id that recurs across the whole
catalogue costs one partial row per task. Partitioned writes rely on Spark's
local sort by partition columns instead of a repartition, which would send a
whole month to one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import blank_to_null, plain_spelling
from starloom.functions.time import file_date, from_epoch_millis, from_epoch_whole_seconds
from starloom.operators.aggregates import top_k
from starloom.operators.keyed import first_per_key, last_write_wins
from starloom.operators.keys import dense_ids
from starloom.operators.quality import (check_foreign_key, check_has_rows, check_not_null,
                                        check_unique_key, gate, row_differences)
from starloom.operators.windows import runs_of_equal
from starloom.session import new_run_dir
from starloom.sources.catalog import insert_select, reset_tables
from starloom.sources.files import read_parquet, stage_json_records, write_parquet
from starloom.sources.jdbc import read_jdbc, write_jdbc
from starloom.sources.published import Part, named_table, publish, read_parts, replace_table, stage
from starloom.tables import PLAY_LOG, SONG_CATALOG, read_table

NEXT_SONG = "NextSong"

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]


def user_id(c: str = "userId") -> Column:
    """The log's text user id as a number; text that is no number gives NULL."""
    return F.col(c).try_cast("bigint")


def song_plays(log: DataFrame, known_users: bool = True) -> DataFrame:
    """Play events; with ``known_users`` only those of logged-in users."""
    plays = log.where(F.col("page") == NEXT_SONG)
    if known_users:
        plays = plays.where(F.col("userId") != "")
    return plays


def _match_keys(match_duration: bool) -> list[tuple[str, str]]:
    keys = [("song", "title"), ("artist", "artist_name")]
    return keys + [("length", "duration")] if match_duration else keys


def matched_plays(plays: DataFrame, catalog: DataFrame, match_duration: bool = False) -> DataFrame:
    """Plays that have at least one catalogue row with equal text (and duration),
    each play kept once however many rows match (a semi join)."""
    keys = _match_keys(match_duration)
    cat = catalog.select(*[F.col(c).alias(f"_{p}") for p, c in keys])
    cond = None
    for p, _ in keys:
        c = F.col(p) == F.col(f"_{p}")
        cond = c if cond is None else cond & c
    return plays.join(cat, cond, "left_semi")


def join_catalog(plays: DataFrame, catalog: DataFrame, match_duration: bool = False) -> DataFrame:
    """Inner join of plays to catalogue rows: a play matching k rows gives k rows.

    Tasks hold their share of the catalogue in memory and read the plays past it. Sorting plays instead would
    gather all plays of a popular song in one task's memory.
    """
    keys = _match_keys(match_duration)
    cat = catalog.select("song_id", "artist_id", *[F.col(c).alias(f"_{p}") for p, c in keys]).hint("shuffle_hash")
    cond = None
    for p, _ in keys:
        c = F.col(p) == F.col(f"_{p}")
        cond = c if cond is None else cond & c
    return plays.join(cat, cond, "inner")


def _fact(df: DataFrame, start_time: Column, uid: Column) -> DataFrame:
    return df.select(
        F.monotonically_increasing_id().alias("songplay_id"), start_time.alias("start_time"),
        uid.alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays of the lake build: logged-in plays joined to the catalogue on
    title and artist name, with year and month of the start time."""
    fact = _fact(join_catalog(song_plays(log), catalog), from_epoch_millis("ts"), user_id())
    return fact.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


# ---------------------------------------------------------------- dimensions

def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song id; among differing records the earliest file's is kept."""
    return (first_per_key(catalog.select("song_id", "title", "artist_id", "year", "duration",
                                         "source_file"), ["song_id"], ["source_file"])
            .select(*SONG_COLUMNS))


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id, all values from its earliest file's record; blank
    locations become NULL."""
    rows = catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude"), "source_file")
    return (first_per_key(rows, ["artist_id"], ["source_file"])
            .withColumn("location", blank_to_null("location")).select(*ARTIST_COLUMNS))


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct user tuples seen in plays; a user who changed level appears once per tuple."""
    return song_plays(log).select(user_id().alias("user_id"), F.col("firstName").alias("first_name"),
                                  F.col("lastName").alias("last_name"), "gender", "level").distinct()


EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play, level from the
    latest one, in (ts, session, item) order, as an upsert in event order gives."""
    order = F.struct(*EVENT_ORDER)
    return (song_plays(log).groupBy(user_id().alias("user_id"))
            .agg(F.min_by(F.struct(F.col("firstName").alias("first_name"),
                                   F.col("lastName").alias("last_name"), "gender"), order).alias("f"),
                 F.max_by("level", order).alias("level"))
            .select("user_id", "f.first_name", "f.last_name", "f.gender", "level"))


def user_level_history(log: DataFrame) -> DataFrame:
    """When each user was on which level, one row per unbroken run of plays with the same level.

    ``version`` counts a user's runs from 1. A run is valid from its first play until the first play of the next
    one; ``valid_to`` is NULL for the current level. A user who went free, paid, free has three rows.
    """
    plays = song_plays(log).withColumn("user_id", user_id())
    runs = runs_of_equal(plays, "user_id", "ts", "level", ("sessionId", "itemInSession"))
    return runs.select("user_id", F.col("number").alias("version"), F.col("value").alias("level"),
                       from_epoch_millis("first").alias("valid_from"), from_epoch_millis("next").alias("valid_to"))


def time_parts(start_time: str = "start_time") -> list[Column]:
    """Calendar parts of a start time (UTC); weekday runs Sunday = 1 to Saturday = 7."""
    c = F.col(start_time)
    return [F.hour(c).alias("hour"), F.dayofmonth(c).alias("day"), F.weekofyear(c).alias("week"),
            F.month(c).alias("month"), F.year(c).alias("year"), F.dayofweek(c).alias("weekday")]


def dim_time(log: DataFrame, plays_only: bool = True, whole_seconds: bool = False) -> DataFrame:
    """One row per distinct start time with its calendar parts."""
    events = log.where(F.col("page") == NEXT_SONG) if plays_only else log
    to_time = from_epoch_whole_seconds if whole_seconds else from_epoch_millis
    return (events.select(to_time("ts").alias("start_time")).where(F.col("start_time").isNotNull())
            .distinct().select("start_time", *time_parts()))


# ---------------------------------------------------------------- star loads

def build_play_star(log: DataFrame, catalog: DataFrame, out: str,
                    song_partitions: tuple[str, ...] = ("year", "artist_id")) -> dict[str, str]:
    """Write songs, artists, users, time and songplays under ``out`` as Parquet.

    A rerun overwrites every table. Songs are partitioned by ``song_partitions``
    (year and artist by default; at scale prefer year alone, which keeps the
    number of directories small); time and songplays by year and month.
    """
    paths = {t: f"{out}/{t}" for t in ("songs", "artists", "users", "time", "songplays")}
    write_parquet(dim_songs(catalog), paths["songs"], partition_by=list(song_partitions),
                  gather=True)
    write_parquet(dim_artists(catalog), paths["artists"])
    write_parquet(dim_users(log), paths["users"])
    write_parquet(dim_time(log), paths["time"], partition_by=["year", "month"])
    write_parquet(songplays_lake(log, catalog), paths["songplays"], partition_by=["year", "month"])
    return paths


def build_play_star_from_json(spark: SparkSession, log_path: str, catalog_path: str, out: str) -> dict[str, str]:
    """:func:`build_play_star` from the raw JSON files of both feeds.

    Lines that can't be read are stored with their file under ``broken_log`` and ``broken_catalog``.
    """
    log, broken_log = stage_json_records(spark, log_path, PLAY_LOG, f"{out}/staged_log")
    catalog, broken_catalog = stage_json_records(spark, catalog_path, SONG_CATALOG, f"{out}/staged_catalog")
    paths = build_play_star(log, catalog, out)
    for name, broken in (("broken_log", broken_log), ("broken_catalog", broken_catalog)):
        paths[name] = f"{out}/{name}"
        write_parquet(broken, paths[name])
    return paths


SONGPLAYS_LAKE = T.StructType([
    T.StructField("songplay_id", T.LongType()), T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()), T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.LongType()), T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType())])


def _warehouse_schemas() -> dict[str, T.StructType]:
    def s(fields):
        return T.StructType([T.StructField(n, t) for n, t in fields])
    L, S, D, I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
    return {
        "staging_events": PLAY_LOG,
        "staging_songs": SONG_CATALOG,
        "songplays": s([("songplay_id", L), ("start_time", T.TimestampType()), ("user_id", L),
                        ("level", S), ("song_id", S), ("artist_id", S), ("session_id", L),
                        ("location", S), ("user_agent", S)]),
        "users": s([("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)]),
        "songs": s([("song_id", S), ("title", S), ("artist_id", S), ("year", L), ("duration", D)]),
        "artists": s([("artist_id", S), ("name", S), ("location", S), ("latitude", D),
                      ("longitude", D)]),
        "time": s([("start_time", T.TimestampType()), ("hour", I), ("day", I), ("week", I),
                   ("month", I), ("year", I), ("weekday", I)]),
    }


def warehouse_load(log: DataFrame, catalog: DataFrame, location: str,
                   database: str | None = None) -> str:
    """Warehouse variant of the star load; returns the database name.

    Drops and recreates the staging and star tables, stages both feeds with
    their declared schemas, then fills the star from staging: plays matched on
    title, artist name and duration, start times in whole seconds, time rows
    for every page's start time. Because the tables are reset first, running
    it twice gives the same rows.
    """
    spark = log.sparkSession
    db = database or f"starloom_dwh_{uuid.uuid4().hex[:8]}"
    reset_tables(spark, db, location, _warehouse_schemas())
    insert_select(log, f"{db}.staging_events", overwrite=True)
    insert_select(catalog, f"{db}.staging_songs", overwrite=True)
    events, songs = spark.table(f"{db}.staging_events"), spark.table(f"{db}.staging_songs")

    plays = join_catalog(song_plays(events), songs, match_duration=True)
    insert_select(_fact(plays, from_epoch_whole_seconds("ts"), user_id()), f"{db}.songplays")
    insert_select(dim_users(events), f"{db}.users")
    insert_select(songs.select(*SONG_COLUMNS).distinct(), f"{db}.songs")
    insert_select(songs.select("artist_id", F.col("artist_name").alias("name"),
                               F.col("artist_location").alias("location"),
                               F.col("artist_latitude").alias("latitude"),
                               F.col("artist_longitude").alias("longitude")).distinct(),
                  f"{db}.artists")
    insert_select(dim_time(events, plays_only=False, whole_seconds=True), f"{db}.time")
    return db


def keep_unmatched_load(log: DataFrame, catalog: DataFrame, out: str) -> dict[str, str]:
    """Every play once, with catalogue ids where a row matches on title, artist
    name and duration; users upserted to their latest level; songs and artists
    inserted once per id, first record kept; time rows for the plays."""
    keys = _match_keys(True)
    # One catalogue row per match key, so the left join can never fan out.
    one = (catalog.groupBy(*[F.col(c).alias(f"_{p}") for p, c in keys])
           .agg(F.min(F.struct("song_id", "artist_id")).alias("_hit"))
           .select(*[f"_{p}" for p, _ in keys], "_hit.song_id", "_hit.artist_id"))
    cond = None
    for p, _ in keys:
        c = F.col(p) == F.col(f"_{p}")
        cond = c if cond is None else cond & c
    plays = song_plays(log, known_users=False).join(one, cond, "left")
    uid = F.when(F.col("userId") == "", F.lit(0)).otherwise(user_id())
    paths = {t: f"{out}/{t}" for t in ("songplays", "users", "songs", "artists", "time")}
    write_parquet(_fact(plays, from_epoch_millis("ts"), uid), paths["songplays"])
    write_parquet(dim_users_current(log), paths["users"])
    write_parquet(dim_songs(catalog), paths["songs"])
    write_parquet(dim_artists(catalog), paths["artists"])
    write_parquet(dim_time(log), paths["time"])
    return paths


# ---------------------------------------------------------------- questions

def _matched_play_counts(log: DataFrame, catalog: DataFrame, extra: list[Column] | None = None
                         ) -> DataFrame:
    """Play counts per (song, artist[, extra]) for pairs found in the catalogue.

    Plays are counted per pair before the semi join (partial aggregation runs
    before the shuffle), so the join moves one row per pair and task instead
    of one per play.
    """
    extra = extra or []
    counts = (song_plays(log, known_users=False)
              .groupBy("song", "artist", *extra).agg(F.count(F.lit(1)).alias("plays")))
    return matched_plays(counts, catalog)


def top_songs(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played titles among plays that match the catalogue."""
    counts = (_matched_play_counts(log, catalog).groupBy(F.col("song").alias("title"))
              .agg(F.sum("plays").alias("plays")))
    return top_k(counts, [F.col("plays").desc(), F.col("title").asc()], k).select("rank", "title", "plays")


def top_artists(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played artist names among plays that match the catalogue."""
    counts = (_matched_play_counts(log, catalog).groupBy(F.col("artist").alias("name"))
              .agg(F.sum("plays").alias("plays")))
    return top_k(counts, [F.col("plays").desc(), F.col("name").asc()], k).select("rank", "name", "plays")


def daily_plays(log: DataFrame, catalog: DataFrame, artist: str | None = "Glass Harbor Quartet",
                title: str | None = None) -> DataFrame:
    """Matched plays of one artist (or one title, or both) per UTC day, with the
    number of distinct titles."""
    plays, cat = log, catalog
    if artist is not None:
        plays, cat = plays.where(F.col("artist") == artist), cat.where(F.col("artist_name") == artist)
    if title is not None:
        plays, cat = plays.where(F.col("song") == title), cat.where(F.col("title") == title)
    day = F.to_date(from_epoch_millis("ts")).alias("play_date")
    counts = _matched_play_counts(plays, cat, [day])
    return (counts.groupBy("play_date")
            .agg(F.sum("plays").alias("plays"), F.count_distinct("song").alias("distinct_songs")))


def match_audit(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays that do and do not find their song on title, artist and duration."""
    keys = (catalog.select(F.col("title").alias("_song"), F.col("artist_name").alias("_artist"),
                           F.col("duration").alias("_length")).distinct()
            .withColumn("_hit", F.lit(True)))
    plays = song_plays(log, known_users=False)
    cond = ((F.col("song") == F.col("_song")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_length")))
    flagged = plays.join(keys, cond, "left").select(
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"), "userId")
    return flagged.groupBy("matched").agg(F.count(F.lit(1)).alias("plays"),
                                          F.count_distinct("userId").alias("distinct_users"))


def unmatched_play_suggestions(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (song, artist, length) of plays that match no catalogue row exactly, with the song probably meant.

    That is a song whose title and artist name are the same but for case, accents' Unicode form and outer white
    space; of several the one with the nearest duration, then the smallest id. Without a length it is the
    smallest id. ``suggested_song_id`` is NULL where there is none.
    """
    plays = song_plays(log, known_users=False).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    missed = (plays.join(exact, ["song", "artist", "length"], "left_anti")
              .withColumns({"_title": plain_spelling("song"), "_name": plain_spelling("artist")}))
    songs = (catalog.groupBy("title", "artist_name", "duration").agg(F.min("song_id").alias("song_id"))
             .select(plain_spelling("title").alias("_title"), plain_spelling("artist_name").alias("_name"),
                     F.col("duration").alias("_length"), "song_id"))
    key = ["_title", "_name"]

    # Plays with a length stand among the durations of their song, and look at the nearest on either side. So a
    # title with many durations and many lengths costs a sort, not every pair of them.
    of_song = songs.groupBy(*key, "_length").agg(F.min("song_id").alias("song_id"))
    line = of_song.withColumn("_at", F.struct("_length", "song_id")).unionByName(
        missed.where(F.col("length").isNotNull()).withColumn("_length", F.col("length")), allowMissingColumns=True)
    shorter, longer = (F.last("_at", ignorenulls=True).over(
        Window.partitionBy(*key).orderBy(order("_length")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
        for order in (F.asc, F.desc))

    def near(at: Column) -> Column:
        return F.when(at.isNotNull(), F.struct(F.abs(at["_length"] - F.col("length")).alias("off"), at["song_id"].alias("id")))

    timed = (line.withColumns({"_shorter": shorter, "_longer": longer}).where(F.col("plays").isNotNull())
             .select("song", "artist", "length", "plays", *key, F.least(near(F.col("_shorter")), near(F.col("_longer")))["id"].alias("_id")))
    smallest = songs.groupBy(*key).agg(F.min("song_id").alias("_id"))
    untimed = missed.where(F.col("length").isNull()).join(smallest, key, "left").select(timed.columns)
    named = F.col("song").isNotNull() & F.col("artist").isNotNull()
    return timed.unionByName(untimed).select("song", "artist", "length", "plays", F.when(named, F.col("_id")).alias("suggested_song_id"))


def star_differences(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays rows that the warehouse star and the lake star hold a different number of times.

    Lake start times are cut to whole seconds, as the warehouse has them; ids don't count.
    """
    warehouse = _fact(join_catalog(song_plays(log), catalog, match_duration=True), from_epoch_whole_seconds("ts"), user_id())
    lake = songplays_lake(log, catalog).withColumn("start_time", F.date_trunc("second", "start_time"))
    columns = [c for c in SONGPLAY_COLUMNS if c != "songplay_id"]
    return row_differences(warehouse, lake, columns, "warehouse_rows", "lake_rows")


def plays_per_song_and_artist(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays of each catalogue song and artist id; plays that match nothing are counted under two NULLs.

    A play that fits several catalogue rows counts for the one with the
    smallest ids. Plays are summed per title, artist and length before they
    meet the catalogue.
    """
    songs = (catalog.groupBy(F.col("title").alias("_song"), F.col("artist_name").alias("_artist"),
                             F.col("duration").alias("_length"))
             .agg(F.min(F.struct("song_id", "artist_id")).alias("_ids")))
    plays = (song_plays(log, known_users=False).groupBy("song", "artist", "length")
             .agg(F.count(F.lit(1)).alias("_plays")))
    cond = ((F.col("song") == F.col("_song")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_length")))
    return (plays.join(songs, cond, "left")
            .groupBy(F.col("_ids.song_id").alias("song_id"), F.col("_ids.artist_id").alias("artist_id"))
            .agg(F.sum("_plays").alias("plays")))


def song_title_line_counts(log: DataFrame) -> DataFrame:
    """Occurrences of each exact song title line."""
    return (log.where(F.col("song").isNotNull()).groupBy("song")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def play_length_profile(log: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of play length."""
    return log.agg(F.count("length").alias("n"), F.avg("length").alias("mean"),
                   F.stddev_samp("length").alias("stddev"), F.min("length").alias("min_length"),
                   F.max("length").alias("max_length"))


def input_file_inventory(log: DataFrame) -> DataFrame:
    """Rows, event-time range and late rows of each input file."""
    event_date = F.to_date(from_epoch_millis("ts"))
    return (log.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 from_epoch_millis(F.min("ts")).alias("first_event"),
                 from_epoch_millis(F.max("ts")).alias("last_event"),
                 F.count_if(event_date < file_date("source_file")).alias("late_rows")))


STAGE_COLUMNS = ["start_time", "user_id", "session_id", "item_in_session", "page", "auth", "level",
                 "first_name", "last_name", "gender", "location", "registration", "user_agent",
                 "artist", "song", "length", "source_file"]


def stage_play_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(staged, quarantined)``: typed rows that pass the staging rules, and the
    raw rows that do not, each with the first rule it breaks."""
    reason = (F.when(F.col("ts").isNull(), "ts is null")
              .when(F.col("page").isNull(), "page is null")
              .when(F.col("userId").isNull(), "userId is null")
              .when(~((F.col("userId") == "") | F.col("userId").rlike(r"^[0-9]+\z")),
                    "userId is not a number"))
    tagged = log.withColumn("_reason", reason)
    staged = tagged.where(F.col("_reason").isNull()).select(
        from_epoch_millis("ts").alias("start_time"),
        F.when(F.col("userId") != "", user_id()).alias("user_id"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "page", "auth", "level", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", blank_to_null("location").alias("location"),
        from_epoch_millis(F.col("registration").cast("bigint")).alias("registration"),
        F.col("userAgent").alias("user_agent"), "artist", "song", "length", "source_file")
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return staged, quarantined


def catalog_last_write_wins(catalog: DataFrame) -> DataFrame:
    """One row per song id: the record from its latest file replaces earlier ones."""
    return last_write_wins(catalog, ["song_id"], ["source_file"]).drop("source_file")


def quality_star(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five tables the star quality report checks: lake songplays, user
    tuples, time, and songs and artists as distinct catalogue rows."""
    return {
        "songplays": songplays_lake(log, catalog),
        "users": dim_users(log),
        "songs": catalog.select(*SONG_COLUMNS).distinct(),
        "artists": catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                                  "artist_longitude").distinct(),
        "time": dim_time(log),
    }


def star_quality_report(star: dict[str, DataFrame]) -> DataFrame:
    """Row presence, required values, unique keys and foreign keys of the play star.

    Pass stored tables: every check is a separate aggregate over them.
    """
    songplays, songs, artists = star["songplays"], star["songs"], star["artists"]
    parts = [check_has_rows(star[name], name)
             for name in ("songplays", "users", "songs", "artists", "time")]
    parts.append(check_not_null(songplays, "songplays", ["start_time", "user_id"]))
    parts += [check_unique_key(star["users"], "users", ["user_id"]),
              check_unique_key(songs, "songs", ["song_id"]),
              check_unique_key(artists, "artists", ["artist_id"]),
              check_unique_key(star["time"], "time", ["start_time"]),
              check_foreign_key(songplays, songs, {"song_id": "song_id"}, "songplays"),
              check_foreign_key(songplays, artists, {"artist_id": "artist_id"}, "songplays")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def songplays_with_dense_ids(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake songplays numbered 1..n in event order without a single-task window."""
    fact = songplays_lake(log, catalog).drop("songplay_id", "year", "month")
    order = ["start_time", "user_id", "session_id", "song_id", "artist_id", "location",
             "user_agent", "level"]
    return dense_ids(fact, "songplay_id", order).select(*SONGPLAY_COLUMNS)


def songplays_month_reload(log: DataFrame, catalog: DataFrame, month: str, table: str) -> DataFrame:
    """Rebuild one file month (``YYYY-MM``) of the stored songplays and put it in place of that month alone;
    fails when the month has no input."""
    spark = log.sparkSession
    y, m = month.split("-")
    batch = log.where(F.col("source_file").startswith(f"log_data/{y}/{m}/"))
    if not batch.head(1):
        raise ValueError(f"no activity-log rows for {month}")
    plays = songplays_lake(batch, catalog).drop("songplay_id", "year", "month").withColumn("load_month", F.lit(month))
    # The month is replaced even if none of its plays match.
    parts = {month: Part(None)} | stage(plays, table, F.col("load_month"))
    publish(spark, table, parts)
    return read_parts(spark, table, parts, plays.schema).drop("part")


def export_star_jdbc(paths: dict[str, str], spark: SparkSession, url: str,
                     properties: dict[str, str] | None = None) -> None:
    """Copy each star table to the database at ``url`` (tables are recreated)."""
    for name, path in paths.items():
        write_jdbc(spark.read.parquet(path), url, f"star_{name}", properties)


# ---------------------------------------------------------------- jobs over a table folder

def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "play_log"), read_table(spark, root, "song_catalog")


def play_star_lake_build_job(spark: SparkSession, root: str) -> DataFrame:
    paths = build_play_star(*_feeds(spark, root), new_run_dir(spark, "play_star"))
    return read_parquet(spark, paths["songplays"], SONGPLAYS_LAKE)


def play_star_warehouse_load_job(spark: SparkSession, root: str) -> DataFrame:
    db = warehouse_load(*_feeds(spark, root), new_run_dir(spark, "play_star_warehouse"))
    return spark.table(f"{db}.songplays")


def play_star_keep_unmatched_load_job(spark: SparkSession, root: str) -> DataFrame:
    paths = keep_unmatched_load(*_feeds(spark, root), new_run_dir(spark, "play_star_all_plays"))
    return spark.read.parquet(paths["songplays"])


def dim_songs_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs(read_table(spark, root, "song_catalog"))


def dim_artists_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists(read_table(spark, root, "song_catalog"))


def dim_users_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_users(read_table(spark, root, "play_log"))


def dim_users_current_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_current(read_table(spark, root, "play_log"))


def dim_time_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_time(read_table(spark, root, "play_log"))


def stage_play_log_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stage_play_log")
    staged, quarantined = stage_play_log(read_table(spark, root, "play_log"))
    write_parquet(quarantined, f"{run}/quarantine")
    write_parquet(staged, f"{run}/staging_events")
    return spark.read.parquet(f"{run}/staging_events")


def input_file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return input_file_inventory(read_table(spark, root, "play_log"))


def top_songs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_songs(*_feeds(spark, root))


def top_artists_job(spark: SparkSession, root: str) -> DataFrame:
    return top_artists(*_feeds(spark, root))


def daily_plays_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_plays(*_feeds(spark, root))


def match_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return match_audit(*_feeds(spark, root))


def unmatched_play_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_play_suggestions(*_feeds(spark, root))


def play_star_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return star_differences(*_feeds(spark, root))


def plays_per_song_and_artist_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_per_song_and_artist(*_feeds(spark, root))


def song_title_line_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return song_title_line_counts(read_table(spark, root, "play_log"))


def play_length_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return play_length_profile(read_table(spark, root, "play_log"))


def star_quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the star once, check the stored tables, fail on an empty table."""
    run = new_run_dir(spark, "star_quality_checks")
    stored = {}
    for name, df in quality_star(*_feeds(spark, root)).items():
        write_parquet(df, f"{run}/{name}")
        stored[name] = spark.read.parquet(f"{run}/{name}")
    write_parquet(star_quality_report(stored), f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    gate(report, checks=["has_rows"])
    return report


def catalog_last_write_wins_job(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(catalog_last_write_wins(read_table(spark, root, "song_catalog")), named_table(spark, "catalog_by_song"))


def user_level_history_job(spark: SparkSession, root: str) -> DataFrame:
    return user_level_history(read_table(spark, root, "play_log"))


def songplay_dense_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return songplays_with_dense_ids(*_feeds(spark, root))


def songplays_month_reload_job(spark: SparkSession, root: str, month: str = "2024-10") -> DataFrame:
    return songplays_month_reload(*_feeds(spark, root), month, named_table(spark, "songplays_by_month"))


def star_to_relational_db_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the lake star to an embedded database in the run folder and read
    the songplays back, split into parallel range reads on the id."""
    run = new_run_dir(spark, "star_jdbc")
    paths = build_play_star(*_feeds(spark, root), f"{run}/lake", song_partitions=("year",))
    url = f"jdbc:derby:{run}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    export_star_jdbc(paths, spark, url, props)
    bounds = spark.read.parquet(paths["songplays"]).agg(F.min("songplay_id"), F.max("songplay_id")).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    return read_jdbc(spark, url, "star_songplays", props, partition_column="songplay_id",
                     lower=lo, upper=hi + 1, num_partitions=4)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PLAYS = "(SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> '')"
_ALL_PLAYS = "(SELECT * FROM play_log WHERE page = 'NextSong')"

USER_LEVEL_HISTORY_SQL = f"""
WITH plays AS (SELECT *, TRY_CAST(userId AS BIGINT) AS user_id FROM {_PLAYS}),
     seen AS (SELECT user_id, ts, sessionId, itemInSession, level, row_number() OVER w AS n, lag(level) OVER w AS before
              FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level)),
     runs AS (SELECT *, row_number() OVER w AS version, lead(ts) OVER w AS next
              FROM seen WHERE n = 1 OR level IS DISTINCT FROM before
              WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level))
SELECT user_id, version, level, make_timestamp(ts * 1000) AS valid_from, make_timestamp(next * 1000) AS valid_to
FROM runs
"""

_SPELT = "trim(lower(nfc_normalize({})), ' \t\n\r\u00a0\u2003\u3000')"

UNMATCHED_PLAY_SUGGESTIONS_SQL = f"""
WITH missed AS (SELECT song, artist, length, count(*) AS plays FROM {_ALL_PLAYS} p
                WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist
                                                                 AND c.duration = p.length)
                GROUP BY ALL),
     spelt AS (SELECT *, {_SPELT.format('song')} AS t, {_SPELT.format('artist')} AS a FROM missed),
     songs AS (SELECT song_id, duration, {_SPELT.format('title')} AS t, {_SPELT.format('artist_name')} AS a FROM song_catalog)
SELECT song, artist, length, any_value(plays) AS plays,
       arg_min(song_id, (coalesce(abs(duration - length), 0), song_id)) AS suggested_song_id
FROM spelt LEFT JOIN songs USING (t, a) GROUP BY song, artist, length
"""

# Songplay ids are open, so these two state every column but the id.
PLAY_STAR_LAKE_BUILD_ROWS_SQL = f"""
SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       year(make_timestamp(p.ts * 1000)) AS year, month(make_timestamp(p.ts * 1000)) AS month
FROM {_PLAYS} p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
"""

PLAY_STAR_WAREHOUSE_LOAD_ROWS_SQL = f"""
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS} p JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

DIM_SONGS_SQL = """
SELECT song_id, r.title, r.artist_id, r.year, r.duration
FROM (SELECT song_id, arg_min({'title': title, 'artist_id': artist_id, 'year': year,
                               'duration': duration}, source_file) AS r
      FROM song_catalog GROUP BY song_id)
"""

DIM_ARTISTS_SQL = """
SELECT artist_id, r.name,
       CASE WHEN regexp_matches(r.location, '\\S') THEN r.location END AS location,
       r.latitude, r.longitude
FROM (SELECT artist_id,
             arg_min({'name': artist_name, 'location': artist_location, 'latitude': artist_latitude,
                      'longitude': artist_longitude}, source_file) AS r
      FROM song_catalog GROUP BY artist_id)
"""

DIM_USERS_SQL = f"""
SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM {_PLAYS}
"""

DIM_USERS_CURRENT_SQL = f"""
SELECT user_id, f.first_name, f.last_name, f.gender, level
FROM (SELECT TRY_CAST(userId AS BIGINT) AS user_id,
             arg_min({{'first_name': firstName, 'last_name': lastName, 'gender': gender}},
                     (ts, sessionId, itemInSession)) AS f,
             arg_max(level, (ts, sessionId, itemInSession)) AS level
      FROM {_PLAYS} GROUP BY 1)
"""

DIM_TIME_SQL = f"""
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, dayofweek(start_time) + 1 AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM {_ALL_PLAYS} WHERE ts IS NOT NULL)
"""

INPUT_FILE_INVENTORY_SQL = """
SELECT source_file, count(*) AS rows, make_timestamp(min(ts) * 1000) AS first_event,
       make_timestamp(max(ts) * 1000) AS last_event,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE)
                        < CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) AS late_rows
FROM play_log GROUP BY source_file
"""

_MATCHED = f"""(SELECT p.* FROM {_ALL_PLAYS} p
  WHERE EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist))"""

TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, title) AS INTEGER) AS rank, title, plays
FROM (SELECT song AS title, count(*) AS plays FROM {_MATCHED} GROUP BY song)
ORDER BY rank LIMIT 10
"""

TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, name) AS INTEGER) AS rank, name, plays
FROM (SELECT artist AS name, count(*) AS plays FROM {_MATCHED} GROUP BY artist)
ORDER BY rank LIMIT 10
"""

DAILY_PLAYS_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, count(*) AS plays,
       count(DISTINCT song) AS distinct_songs
FROM {_MATCHED} WHERE artist = 'Glass Harbor Quartet' GROUP BY 1
"""

PLAYS_PER_SONG_AND_ARTIST_SQL = """
SELECT ids.song_id AS song_id, ids.artist_id AS artist_id, count(*) AS plays
FROM play_log p
LEFT JOIN (SELECT title, artist_name, duration,
                  min({'song_id': song_id, 'artist_id': artist_id}) AS ids
           FROM song_catalog GROUP BY ALL) c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong' GROUP BY 1, 2
"""

MATCH_AUDIT_SQL = f"""
SELECT matched, count(*) AS plays, count(DISTINCT userId) AS distinct_users
FROM (SELECT p.userId, EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song
                               AND c.artist_name = p.artist AND c.duration = p.length) AS matched
      FROM {_ALL_PLAYS} p)
GROUP BY matched
"""

SONG_TITLE_LINE_COUNTS_SQL = """
SELECT song, count(*) AS occurrences FROM play_log WHERE song IS NOT NULL GROUP BY song
"""

PLAY_LENGTH_PROFILE_SQL = """
SELECT count(length) AS n, avg(length) AS mean, stddev_samp(length) AS stddev,
       min(length) AS min_length, max(length) AS max_length
FROM play_log
"""

STAGE_PLAY_LOG_SQL = """
SELECT make_timestamp(ts * 1000) AS start_time, CASE WHEN userId <> '' THEN CAST(userId AS BIGINT) END AS user_id,
       sessionId AS session_id, itemInSession AS item_in_session, page, auth, level,
       firstName AS first_name, lastName AS last_name, gender,
       CASE WHEN regexp_matches(location, '\\S') THEN location END AS location,
       make_timestamp(CAST(registration AS BIGINT) * 1000) AS registration,
       userAgent AS user_agent, artist, song, length, source_file
FROM play_log
WHERE ts IS NOT NULL AND page IS NOT NULL AND (userId = '' OR regexp_full_match(userId, '[0-9]+'))
"""

CATALOG_LAST_WRITE_WINS_SQL = """
SELECT song_id, r.num_songs, r.title, r.artist_id, r.artist_name, r.artist_location, r.artist_latitude,
       r.artist_longitude, r.duration, r.year
FROM (SELECT song_id, arg_max({'num_songs': num_songs, 'title': title, 'artist_id': artist_id,
                               'artist_name': artist_name, 'artist_location': artist_location,
                               'artist_latitude': artist_latitude, 'artist_longitude': artist_longitude,
                               'duration': duration, 'year': year}, source_file) AS r
      FROM song_catalog GROUP BY song_id)
"""

SONGPLAY_DENSE_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
                          song_id NULLS FIRST, artist_id NULLS FIRST, location NULLS FIRST,
                          user_agent NULLS FIRST, level NULLS FIRST) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
             c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
      FROM {_PLAYS} p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name)
"""

SONGPLAYS_MONTH_RELOAD_SQL = f"""
SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       '2024-10' AS load_month
FROM {_PLAYS} p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE starts_with(p.source_file, 'log_data/2024/10/')
"""

_Q_PLAYS = f"""(SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id,
               c.song_id, c.artist_id
        FROM {_PLAYS} p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name)"""
_Q_SONGS = "(SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)"
_Q_ARTISTS = ("(SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, "
              "artist_longitude FROM song_catalog)")
_Q_USERS = f"({DIM_USERS_SQL})"
_Q_TIME = f"(SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM {_ALL_PLAYS} WHERE ts IS NOT NULL)"


def _q_row(check: str, table: str, column: str | None, failures: str) -> str:
    col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{check}' AS check_name, '{table}' AS table_name, {col} AS column_name, "
            f"CAST(({failures}) AS BIGINT) AS failures, ({failures}) = 0 AS passed")


STAR_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join([
    *[_q_row("has_rows", t, None, f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {q}")
      for t, q in [("songplays", _Q_PLAYS), ("users", _Q_USERS), ("songs", _Q_SONGS),
                   ("artists", _Q_ARTISTS), ("time", _Q_TIME)]],
    _q_row("not_null", "songplays", "start_time", f"SELECT count(*) FILTER (WHERE start_time IS NULL) FROM {_Q_PLAYS}"),
    _q_row("not_null", "songplays", "user_id", f"SELECT count(*) FILTER (WHERE user_id IS NULL) FROM {_Q_PLAYS}"),
    *[_q_row("unique", t, k, f"SELECT count(*) FROM (SELECT {k} FROM {q} GROUP BY {k} HAVING count(*) > 1)")
      for t, k, q in [("users", "user_id", _Q_USERS), ("songs", "song_id", _Q_SONGS),
                      ("artists", "artist_id", _Q_ARTISTS), ("time", "start_time", _Q_TIME)]],
    *[_q_row("foreign_key", "songplays", k,
             f"SELECT count(*) FROM {_Q_PLAYS} f WHERE f.{k} IS NOT NULL AND f.{k} NOT IN "
             f"(SELECT {k} FROM {q} WHERE {k} IS NOT NULL)")
      for k, q in [("song_id", _Q_SONGS), ("artist_id", _Q_ARTISTS)]],
])

PLAY_STAR_RECONCILIATION_SQL = f"""
WITH warehouse AS ({PLAY_STAR_WAREHOUSE_LOAD_ROWS_SQL}),
     lake AS (SELECT * EXCLUDE (year, month) REPLACE (date_trunc('second', start_time) AS start_time)
              FROM ({PLAY_STAR_LAKE_BUILD_ROWS_SQL})),
     held AS (SELECT *, 1 AS w, 0 AS l FROM warehouse UNION ALL BY NAME SELECT *, 0 AS w, 1 AS l FROM lake)
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       sum(w)::BIGINT AS warehouse_rows, sum(l)::BIGINT AS lake_rows
FROM held GROUP BY ALL HAVING sum(w) <> sum(l)
"""
