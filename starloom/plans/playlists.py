"""What to play next: songs that are often heard in the same listening session.

Counting pairs is quadratic in a session's songs. That is cheap for the sessions
people have, and ruinous for a few endless ones (a shop's radio, a robot). The
songs of such *busy* sessions are therefore not paired. Songs that were heard in
exactly the same busy sessions form a *set*, and only sets are compared: all
members of a set share equally many busy sessions with a given song, so the
first few members stand for the rest. The result is exact either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_ids
from starloom.plans.clickstream import NEXT_SONG, known_users
from starloom.tables import read_table

SESSION = ["userId", "sessionId"]
SONG = ["song", "artist"]

#: Sessions with more songs than this are busy.
BUSY_SESSION = 1000


def _first(rows: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each ``key``, with their ``rank``."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def _pair_counts(heard: DataFrame) -> DataFrame:
    """``(number, other, sessions)`` for songs that share a session, from either side."""
    others = heard.select(*SESSION, F.col("number").alias("other"))
    # Most pairs are rare, so they are dealt out before they are counted, not held until then.
    counts = (heard.join(others, SESSION).where(F.col("number") < F.col("other")).select("number", "other")
              .repartition("number", "other").groupBy("number", "other").agg(F.count(F.lit(1)).alias("sessions")))
    sides = F.array(F.struct("number", "other"), F.struct(F.col("other").alias("number"), F.col("number").alias("other")))
    return counts.select("sessions", F.explode(sides).alias("pair")).select("pair.*", "sessions")


def _sets(heard: DataFrame) -> DataFrame:
    """``(number, heard_in)``: equal values for songs heard in the same sessions, told apart by 128 bits of hash."""
    return heard.groupBy("number").agg(F.struct(
        F.bit_xor(F.xxhash64(*SESSION)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), *SESSION)).alias("b")).alias("heard_in"))


def songs_played_together(log: DataFrame, top: int = 10, busy_session: int = BUSY_SESSION) -> DataFrame:
    """For each song the ``top`` others that share most sessions with it, ``rank`` 1 first.

    Ties go to the smaller song title, then artist. A song counts once for a
    session however often it is played there.
    """
    plays = (known_users(log.where(F.col("page") == NEXT_SONG)).dropna(subset=SONG)
             .select(*SESSION, *SONG).distinct())
    # Numbers in the order of the names, so that they also settle ties.
    songs = dense_ids(plays.select(*SONG).distinct(), "number", SONG)
    heard = plays.join(songs, SONG).select(*SESSION, "number").checkpoint()
    busy = heard.groupBy(*SESSION).count().where(F.col("count") > busy_session).select(*SESSION)
    busily = heard.join(busy, SESSION, "left_semi")

    sets = _sets(busily)
    of_sets = busily.join(sets, "number").select(*SESSION, "heard_in").distinct()
    set_counts = (of_sets.join(of_sets.withColumnRenamed("heard_in", "other_in"), SESSION)
                  .groupBy("heard_in", "other_in").agg(F.count(F.lit(1)).alias("busy_sessions")))

    by_count = [F.desc("sessions"), F.asc("other")]
    pairs = (_pair_counts(heard.join(busy, SESSION, "left_anti"))
             .join(sets, "number", "left")
             .join(sets.select(F.col("number").alias("other"), F.col("heard_in").alias("other_in")), "other", "left")
             .join(set_counts, ["heard_in", "other_in"], "left")
             .select("number", "other", (F.col("sessions") + F.coalesce("busy_sessions", F.lit(0))).alias("sessions")))
    # One more than asked for, as a song may stand among the first of its own set.
    members = _first(sets, "heard_in", [F.asc("number")], top + 1).select(
        F.col("heard_in").alias("other_in"), F.col("number").alias("other"))
    leaders = _first(set_counts.join(members, "other_in").withColumnRenamed("busy_sessions", "sessions"),
                     "heard_in", by_count, top + 1)
    from_sets = (sets.join(leaders, "heard_in").where(F.col("number") != F.col("other"))
                 .select("number", "other", "sessions"))
    # A pair found both ways has its full count among the pairs.
    best = _first(_first(pairs, "number", by_count, top).drop("rank").union(from_sets)
                  .groupBy("number", "other").agg(F.max("sessions").alias("sessions")), "number", by_count, top)
    others = songs.select(F.col("number").alias("other"), F.col("song").alias("other_song"),
                          F.col("artist").alias("other_artist"))
    return best.join(songs, "number").join(others, "other").select(
        *SONG, "rank", "other_song", "other_artist", "sessions")


def songs_played_together_job(spark: SparkSession, root: str) -> DataFrame:
    return songs_played_together(read_table(spark, root, "play_log"))


SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (SELECT DISTINCT userId, sessionId, song, artist FROM play_log
               WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL),
     pairs AS (SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
               FROM heard a JOIN heard b USING (userId, sessionId)
               WHERE (a.song, a.artist) <> (b.song, b.artist) GROUP BY ALL)
SELECT song, artist, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist)::INT AS rank,
       other_song, other_artist, sessions
FROM pairs QUALIFY rank <= 10
"""
