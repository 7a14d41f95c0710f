"""Clickstream analysis of the activity log: hourly activity, anonymous
traffic, users by attribute, top artists, and per-user phases marked by
downgrade confirmations or home-page visits.

Phase and period numbers are "how many marker events of the same user happen
at or after this event", a newest-first running count. One user alone holds a
large share of the log, and all anonymous traffic shares one user id, so these
counts use :func:`starloom.operators.windows.count_markers_at_or_after`, which
cuts the series of such users into segments instead of running one window per
user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_millis
from starloom.operators.joins import rows_at_max
from starloom.operators.windows import count_markers_at_or_after
from starloom.session import work_root
from starloom.tables import read_table

NEXT_SONG = "NextSong"
DOWNGRADE = "Submit Downgrade"
HOME = "Home"


def known_users(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of the day."""
    return (log.where(F.col("page") == NEXT_SONG)
            .groupBy(F.hour(from_epoch_millis("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def user_phases(log: DataFrame, marker_page: str = DOWNGRADE) -> DataFrame:
    """Each known user's events with ``phase``: the number of the user's
    ``marker_page`` events at or after the event (0 after the last one)."""
    events = known_users(log).select("userId", "ts", "sessionId", "itemInSession", "page")
    return count_markers_at_or_after(events, "userId", "ts", F.col("page") == marker_page, "phase")


def plays_per_downgrade_phase(log: DataFrame) -> DataFrame:
    """Plays of each known user in each phase between downgrade confirmations, 0 for a phase without plays."""
    return (user_phases(log).groupBy("userId", "phase")
            .agg(F.count(F.when(F.col("page") == NEXT_SONG, 1)).alias("plays")))


def anonymous_page_counts(log: DataFrame) -> DataFrame:
    """Page views of logged-out visitors (empty user id), per page."""
    return (log.where(F.col("userId") == "").groupBy("page")
            .agg(F.count(F.lit(1)).alias("views")))


def pages_not_visited_by_anonymous(log: DataFrame) -> DataFrame:
    """Pages in the log that logged-out visitors never reach."""
    pages = log.where(F.col("page").isNotNull()).select("page").distinct()
    anonymous = log.where(F.col("userId") == "").select("page").distinct()
    return pages.join(anonymous, "page", "left_anti")


def users_by_attribute(log: DataFrame, attr: str = "gender", name: str = "users") -> DataFrame:
    """Distinct known users per attribute value (NULL is its own group)."""
    return known_users(log).groupBy(attr).agg(F.count_distinct("userId").alias(name))


def most_played_artist(log: DataFrame) -> DataFrame:
    """Every artist tied at the top of the play count (NULL artist excluded)."""
    counts = (log.where((F.col("page") == NEXT_SONG) & F.col("artist").isNotNull())
              .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))
    return rows_at_max(counts, "plays")


def avg_plays_between_visits(log: DataFrame, marker_page: str = HOME,
                             counted_page: str = NEXT_SONG) -> DataFrame:
    """Mean number of ``counted_page`` events per (user, period), where a
    period number counts the user's ``marker_page`` events at or after the event.

    Every non-NULL user id is a user, the anonymous empty id included; runs
    with no counted event are left out.
    """
    events = log.where(F.col("userId").isNotNull()).select("userId", "ts", "page")
    periods = count_markers_at_or_after(events, "userId", "ts", F.col("page") == marker_page, "period")
    runs = (periods.where(F.col("page") == counted_page).groupBy("userId", "period")
            .agg(F.count(F.lit(1)).alias("plays")))
    return runs.agg(F.avg("plays").alias("avg_plays"))


def listener_retention(log: DataFrame) -> DataFrame:
    """For the listeners who started in one week, how many play something in that and each later week of the log.

    Weeks start on Monday (UTC). Weeks in which nobody of a cohort listened have a row with 0.
    """
    week = F.to_date(F.date_trunc("week", from_epoch_millis("ts")))
    weeks = known_users(log.where(F.col("page") == NEXT_SONG)).select("userId", week.alias("week")).distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    heard = (weeks.join(first, "userId").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("listeners")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    # From here on there is a row or less for each pair of weeks.
    last = weeks.agg(F.max("week").alias("_last"))
    later = F.expr("explode(sequence(cohort_week, _last, INTERVAL 7 DAYS)) AS week")
    return (sizes.crossJoin(last).select("cohort_week", "cohort_size", later).join(heard, ["cohort_week", "week"], "left")
            .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size",
                    F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"))
            .withColumn("retention", F.col("listeners") / F.col("cohort_size")))


def approx_daily_listeners(log: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct listening users per UTC day from a HyperLogLog++ sketch, plus
    exact play counts.

    Sketches are merged per day without shuffling user ids. With ``rsd`` 0.01
    the relative standard error is 1%. The per-day table (one row per day) is
    checkpointed; days whose estimate is small (at most 1.5 x ``exact_below``)
    are then recounted exactly, a pass that reads only those days' rows and is
    skipped when there are none.
    """
    work_root(log.sparkSession)
    plays = known_users(log.where(F.col("page") == NEXT_SONG)).select(
        F.to_date(from_epoch_millis("ts")).alias("play_date"), "userId")
    sketched = (plays.groupBy("play_date")
                .agg(F.approx_count_distinct("userId", rsd).alias("_approx"),
                     F.count(F.lit(1)).alias("plays"))
                .checkpoint())
    small = sketched.where(F.col("_approx") <= int(exact_below * 1.5)).select("play_date")
    if not small.head(1):
        return sketched.select("play_date", F.col("_approx").cast("bigint").alias("listeners"),
                               "plays")
    # One row per small day: bounded by the number of days in the log.
    exact = (plays.join(F.broadcast(small), "play_date", "left_semi")
             .groupBy("play_date").agg(F.count_distinct("userId").alias("_exact")))
    return (sketched.join(exact, "play_date", "left")
            .select("play_date", F.coalesce("_exact", "_approx").cast("bigint").alias("listeners"),
                    "plays"))


# ---------------------------------------------------------------- jobs over a table folder

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log")


def plays_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour(_log(spark, root))


def user_phases_job(spark: SparkSession, root: str) -> DataFrame:
    return user_phases(_log(spark, root))


def plays_per_downgrade_phase_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_per_downgrade_phase(_log(spark, root))


def anonymous_page_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return anonymous_page_counts(_log(spark, root))


def pages_not_visited_by_anonymous_job(spark: SparkSession, root: str) -> DataFrame:
    return pages_not_visited_by_anonymous(_log(spark, root))


def users_by_gender_job(spark: SparkSession, root: str) -> DataFrame:
    return users_by_attribute(_log(spark, root), "gender")


def most_played_artist_job(spark: SparkSession, root: str) -> DataFrame:
    return most_played_artist(_log(spark, root))


def avg_plays_between_home_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_plays_between_visits(_log(spark, root))


def listener_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention(_log(spark, root))


def approx_daily_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_listeners(_log(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PLAYS_BY_HOUR_SQL = """
SELECT hour(make_timestamp(ts * 1000)) AS hour, count(*) AS plays
FROM play_log WHERE page = 'NextSong' GROUP BY 1
"""

USER_PHASES_SQL = """
SELECT userId, ts, sessionId, itemInSession, page,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM play_log WHERE userId IS NOT NULL AND userId <> ''
"""

PLAYS_PER_DOWNGRADE_PHASE_SQL = f"""
SELECT userId, phase, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM ({USER_PHASES_SQL}) GROUP BY userId, phase
"""

ANONYMOUS_PAGE_COUNTS_SQL = """
SELECT page, count(*) AS views FROM play_log WHERE userId = '' GROUP BY page
"""

PAGES_NOT_VISITED_BY_ANONYMOUS_SQL = """
SELECT DISTINCT page FROM play_log
WHERE page IS NOT NULL AND page NOT IN (SELECT page FROM play_log WHERE userId = '' AND page IS NOT NULL)
"""

USERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT userId) AS users FROM play_log
WHERE userId IS NOT NULL AND userId <> '' GROUP BY gender
"""

MOST_PLAYED_ARTIST_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM play_log
           WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

AVG_PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH p AS (SELECT userId, page,
                  sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
                      OVER (PARTITION BY userId ORDER BY ts DESC
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
           FROM play_log WHERE userId IS NOT NULL)
SELECT avg(n) AS avg_plays FROM (SELECT userId, period, count(*) AS n FROM p
                                 WHERE page = 'NextSong' GROUP BY userId, period)
"""

LISTENER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT userId, date_trunc('week', make_timestamp(ts * 1000))::DATE AS week
               FROM play_log WHERE page = 'NextSong' AND userId <> ''),
     firsts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId),
     sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week),
     grid AS (SELECT cohort_week, cohort_size, unnest(range(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1)) AS later
              FROM sizes),
     heard AS (SELECT cohort_week, (week - cohort_week) // 7 AS later, count(*) AS listeners
               FROM weeks JOIN firsts USING (userId) GROUP BY ALL)
SELECT cohort_week, later::INT AS weeks_later, cohort_size, coalesce(listeners, 0) AS listeners,
       coalesce(listeners, 0) / cohort_size AS retention
FROM grid LEFT JOIN heard USING (cohort_week, later)
"""
