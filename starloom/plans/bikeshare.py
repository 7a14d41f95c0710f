"""Bike-share loads: monthly trip files into stored trips, the station checks
that gate a load, and the summary tables that follow it.

A file is identified by its path (``bikeshare/YYYY-MM/trips.csv.gz``), and a
trip stays with the file that delivered it, also if it started in another
month. The tables of one store lie side by side in a folder:

* ``trips``: the rows of each file, replaced when the file comes again;
* ``bike_figures`` and ``station_ends``: partial counts, sums and extremes of
  each file;
* ``bike_summary`` and ``station_traffic``: what these add up to.

After a delivery only the files that it brought are counted again. Since
extremes are kept per file, one that a replaced file alone had is gone as well.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.aggregates import group_facts
from starloom.operators.quality import require_rows
from starloom.operators.windows import SEGMENT, in_segments
from starloom.session import work_root
from starloom.sources.published import (PART, named_table, part_of, publish, read_parts, read_published, refresh,
                                        replace_table, stage)
from starloom.tables import TRIPS, read_table

log = logging.getLogger(__name__)

TRIP_FILE_TEMPLATE = "bikeshare/{month}/trips.csv.gz"
_MONTH_OF_FILE = r"bikeshare/(\d{4}-\d{2})/"

TRIP_COLUMNS = [f.name for f in TRIPS.fields if f.name != "source_file"]


def _months(start: str, end: str) -> list[str]:
    """Inclusive list of ``YYYY-MM`` months."""
    if not (re.fullmatch(r"\d{4}-\d{2}", start) and re.fullmatch(r"\d{4}-\d{2}", end)):
        raise ValueError("months are written YYYY-MM")
    y, m = map(int, start.split("-"))
    ey, em = map(int, end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def files_of_months(trips: DataFrame, months: list[str], template: str = TRIP_FILE_TEMPLATE) -> DataFrame:
    """The rows delivered by the files of ``months``."""
    return trips.where(F.col("source_file").isin([template.format(month=m) for m in months]))


def read_trips(spark: SparkSession, store: str) -> DataFrame:
    """The stored trips."""
    return read_published(spark, f"{store}/trips", TRIPS)


def _with_instants(trips: DataFrame) -> DataFrame:
    """``trips`` with its wall-clock times (UTC) as instants."""
    return trips.select(*[F.col(f.name).cast("timestamp").alias(f.name)
                          if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
                          for f in trips.schema.fields])


def _as_loaded(trips: DataFrame) -> DataFrame:
    month = F.regexp_extract("source_file", _MONTH_OF_FILE, 1).alias("load_month")
    return _with_instants(trips).select(month, *TRIP_COLUMNS)


def station_ends(trips: DataFrame, *by: str) -> DataFrame:
    """Trips that start and that end at each station (``role`` from or to), starts by the station's name."""
    ends = trips.select(*by, F.explode(F.array(
        F.struct(F.lit("from").alias("role"), F.col("from_station_id").alias("station_id"),
                 F.col("from_station_name").alias("station_name")),
        F.struct(F.lit("to").alias("role"), F.col("to_station_id").alias("station_id"),
                 F.lit(None).cast("string").alias("station_name")))).alias("end"))
    return ends.groupBy(*by, "end.role", "end.station_id", "end.station_name").agg(F.count(F.lit(1)).alias("trips"))


def traffic_of(ends: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Departures and arrivals per station id and departure name, added up from :func:`station_ends`.

    By default a station needs both departures and arrivals; with
    ``keep_one_sided`` a missing side counts 0 (arrival-only stations then have
    no departure name).
    """
    starts = ends.where("role = 'from'")
    names = starts.select("station_id", "station_name").distinct()
    departures = starts.groupBy("station_id").agg(F.sum("trips").alias("num_departures"))
    arrivals = ends.where("role = 'to'").groupBy("station_id").agg(F.sum("trips").alias("num_arrivals"))
    out = names.join(departures, "station_id").join(arrivals, "station_id", "full" if keep_one_sided else "inner")
    if keep_one_sided:
        out = out.fillna(0, ["num_departures", "num_arrivals"])
    return out.select(F.col("station_id").cast("int"), "station_name", "num_departures", "num_arrivals")


def station_traffic(trips: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Departures and arrivals per station id and departure name; see :func:`traffic_of`.

    Trips are counted before any join, so the joins move one row per station.
    """
    return traffic_of(station_ends(trips), keep_one_sided)


def bike_figures(trips: DataFrame, *by: str) -> DataFrame:
    """Number of trips of each bike, with the extremes and the sum of their durations."""
    return trips.groupBy(*by, "bikeid").agg(
        F.count(F.lit(1)).alias("rides"), F.max("tripduration").alias("longest"), F.min("tripduration").alias("shortest"),
        F.sum("tripduration").alias("total"), F.count("tripduration").alias("timed"))


def bike_summary(figures: DataFrame) -> DataFrame:
    """Rides and longest, shortest and mean duration of each bike, added up from :func:`bike_figures`."""
    return figures.groupBy("bikeid").agg(
        F.sum("rides").alias("rides"), F.max("longest").alias("max_tripduration"),
        F.min("shortest").alias("min_tripduration"),
        (F.sum("total").cast("double") / F.sum("timed")).alias("average_tripduration"))


def _schema_of(spark: SparkSession, make) -> T.StructType:
    return make(spark.createDataFrame([], TRIPS)).schema


def keep_up_traffic(spark: SparkSession, store: str) -> DataFrame:
    """Bring ``station_traffic`` up to date with the stored trips and return it."""
    refresh(spark, f"{store}/trips", TRIPS, f"{store}/station_ends", lambda trips: station_ends(trips, PART))
    ends = read_published(spark, f"{store}/station_ends", _schema_of(spark, station_ends))
    return replace_table(traffic_of(ends), f"{store}/station_traffic")


def keep_up_bikes(spark: SparkSession, store: str) -> DataFrame:
    """Bring ``bike_summary`` up to date with the stored trips and return it."""
    refresh(spark, f"{store}/trips", TRIPS, f"{store}/bike_figures", lambda trips: bike_figures(trips, PART))
    figures = read_published(spark, f"{store}/bike_figures", _schema_of(spark, bike_figures))
    return replace_table(bike_summary(figures), f"{store}/bike_summary")


def deliver_trips(trips: DataFrame, store: str) -> DataFrame:
    """Store the files that ``trips`` holds, each in place of its earlier delivery, and bring both summaries up
    to date. Returns the bike summary. Delivering the same files again changes nothing."""
    spark, table = trips.sparkSession, f"{store}/trips"
    publish(spark, table, stage(trips, table, part_of(F.col("source_file"))))
    keep_up_traffic(spark, store)
    return keep_up_bikes(spark, store)


def monthly_trip_load(trips: DataFrame, month: str, store: str, stations: DataFrame | None = None) -> DataFrame:
    """Scheduled load of one month: write the month's file aside, check that it has rows, put it in place of
    that month in the stored trips and bring station traffic up to date.

    With ``stations``, every station that the month's trips name must exist. A failed check raises, and readers
    keep what they had.
    """
    spark, table = trips.sparkSession, f"{store}/trips"
    parts = stage(files_of_months(trips, [month]), table, part_of(F.col("source_file")))
    loaded = read_parts(spark, table, parts, TRIPS).drop(PART)
    require_rows(loaded, f"trips file of {month}")
    if stations is not None:
        require_station_integrity(loaded, stations)
    publish(spark, table, parts)
    keep_up_traffic(spark, store)
    return _as_loaded(loaded)


def trip_backfill(trips: DataFrame, start: str, end: str, store: str) -> DataFrame:
    """Load every month from ``start`` to ``end`` inclusive in one job; returns one
    summary row per loaded month (rows, first and last start time)."""
    spark, table = trips.sparkSession, f"{store}/trips"
    parts = stage(files_of_months(trips, _months(start, end)), table, part_of(F.col("source_file")))
    publish(spark, table, parts)
    return (_as_loaded(read_parts(spark, table, parts, TRIPS)).groupBy("load_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("start_time").alias("first_start"),
                 F.max("start_time").alias("last_start")))


def orphans_per_file(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``(source_file, trips, orphan_trips)``: trips of each file, and those with a station that doesn't exist.

    Trips are counted per pair of stations first, so a busy station is one row when the stations are looked up.
    """
    pairs = (trips.groupBy("source_file", "from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("_n")))
    known = stations.select("id").distinct()
    for end in ("from", "to"):
        known_end = known.select(F.col("id").alias(f"{end}_station_id"), F.lit(True).alias(f"_{end}"))
        pairs = pairs.join(known_end, f"{end}_station_id", "left")
    orphan = F.col("_from").isNull() | F.col("_to").isNull()
    return pairs.groupBy("source_file").agg(
        F.sum("_n").alias("trips"), F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_trips"))


def publish_checked_trips(trips: DataFrame, stations: DataFrame, store: str) -> DataFrame:
    """Replace the stored trips of every file whose stations all exist; files that fail change nothing.

    All files are written aside and checked there before any of them is published, in one step for all that
    pass. Station traffic then follows. Returns ``(source_file, trips, orphan_trips, published)``.
    """
    spark, table = trips.sparkSession, f"{store}/trips"
    work_root(spark)
    parts = stage(trips, table, part_of(F.col("source_file")))
    report = (orphans_per_file(read_parts(spark, table, parts, TRIPS), stations)
              .withColumn("published", F.col("orphan_trips") == 0).checkpoint())
    passed = [row[0] for row in report.where("published").select(part_of(F.col("source_file"))).collect()]
    publish(spark, table, {name: parts[name] for name in passed})
    keep_up_traffic(spark, store)
    return report


def younger_riders(trips: DataFrame, table: str, after: int = 2000) -> DataFrame:
    """Replace the table of trips by riders born after ``after``; logs the latest such year."""
    out = replace_table(_with_instants(trips.where(F.col("birthyear") > after)), table)
    latest = out.agg(F.max("birthyear")).first()[0]
    log.info("latest birth year among younger riders: %s", latest)
    return out


def older_riders(trips: DataFrame, table: str, until: int = 1945) -> DataFrame:
    """Replace the table of trips by riders born from year 1 to ``until``; logs the earliest such year."""
    cond = (F.col("birthyear") > 0) & (F.col("birthyear") <= until)
    out = replace_table(_with_instants(trips.where(cond)), table)
    earliest = out.agg(F.min("birthyear")).first()[0]
    log.info("earliest birth year among older riders: %s", earliest)
    return out


def rides_per_bike(trips: DataFrame) -> DataFrame:
    """Lifetime trips of each bike (``COUNT(bikeid)``, so a NULL bike counts 0)."""
    return trips.groupBy("bikeid").agg(F.count("bikeid").alias("rides"))


def stations_per_city(stations: DataFrame) -> DataFrame:
    """Stations in each city (``COUNT(city)``)."""
    return stations.groupBy("city").agg(F.count("city").alias("stations"))


def trip_duration_by_bike(trips: DataFrame) -> DataFrame:
    """Longest, shortest and mean trip duration per bike."""
    return group_facts(trips, "bikeid", "tripduration")


def station_dock_pressure(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Lowest and highest balance of bikes brought to and taken from each station, and whether its docks can't
    hold that range, so that vans must move bikes.

    Each distinct trip counts once, and what happens at one instant counts together. Events of busy stations are
    cut into segments; each gives its sum and extremes, and the balance before it shifts them.
    """
    ends = trips.distinct().select(F.explode(F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(-1).alias("bikes")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("end_time").alias("at"), F.lit(1).alias("bikes")))).alias("e"))
    changes = ends.groupBy("e.station_id", "e.at").agg(F.sum("e.bikes").alias("bikes"))
    rows, _ = in_segments(changes, "station_id", "at")
    balance = F.sum("bikes").over(Window.partitionBy("station_id", SEGMENT).orderBy("at"))
    parts = (rows.withColumn("_balance", balance).groupBy("station_id", SEGMENT)
             .agg(F.sum("bikes").alias("_total"), F.min("_balance").alias("_low"), F.max("_balance").alias("_high")))
    before = F.coalesce(F.sum("_total").over(Window.partitionBy("station_id").orderBy(SEGMENT).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    reached = (parts.withColumn("_before", before).groupBy("station_id")
               .agg(F.min(F.col("_before") + F.col("_low")).alias("_low"), F.max(F.col("_before") + F.col("_high")).alias("_high")))
    zero = F.lit(0).cast("bigint")
    low, high = F.least(F.coalesce("_low", zero), zero), F.greatest(F.coalesce("_high", zero), zero)
    return (stations.select(F.col("id").alias("station_id"), "name", "dpcapacity").join(reached, "station_id", "left")
            .select("station_id", "name", "dpcapacity", low.alias("lowest_balance"), high.alias("highest_balance"),
                    (high - low > F.col("dpcapacity")).alias("needs_van")))


def trip_station_integrity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips (as departure or arrival) that have no station row.

    Each role is aggregated to its distinct ids before the anti-join against
    ``stations``; an empty result means the check passes.
    """
    roles = trips.select(F.explode(F.array(
        F.struct(F.lit("from").alias("role"), F.col("from_station_id").alias("station_id")),
        F.struct(F.lit("to").alias("role"), F.col("to_station_id").alias("station_id")))).alias("r")
    ).select("r.role", "r.station_id")
    counted = (roles.where(F.col("station_id").isNotNull())
               .groupBy("role", "station_id").agg(F.count(F.lit(1)).alias("trips")))
    return (counted.join(stations.select(F.col("id").alias("station_id")), "station_id", "left_anti")
            .select("role", F.col("station_id").cast("int"), "trips"))


def require_station_integrity(trips: DataFrame, stations: DataFrame) -> None:
    """Fail the load when any trip names a station id that does not exist."""
    orphans = trip_station_integrity(trips, stations).limit(20).collect()
    if orphans:
        raise ValueError("trips name unknown stations: " + ", ".join(
            f"{r.role}:{r.station_id} ({r.trips} trips)" for r in orphans))


# ---------------------------------------------------------------- jobs over a table folder

def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def monthly_trip_load_job(spark: SparkSession, root: str, month: str = "2024-10") -> DataFrame:
    return monthly_trip_load(_trips(spark, root), month, named_table(spark, "bikeshare"))


def trip_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_backfill(_trips(spark, root), "2024-09", "2024-11", named_table(spark, "bikeshare"))


def checked_trip_publish_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_checked_trips(_trips(spark, root), read_table(spark, root, "stations"),
                                 named_table(spark, "bikeshare_checked"))


def station_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(station_traffic(_trips(spark, root)), named_table(spark, "station_traffic"))


def younger_riders_job(spark: SparkSession, root: str) -> DataFrame:
    return younger_riders(_trips(spark, root), named_table(spark, "younger_riders"))


def older_riders_job(spark: SparkSession, root: str) -> DataFrame:
    return older_riders(_trips(spark, root), named_table(spark, "older_riders"))


def rides_per_bike_job(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(rides_per_bike(_trips(spark, root)), named_table(spark, "lifetime_rides"))


def stations_per_city_job(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(stations_per_city(read_table(spark, root, "stations")),
                         named_table(spark, "city_station_counts"))


def trip_duration_by_bike_job(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(trip_duration_by_bike(_trips(spark, root)), named_table(spark, "bike_trip_facts"))


def station_dock_pressure_job(spark: SparkSession, root: str) -> DataFrame:
    return station_dock_pressure(_trips(spark, root), read_table(spark, root, "stations"))


def trip_station_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_station_integrity(read_table(spark, root, "trips"), read_table(spark, root, "stations"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_TRIP_COLS = ", ".join(TRIP_COLUMNS)

MONTHLY_TRIP_LOAD_SQL = f"""
SELECT '2024-10' AS load_month, {_TRIP_COLS} FROM trips
WHERE source_file = 'bikeshare/2024-10/trips.csv.gz'
"""

TRIP_BACKFILL_SQL = """
SELECT regexp_extract(source_file, 'bikeshare/(\\d{4}-\\d{2})/', 1) AS load_month, count(*) AS rows,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM trips
WHERE source_file IN ('bikeshare/2024-09/trips.csv.gz', 'bikeshare/2024-10/trips.csv.gz',
                      'bikeshare/2024-11/trips.csv.gz')
GROUP BY 1
"""

STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS id, count(*) AS n FROM trips GROUP BY 1),
     a AS (SELECT to_station_id AS id, count(*) AS n FROM trips GROUP BY 1),
     names AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM trips)
SELECT names.id AS station_id, names.name AS station_name, d.n AS num_departures, a.n AS num_arrivals
FROM names JOIN d ON names.id = d.id JOIN a ON names.id = a.id
"""

YOUNGER_RIDERS_SQL = "SELECT * FROM trips WHERE birthyear > 2000"

OLDER_RIDERS_SQL = "SELECT * FROM trips WHERE birthyear > 0 AND birthyear <= 1945"

RIDES_PER_BIKE_SQL = "SELECT bikeid, count(bikeid) AS rides FROM trips GROUP BY bikeid"

STATIONS_PER_CITY_SQL = "SELECT city, count(city) AS stations FROM stations GROUP BY city"

TRIP_DURATION_BY_BIKE_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(CAST(tripduration AS DOUBLE)) AS average_tripduration
FROM trips GROUP BY bikeid
"""

CHECKED_TRIP_PUBLISH_SQL = """
WITH known AS (SELECT DISTINCT id FROM stations)
SELECT source_file, count(*) AS trips, count(*) FILTER (f.id IS NULL OR t.id IS NULL) AS orphan_trips,
       count(*) FILTER (f.id IS NULL OR t.id IS NULL) = 0 AS published
FROM trips LEFT JOIN known f ON from_station_id = f.id LEFT JOIN known t ON to_station_id = t.id
GROUP BY source_file
"""

TRIP_STATION_INTEGRITY_SQL = """
WITH roles AS (SELECT 'from' AS role, from_station_id AS station_id FROM trips
               UNION ALL SELECT 'to', to_station_id FROM trips)
SELECT role, station_id, count(*) AS trips FROM roles
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
GROUP BY role, station_id
"""

STATION_DOCK_PRESSURE_SQL = """
WITH once AS (SELECT DISTINCT * FROM trips),
     ends AS (SELECT from_station_id AS id, start_time AS moment, -1 AS bikes FROM once
              UNION ALL SELECT to_station_id, end_time, 1 FROM once),
     changes AS (SELECT id, moment, sum(bikes) AS bikes FROM ends GROUP BY ALL),
     balances AS (SELECT id, sum(bikes) OVER (PARTITION BY id ORDER BY moment) AS balance FROM changes),
     reached AS (SELECT id, min(balance) AS low, max(balance) AS high FROM balances GROUP BY id)
SELECT s.id AS station_id, name, dpcapacity, least(coalesce(low, 0), 0)::BIGINT AS lowest_balance,
       greatest(coalesce(high, 0), 0)::BIGINT AS highest_balance,
       greatest(coalesce(high, 0), 0) - least(coalesce(low, 0), 0) > dpcapacity AS needs_van
FROM stations s LEFT JOIN reached r ON s.id = r.id
"""
