"""Tables behind fixed names: replaced in one step, untouched by loads that fail, and their summaries.

The trips are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import bikeshare
from starloom.sources import published
from starloom.tables import STATIONS, TRIPS


def trips(spark, rows):
    at = dt.datetime(2024, 9, 1, 8)
    return spark.createDataFrame(
        [(n, at, at, bike, decimal.Decimal(seconds), a, f"S{a}", b, f"S{b}", "Subscriber", None, None, f"bikeshare/{month}/trips.csv.gz")
         for n, (month, bike, seconds, a, b) in enumerate(rows)], TRIPS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_see_whole_loads(spark, tmp_path):
    table = str(tmp_path / "t")
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "name string, n int")
    read = lambda: rows_of(published.read_published(spark, table, old.schema))
    assert read() == []
    part = published.part_of(F.col("name"))
    published.publish(spark, table, published.stage(old, table, part))
    before = published.read_published(spark, table, old.schema)
    staged = published.stage(spark.createDataFrame([("b", 3), (None, 4)], old.schema), table, part)
    assert read() == [("a", 1), ("a", 1), ("b", 2)]
    published.publish(spark, table, staged)
    assert read() == [("a", 1), ("a", 1), ("b", 3), (None, 4)]
    assert rows_of(before) == [("a", 1), ("a", 1), ("b", 2)]
    assert len(published.unused_folders(spark, table)) == 1
    assert published.replace_table(old.limit(0), table).count() == 0 and read() == []


def test_derived_parts_follow_changes_only(spark, tmp_path):
    source, derived = str(tmp_path / "s"), str(tmp_path / "d")
    deliver = lambda rows: published.publish(spark, source, published.stage(
        spark.createDataFrame(rows, "name string, n int"), source, published.part_of(F.col("name"))))
    sums = lambda df: df.where("n > 0").groupBy("part", "name").agg(F.sum("n").alias("total"))
    schema = spark.createDataFrame([], "name string, n int").schema
    deliver([("a", 1), ("a", 2), ("b", 5), ("c", -1)])
    assert published.refresh(spark, source, schema, derived, sums) == 3
    assert published.refresh(spark, source, schema, derived, sums) == 0
    deliver([("b", 7)])
    assert published.refresh(spark, source, schema, derived, sums) == 1
    out = published.read_published(spark, derived, spark.createDataFrame([], "name string, total long").schema)
    assert rows_of(out) == [("a", 3), ("b", 7)]


def test_files_that_fail_the_check_change_nothing(spark, tmp_path, monkeypatch):
    stations = spark.createDataFrame([(k, f"S{k}", "C", None, None, 1, None) for k in (1, 2)], STATIONS)
    store = str(tmp_path)
    held = lambda: sorted(r.tripduration for r in bikeshare.read_trips(spark, store).collect())
    first = trips(spark, [("2024-09", 1, 10, 1, 2), ("2024-10", 1, 20, 1, 2), ("2024-11", 1, 30, 9, 9), ("2024-11", 1, 31, 1, 2)])
    report = rows_of(bikeshare.publish_checked_trips(first, stations, store))
    assert [row[1:] for row in report] == [(1, 0, True), (1, 0, True), (2, 1, False)]
    assert held() == [10, 20]
    assert rows_of(bikeshare.publish_checked_trips(first, stations, store)) == report and held() == [10, 20]
    second = trips(spark, [("2024-09", 1, 11, 1, 7), ("2024-10", 1, 21, 2, 1), ("2024-10", 1, 21, 2, 1)])

    def killed(*_):
        raise RuntimeError("killed")

    with monkeypatch.context() as stopped:
        stopped.setattr(bikeshare, "orphans_per_file", killed)
        with pytest.raises(RuntimeError):
            bikeshare.publish_checked_trips(second, stations, store)
    assert held() == [10, 20]
    bikeshare.publish_checked_trips(second, stations, store)
    assert held() == [10, 21, 21]
    traffic = published.read_published(spark, f"{store}/station_traffic", bikeshare.station_traffic(second).schema)
    assert rows_of(traffic) == [(1, "S1", 1, 2), (2, "S2", 2, 1)]


def test_summaries_equal_a_recount_after_every_delivery(spark, tmp_path):
    store = str(tmp_path)
    deliveries = [[("2024-09", 1, 10, 1, 2), ("2024-09", 2, 99, 2, 1)], [("2024-10", 1, 5, 1, 2), ("2024-10", 1, 500, 2, 1)],
                  [("2024-10", 1, 6, 1, 2)], [("2024-10", 1, 6, 1, 2)], [("2024-09", 3, 1, 2, 1)]]
    for rows in deliveries:
        summary = bikeshare.deliver_trips(trips(spark, rows), store)
        held = bikeshare.read_trips(spark, store)
        assert rows_of(summary) == rows_of(bikeshare.bike_summary(bikeshare.bike_figures(held)))
        traffic = published.read_published(spark, f"{store}/station_traffic", bikeshare.station_traffic(held).schema)
        assert rows_of(traffic) == rows_of(bikeshare.station_traffic(held))
    assert [row[0] for row in rows_of(summary)] == [1, 3]
