"""Sources, sinks and small helpers, on rows and files the tests write
themselves. Names and values here are made up for the tests."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import aggregates as agg
from starloom.operators import cleaning, joins, layout, quality
from starloom.sources import catalog

SONG = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
                     T.StructField("duration", T.DoubleType())])


def test_catalog_tables(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("extra", T.StringType())])
    catalog.reset_tables(spark, "starloom_test_cat", str(tmp_path / "db"), {"things": schema})
    assert spark.table("starloom_test_cat.things").count() == 0
    catalog.insert_select(spark.createDataFrame([("a", 1)], "name string, id int"),
                          "starloom_test_cat.things")
    assert tuple(spark.table("starloom_test_cat.things").first()) == (1, "a", None)
    catalog.reload_table(spark, "starloom_test_cat.things",
                         spark.createDataFrame([(2, "b")], "id int, name string"))
    assert [r.id for r in spark.table("starloom_test_cat.things").collect()] == [2]
    described = catalog.describe_columns(spark.table("starloom_test_cat.things"))
    assert [r.column_name for r in described.collect()] == ["id", "name", "extra"]


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([("1", " x ", ""), (None, "y", "z"), ("", "  ", "w")],
                               "k string, a string, b string")
    assert cleaning.drop_missing(df, ["k"]).count() == 1
    blanks = cleaning.blank_to_null(df, ["a", "b"]).collect()
    assert blanks[0].a == " x " and blanks[0].b is None and blanks[2].a is None
    typed = cleaning.conform_types(df, T.StructType([T.StructField("k", T.IntegerType())]), strict=False)
    assert [r.k for r in typed.collect()] == [1, None, None]
    replaced = cleaning.replace_values(df, "k", {"": "0"}, cast="int")
    assert sorted((r.k is None, r.k) for r in replaced.collect()) == [(False, 0), (False, 1), (True, None)]
    assert cleaning.truncate_strings(df, {"a": 1}).first().a == " "


def test_join_helpers(spark):
    plays = spark.createDataFrame([("s", "a", 1.0), ("s", "a", 2.0), ("t", "b", 1.0), (None, "a", 1.0)],
                                  "song string, artist string, length double")
    cat = spark.createDataFrame([("s", "a", "ID2"), ("s", "a", "ID1"), ("t", "c", "ID3")],
                                "title string, artist_name string, song_id string")
    one = joins.lookup_first(plays, cat, {"song": "title", "artist": "artist_name"}, ["song_id"],
                             "song_id")
    assert sorted((r.song, r.length, r.song_id) for r in one.collect() if r.song) == [
        ("s", 1.0, "ID1"), ("s", 2.0, "ID1"), ("t", 1.0, None)]
    assert one.count() == plays.count()
    mapped = joins.broadcast_lookup(plays.where("song IS NOT NULL"), "song", {"s": "S", "t": "T"}, "up")
    assert sorted(r.up for r in mapped.collect()) == ["S", "S", "T"]
    with pytest.raises(Exception):
        joins.broadcast_lookup(plays, "artist", {"a": "A"}, "up").collect()
    top = joins.rows_at_max(spark.createDataFrame([("x", 2), ("y", 2), ("z", 1)], "k string, n int"), "n")
    assert sorted(r.k for r in top.collect()) == ["x", "y"]


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("10", 2.0), ("9", 1.0)],
                               "k string, v double")
    prof = agg.profile_columns(df, ["v"]).first()
    assert prof.v_count == 4 and prof.v_min == 1.0 and prof.v_max == 3.0
    twice = agg.aggregate_twice(df, ["k"], F.count(F.lit(1)), lambda c: F.avg(c).alias("m")).first()
    assert twice.m == pytest.approx(5 / 4)
    nums = agg.sort_numeric(df.where("k IN ('10', '9', 'a')"), "k").collect()
    assert [r.k for r in nums] == ["9", "10", "a", "a"]
    counts = agg.row_counts({"x": df, "y": df.limit(1)}).collect()
    assert sorted((r.table, r.rows) for r in counts) == [("x", 5), ("y", 1)]
    left = spark.createDataFrame([(1, None), (1, None), (2, "b")], "i int, s string")
    right = spark.createDataFrame([(1, None)], "i int, s string")
    assert [tuple(r) for r in quality.row_differences(left.union(left), right, ["i", "s"]).orderBy("i").collect()] == [
        (1, None, 4, 1), (2, "b", 2, 0)]
    assert quality.row_differences(left, left, ["s", "i"]).count() == 0


def test_layout_helpers(spark, tmp_path):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, v int")
    layout.write_sorted(df, str(tmp_path / "sorted"), "v", num_partitions=4)
    assert spark.read.parquet(str(tmp_path / "sorted")).count() == 100
    assert layout.rebalance(df, 3, ["k"]).rdd.getNumPartitions() == 3
    csv = tmp_path / "r.csv"
    csv.write_text("k,v\n1,2\n3,4\n")
    col = layout.to_columnar(spark, str(csv), T.StructType([T.StructField("k", T.IntegerType()),
                                                          T.StructField("v", T.IntegerType())]),
                             str(tmp_path / "col"))
    assert sorted(map(tuple, col.collect())) == [(1, 2), (3, 4)]
