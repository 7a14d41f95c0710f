"""Every question with one exact answer, computed by its Spark job and by its
reference SQL in DuckDB over the same Parquet tables, on the regular tables
and on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from starloom.plans import (bikeshare, clickstream, erasure, music_star, playlists, rental, retail, reviews, ssb,
                            text, weblogs)

MODULES = [bikeshare, clickstream, erasure, music_star, playlists, rental, retail, reviews, ssb, text, weblogs]

ORDERED = {"revenue_by_month", "ssb_drill", "ssb_colocated", "ssb_colocated_plain"}


def _cases():
    out = []
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_job"):
                name = attr[:-4]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    out.append(pytest.param(mod, name, sql, id=name))
    return out


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("mod,name,sql", CASES)
def test_matches_sql(spark, sf_small, mod, name, sql):
    df = getattr(mod, f"{name}_job")(spark, sf_small)
    assert_matches_sql(df, sf_small, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("mod,name,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, mod, name, sql):
    df = getattr(mod, f"{name}_job")(spark, odd_dir)
    assert_matches_sql(df, odd_dir, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("mod,name", [(weblogs, "web_visits"), (bikeshare, "station_dock_pressure"), (clickstream, "user_phases"),
                                      (clickstream, "avg_plays_between_home_visits"), (music_star, "user_level_history")])
def test_busy_keys_in_segments_match_sql(spark, sf_small, mod, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")  # so that the busiest key takes several partitions
    try:
        assert_matches_sql(getattr(mod, f"{name}_job")(spark, sf_small), sf_small, getattr(mod, f"{name.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("root_fixture", ["sf_small", "odd_dir"])
def test_songplays_without_ids(spark, request, root_fixture):
    """Songplay ids are open; every other column must match, and ids are unique."""
    root = request.getfixturevalue(root_fixture)
    lake = music_star.play_star_lake_build_job(spark, root)
    assert lake.select("songplay_id").distinct().count() == lake.count()
    assert_matches_sql(lake.drop("songplay_id"), root, music_star.PLAY_STAR_LAKE_BUILD_ROWS_SQL)
    dwh = music_star.play_star_warehouse_load_job(spark, root)
    assert dwh.select("songplay_id").distinct().count() == dwh.count()
    assert_matches_sql(dwh.drop("songplay_id"), root, music_star.PLAY_STAR_WAREHOUSE_LOAD_ROWS_SQL)


def test_keep_unmatched_load_keeps_every_play(spark, sf_small):
    plays = music_star.play_star_keep_unmatched_load_job(spark, sf_small)
    log = spark.read.parquet(f"{sf_small}/play_log.parquet")
    assert plays.count() == log.where(F.col("page") == "NextSong").count()
    assert plays.select("songplay_id").distinct().count() == plays.count()
    audit = {r.matched: r.plays for r in music_star.match_audit_job(spark, sf_small).collect()}
    assert plays.where(F.col("song_id").isNotNull()).count() == audit.get(True, 0)
    assert plays.where(F.col("user_id") == 0).count() == log.where(
        (F.col("page") == "NextSong") & (F.col("userId") == "")).count()
