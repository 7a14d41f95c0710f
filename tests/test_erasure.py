"""After an erasure the stored star is that of a log without the erased users."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows
from starloom.plans import erasure, music_star
from starloom.sources.published import current_parts, matching_paths, read_published, remove_folders, unused_folders
from starloom.tables import read_table


def test_star_without_erased_users(spark, odd_dir, tmp_path):
    log, catalog = read_table(spark, odd_dir, "play_log"), read_table(spark, odd_dir, "song_catalog")
    star = str(tmp_path / "star")
    schemas = erasure.store_star(log, catalog, star)
    users = erasure.cancelled_users(log)
    ids = [row["user_id"] for row in users.collect()]
    assert ids
    remove_folders(spark, erasure.erase_users(log, users, star, schemas))

    remaining = log.where(~F.coalesce(music_star.user_id().isin(ids), F.lit(False)))
    built = {"songplays": music_star.songplays_lake(remaining, catalog), "users": music_star.dim_users(remaining),
             "time": music_star.dim_time(remaining), "songs": music_star.dim_songs(catalog)}
    for name, rows in built.items():
        found = read_published(spark, f"{star}/{name}", schemas[name])
        assert_same_rows(found.select(rows.columns).drop("songplay_id"), [tuple(r) for r in rows.drop("songplay_id").collect()])
    # No file of an earlier state is left, and a second erasure finds nobody.
    for name in erasure.PERSONAL:
        assert unused_folders(spark, f"{star}/{name}") == []
        files = matching_paths(spark, f"{star}/{name}/data/*/*/*.parquet")
        held = {part.folder for part in current_parts(spark, f"{star}/{name}").values()}
        assert {os.path.dirname(file) for file in files} <= held
    assert erasure.erase_users(log, users, star, schemas) == []


def test_each_month_of_plays_is_written_by_one_task_if_small(spark, tmp_path):
    log = spark.createDataFrame(
        [(1_725_148_800_000 + k * 86_400_000, "7", 1, "NextSong", "free", f"Song {k % 20}", "Band") for k in range(60)],
        "ts long, userId string, sessionId long, page string, level string, song string, artist string").repartition(4)
    log = log.selectExpr("*", *[f"cast(null AS string) AS {c}" for c in ("firstName", "lastName", "gender", "location", "userAgent")])
    catalog = spark.createDataFrame([(f"S{k}", f"Song {k}", "A1", "Band", 2000, 1.0, f"f{k}") for k in range(20)],
                                    "song_id string, title string, artist_id string, artist_name string, year long, duration double, source_file string")
    catalog = catalog.selectExpr("*", "'' AS artist_location", "0D AS artist_latitude", "0D AS artist_longitude")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        schemas = erasure.store_star(log, catalog, str(tmp_path / "star"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    months = list((tmp_path / "star/songplays/data").glob("*/part=*"))
    assert len(months) == 2 and all(len(list(month.glob("*.parquet"))) == 1 for month in months)
    assert read_published(spark, str(tmp_path / "star/songplays"), schemas["songplays"]).count() == 60
