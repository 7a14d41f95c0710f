"""Raw files in and out: delimited text that keeps every character, JSON with broken lines, and plays whose
spelling misses the catalogue. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from starloom.plans import music_star
from starloom.sources.published import read_published, replace_table
from starloom.tables import read_table

TEXTS = ["", None, " outer ", "a;b", 'say "x"', "line\nbreak\r\n", "\\", "\\n", "\\\\;\\", "\\N", "\\x3b", "é漢\U0001F600", ";", "\u2028", "\t"]


@pytest.mark.parametrize("root_fixture", ["sf_tiny", "odd_dir"])
def test_the_star_from_json_equals_the_star_from_tables(spark, request, tmp_path, root_fixture):
    root = request.getfixturevalue(root_fixture)
    for name in ("play_log", "song_catalog"):
        read_table(spark, root, name).write.json(str(tmp_path / name))
    paths = music_star.build_play_star_from_json(spark, str(tmp_path / "play_log"), str(tmp_path / "song_catalog"),
                                                 str(tmp_path / "star"))
    log, catalog = read_table(spark, root, "play_log"), read_table(spark, root, "song_catalog")
    direct = music_star.build_play_star(log, catalog, str(tmp_path / "direct"))
    for name, path in direct.items():
        expected = spark.read.parquet(path).drop("songplay_id")
        assert_same_rows(spark.read.parquet(paths[name]).select(*expected.columns), [tuple(r) for r in expected.collect()])
    assert spark.read.parquet(paths["broken_log"]).count() == 0


def test_suggestions_for_plays_that_miss(spark):
    cafe = "Café"
    songs = [("S3", cafe, "Zoë", 100.0), ("S1", cafe, "Zoë", 102.0), ("S2", cafe, "Zoë", 102.0), ("S9", "Solo", "Ann", 5.0)]
    plays = [(unicodedata.normalize("NFD", cafe), "ZOË", 100.9), (cafe + "\u2003", "Zoë", 101.0), (cafe, "Zoë", None),
             (cafe, "Zoë", 100.0), (cafe, "Zoë", 5000.0), ("Other", "Ann", 5.0), (None, "Ann", 5.0), ("solo", None, 5.0),
             ("solo", "ann", 1.0), ("solo", "ann", 1.0)]
    log = spark.createDataFrame([("NextSong", *p) for p in plays], "page string, song string, artist string, length double")
    catalog = spark.createDataFrame(songs, "song_id string, title string, artist_name string, duration double")
    out = {(r.song, r.artist, r.length): (r.plays, r.suggested_song_id)
           for r in music_star.unmatched_play_suggestions(log, catalog).collect()}
    assert out == {plays[0]: (1, "S3"), plays[1]: (1, "S1"), plays[2]: (1, "S1"), plays[4]: (1, "S1"), plays[5]: (1, None),
                   plays[6]: (1, None), plays[7]: (1, None), plays[8]: (2, "S9")}


def test_suggestions_add_up_to_the_unmatched_plays(spark, sf_small):
    missed = music_star.unmatched_play_suggestions_job(spark, sf_small).agg(F.sum("plays")).first()[0]
    audit = {r.matched: r.plays for r in music_star.match_audit_job(spark, sf_small).collect()}
    assert missed == audit[False]
