"""Songs played together: equal to SQL wherever the border of busy sessions lies."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from starloom.plans import playlists
from starloom.tables import read_table


@pytest.mark.parametrize("busy_session", [0, 12, 40, playlists.BUSY_SESSION])
def test_busy_sessions_change_nothing(spark, odd_dir, busy_session):
    found = playlists.songs_played_together(read_table(spark, odd_dir, "play_log"), busy_session=busy_session)
    assert_matches_sql(found, odd_dir, playlists.SONGS_PLAYED_TOGETHER_SQL)


def test_one_endless_session(spark):
    rows = [("7", 1, "NextSong", f"s{k:05d}", "a") for k in range(3000)]
    rows += [("8", n, "NextSong", f"s{k:05d}", "a") for n in (1, 2) for k in (5, 2999)] + [("", 1, "NextSong", "x", "a")]
    log = spark.createDataFrame(rows, "userId string, sessionId long, page string, song string, artist string")
    found = {(r["song"], r["rank"]): (r["other_song"], r["sessions"]) for r in playlists.songs_played_together(log).collect()}
    assert len(found) == 3000 * 10
    assert found["s00005", 1] == ("s02999", 3) and found["s00005", 2] == ("s00000", 1)
    assert found["s00000", 1] == ("s00001", 1) and found["s01000", 10] == ("s00009", 1)


def test_no_plays(spark, odd_dir):
    assert playlists.songs_played_together(read_table(spark, odd_dir, "play_log").limit(0)).count() == 0
