"""Event CSV tables against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import io

import duckdb
import pytest

from conftest import assert_same_rows
from starloom.plans import event_tables as et
from starloom.sources.lookups import look_up
from starloom.sources.published import named_table
from starloom.tables import EVENT_LINES


def _brute_rows(root: str):
    lines = duckdb.connect().execute(
        f"SELECT source_file, line_no, line FROM '{root}/event_lines.parquet'").fetchall()
    out = []
    for source_file, line_no, line in lines:
        if line == et.HEADER_LINE or not line or line.count('"') % 2:
            continue
        try:
            fields = next(csv.reader(io.StringIO(line), strict=True))
        except (csv.Error, StopIteration):
            continue
        if len(fields) != 17:
            continue
        d = {k: (v if v != "" else None) for k, v in zip(et.EVENT_HEADER, fields)}
        if d["artist"] is None:
            continue

        def num(v, t):
            try:
                return None if v is None else t(v)
            except ValueError:
                return None

        out.append(((source_file, line_no),
                    (d["artist"], d["firstName"], d["gender"], num(d["itemInSession"], int),
                     d["lastName"], num(d["length"], float), d["level"], d["location"],
                     num(d["sessionId"], int), d["song"], num(d["userId"], int))))
    return out


@pytest.mark.parametrize("root_fixture", ["sf_small", "odd_dir"])
def test_consolidated_events_match_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    df = et.consolidate_event_files_job(spark, root)
    assert_same_rows(df, [row for _, row in _brute_rows(root)])


def test_query_table_keeps_the_last_line_per_key(spark, sf_small):
    latest = {}
    for pos, row in sorted(_brute_rows(sf_small)):
        artist, _, _, item, _, length, _, _, session, song, _ = row
        latest[(session, item)] = (session, item, artist, song, length)
    df = et.song_at_session_item_job(spark, sf_small)
    assert_same_rows(df, list(latest.values()))
    key = next(iter(latest))
    table = named_table(spark, "song_at_session_item")
    hit = look_up(spark, table, df.schema, {"session_id": key[0], "item_in_session": key[1]}).collect()
    assert len(hit) == 1 and tuple(hit[0]) == latest[key]


def test_playlist_and_listener_tables_keep_the_last_line(spark, sf_small):
    playlist, listeners = {}, {}
    for pos, row in sorted(_brute_rows(sf_small)):
        artist, first, _, item, last, _, _, _, session, song, user = row
        playlist[(user, session, item)] = (user, session, item, artist, song, first, last)
        listeners[(song, user)] = (song, user, first, last)
    assert_same_rows(et.session_playlist_job(spark, sf_small), list(playlist.values()))
    assert_same_rows(et.song_listeners_job(spark, sf_small), list(listeners.values()))


def test_long_padded_and_stray_quoted_fields(spark, tmp_path):
    """Lines made up for the test: a padded artist, a very long quoted one and an unterminated quote."""
    from starloom.plans import event_tables
    rest = ',Logged In,Ann,F,0,Lee,10.5,free,"Here, XX",PUT,NextSong,1.5E+12,1,Song ,200,1.6E+12,7'
    artists = ['" Pad "', '"' + 'x""y,' * 50_000 + '"', '5" disc']
    lines = spark.createDataFrame([("f", k, artist + rest) for k, artist in enumerate(artists, 1)],
                                  "source_file string, line_no long, line string")
    got = event_tables.consolidate_event_files(lines, str(tmp_path / "events")).collect()
    assert sorted(r.artist for r in got) == [" Pad ", 'x"y,' * 50_000]
    assert {r.song for r in got} == {"Song "}


@pytest.mark.parametrize("root_fixture", ["sf_small", "odd_dir"])
def test_the_latest_play_answers_all_three_questions(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    plays = sorted((pos, row) for pos, row in _brute_rows(root) if None not in (row[3], row[8], row[9], row[10]))
    *_, (_, (_, _, _, item, _, _, _, _, session, song, user)) = plays
    at_item, playlist, listeners = {}, {}, {}
    for _, (artist, first, _, i, last, length, _, _, s, title, u) in sorted(_brute_rows(root), key=lambda row: row[0]):
        if (s, i) == (session, item):
            at_item[0] = ("song_at_session_item", s, i, None, artist, title, length, None, None)
        if (u, s) == (user, session):
            playlist[i] = ("session_playlist", s, i, u, artist, title, None, first, last)
        if title == song:
            listeners[u] = ("song_listeners", None, None, u, None, title, None, first, last)
    assert_same_rows(et.event_key_lookups_job(spark, root), [*at_item.values(), *playlist.values(), *listeners.values()])


def test_no_plays_no_answers(spark, tmp_path):
    lines = spark.createDataFrame([], EVENT_LINES)
    assert et.latest_play(lines) == {} and et.answer_questions(spark, {}, {}).count() == 0
