"""Streams over files landed by the tests, in a fixed arrival order. The play
rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

from starloom.sources.published import current_parts, read_published
from starloom.streaming import upsert
from starloom.streaming.deduplicate import new_events, store_events_once
from starloom.streaming.upsert import apply_file, current_users, upsert_users_by_file
from starloom.streaming.windows import plays_per_hour_stream
from starloom.tables import PLAY_LOG

DAY = 86_400_000
BASE = int(dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _land(spark, folder, name, ts_values, stamp):
    rows = [(ts, "1", 0, 0, "NextSong", "Logged In", "PUT", 200, "free", None, None, None, None, None,
             None, "a", "s", 1.0, name) for ts in ts_values]
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, PLAY_LOG).coalesce(1).write.parquet(path)
    for leaf in os.listdir(path):
        os.utime(os.path.join(path, leaf), (stamp, stamp))


def test_late_rows_within_the_allowed_lateness_still_count(spark, tmp_path):
    landing, now = str(tmp_path / "landing"), time.time() - 1000
    _land(spark, landing, "f1", [BASE + 3_600_000], now)
    _land(spark, landing, "f2", [BASE + 10 * DAY], now + 1)
    # Arrives after the stream has seen day 10: a row 3 days late must still count
    # (rows further behind the watermark may be dropped; Spark does not promise either way).
    _land(spark, landing, "f3", [BASE + 7 * DAY, BASE + 7 * DAY + 60_000], now + 2)
    out = plays_per_hour_stream(spark, landing, PLAY_LOG, str(tmp_path / "updates"),
                                str(tmp_path / "ck"), lateness_days=4, files_per_batch=1)
    got = {r.window_start: r.plays for r in out.collect()}
    start = dt.datetime(2024, 9, 1)
    assert got == {start + dt.timedelta(hours=1): 1, start + dt.timedelta(days=10): 1,
                   start + dt.timedelta(days=7): 2}
    # Three files, one batch each: the late file's batch updated the day-7 window.
    batches = spark.read.parquet(str(tmp_path / "updates")).select("batch_id").distinct().count()
    assert batches == 3


def test_users_are_published_file_by_file_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    landing, users, now = str(tmp_path / "landing"), str(tmp_path / "users"), time.time() - 1000
    run = lambda: upsert_users_by_file(spark, landing, PLAY_LOG, users, str(tmp_path / "ck"))

    def land(name, user, level, stamp):
        path = os.path.join(landing, name)
        row = (BASE, user, 0, 0, "NextSong", "Logged In", "PUT", 200, level, "Ada", None, None, None, None,
               None, "a", "s", 1.0, name)
        spark.createDataFrame([row], PLAY_LOG).coalesce(1).write.parquet(path)
        for leaf in os.listdir(path):
            os.utime(os.path.join(path, leaf), (stamp, stamp))

    state = lambda: sorted((r.user_id, r.level) for r in current_users(spark, users).collect())
    land("f1", "1", "free", now)
    land("f2", "2", "free", now + 1)
    run()
    assert state() == [(1, "free"), (2, "free")]
    land("f3", "1", "paid", now + 2)
    run()
    run()
    assert state() == [(1, "paid"), (2, "free")]
    # As if the last run had stopped after publishing its file and before committing it.
    for name in ("2", ".2.crc"):
        os.remove(tmp_path / "ck" / "commits" / name)
    run()
    assert state() == [(1, "paid"), (2, "free")]


def test_users_equal_a_full_rebuild_and_each_file_adds_only_its_own_users(spark, tmp_path):
    table, rnd = str(tmp_path / "users"), random.Random(5)
    log, written = [], []
    for batch in range(20):
        rows = [(BASE + rnd.randrange(50), str(rnd.randrange(1, 9)), rnd.randrange(3), n, "NextSong", rnd.choice(["free", "paid"]),
                 f"N{batch}") for n in range(4)] + [(BASE, "", 0, 9, "NextSong", "free", None), (BASE, "99", 0, 9, "Home", "free", "x")]
        df = spark.createDataFrame([(*row[:5], None, None, None, row[5], row[6], *[None] * 9) for row in rows], PLAY_LOG)
        folders = apply_file(spark, df, batch, table)
        assert apply_file(spark, df, batch, table) == []
        written += folders
        assert spark.read.parquet(folders[0]).count() == len({row[1] for row in rows[:4]})
        log += [(batch, *row) for row in rows if row[1] and row[4] == "NextSong"]
    expected = {}
    for batch, ts, user, session, item, _, level, name in sorted(log, key=lambda row: (row[0], row[1], row[3], row[4])):
        expected[int(user)] = (expected.get(int(user), (name,))[0], level)
    assert {r.user_id: (r.first_name, r.level) for r in current_users(spark, table).collect()} == expected
    parts = current_parts(spark, table)
    assert len(parts) == 2 + 4 and len(written) == 20 + 2


def test_late_copies_are_stored_once_under_their_first_file(spark, tmp_path):
    landing, events, now = str(tmp_path / "landing"), str(tmp_path / "events"), time.time() - 1000
    run = lambda: store_events_once(spark, landing, PLAY_LOG, events, str(tmp_path / "ck"), files_per_batch=1)
    _land(spark, landing, "f1", [BASE, BASE, BASE + 1], now)
    _land(spark, landing, "f2", [BASE + DAY, BASE + 1], now + 1)
    run()
    _land(spark, landing, "f3", [BASE, BASE + 9 * DAY, None], now + 2)
    _land(spark, landing, "f4", [None, BASE + DAY], now + 3)
    run()
    # As if the last run had stopped after publishing its file and before committing it.
    for name in ("3", ".3.crc"):
        os.remove(tmp_path / "ck" / "commits" / name)
    run()
    stored = sorted((r.source_file, r.ts or 0) for r in read_published(spark, events, PLAY_LOG).collect())
    assert stored == [("f1", BASE), ("f1", BASE + 1), ("f2", BASE + DAY), ("f3", 0), ("f3", BASE + 9 * DAY)]


def test_users_are_kept_from_the_columns_that_they_need(spark, tmp_path, monkeypatch):
    landing, seen = str(tmp_path / "landing"), []
    _land(spark, landing, "f1", [BASE], time.time() - 1000)
    monkeypatch.setattr(upsert, "apply_file", lambda session, log, *args: seen.append(log.columns) or apply_file(session, log, *args))
    upsert_users_by_file(spark, landing, PLAY_LOG, str(tmp_path / "users"), str(tmp_path / "ck"))
    assert seen == [upsert.LOG_COLUMNS] and "userAgent" not in seen[0]
    assert current_users(spark, str(tmp_path / "users")).count() == 1


def test_whole_events_are_compared_at_once(spark):
    log = spark.createDataFrame([(BASE, "1")], "ts long, userId string").selectExpr(
        "*", *[f"CAST(NULL AS string) AS c{k}" for k in range(20)], "'f' AS source_file")
    other = log.selectExpr("* EXCEPT (c19)", "'x' AS c19").select(*log.columns)
    found = new_events(log, log.union(other))
    assert found._jdf.queryExecution().analyzed().toString().count("<=>") == 1
    assert found.count() == 0 and new_events(log, other).count() == 1
