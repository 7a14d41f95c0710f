"""Operators on small rows built here, each checked against a brute-force
answer or a stated law. Names, ids and lines below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null, regex_fields, split_tokens, text_to_array
from starloom.functions.time import (date_key, from_epoch_millis, from_epoch_whole_seconds,
                                     weekday_number)
from starloom.operators import aggregates as agg
from starloom.operators.quality import (check_foreign_key, check_has_rows, check_unique_key, gate,
                                        require_rows)
from starloom.operators.windows import count_markers_at_or_after, in_segments, runs_of_equal
from starloom.plans import bikeshare, clickstream, event_tables, retail, weblogs


# ---------------------------------------------------------------- windows

@pytest.mark.parametrize("pieces", [1, 12])
def test_markers_at_or_after_equals_brute_force(spark, pieces):
    rnd = random.Random(7)
    rows = []
    for user in ["u1", "u2", "", "17", "17", "17", "17"]:  # one user holds more than half of all rows
        for _ in range(60):
            ts = rnd.randrange(0, 5 * 3_600_000, 250_000)  # many ties
            rows.append((user, ts, rnd.choice(["Home", "NextSong", "NextSong", "Submit Downgrade"])))
    df = spark.createDataFrame(rows, "userId string, ts long, page string")
    assert (in_segments(df, "userId", "ts", pieces)[1] is not None) == (pieces > 1)
    got = count_markers_at_or_after(df, "userId", "ts", F.col("page") == "Submit Downgrade", "phase", pieces)
    expected = sorted((u, t, p, sum(1 for u2, t2, p2 in rows
                                    if u2 == u and t2 >= t and p2 == "Submit Downgrade"))
                      for u, t, p in rows)
    assert sorted(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("changes", [0.02, 0.5])
@pytest.mark.parametrize("pieces", [1, 12])
def test_runs_equal_brute_force_for_a_user_with_half_of_all_plays(spark, pieces, changes):
    rnd = random.Random(3)
    rows, level = [], "free"
    for n in range(700):
        if rnd.random() < changes:
            level = {"free": "paid", "paid": "free"}[level]
        rows.append((rnd.choice([17, 17, 17, 1, 2, None]), n // 3, level))
    rows += rnd.sample(rows, 40)
    expected = []
    for user in {row[0] for row in rows}:
        runs = []
        for _, at, level in sorted(row for row in rows if row[0] == user) if user else sorted(
                (row for row in rows if row[0] is None), key=lambda row: row[1:]):
            if not runs or runs[-1][0] != level:
                runs.append((level, at))
        ends = [at for _, at in runs[1:]] + [None]
        expected += [(user, n, level, at, end) for n, ((level, at), end) in enumerate(zip(runs, ends), 1)]
    df = spark.createDataFrame(rows, "user long, at long, level string")
    got = runs_of_equal(df, "user", "at", "level", pieces=pieces)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_phase_zero_after_last_downgrade_and_ties_share(spark):
    df = spark.createDataFrame([("7", 1, "NextSong"), ("7", 2, "Submit Downgrade"),
                                ("7", 2, "NextSong"), ("7", 3, "NextSong")],
                               "userId string, ts long, page string")
    got = {(r.ts, r.page): r.phase for r in
           count_markers_at_or_after(df, "userId", "ts", F.col("page") == "Submit Downgrade",
                                     "phase").collect()}
    assert got == {(1, "NextSong"): 1, (2, "Submit Downgrade"): 1, (2, "NextSong"): 1,
                   (3, "NextSong"): 0}


def test_avg_plays_between_home_visits_counts_open_runs(spark):
    rows = [Row(userId="1", ts=1, page="NextSong"), Row(userId="1", ts=2, page="Home"),
            Row(userId="1", ts=3, page="NextSong"), Row(userId="1", ts=3, page="Home"),
            Row(userId="1", ts=4, page="Home"), Row(userId="1", ts=5, page="NextSong"),
            Row(userId="1", ts=6, page="NextSong")]
    df = spark.createDataFrame(rows)
    # periods: ts1 -> 3 homes at/after; ts3 play shares the home at ts3 -> 2; ts5, ts6 -> 0
    assert clickstream.avg_plays_between_visits(df).first()[0] == pytest.approx((1 + 1 + 2) / 3)


# ---------------------------------------------------------------- keys


# ---------------------------------------------------------------- keyed writes


# ---------------------------------------------------------------- cubes

def test_cube_grouping_sets_and_union_agree_with_null_keys(spark):
    df = spark.createDataFrame([(1, "A", 1.0), (1, None, 2.0), (2, "A", 4.0), (None, "B", 8.0)],
                               "month int, country string, amount double")
    sets = [["month", "country"], ["month"], ["country"], []]
    a = sorted(map(tuple, agg.cube(df, ["month", "country"], "amount").collect()), key=str)
    b = sorted(map(tuple, agg.grouping_sets(df, sets, "amount").collect()), key=str)
    c = sorted(map(tuple, agg.union_subtotals(df, sets, "amount").select(
        "month", "country", "revenue", "month_total", "country_total").collect()), key=str)
    assert a == b == c
    flags = {(r.month, r.country, r.month_total, r.country_total) for r in
             agg.cube(df, ["month", "country"], "amount").collect()}
    assert (1, None, False, False) in flags   # a NULL key is not a subtotal
    assert (1, None, False, True) in flags    # the month subtotal
    assert (None, None, True, True) in flags  # the grand total


def test_top_k_breaks_ties_by_the_tiebreaker(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 3), ("d", 1)], "k string, n int")
    out = agg.top_k(df, [F.col("n").desc(), F.col("k").asc()], 2).collect()
    assert [(r.rank, r.k) for r in out] == [(1, "a"), (2, "b")]


# ---------------------------------------------------------------- scalar functions

def test_time_functions(spark):
    ts = int(dt.datetime(2018, 12, 30, 23, 59, 59, 999000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    row = spark.range(1).select(
        from_epoch_millis(F.lit(ts)).alias("t"), from_epoch_whole_seconds(F.lit(ts)).alias("s"),
        date_key(F.lit(dt.date(2018, 11, 30))).alias("k"),
        F.weekofyear(F.lit(dt.date(2018, 12, 31))).alias("w"),
        weekday_number(F.lit(dt.date(2018, 11, 4)), "sunday1").alias("sun1"),
        weekday_number(F.lit(dt.date(2018, 11, 4)), "monday0").alias("mon0"),
        weekday_number(F.lit(dt.date(2018, 11, 4)), "sunday0").alias("sun0"),
        weekday_number(F.lit(dt.date(2018, 11, 4)), "iso").alias("iso")).first()
    assert row.t.microsecond == 999000 and row.s.microsecond == 0
    assert row.k == 20181130 and row.w == 1
    assert (row.sun1, row.mon0, row.sun0, row.iso) == (1, 6, 0, 7)


def test_text_functions(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("x\ty",), ("   ",)], "t string")
    out = df.select(split_tokens("t").alias("p"), blank_to_null("t").alias("b")).collect()
    assert out[0].p == ["", "a", "b", ""] and out[1].p == [""] and out[2].p == ["x", "y"]
    assert out[0].b == " a  b " and out[1].b is None and out[3].b is None
    arr = spark.range(1).select(text_to_array(F.lit("{a,b}")).alias("a")).first().a
    assert arr == ["a", "b"]


def test_regex_fields_with_separator_in_text(spark):
    df = spark.createDataFrame([("k1=v\u0001x",), ("k2=w",), ("junk",)], "line string")
    out = regex_fields(df, "line", r"^([a-z0-9]+)=(.*)$", ["k", "v"], "f").collect()
    assert (out[0].f.k, out[0].f.v) == ("k1", "v\u0001x")
    assert (out[1].f.k, out[1].f.v) == ("k2", "w")
    assert out[2].f.k is None


# ---------------------------------------------------------------- parsers

def test_access_lines(spark):
    lines = [
        '10.0.0.1 - - [03/Nov/2024:01:30:00 -0400] "GET /a?q=1 HTTP/1.1" 200 512',
        '10.0.0.1 - - [03/Nov/2024:01:30:00 -0500] "GET /a" 500 -',
        'host.example - bob [31/Aug/2024:20:01:12 +0000] "POST /b HTTP/1.0" 404 9999999999',
        '10.0.0.2 - - [03/Nov/2024:01:30:00 -0400] "GET /a HTTP/1.1" 200',
        '', '-', '\x00\x01binary', '10.0.0.3 - - [03/Nov/2024:01:30',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = weblogs.access_log_table(df).collect()
    assert [r.parsed for r in out] == [True, True, True] + [False] * 5
    assert out[0].date_time == dt.datetime(2024, 11, 3, 5, 30) and out[0].protocol == "HTTP/1.1"
    assert out[1].date_time == dt.datetime(2024, 11, 3, 6, 30) and out[1].protocol is None
    assert out[1].content_size == 0 and out[1].response_code == 500
    assert out[2].content_size == 9999999999 and out[2].user_id == "bob"
    assert all(r.host is None and r.line == lines[i + 3] for i, r in enumerate(out[3:]))


def test_event_csv_lines(spark):
    header = event_tables.HEADER_LINE
    good = ('"Loho, ""Nenor"" and Co",Logged In,Orla,M,1,Kettering,222.03,free,"Caldera, AZ",'
            'PUT,NextSong,1.70826E+12,141,Fever,200,1.72516E+12,500001')
    no_artist = ',Logged In,Orla,M,0,Kettering,,free,"Caldera, AZ",GET,Home,1.7E+12,141,,200,1.7E+12,500001'
    truncated = '"Loho, ""Nenor'
    short = 'a,b,c'
    df = spark.createDataFrame([("f1", i, x) for i, x in enumerate([header, good, no_artist, truncated,
                                                                     short, "", good])],
                               "source_file string, line_no long, line string")
    out = event_tables.song_events(df).collect()
    assert len(out) == 2
    r = out[0]
    assert r.artist == 'Loho, "Nenor" and Co' and r.location == "Caldera, AZ"
    assert r.item_in_session == 1 and r.length == pytest.approx(222.03) and r.user_id == 500001


# ---------------------------------------------------------------- quality

def test_quality_checks(spark):
    empty = spark.createDataFrame([], "id int")
    with pytest.raises(ValueError):
        require_rows(empty, "empty")
    with pytest.raises(ValueError):
        gate(check_has_rows(empty, "empty"))
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    parent = spark.createDataFrame([(1,)], "id int")
    fk = check_foreign_key(child, parent, {"id": "id"}, "child").first()
    assert fk.failures == 2 and not fk.passed
    assert check_unique_key(child, "child", ["id"]).first().failures == 1


# ---------------------------------------------------------------- bike share

def _trip(trip_id, month, frm, to, name="S", year=None):
    return (trip_id, dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 1, 0, 10), 1, None, frm, name, to,
            "T", "Subscriber", None, year, f"bikeshare/{month}/trips.csv.gz")


def _trips(spark, rows):
    from starloom.tables import TRIPS
    return spark.createDataFrame(rows, TRIPS)


def test_station_traffic_drops_one_sided_stations(spark):
    trips = _trips(spark, [_trip(1, "2024-09", 1, 2), _trip(2, "2024-09", 2, 1),
                           _trip(3, "2024-09", 3, 1), _trip(4, "2024-09", 2, 1, name="S2")])
    out = sorted(map(tuple, bikeshare.station_traffic(trips).collect()))
    assert out == [(1, "S", 1, 3), (2, "S", 2, 1), (2, "S2", 2, 1)]
    full = {(r.station_id, r.station_name): (r.num_departures, r.num_arrivals)
            for r in bikeshare.station_traffic(trips, keep_one_sided=True).collect()}
    assert full[(3, "S")] == (1, 0)


def test_monthly_load_replaces_only_its_month(spark, tmp_path):
    trips = _trips(spark, [_trip(1, "2024-09", 1, 2), _trip(2, "2024-10", 1, 2),
                           _trip(2, "2024-10", 1, 2), _trip(3, "2024-11", 1, 2)])
    store = str(tmp_path)
    held = lambda: sorted(map(tuple, bikeshare.read_trips(spark, store).collect()))
    bikeshare.trip_backfill(trips, "2024-09", "2024-10", store)
    first = held()
    assert len(first) == 3
    again = bikeshare.monthly_trip_load(trips, "2024-10", store)
    assert again.count() == 2 and held() == first
    with pytest.raises(ValueError):
        bikeshare.monthly_trip_load(trips, "2025-01", store)
    assert held() == first
    changed = _trips(spark, [_trip(9, "2024-10", 2, 1)])
    bikeshare.monthly_trip_load(changed, "2024-10", store)
    assert [row[0] for row in held()] == [1, 9]


# ---------------------------------------------------------------- normal forms

def test_normal_forms_restore_the_rows(spark):
    purchases = spark.createDataFrame(
        [(1, "Amy", "Sam", 2000, ["X", "Y", "X"]), (2, "Bob", None, 2001, []),
         (3, "Cy", "Sam", 2002, None)],
        "transaction_id long, customer_name string, cashier_name string, year int, "
        "albums_purchased array<string>")
    first = retail.first_normal_form(purchases)
    assert first.count() == 5
    header, albums = retail.second_normal_form(purchases)
    assert albums.select("album_id").distinct().count() == 3 == albums.count()
    joined = albums.join(header, "transaction_id").select("transaction_id", "album_name")
    assert sorted(map(tuple, joined.collect())) == sorted(
        (r.transaction_id, r.album) for r in first.collect() if r.album is not None)
    employees = retail.employees_table(purchases).cache()
    back = retail.transactions_with_cashier(purchases, employees).join(
        employees, F.col("cashier_id") == F.col("employee_id"), "left")
    assert sorted((r.transaction_id, r.employee_name) for r in back.collect()) == [
        (1, "Sam"), (2, None), (3, "Sam")]


def test_approx_daily_listeners_is_close(spark, sf_small):
    from starloom.tables import read_table
    log = read_table(spark, sf_small, "play_log")
    got = {r.play_date: r for r in clickstream.approx_daily_listeners(log).collect()}
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
    exact = (plays.groupBy(F.to_date(from_epoch_millis("ts")).alias("d"))
             .agg(F.count_distinct("userId").alias("u"), F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[r.d]
        assert g.plays == r.n
        if r.u <= 100:
            assert g.listeners == r.u
        else:
            assert abs(g.listeners - r.u) <= 0.05 * r.u


def test_third_normal_form_join_back_restores_values(spark):
    from starloom.operators.modeling import extract_dimension
    df = spark.createDataFrame([(1, "Sam"), (2, None), (3, "Sam"), (4, "Ivo")],
                               "transaction_id int, cashier_name string")
    dim, rest = extract_dimension(df, ["cashier_name"], "cashier_id")
    back = rest.join(dim, "cashier_id", "left").select("transaction_id", "cashier_name")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert dim.count() == 2


def test_checked_load_gates_derived_tables(spark, tmp_path):
    from starloom.operators.quality import check_not_null, checked_load
    from starloom.sources.published import read_published
    built = []
    good = spark.createDataFrame([(1, "a")], "id int, v string")
    table = str(tmp_path / "good")
    checked_load(good, table, [lambda t: check_not_null(t, "t", ["v"])],
                 derive=lambda t: built.append(t.count()))
    assert built == [1]
    bad = spark.createDataFrame([(1, None)], "id int, v string")
    with pytest.raises(ValueError):
        checked_load(bad, table, [lambda t: check_not_null(t, "t", ["v"])],
                     derive=lambda t: built.append(t.count()))
    assert built == [1]
    assert [tuple(r) for r in read_published(spark, table, good.schema).collect()] == [(1, "a")]


def test_sql_with_ctes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    out = agg.sql_with_ctes(spark, {"big": "SELECT x FROM t WHERE x > 1",
                                    "bigger": "SELECT x * 10 AS y FROM big"},
                            "SELECT sum(y) AS s FROM bigger", t=df)
    assert out.first().s == 50


def test_markers_with_null_key_or_time(spark):
    df = spark.createDataFrame([("u", None, "NextSong"), ("u", 5, "Submit Downgrade"),
                                ("u", None, "Submit Downgrade"), (None, 1, "Submit Downgrade")],
                               "userId string, ts long, page string")
    got = sorted((r.userId is None, r.ts is None, r.page, r.phase) for r in count_markers_at_or_after(
        df, "userId", "ts", F.col("page") == "Submit Downgrade", "phase").collect())
    # NULL times are the oldest events: they see every marker of the key.
    assert got == [(False, False, "Submit Downgrade", 1), (False, True, "NextSong", 2),
                   (False, True, "Submit Downgrade", 2), (True, False, "Submit Downgrade", None)]


def test_daily_plays_for_one_title(spark):
    from starloom.plans import music_star
    # Made-up plays: one matched title played twice on one day, once the next day.
    day = 1_725_148_800_000
    log = spark.createDataFrame(
        [(day + 1, "1", "NextSong", "Blue", "Band"), (day + 2, "2", "NextSong", "Blue", "Band"),
         (day + 86_400_000, "1", "NextSong", "Blue", "Band"), (day, "1", "NextSong", "Red", "Band"),
         (day, "1", "Home", None, None)],
        "ts long, userId string, page string, song string, artist string")
    catalog = spark.createDataFrame([("Blue", "Band"), ("Red", "Band")], "title string, artist_name string")
    out = sorted(map(tuple, music_star.daily_plays(log, catalog, artist=None, title="Blue").collect()))
    assert [(str(d), p, n) for d, p, n in out] == [("2024-09-01", 2, 1), ("2024-09-02", 1, 1)]


def test_staging_rules_and_quarantine(spark):
    from starloom.plans import music_star
    from starloom.tables import PLAY_LOG
    # Made-up log rows, one per staging rule.
    rows = spark.createDataFrame([(1, "123", "A"), (2, "12\n", "A"), (3, "", "A"), (4, "x1", "A"),
                                  (None, "1", "A"), (5, "1", None)], "ts long, userId string, page string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in PLAY_LOG.fields])
    staged, quarantined = music_star.stage_play_log(full)
    assert sorted((r.user_id is None, r.user_id) for r in staged.collect()) == [(False, 123), (True, None)]
    reasons = sorted((r.ts or 0, r.reason) for r in quarantined.collect())
    assert reasons == [(0, "ts is null"), (2, "userId is not a number"), (4, "userId is not a number"),
                       (5, "page is null")]
    assert staged.count() + quarantined.count() == rows.count()


def test_checked_monthly_load_fails_on_unknown_stations(spark, tmp_path):
    from starloom.tables import STATIONS
    stations = spark.createDataFrame([(1, "S", "C", None, None, 1, None), (2, "T", "C", None, None, 1, None)],
                                     STATIONS)
    good = _trips(spark, [_trip(1, "2024-10", 1, 2)])
    store = str(tmp_path)
    assert bikeshare.monthly_trip_load(good, "2024-10", store, stations).count() == 1
    bad = _trips(spark, [_trip(2, "2024-11", 1, 99)])
    with pytest.raises(ValueError, match="to:99"):
        bikeshare.monthly_trip_load(bad, "2024-11", store, stations)
    assert [row.trip_id for row in bikeshare.read_trips(spark, store).collect()] == [1]


def test_whole_cents_matches_decimal_rounding(spark):
    from starloom.plans.rental import whole_cents
    values = [1.005, 2.675, -1.005, 0.125, 1_000_000.015, 12.34, -0.5, 0.0, 99.995, 1e-7, None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = df.select(whole_cents("p").alias("c"),
                    (F.round("p", 2).cast("decimal(18,2)") * 100).cast("long").alias("e")).collect()
    assert all(r.c == r.e for r in got)
