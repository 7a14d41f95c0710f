"""Physical plan properties the results do not show: filters reaching the
scans, parsing once per line, co-located joins without shuffles and skew-safe
windows."""

from __future__ import annotations

import re

from starloom.operators.quality import row_differences
from starloom.plans import clickstream, music_star, playlists, reviews, ssb, weblogs
from starloom.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(reviews.top_rated_in_year_job(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(review_date", plan)


def test_benchmark_filters_reach_the_scans(spark, sf_small):
    plan = _plan(ssb.ssb_one_dim_job(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(l_quantity,24", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(o_orderdate", plan)


def test_access_lines_are_matched_once(spark, sf_small):
    for job in (weblogs.access_log_table_job, weblogs.top_hosts_job, weblogs.largest_responses_job):
        plan = _plan(job(spark, sf_small))
        assert plan.count("RLIKE") == 1 and plan.count("regexp_replace") == 1


def test_log_windows_never_span_a_whole_user(spark, sf_small):
    log, before = read_table(spark, sf_small, "play_log"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")  # so that one user has several partitions' worth of rows
    try:
        plans = [_plan(df) for df in (clickstream.user_phases(log), music_star.user_level_history(log))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for plan in plans:
        # Windows over the events; those over the segments' own table come below a broadcast.
        windows = re.findall(r"Window \[(?:count|sum|lag)\((?:_mark|level)#.*?windowspecdefinition\(([^,]+), ([^,]+),", plan)
        assert windows and all("_segment" in b for _, b in windows)


def test_colocated_join_moves_neither_side(spark, sf_small, tmp_path):
    names = ["lineitem", "orders", "part"]
    tables = {n: read_table(spark, sf_small, n) for n in names}
    layout = ssb.write_layout(tables, str(tmp_path / "ssb"), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = ssb.colocated_revenue(spark.table(layout["lineorder"]), spark.table(layout["part"]))
        plan = _plan(df)
        join = plan[plan.index("SortMergeJoin"):]
        below = join[:join.index("Scan parquet", join.index("Scan parquet") + 1) + 1]
        assert "Exchange" not in below
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_small_dimensions_are_sent_to_the_facts(spark, sf_small, tmp_path):
    names = ["lineitem", "orders", "part", "supplier", "nation", "region"]
    layout = ssb.write_layout({n: read_table(spark, sf_small, n) for n in names}, str(tmp_path / "ssb"), buckets=4)
    tables = [spark.table(layout[t]) for t in ("lineorder", "part", "supplier", "nation", "region")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, large = (ssb.two_dim_on_layout(*tables, replicated_bytes=limit) for limit in (1 << 20, 10))
        plans = [_plan(df) for df in (small, large)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [plan.count("BroadcastHashJoin") for plan in plans] == [1, 0]
    rounded = [sorted((r.year, r.brand, round(r.revenue, 2)) for r in df.collect()) for df in (small, large)]
    assert rounded[0] == rounded[1] and rounded[0]


def test_plays_are_not_sorted_to_meet_the_catalogue(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(music_star.songplays_lake(read_table(spark, sf_small, "play_log"), read_table(spark, sf_small, "song_catalog")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_differing_rows_are_dealt_out_before_they_are_counted(spark):
    rows = spark.range(5)
    assert re.search(r"HashAggregate\(keys=\[id#\S+\], functions=\[partial_sum.*\n.*Exchange hashpartitioning\(id#",
                     _plan(row_differences(rows, rows, ["id"])))


def test_song_pairs_are_dealt_out_before_they_are_counted(spark):
    heard = spark.createDataFrame([("7", 1, 1), ("7", 1, 2)], "userId string, sessionId long, number long")
    assert re.search(r"HashAggregate\(keys=\[number#\S+, other#\S+\], functions=\[partial_count.*\n.*Exchange hashpartitioning\(number#",
                     _plan(playlists._pair_counts(heard)))
