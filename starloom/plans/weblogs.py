"""Web server access logs given a schema on read, and the rankings asked of them.

Each raw line is matched once against the full Common Log Format shape; the
fields are then cut out of that one match (see
:func:`starloom.functions.text.regex_rewrite`), all as built-in expressions, so
parsing stays inside generated code and never calls Python. A line that does
not match keeps its text with every field NULL and ``parsed`` false, so no
input row is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import groups_from_rewrite, regex_rewrite
from starloom.functions.time import parse_log_time
from starloom.operators.aggregates import top_k
from starloom.operators.windows import SEGMENT, in_segments
from starloom.tables import read_table

# host identd user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD endpoint[ PROTOCOL]" status size
ACCESS_LINE = (r'^([^ ]+) ([^ ]+) ([^ ]+) '
               r'\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
               r'"([^ ]+) ([^ ]+)(?: ([^ ]+))?" ([0-9]{3}) ([0-9]+|-)\z')
ACCESS_FIELDS = ["host", "client_identd", "user_id", "time", "method", "endpoint", "protocol",
                 "status", "size"]
ACCESS_COLUMNS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
                  "response_code", "content_size", "parsed"]


def access_log_table(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw line; ``keep`` carries extra input columns along.

    The work is staged in projections (rewrite, groups, time, fields) so that
    the pattern and the time parse run once per line.
    """
    g = F.col("_g")
    n = len(ACCESS_FIELDS)
    rewritten = lines.select(*keep, F.col(line_col).alias("line"),
                             regex_rewrite(F.col(line_col), ACCESS_LINE, n).alias("_j"))
    matched = rewritten.select(*keep, "line",
                               groups_from_rewrite("line", "_j", ACCESS_LINE, n).alias("_g"))
    timed = matched.withColumn("_t", parse_log_time(F.get(g, 3)))
    parsed = F.col("_t").isNotNull()

    def keep_if(c: Column) -> Column:
        return F.when(parsed, c)

    size = F.get(g, 8)
    return timed.select(
        *keep, "line",
        keep_if(F.get(g, 0)).alias("host"),
        keep_if(F.get(g, 1)).alias("client_identd"),
        keep_if(F.get(g, 2)).alias("user_id"),
        F.col("_t").alias("date_time"),
        keep_if(F.get(g, 4)).alias("method"),
        keep_if(F.get(g, 5)).alias("endpoint"),
        keep_if(F.when(F.get(g, 6) != "", F.get(g, 6))).alias("protocol"),
        keep_if(F.get(g, 7).cast("int")).alias("response_code"),
        keep_if(F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint"))
                ).alias("content_size"),
        parsed.alias("parsed"))


def parsed_requests(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the lines that parse, with their typed fields.

    Unparsed lines are dropped by exploding a list of zero or one row rather
    than by a filter, which the optimizer would push below the parse and so
    run the parse twice.
    """
    fields = [*keep, "line", *[c for c in ACCESS_COLUMNS if c != "parsed"]]
    row = F.when(F.col("parsed"), F.struct(*fields))
    return (access_log_table(lines, keep=keep)
            .select(F.explode(F.array_compact(F.array(row))).alias("_r")).select("_r.*"))


def top_hosts(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts sending the most parsed requests."""
    counts = parsed_requests(lines).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("host").asc()], k).select(
        "rank", "host", "requests")


def top_endpoints(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints (query strings included)."""
    counts = parsed_requests(lines).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("endpoint").asc()], k).select(
        "rank", "endpoint", "requests")


def largest_responses(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size; an endpoint may repeat."""
    rows = parsed_requests(lines).select("endpoint", "content_size", "date_time", "host")
    order = [F.col("content_size").desc(), F.col("endpoint").asc(), F.col("date_time").asc(),
             F.col("host").asc()]
    return top_k(rows, order, k).select("rank", "endpoint", "content_size", "date_time", "host")


VISIT_GAP_MINUTES = 30


def web_visits(lines: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits: longest runs of one host's requests with no more than ``gap_minutes`` between neighbours.

    The requests of busy hosts are cut into segments, which give partial visits. Partial visits that lie close
    enough are one; of these a host has few, however many requests it sends.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows, frequent = in_segments(parsed_requests(lines).select("host", "date_time", "response_code", "content_size"),
                                 "host", "date_time")

    def numbered(df: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        series = Window.partitionBy(*by).orderBy(start)
        before = F.lag(end).over(series)
        opens = df.withColumn("_opens", F.when(before.isNull() | (F.col(start) > before + gap), 1).otherwise(0))
        return opens.withColumn("_visit", F.sum("_opens").over(series))

    visits = (numbered(rows, ["host", SEGMENT], "date_time", "date_time").groupBy("host", SEGMENT, "_visit")
              .agg(F.min("date_time").alias("visit_start"), F.max("date_time").alias("visit_end"),
                   F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("response_code") >= 500, 1)).alias("errors"),
                   F.sum("content_size").alias("total_size")))
    if frequent is not None:
        visits = (numbered(visits.drop("_visit"), ["host"], "visit_start", "visit_end").groupBy("host", "_visit")
                  .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                       *[F.sum(c).alias(c) for c in ("requests", "errors", "total_size")]))
    return visits.select("host", "visit_start", "visit_end", "requests", "errors", "total_size")


# ---------------------------------------------------------------- jobs over a table folder

def access_log_table_job(spark: SparkSession, root: str) -> DataFrame:
    return access_log_table(read_table(spark, root, "access_lines"))


def top_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return top_hosts(read_table(spark, root, "access_lines"))


def top_endpoints_job(spark: SparkSession, root: str) -> DataFrame:
    return top_endpoints(read_table(spark, root, "access_lines"))


def largest_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_responses(read_table(spark, root, "access_lines"))


def web_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return web_visits(read_table(spark, root, "access_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_RE = ACCESS_LINE.replace("'", "''")

ACCESS_LOG_TABLE_SQL = f"""
WITH m AS (
  SELECT line, regexp_extract(line, '{_RE}', ['h', 'i', 'u', 't', 'm', 'e', 'p', 's', 'z']) AS g,
         regexp_matches(line, '{_RE}') AS ok
  FROM access_lines),
t AS (
  SELECT line, g, ok AND try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AS parsed,
         CAST(try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts
  FROM m)
SELECT line,
       CASE WHEN parsed THEN g.h END AS host, CASE WHEN parsed THEN g.i END AS client_identd,
       CASE WHEN parsed THEN g.u END AS user_id, CASE WHEN parsed THEN ts END AS date_time,
       CASE WHEN parsed THEN g.m END AS method, CASE WHEN parsed THEN g.e END AS endpoint,
       CASE WHEN parsed AND g.p <> '' THEN g.p END AS protocol,
       CASE WHEN parsed THEN TRY_CAST(g.s AS INTEGER) END AS response_code,
       CASE WHEN parsed THEN (CASE WHEN g.z = '-' THEN 0 ELSE TRY_CAST(g.z AS BIGINT) END) END AS content_size,
       coalesce(parsed, false) AS parsed
FROM t
"""

_PARSED = f"(SELECT * FROM ({ACCESS_LOG_TABLE_SQL}) WHERE parsed)"

TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM (SELECT host, count(*) AS requests FROM {_PARSED} GROUP BY host) ORDER BY rank LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests
FROM (SELECT endpoint, count(*) AS requests FROM {_PARSED} GROUP BY endpoint) ORDER BY rank LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY content_size DESC, endpoint, date_time, host) AS INTEGER) AS rank,
       endpoint, content_size, date_time, host
FROM {_PARSED} ORDER BY rank LIMIT 10
"""

WEB_VISITS_SQL = f"""
WITH opened AS (SELECT *, coalesce(date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
                FROM {_PARSED} WINDOW w AS (PARTITION BY host ORDER BY date_time)),
     numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY date_time) AS visit FROM opened)
SELECT host, min(date_time) AS visit_start, max(date_time) AS visit_end, count(*) AS requests,
       count(*) FILTER (response_code >= 500) AS errors, sum(content_size) AS total_size
FROM numbered GROUP BY host, visit
"""
