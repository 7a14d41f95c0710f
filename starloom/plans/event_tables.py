"""Query-first event tables built from daily event CSV files.

The daily files arrive as raw lines (``source_file``, ``line_no``, ``line``).
Each line is checked against the CSV shape of the 17-column header and cut into
fields with built-in regular expressions, so malformed, truncated and blank
lines are dropped without a per-row Python parser. The consolidated song
events then feed one table per question, each holding one row per full key
(a later line replaces an earlier one, as an insert with an existing primary
key does) and laid out so that a lookup of one partition key reads few
files: range-partitioned on the partition key and sorted by the clustering
columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import groups_from_rewrite, regex_rewrite
from starloom.operators.keyed import query_table
from starloom.session import new_run_dir
from starloom.sources.files import write_csv
from starloom.sources.lookups import look_up, store_for_lookups
from starloom.sources.published import named_table
from starloom.tables import EVENT_LINES, read_table

EVENT_HEADER = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                "level", "location", "method", "page", "registration", "sessionId", "song",
                "status", "ts", "userId"]
HEADER_LINE = ",".join(EVENT_HEADER)

# One CSV field: quoted (a doubled quote inside is one quote), unquoted, or empty.
# Possessive repeats keep long fields from growing the matcher's stack.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]++|)'


def csv_line_pattern(n: int) -> str:
    """A whole line of exactly ``n`` CSV fields, one capture group per field."""
    return "^" + ",".join([_FIELD] * n) + r"\z"

SONG_EVENT_COLUMNS = {
    "artist": ("artist", T.StringType()),
    "first_name": ("firstName", T.StringType()),
    "gender": ("gender", T.StringType()),
    "item_in_session": ("itemInSession", T.IntegerType()),
    "last_name": ("lastName", T.StringType()),
    "length": ("length", T.DoubleType()),
    "level": ("level", T.StringType()),
    "location": ("location", T.StringType()),
    "session_id": ("sessionId", T.IntegerType()),
    "song": ("song", T.StringType()),
    "user_id": ("userId", T.IntegerType()),
}
SONG_EVENTS = T.StructType([T.StructField(n, t) for n, (_, t) in SONG_EVENT_COLUMNS.items()])


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    body = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, body).otherwise(field)
    return F.when(value != "", value)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """All 17 columns of every well-formed data line, as text (empty as NULL),
    tagged with ``source_file`` and ``line_no``.

    A line is well formed when it is exactly 17 CSV fields. The whole-line
    pattern runs once per line, as a rewrite to its groups; exploding a list
    of zero or one parsed line then drops malformed lines without a filter
    that the optimizer would push below, and re-run, the parse.
    """
    n = len(EVENT_HEADER)
    pattern = csv_line_pattern(n)
    rewritten = (lines.where(F.col("line") != HEADER_LINE)
                 .select("source_file", "line_no", "line",
                         regex_rewrite("line", pattern, n).alias("_j")))
    groups = groups_from_rewrite("line", "_j", pattern, n)
    fields = rewritten.select("source_file", "line_no",
                              F.explode(F.array_compact(F.array(F.transform(groups, _unquote))))
                              .alias("_f"))
    return fields.select("source_file", "line_no",
                         *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(EVENT_HEADER)])


def song_events(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Events that name an artist, reduced to the eleven song-event columns."""
    events = parse_event_lines(lines).where(F.col("artist").isNotNull())
    cols = [F.col(src).try_cast(t).alias(name) if not isinstance(t, T.StringType)
            else F.col(src).alias(name) for name, (src, t) in SONG_EVENT_COLUMNS.items()]
    pos = ["source_file", "line_no"] if keep_position else []
    return events.select(*pos, *cols)


def consolidate_event_files(lines: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Merge all daily files into one CSV table of song events (header, every
    field quoted) and read it back with its schema.

    The table is written as parallel parts. ``single_file`` writes one file in
    one task, for outputs of bounded size.
    """
    write_csv(song_events(lines), path, quote_all=True, single_file=single_file)
    return (lines.sparkSession.read.schema(SONG_EVENTS).option("header", True)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def event_query_table(lines: DataFrame, partition_key: Sequence[str], clustering: Sequence[str],
                      columns: Sequence[str]) -> DataFrame:
    """One row per full key, the last line (by file, then line number) winning,
    range-partitioned on the key and sorted by ``clustering``."""
    events = song_events(lines, keep_position=True)
    key = [*partition_key, *clustering]
    rest = [c for c in columns if c not in key]
    table = query_table(events.select(*key, *rest, "source_file", "line_no"), partition_key,
                        clustering, ["source_file", "line_no"])
    return table.select(*columns)


def song_at_session_item(lines: DataFrame) -> DataFrame:
    return event_query_table(lines, ["session_id"], ["item_in_session"],
                             ["session_id", "item_in_session", "artist", "song", "length"])


def session_playlist(lines: DataFrame) -> DataFrame:
    return event_query_table(lines, ["user_id", "session_id"], ["item_in_session"],
                             ["user_id", "session_id", "item_in_session", "artist", "song",
                              "first_name", "last_name"])


def song_listeners(lines: DataFrame) -> DataFrame:
    return event_query_table(lines, ["song"], ["user_id"],
                             ["song", "user_id", "first_name", "last_name"])


#: The tables by name, each with the key that its question gives.
QUERY_TABLES = {
    "song_at_session_item": (song_at_session_item, ["session_id", "item_in_session"]),
    "session_playlist": (session_playlist, ["user_id", "session_id"]),
    "song_listeners": (song_listeners, ["song"]),
}
ANSWER = T.StructType([T.StructField("question", T.StringType())] + [SONG_EVENTS[c] for c in (
    "session_id", "item_in_session", "user_id", "artist", "song", "length", "first_name", "last_name")])


def store_query_table(lines: DataFrame, name: str, table: str) -> DataFrame:
    """Build the query table ``name`` and store it for lookups."""
    build, key = QUERY_TABLES[name]
    return store_for_lookups(build(lines), table, key)


def latest_play(lines: DataFrame) -> dict[str, object]:
    """The keys of the last complete play by file and line; empty without one."""
    key = ["session_id", "item_in_session", "user_id", "song"]
    plays = song_events(lines, keep_position=True).dropna(subset=key)
    row = plays.agg(F.max_by(F.struct(*key), F.struct("source_file", "line_no")).alias("play")).first()["play"]
    return row.asDict() if row else {}


def answer_questions(spark: SparkSession, tables: dict[str, str], keys: dict[str, object]) -> DataFrame:
    """What stood at a session's item, what a user heard in a session, and who heard a song: one lookup in each
    of the stored ``tables``, each by its part of ``keys``. Columns that a table lacks are NULL."""
    answers = spark.createDataFrame([], ANSWER)
    for name, (build, key) in QUERY_TABLES.items():
        if not keys:
            continue
        schema = build(spark.createDataFrame([], EVENT_LINES)).schema
        rows = look_up(spark, tables[name], schema, {c: keys[c] for c in key})
        answers = answers.unionByName(rows.withColumn("question", F.lit(name)), allowMissingColumns=True)
    return answers


# ---------------------------------------------------------------- jobs over a table folder

def consolidate_event_files_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'event_datafile')}/event_datafile_new.csv"
    return consolidate_event_files(read_table(spark, root, "event_lines"), path)


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store_query_table(read_table(spark, root, "event_lines"), name, named_table(spark, name))


def song_at_session_item_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "song_at_session_item")


def session_playlist_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "session_playlist")


def song_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "song_listeners")


def event_key_lookups_job(spark: SparkSession, root: str, keys: dict[str, object] | None = None) -> DataFrame:
    """The three questions for ``keys`` (session_id, item_in_session, user_id and song), by default the latest play's."""
    for name in QUERY_TABLES:
        _stored(spark, root, name)
    keys = keys or latest_play(read_table(spark, root, "event_lines"))
    return answer_questions(spark, {name: named_table(spark, name) for name in QUERY_TABLES}, keys)
