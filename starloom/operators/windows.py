"""Running counts and runs over each key's series of events.

A window partitioned by the key puts all events of a key into one task, and one
user can hold a large share of all events. :func:`in_segments` therefore cuts
the series of frequent keys into segments of about as many rows as a shuffle
partition has. Windows then run per (key, segment), and what crosses a border
is carried over by a table of one row per segment, of which there are no more
than shuffle partitions. Keys of usual size are one segment and need none of
this.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT = "_segment"
#: Rows drawn for each shuffle partition to find the frequent keys.
DRAWN = 20


def running_sum_range(df: DataFrame, key: str, order: str, value: str | Column,
                      name: str, descending: bool = True) -> DataFrame:
    """Running sum with a RANGE frame: rows with equal ``order`` share one value."""
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = (Window.partitionBy(key).orderBy(o)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def running_sum_rows(df: DataFrame, key: str, order: list[Column], value: str | Column,
                     name: str) -> DataFrame:
    """Running sum with a ROWS frame; ``order`` must end in a unique tiebreaker."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def in_segments(df: DataFrame, key: str, order: str, pieces: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with the number of each row's segment, and the frequent keys (None without any).

    Segments of a key are consecutive ranges of ``order``; rows that are equal in it stay together, and NULLs
    come first. Frequent keys are found in a random draw of as many rows as Spark takes to range-partition a
    table, so a key that is missed is small enough for one task. Results don't depend on the draw.
    """
    spark = df.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = defaultdict(list)
    for value, at in df.select(key, order).where(F.col(key).isNotNull() & F.col(order).isNotNull()).orderBy(F.rand(1)).limit(DRAWN * pieces).collect():
        drawn[value].append(at)
    cuts = [(value, sorted(set(sorted(places)[DRAWN::DRAWN]))) for value, places in drawn.items() if len(places) > 2 * DRAWN]
    if not cuts:
        return df.withColumn(SEGMENT, F.lit(0)), None
    schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                           T.StructField("_cuts", T.ArrayType(df.schema[order].dataType))])
    frequent = spark.createDataFrame(cuts, schema)
    # At most one cut for each piece.
    joined = df.join(F.broadcast(frequent), key, "left")
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col(order)))
    return joined.withColumn(SEGMENT, F.greatest(F.coalesce(passed, F.lit(0)), F.lit(0))).drop("_cuts"), frequent.select(key)


def count_markers_at_or_after(df: DataFrame, key: str, ts: str, marker: Column, name: str,
                              pieces: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows of the same ``key`` where ``marker`` holds
    and whose ``ts`` is greater than or equal to this row's ``ts``.

    Rows with equal ``ts`` share one value. Rows with a NULL ``ts`` count as the
    oldest events; rows with a NULL ``key`` get NULL.
    """
    base, frequent = in_segments(df.withColumn("_mark", F.when(marker, 1).otherwise(0)), key, ts, pieces)
    newest_first = (Window.partitionBy(key, SEGMENT).orderBy(F.col(ts).desc_nulls_last())
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    count = F.sum("_mark").over(newest_first)
    out = base.withColumn("_count", count)
    if frequent is not None:
        marks = base.join(F.broadcast(frequent), key, "left_semi").groupBy(key, SEGMENT).agg(F.sum("_mark").alias("_marks"))
        later = Window.partitionBy(key).orderBy(F.desc(SEGMENT)).rowsBetween(Window.unboundedPreceding, -1)
        carried = marks.select(key, SEGMENT, F.sum("_marks").over(later).alias("_later"))
        # One row a segment.
        out = out.join(F.broadcast(carried), [key, SEGMENT], "left").withColumn(
            "_count", F.col("_count") + F.coalesce("_later", F.lit(0))).drop("_later")
    return out.withColumn(name, F.when(F.col(key).isNotNull(), F.col("_count").cast("bigint"))).drop(
        "_mark", "_count", SEGMENT)


def runs_of_equal(df: DataFrame, key: str, at: str, value: str, then_by: tuple[str, ...] = (),
                  pieces: int | None = None) -> DataFrame:
    """``(key, number, value, first, next)``: the unbroken runs of rows with equal ``value`` in each key's series.

    Rows are ordered by ``at``, ``then_by`` and ``value``. ``number`` counts a key's runs from 1, ``first`` is
    where the run starts and ``next`` where the following one does (NULL for the last). Repeated rows change
    nothing, and NULL is a value like any other.
    """
    rows, frequent = in_segments(df.select(key, at, value, *then_by), key, at, pieces)
    own = Window.partitionBy(key, SEGMENT).orderBy(at, *then_by, value)
    starts = (rows.withColumns({"_before": F.lag(value).over(own), "_row": F.row_number().over(own)})
              .where((F.col("_row") == 1) | ~F.col(value).eqNullSafe(F.col("_before"))))
    runs = starts.select(key, SEGMENT, F.col(value).alias("value"), F.col(at).alias("first"),
                         F.row_number().over(own).alias("number"), F.lead(at).over(own).alias("next"))
    if frequent is None:
        return runs.select(key, "number", "value", "first", "next")

    # A segment's first run may go on with the last one of the segment before.
    edges = (runs.join(F.broadcast(frequent), key, "left_semi").groupBy(key, SEGMENT)
             .agg(F.min_by(F.struct("value", "first", "next"), "number").alias("_head"),
                  F.max_by(F.struct("value"), "number").alias("_tail"), F.count("*").alias("_runs")))
    series = Window.partitionBy(key).orderBy(SEGMENT)
    before = F.lag("_tail").over(series)
    edges = edges.withColumn("_goes_on", before.isNotNull() & F.col("_head.value").eqNullSafe(before["value"]))
    edges = edges.withColumn("_starts", F.when(F.col("_goes_on"), F.col("_head.next")).otherwise(F.col("_head.first")))
    new_runs = F.col("_runs") - F.col("_goes_on").cast("int")
    edges = edges.select(
        key, SEGMENT, "_goes_on",
        (F.coalesce(F.sum(new_runs).over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("_goes_on").cast("int")).alias("_earlier"),
        F.last("_starts", ignorenulls=True).over(Window.partitionBy(key).orderBy(F.desc(SEGMENT)).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_next"))
    # One row a segment.
    joined = runs.join(F.broadcast(edges), [key, SEGMENT], "left")
    kept = joined.where((F.col("number") > 1) | ~F.coalesce("_goes_on", F.lit(False)))
    return kept.select(key, (F.col("number") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("number"), "value",
                       "first", F.coalesce("next", "_next").alias("next"))
