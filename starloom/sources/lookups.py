"""Stored tables that answer key lookups from a few of their files.

Beside the table lies one row per file with the least and greatest value of
each key column. A lookup reads that small table first and then opens only the
files that can hold the key. It pays for tables that are range-partitioned on
the key (:func:`starloom.operators.keyed.query_table`), whose files hardly
overlap. Within a file, Parquet's own statistics skip row groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.published import read_published, replace_table


def store_for_lookups(rows: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Replace ``table`` by ``rows``, note the range of each ``key`` column per file, and read the table back.

    The ranges are replaced last. Until then lookups go to the files of the earlier state, which stay in place.
    """
    stored = replace_table(rows, table)
    ranges = stored.groupBy(F.input_file_name().alias("file")).agg(
        *[end(c).alias(f"{name}_{c}") for c in key for name, end in (("min", F.min), ("max", F.max))])
    replace_table(ranges, f"{table}/ranges")
    return stored


def look_up(spark: SparkSession, table: str, schema, equals: Mapping[str, object]) -> DataFrame:
    """Rows of the stored ``table`` whose key columns have the values ``equals``; NULL equals nothing."""
    kinds = {field.name: field.dataType for field in schema.fields}
    ranges_schema = "file string, " + ", ".join(
        f"{end}_{c} {kinds[c].simpleString()}" for c in equals for end in ("min", "max"))
    ranges = read_published(spark, f"{table}/ranges", spark.createDataFrame([], ranges_schema).schema)
    wanted = F.lit(True)
    for c, value in equals.items():
        wanted &= F.lit(value).cast(kinds[c]).between(F.col(f"min_{c}"), F.col(f"max_{c}"))
    files = [row["file"] for row in ranges.where(wanted).select("file").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).parquet(*files).select(*kinds)
    for c, value in equals.items():
        found = found.where(F.col(c) == F.lit(value))
    return found
