"""Stored tables behind one fixed name, replaced part by part in a single step.

A table is a folder. Its rows lie under ``data`` in *parts*, for instance one
for each file that was delivered; its states lie under ``versions``, each one
small file that names the folder of every part. A load first writes its rows
aside (:func:`stage`), so that they can be checked where they lie. Then
:func:`publish` writes the next state. Readers take the newest state, so they
see all of a load or nothing, and a load that fails or is killed changes
nothing. Parts that a load doesn't carry stay as they are, and no row of theirs
is read or written again.

A table derived from another one part by part (say, counts per file) is kept
up to date by :func:`refresh`. It compares the two states and works out only
those parts that have changed since.

One load at a time may write to a table. Folders that no state in use names
remain until :func:`unused_folders` tells whoever looks after the storage that
they can go.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import work_root

PART = "part"
WHOLE = "all"
VERSION = "part string, folder string, made_from string"


class Part(NamedTuple):
    """Where a part's rows lie, and for a derived table the folder of the part that they were made from.

    A part without rows has no folder.
    """

    folder: str | None
    made_from: str | None = None


def named_table(spark: SparkSession, name: str) -> str:
    """The folder of the table called ``name`` under the shared work folder."""
    return f"{work_root(spark)}/starloom/tables/{name}"


def part_of(value: Column) -> Column:
    """The part that holds the rows with this text, such as the name of the file that delivered them."""
    return F.md5(F.coalesce(value.cast("string"), F.lit("")))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a pattern, on any file system that Spark reads; none if a folder is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def current_parts(spark: SparkSession, table: str) -> dict[str, Part]:
    """The parts of the table as it stands; none before its first load."""
    versions = matching_paths(spark, f"{table}/versions/*/part-*")
    if not versions:
        return {}
    return {row[PART]: Part(row["folder"], row["made_from"])
            for row in spark.read.schema(VERSION).parquet(versions[-1]).collect()}


def stage(rows: DataFrame, table: str, part: Column | None = None) -> dict[str, Part]:
    """Write ``rows`` aside and return their parts, which no reader sees before they are published."""
    spark = rows.sparkSession
    load = f"{table}/data/load={uuid.uuid4().hex}"
    rows.withColumn(PART, F.lit(WHOLE) if part is None else part).write.partitionBy(PART).parquet(load)
    return {folder.rsplit("=", 1)[1]: Part(folder) for folder in matching_paths(spark, f"{load}/{PART}=*")}


def publish(spark: SparkSession, table: str, parts: Mapping[str, Part], only: bool = False) -> None:
    """Put ``parts`` in place of those of the same name, or of the whole table with ``only``."""
    state = {} if only else current_parts(spark, table)
    state.update(parts)
    versions = matching_paths(spark, f"{table}/versions/*/part-*")
    number = int(versions[-1].split("/")[-2]) + 1 if versions else 0
    rows = [(name, *part) for name, part in sorted(state.items())]
    # One file, which appears under its name once it is complete.
    spark.createDataFrame(rows, VERSION).coalesce(1).write.mode("append").parquet(f"{table}/versions/{number:012d}")


def read_parts(spark: SparkSession, table: str, parts: Mapping[str, Part], schema: T.StructType) -> DataFrame:
    """The rows of ``parts``, with the part's name in the column ``part``."""
    full = T.StructType([field for field in schema.fields if field.name != PART] + [T.StructField(PART, T.StringType())])
    folders = [part.folder for part in parts.values() if part.folder]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", f"{table}/data").parquet(*folders).select(*full.names)


def read_published(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table as it stands when this is called; later loads don't change what is read."""
    return read_parts(spark, table, current_parts(spark, table), schema).drop(PART)


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Replace the whole table by ``rows`` and read it back."""
    parts = stage(rows, table)
    publish(rows.sparkSession, table, parts, only=True)
    return read_parts(rows.sparkSession, table, parts, rows.schema).drop(PART)


def refresh(spark: SparkSession, source: str, schema: T.StructType, derived: str,
            make: Callable[[DataFrame], DataFrame]) -> int:
    """Bring ``derived`` up to date with ``source`` and return the number of parts worked out.

    ``make`` gets the rows of the changed parts and returns rows that carry their ``part`` on. A run that was
    killed after the source had changed is made up for by the next one.
    """
    now, made = current_parts(spark, source), current_parts(spark, derived)
    changed = {name: part for name, part in now.items() if name not in made or made[name].made_from != part.folder}
    if not changed and made.keys() <= now.keys():
        return 0
    staged = stage(make(read_parts(spark, source, changed, schema)), derived, F.col(PART))
    new = {name: Part(staged[name].folder if name in staged else None, part.folder) for name, part in changed.items()}
    publish(spark, derived, {name: part for name, part in made.items() if name in now} | new, only=True)
    return len(changed)


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of parts that the newest state doesn't name."""
    used = {part.folder for part in current_parts(spark, table).values()}
    return [folder for folder in matching_paths(spark, f"{table}/data/load=*/{PART}=*") if folder not in used]


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that the caller wrote in this run and that no reader needs any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
