"""Catalog tables: create, reset, append and replace tables by name.

Tables are external: their files live at an explicit path under the shared work
folder, never in a warehouse folder local to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def reset_tables(spark: SparkSession, namespace: str, location: str,
                 schemas: Mapping[str, T.StructType]) -> None:
    """Create ``namespace`` if needed, then drop and recreate each table empty."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, schema in schemas.items():
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        (spark.createDataFrame([], schema).write.mode("overwrite").format("parquet")
         .option("path", f"{location}/{name}").saveAsTable(f"{namespace}.{name}"))


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite with) a query result, matching columns by name.

    ``insertInto`` is positional, so the frame is first aligned to the table's
    columns; columns the frame lacks are filled with NULL.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    aligned = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(table, overwrite=overwrite)


def replace_table_as(df: DataFrame, table: str, path: str) -> DataFrame:
    """Drop ``table`` and rebuild it from ``df`` (create-table-as-select)."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def reload_table(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Empty ``table``, keep its schema and fill it with ``df``."""
    insert_select(df, table, overwrite=True)
    return spark.table(table)


def describe_columns(df: DataFrame) -> DataFrame:
    """Column names and types as rows, read from the schema (no data is scanned)."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, nullable boolean")
