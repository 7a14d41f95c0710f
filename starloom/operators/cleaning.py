"""Projection, filtering and cleaning steps applied while staging raw feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import blank_to_null as _blank


def drop_missing(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows whose key is NULL or, for text keys, the empty string."""
    keys = list(keys)
    out = df.dropna(subset=keys)
    for k in keys:
        if isinstance(df.schema[k].dataType, T.StringType):
            out = out.where(F.col(k) != "")
    return out


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty and all-whitespace strings become NULL; others stay untrimmed."""
    return df.withColumns({c: _blank(c) for c in cols})


def truncate_strings(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Cut over-long text to a column width (in characters) instead of failing a load."""
    return df.withColumns({c: F.substring(F.col(c), 1, n) for c, n in widths.items()})


def conform_types(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Cast and order columns to ``schema``.

    Strict casting raises on a bad value (under ANSI mode); otherwise the value
    becomes NULL. Missing columns are added as NULL.
    """
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append((src.cast(field.dataType) if strict else src.try_cast(field.dataType))
                    .alias(field.name))
    return df.select(*cols)


def replace_values(df: DataFrame, col: str, mapping: Mapping, cast: str | None = None) -> DataFrame:
    """Substitute sentinel values, e.g. an empty user id by 0, then optionally cast."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    if cast:
        expr = expr.cast(cast)
    return df.withColumn(col, expr)
