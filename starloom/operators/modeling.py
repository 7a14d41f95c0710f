"""Normal forms and denormalization of a relational table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_root


def to_first_normal_form(df: DataFrame, array_col: str, keep: Sequence[str],
                         item: str = "item", position: str = "position") -> DataFrame:
    """One row per list element with its 0-based position.

    A NULL or empty list gives one row with NULL item and position, so no
    parent row is lost.
    """
    return df.select(*keep, F.posexplode_outer(array_col).alias(position, item))


def split_header_detail(df: DataFrame, key: Sequence[str], header_cols: Sequence[str],
                        array_col: str, item: str, detail_id: str) -> tuple[DataFrame, DataFrame]:
    """Second normal form: a parent table of distinct header rows and a child
    table with one row per list element and its own unique id."""
    header = df.select(*key, *header_cols).distinct()
    detail = (df.select(*key, F.explode(array_col).alias(item))
              .withColumn(detail_id, F.monotonically_increasing_id())
              .select(detail_id, *key, item))
    return header, detail


def extract_dimension(df: DataFrame, cols: Sequence[str], key_name: str,
                      rename: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Third normal form: move dependent columns into a keyed table and leave its key.

    Returns ``(dimension, rest)``. Rows whose columns are all NULL get a NULL key
    and no dimension row. The join back is NULL-safe on every column. The
    keyed dimension is checkpointed to the shared work folder before it is
    used twice, so both uses see the same ids even if its tasks are rerun.
    """
    rename = rename or {}
    work_root(df.sparkSession)
    not_all_null = F.lit(False)
    for c in cols:
        not_all_null = not_all_null | F.col(c).isNotNull()
    dim = (df.select(*cols).where(not_all_null).distinct()
           .withColumn(key_name, F.monotonically_increasing_id()).checkpoint())
    d = dim.select(key_name, *[F.col(c).alias(f"_d_{c}") for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_d_{c}"))
    rest = df.join(d, cond, "left").drop(*cols, *[f"_d_{c}" for c in cols])
    dim = dim.select(key_name, *[F.col(c).alias(rename.get(c, c)) for c in cols])
    return dim, rest


def denormalize(base: DataFrame, joins: Sequence[tuple[DataFrame, str | Sequence[str], str]],
                cols: Sequence[str] | None = None) -> DataFrame:
    """Store a pre-joined table. Join only children that are at most one row per
    key of ``base`` (aggregate them first), or the measures double-count."""
    out = base
    for table, on, how in joins:
        out = out.join(table, on, how)
    return out.select(*cols) if cols else out
