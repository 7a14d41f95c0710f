"""Join operators.

Spark chooses broadcast-hash or sort-merge joins itself, from the size
estimates of the optimizer and, with adaptive execution, from the real size of
each shuffled side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_first(df: DataFrame, lookup: DataFrame, on: Mapping[str, str],
                 take: Sequence[str], order_by: str | Column) -> DataFrame:
    """At most one match per row, NULLs on a miss.

    ``lookup`` is reduced to one row per key first (the smallest ``order_by``),
    so the left join can never fan out.
    """
    keys = list(on.values())
    best = (lookup.groupBy(*keys)
            .agg(F.min_by(F.struct(*take), order_by).alias("_hit"))
            .select(*keys, *[F.col(f"_hit.{c}").alias(c) for c in take]))
    cond = None
    for lc, rc in on.items():
        c = df[lc] == best[rc]
        cond = c if cond is None else cond & c
    return df.join(best, cond, "left").drop(*[best[k] for k in keys])


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its maximum, ties kept.

    The maximum is one row, so broadcasting it is always bounded.
    """
    top = df.agg(F.max(measure).alias("_max"))
    return df.join(F.broadcast(top), F.col(measure) == F.col("_max"), "inner").drop("_max")


def broadcast_lookup(df: DataFrame, col: str, mapping: Mapping, out: str,
                     strict: bool = True) -> DataFrame:
    """Translate ``col`` through a small dictionary; a missing key raises when ``strict``.

    The dictionary is built by the caller, so its size is known: it is
    shipped as a literal map inside the expression, not joined.
    """
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.try_element_at(m, F.col(col))
    if strict:
        value = F.when(value.isNull() & F.col(col).isNotNull(),
                       F.raise_error(F.concat(F.lit(f"no mapping for {col}="),
                                              F.col(col).cast("string")))).otherwise(value)
    return df.withColumn(out, value)
