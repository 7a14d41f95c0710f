"""Aggregations, OLAP cubes, ranking and set operations.

Every grouping here is planned by Spark as a partial aggregate before the
shuffle and a final one after it, so a hot key costs one partial row per task
rather than all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def aggregate_twice(df: DataFrame, keys: Sequence[str], inner: Column, outer) -> DataFrame:
    """Aggregate of an aggregate, e.g. the mean of per-group counts.

    ``outer`` is a function from the inner result column to the outer aggregate.
    """
    grouped = df.groupBy(*keys).agg(inner.alias("_inner"))
    return grouped.agg(outer(F.col("_inner")))


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, typed, in one scan."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean"),
                 F.stddev_samp(c).alias(f"{c}_stddev"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def group_facts(df: DataFrame, group_col: str, fact_col: str) -> DataFrame:
    """``max_<f>``, ``min_<f>`` and ``average_<f>`` of a fact per group."""
    return df.groupBy(group_col).agg(
        F.max(fact_col).alias(f"max_{fact_col}"),
        F.min(fact_col).alias(f"min_{fact_col}"),
        F.avg(F.col(fact_col).cast("double")).alias(f"average_{fact_col}"))


def cuboid(df: DataFrame, dims: Sequence[str], measure: str | Column, name: str = "revenue") -> DataFrame:
    """The measure summed at the grain of ``dims``."""
    return df.groupBy(*dims).agg(F.sum(measure).alias(name))


def slice_cube(df: DataFrame, dims: Sequence[str], measure: str | Column, dim: str, value,
               name: str = "revenue") -> DataFrame:
    """Fix one dimension to one value; its column stays in the output."""
    return cuboid(df.where(F.col(dim) == F.lit(value)), dims, measure, name)


def dice_cube(df: DataFrame, dims: Sequence[str], measure: str | Column,
              members: Mapping[str, Sequence], name: str = "revenue") -> DataFrame:
    """Restrict several dimensions to value lists; NULL never passes a list."""
    cond = F.lit(True)
    for d, values in members.items():
        cond = cond & F.col(d).isin(list(values))
    return cuboid(df.where(cond), dims, measure, name)


def cube(df: DataFrame, dims: Sequence[str], measure: str | Column, name: str = "revenue",
         flag_suffix: str = "_total", pre_aggregate: bool = True) -> DataFrame:
    """Every subset of ``dims`` with the summed measure and one total flag per dimension.

    A flag is true where its dimension is summed out, which tells a subtotal
    apart from a NULL key value. With ``pre_aggregate`` the input is first
    reduced to the finest grain, so the cube's row expansion multiplies the
    number of groups rather than the number of input rows.
    """
    src = df
    if pre_aggregate:
        src = df.groupBy(*dims).agg(F.sum(measure).alias("_m"))
        measure = "_m"
    flags = [(F.grouping(d) == 1).alias(f"{d}{flag_suffix}") for d in dims]
    return src.cube(*dims).agg(F.sum(measure).alias(name), *flags)


def grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]], measure: str | Column,
                  name: str = "revenue", flag_suffix: str = "_total") -> DataFrame:
    """Several groupings in one scan; flags as in :func:`cube`."""
    dims = list(dict.fromkeys(d for s in sets for d in s))
    flags = [(F.grouping(d) == 1).alias(f"{d}{flag_suffix}") for d in dims]
    return (df.groupingSets([[F.col(d) for d in s] for s in sets], *dims)
            .agg(F.sum(measure).alias(name), *flags))


def union_subtotals(df: DataFrame, sets: Sequence[Sequence[str]], measure: str | Column,
                    name: str = "revenue", flag_suffix: str = "_total") -> DataFrame:
    """The same cells as :func:`grouping_sets`, as a union of one aggregate per set."""
    dims = list(dict.fromkeys(d for s in sets for d in s))
    parts = []
    for s in sets:
        # Without rows a total over nothing would still be one row.
        g = df.groupBy(*s).agg(F.sum(measure).alias(name), F.count("*").alias("_n")).where("_n > 0")
        for d in dims:
            if d not in s:
                g = g.withColumn(d, F.lit(None).cast(df.schema[d].dataType))
        g = g.select(*dims, name, *[F.lit(d not in s).alias(f"{d}{flag_suffix}") for d in dims])
        parts.append(g)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_lines(lines: DataFrame, col: str = "value", name: str = "occurrences") -> DataFrame:
    """Occurrences of each whole line (no word splitting)."""
    return lines.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    Planned as a per-task top-k followed by a merge of at most ``k`` rows per
    task, so nothing but the candidates reaches the final step. ``order`` should
    end in a tiebreaker so that the cut is deterministic.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # At most k rows reach this window.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_numeric(df: DataFrame, col: str, ascending: bool = True) -> DataFrame:
    """Order a text column by its numeric value; text that is no number sorts last."""
    num = F.col(col).try_cast("double")
    return df.orderBy(num.asc_nulls_last() if ascending else num.desc_nulls_last())


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register ``frames`` as temporary views and run ``query`` over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def sql_with_ctes(spark: SparkSession, ctes: dict[str, str], query: str,
                  **frames: DataFrame) -> DataFrame:
    """Run ``query`` after named, non-recursive ``WITH`` clauses, each of which may
    build on the earlier ones and on ``frames`` (registered as views)."""
    with_clause = ", ".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return sql_over_views(spark, f"WITH {with_clause} {query}" if ctes else query, **frames)
