"""Data-quality checks.

Each check returns a small report DataFrame (one row per check) so that many
checks can be unioned and run as one job; :func:`gate` raises when a report
shows a failure. Reports are aggregates: nothing but their counts reaches the
driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.published import PART, publish, read_parts, stage

log = logging.getLogger(__name__)

def _report(df: DataFrame, check: str, table: str, column: str | None) -> DataFrame:
    return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                     F.lit(column).cast("string").alias("column_name"),
                     F.col("failures").cast("bigint").alias("failures"),
                     (F.col("failures") == 0).alias("passed"))


def check_has_rows(df: DataFrame, table: str) -> DataFrame:
    """One failure when ``df`` is empty."""
    probe = df.limit(1).agg(F.count(F.lit(1)).alias("n"))
    return _report(probe.select(F.when(F.col("n") == 0, 1).otherwise(0).alias("failures")),
                   "has_rows", table, None)


def require_rows(df: DataFrame, table: str, count: bool = True) -> int:
    """Raise ``ValueError`` when ``df`` is empty; otherwise return its row count.

    With ``count=False`` only one row is read (a cheap probe before a load) and
    1 is returned for a non-empty table.
    """
    n = df.count() if count else len(df.head(1))
    if n == 0:
        raise ValueError(f"data quality check failed: {table} has no rows")
    log.info("data quality check passed: %s has %s rows", table, n if count else "some")
    return n


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Number of NULLs in each required column, all columns in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    parts = [_report(counts.select(F.col(c).alias("failures")), "not_null", table, c) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("count")).where("count > 1")


def check_unique_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Number of key values occurring more than once."""
    dups = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("failures"))
    return _report(dups, "unique", table, ",".join(key))


def orphan_keys(child: DataFrame, parent: DataFrame, on: dict[str, str]) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows carrying each.

    The child is aggregated to its distinct keys before the anti-join, so the
    join moves one row per key rather than one per child row.
    """
    ckeys, pkeys = list(on.keys()), list(on.values())
    nonnull = F.lit(True)
    for c in ckeys:
        nonnull = nonnull & F.col(c).isNotNull()
    counted = child.where(nonnull).groupBy(*ckeys).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(*[F.col(p).alias(f"_p_{i}") for i, p in enumerate(pkeys)]).distinct()
    cond = F.lit(True)
    for i, c in enumerate(ckeys):
        cond = cond & (F.col(c) == F.col(f"_p_{i}"))
    return counted.join(parents, cond, "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, on: dict[str, str],
                      table: str) -> DataFrame:
    """Number of non-NULL child rows whose key has no parent."""
    missing = orphan_keys(child, parent, on).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
    return _report(missing, "foreign_key", table, ",".join(on.keys()))


#: Buckets whose checksums are compared before any rows are.
BUCKETS = 65_536


def row_differences(left: DataFrame, right: DataFrame, columns: Sequence[str], left_rows: str = "left_rows",
                    right_rows: str = "right_rows") -> DataFrame:
    """Each distinct row that the tables hold a different number of times, with both numbers.

    Rows are equal when all ``columns`` are; NULL equals NULL. The rows of both tables first fall into buckets by
    their hash, and only sums over each bucket are compared. Rows move only from buckets whose sums differ, so
    tables that are nearly equal are told apart almost without a shuffle.
    """
    digest = F.xxhash64(*columns)

    def sums(df: DataFrame) -> DataFrame:
        other = F.xxhash64(F.lit("other"), *columns)
        hashed = df.select(F.pmod(digest, F.lit(BUCKETS)).alias("_bucket"), digest.alias("_a"), other.alias("_b"))
        return hashed.groupBy("_bucket").agg(F.struct(
            F.count(F.lit(1)), *[F.sum(F.shiftrightunsigned(h, 32)) for h in ("_a", "_b")]).alias("_sums"))

    ours, theirs = sums(left), sums(right).withColumnRenamed("_sums", "_others")
    # At most BUCKETS rows.
    unequal = (ours.join(theirs, "_bucket", "full").where(~F.col("_sums").eqNullSafe(F.col("_others")))
               .select("_bucket"))

    def counted(df: DataFrame, here: int) -> DataFrame:
        kept = df.select(*columns, F.pmod(digest, F.lit(BUCKETS)).alias("_bucket")).join(
            F.broadcast(unequal), "_bucket", "left_semi")
        return kept.select(*columns, F.lit(here).cast("bigint").alias("_l"), F.lit(1 - here).cast("bigint").alias("_r"))

    # Hardly any rows are equal within a task, so they are dealt out before they are counted, not held until then.
    return (counted(left, 1).unionAll(counted(right, 0)).repartition(*columns).groupBy(*columns)
            .agg(F.sum("_l").alias(left_rows), F.sum("_r").alias(right_rows))
            .where(F.col(left_rows) != F.col(right_rows)))


def gate(report: DataFrame, checks: Sequence[str] | None = None) -> None:
    """Raise ``ValueError`` if any (selected) check in ``report`` failed.

    Only the failing report rows reach the driver.
    """
    failed = report.where(~F.col("passed"))
    if checks:
        failed = failed.where(F.col("check_name").isin(list(checks)))
    rows = failed.collect()
    if rows:
        raise ValueError("data quality checks failed: " + "; ".join(
            f"{r.check_name} {r.table_name}.{r.column_name}: {r.failures}" for r in rows))


def warn_failures(report: DataFrame) -> int:
    """Log every failed check of ``report`` as a warning; returns how many failed."""
    rows = report.where(~F.col("passed")).collect()
    for r in rows:
        log.warning("data quality check failed: %s %s.%s: %s",
                    r.check_name, r.table_name, r.column_name, r.failures)
    return len(rows)


def checked_load(df: DataFrame, table: str, checks, derive=None) -> DataFrame:
    """Check ``df`` before readers see it, publish it, then build derived tables.

    The rows are first written aside in the folder ``table`` (see
    :mod:`starloom.sources.published`); each of ``checks`` maps that copy to a
    report (see the ``check_*`` functions). When the union of the reports shows
    a failure the load raises and readers keep what they had. Otherwise the
    copy replaces the table in one step, and ``derive(loaded)`` builds the
    tables that depend on it.
    """
    spark = df.sparkSession
    parts = stage(df, table)
    loaded = read_parts(spark, table, parts, df.schema).drop(PART)
    reports = [check(loaded) for check in checks]
    if reports:
        report = reports[0]
        for r in reports[1:]:
            report = report.unionByName(r)
        gate(report)
    publish(spark, table, parts, only=True)
    if derive is not None:
        derive(loaded)
    return loaded
