"""Rows that models may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int = 3) -> Column:
    """Whether a document is kept for measuring: one in ``parts`` ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 1, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run: those whose ``key`` has the smallest hash."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)
