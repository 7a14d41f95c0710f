"""Date and time column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Results assume the session time zone is UTC
(see :mod:`starloom.session`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(_c(c))


def from_epoch_whole_seconds(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp in whole seconds (integer division drops the fraction)."""
    return F.timestamp_seconds(F.floor(_c(c) / 1000).cast("bigint"))


def date_parts(c: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, quarter and calendar year of a timestamp or date."""
    c = _c(c)
    return {
        f"{prefix}hour": F.hour(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}week": F.weekofyear(c),
        f"{prefix}month": F.month(c),
        f"{prefix}quarter": F.quarter(c),
        f"{prefix}year": F.year(c),
    }


# Weekday numberings in use: Sunday = 1 ... Saturday = 7 (``sunday1``), Monday = 0
# ... Sunday = 6 (``monday0``), Sunday = 0 ... Saturday = 6 (``sunday0``) and ISO,
# Monday = 1 ... Sunday = 7 (``iso``).
WEEKDAY_CONVENTIONS = ("sunday1", "monday0", "sunday0", "iso")


def weekday_number(c: ColumnOrName, convention: str = "sunday1") -> Column:
    """Day of the week under one of :data:`WEEKDAY_CONVENTIONS`."""
    c = _c(c)
    if convention == "sunday1":
        return F.dayofweek(c)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday convention {convention!r}")


def is_weekend(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_c(c)).isin(1, 7)


def date_key(c: ColumnOrName) -> Column:
    """Date as the integer yyyyMMdd (day of month, never day of year)."""
    c = _c(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def parse_datetime(c: ColumnOrName, fmt: str | None = None, as_date: bool = False) -> Column:
    """Text to a timestamp (NULL when it does not parse), or a timestamp to its date."""
    c = _c(c)
    if as_date:
        return F.to_date(c) if fmt is None else F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    return F.try_to_timestamp(c) if fmt is None else F.try_to_timestamp(c, F.lit(fmt))


LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_log_time(c: ColumnOrName) -> Column:
    """Access-log time such as ``31/Aug/2024:20:01:12 -0400`` to the UTC instant."""
    return F.try_to_timestamp(_c(c), F.lit(LOG_TIME_FORMAT))


def load_stamp(as_of: _dt.date | str | None = None) -> Column:
    """The load date stamped on dimension rows; today's date when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def file_date(source_file: ColumnOrName) -> Column:
    """The ``YYYY-MM-DD`` date embedded in a file name, as a date (NULL when it has none)."""
    return F.try_to_date(F.regexp_extract(_c(source_file), r"(\d{4}-\d{2}-\d{2})", 1))


def year_range(c: ColumnOrName, year: int) -> Column:
    """``c`` falls in calendar ``year``, written as a half-open range so that it reaches the scan."""
    c = _c(c)
    return (c >= F.lit(_dt.date(year, 1, 1))) & (c < F.lit(_dt.date(year + 1, 1, 1)))
