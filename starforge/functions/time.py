"""Time conversions and calendar parts, independent of the session time zone.

Timestamps are ``TIMESTAMP_NTZ`` holding UTC wall time, so hour, day, week
and weekday never shift with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``TIMESTAMP_NTZ``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _c(col), F.expr(_EPOCH_NTZ))


def epoch_seconds_to_ts(col: Column | str) -> Column:
    """Epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _c(col), F.expr(_EPOCH_NTZ))


def format_epoch(col: Column | str, zone: str = "UTC",
                 pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds rendered as wall time in ``zone``; sub-second digits are dropped."""
    utc = epoch_millis_to_ts(col)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.date_format(local, pattern)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    t = _c(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def weekday_number(ts: Column | str, numbering: str = "mon0") -> Column:
    """Day of week under one of three numberings.

    ``mon0``: Monday 0 .. Sunday 6; ``sun0``: Sunday 0 .. Saturday 6;
    ``sun1``: Sunday 1 .. Saturday 7.
    """
    t = _c(ts)
    if numbering == "mon0":
        return F.weekday(t)
    if numbering == "sun0":
        return F.dayofweek(t) - 1
    if numbering == "sun1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday numbering {numbering!r}")


#: Day zero of SAS date numbers.
SAS_EPOCH = _dt.date(1960, 1, 1)


def sas_days_to_date(col: Column | str) -> Column:
    """Days since 1960-01-01 (a double, possibly NaN) to a DATE; NaN and null give null."""
    c = _c(col)
    days = F.when(c.isNotNull() & ~F.isnan(c), F.floor(c).cast("int"))
    return F.date_add(F.lit(SAS_EPOCH), days)
