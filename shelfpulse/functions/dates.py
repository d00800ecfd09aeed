"""Date and period-label expressions that do not depend on the session time
zone: snapshot dates are UTC calendar dates whatever the cluster's setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_label(col: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a date, exactly that calendar date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def iso_utc_label(col: Column | str) -> Column:
    """ISO 8601 UTC text of a timestamp with milliseconds and a ``Z``, such
    as ``2024-02-04T02:00:00.000Z``."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rem = micros - day * F.lit(_MICROS_PER_DAY)
    millis_of_day = F.floor(rem / F.lit(1000))
    hh = F.floor(millis_of_day / F.lit(3_600_000))
    mm = F.floor(millis_of_day / F.lit(60_000)) % 60
    ss = F.floor(millis_of_day / F.lit(1000)) % 60
    ms = millis_of_day % 1000
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit("T"),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"), F.lit("."),
        F.lpad(ms.cast("string"), 3, "0"), F.lit("Z"),
    )


def period_label(col: Column | str, period: str) -> Column:
    """Label of a pivot period: date text for ``snapshot_date``, ISO UTC text
    for ``snapshot_time``."""
    if period == "snapshot_time":
        return iso_utc_label(col)
    return date_label(col)
