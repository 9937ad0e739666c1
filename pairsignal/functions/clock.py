"""Conversions between timestamps and UTC dates, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp for midnight UTC at the start of ``day``."""
    return F.expr(f"TIMESTAMP '{day} 00:00:00Z'")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))
