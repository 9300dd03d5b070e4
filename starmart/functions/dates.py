"""Date expressions for local timestamps, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    year,
)

from starmart.schemas import TIME


def start_of_day(day: date) -> Column:
    """Return the local timestamp for the start of ``day``."""
    return lit(day.isoformat()).cast(TIME)


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a local timestamp to a date."""
    return col(timestamp_col).cast("date")


def start_of_month(timestamp_col: str) -> Column:
    """Truncate a local timestamp to the first day of its month."""
    return trunc(to_calendar_date(timestamp_col), "month")


def start_of_hour(timestamp_col: str) -> Column:
    """Truncate a local timestamp to the hour.

    ``date_trunc`` would convert via the session time zone and shift timestamps in a DST gap.
    """
    return to_calendar_date(timestamp_col).cast(TIME) + make_dt_interval(
        hours=hour(timestamp_col)
    )


def to_date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        year(date_col).cast("long") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )
