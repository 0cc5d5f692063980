"""Reporting periods, each identified by its start date."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date, regardless of session locale or time zone."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its calendar month."""
    return trunc(date_col, "month")
