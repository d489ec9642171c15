"""Date expressions. They avoid timestamps, so the session time zone does not affect them."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, year

# End of the last full business year; the default as-of date for jobs with a lookback period.
YEAR_END = date(2025, 12, 31)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for use in month differences and window frames."""
    return year(date_col) * 12 + month(date_col)
