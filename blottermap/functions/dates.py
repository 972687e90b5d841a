"""Calendar expressions. They operate on dates only, so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest date loaded for reports, weather and census vintages.
HISTORY_START = date(2022, 1, 1)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def iso_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    column = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.substring(column.cast("string"), 1, 7)
