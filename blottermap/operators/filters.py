"""Filters for a single dashboard request. Each rollup is filtered on its own month column."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.dates import HISTORY_START


@dataclass(frozen=True)
class Filters:
    """An inclusive ``YYYY-MM`` range and two exact-match name filters. None or an empty string disables a filter."""

    start_month: str | None = None
    end_month: str | None = None
    neighborhood: str | None = None
    category: str | None = None

    def __post_init__(self) -> None:
        for month in (self.start_month, self.end_month):
            if month and not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"{month!r} is not a month written YYYY-MM")

    @property
    def names(self) -> dict[str, str]:
        """The active name filters, as a mapping of rollup column to required value."""
        name_filters = {
            "neighborhood": self.neighborhood,
            "offense_category": self.category,
        }
        return {column: value for column, value in name_filters.items() if value}

    def grain(self, *columns: str) -> list[str]:
        """Return ``columns`` plus any other columns a rollup needs for the active name filters."""
        return list(dict.fromkeys([*columns, *self.names]))


NO_FILTERS = Filters()


def filter_report_month(neighborhood_mart: DataFrame, filters: Filters) -> DataFrame:
    """Filter by report month. Rows with an unparseable month label are kept only if neither bound is set."""
    return _apply_filters(neighborhood_mart, filters, "report_month")


def filter_zone_month(
    zone_mart: DataFrame, filters: Filters = NO_FILTERS, min_month: date = HISTORY_START
) -> DataFrame:
    """Filter by event month. Months before ``min_month`` contain only late reports and are always excluded."""
    return _apply_filters(zone_mart, filters, "month_start").filter(
        F.col("month_start") >= min_month
    )


def filter_hour_month(hourly_rollup: DataFrame, filters: Filters) -> DataFrame:
    """Filter by month of occurrence, with no minimum month cutoff."""
    return _apply_filters(hourly_rollup, filters, "month_start")


def _apply_filters(rollup: DataFrame, filters: Filters, month_column: str) -> DataFrame:
    if filters.start_month:
        rollup = rollup.filter(
            F.col(month_column) >= F.lit(filters.start_month).cast("date")
        )
    if filters.end_month:
        rollup = rollup.filter(
            F.col(month_column) <= F.lit(filters.end_month).cast("date")
        )
    for column, value in filters.names.items():
        rollup = rollup.filter(F.col(column) == value)
    return rollup
