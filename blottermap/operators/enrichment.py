"""Joins that enrich facts with census and weather data. All of them preserve the row count.

No join hints are used: Spark broadcasts these dimensions when they are small enough, and shuffles otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CENSUS_COLUMNS = (
    "acs_year",
    "population",
    "poverty_universe",
    "poverty_count",
    "poverty_rate_pct",
    "median_household_income",
)
MONTHLY_WEATHER_COLUMNS = ("month_avg_high_temp_c", "month_total_precip_mm")


def agg_weather_monthly(weather: DataFrame) -> DataFrame:
    """Return the mean daily high and total precipitation per month, skipping missing days and keeping partial months."""
    return weather.groupBy(F.trunc("obs_date", "month").alias("month_start")).agg(
        F.avg("temp_max_c").alias("avg_temp_max_c"),
        F.sum("precip_mm").alias("total_precip_mm"),
    )


def join_monthly_weather(facts: DataFrame, monthly_weather: DataFrame) -> DataFrame:
    """Left join monthly weather to the facts on ``month_start``."""
    weather = monthly_weather.selectExpr(
        "month_start",
        "avg_temp_max_c as month_avg_high_temp_c",
        "total_precip_mm as month_total_precip_mm",
    )
    return facts.join(weather, "month_start", "left").select(
        *facts.columns, *MONTHLY_WEATHER_COLUMNS
    )


def join_daily_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join daily weather to the facts on ``event_date``, with no fallback to nearby dates."""
    daily_weather = weather.selectExpr(
        "obs_date as _day",
        "temp_max_c as daily_high_temp_c",
        "precip_mm as daily_precip_mm",
    )
    return facts.join(daily_weather, F.col("_day") == F.col("event_date"), "left").drop(
        "_day"
    )


def join_nearest_vintage(
    facts: DataFrame, acs: DataFrame, year: Column | None = None
) -> DataFrame:
    """Left join the zone's census row whose vintage is nearest to ``year`` (default: the year of ``month_start``).

    Both earlier and later vintages can match, and ties go to the earlier one. Each vintage covers the year range
    between the midpoints to its previous and next vintages, so the equi-join on zone matches exactly one range.
    """
    year = F.year("month_start") if year is None else year
    vintage = F.col("acs_year").try_cast("int")
    vintage_window = Window.partitionBy("zcta").orderBy(vintage)
    vintage_ranges = acs.filter(vintage.isNotNull()).select(
        F.col("zcta").alias("_zone"),
        F.coalesce(
            (F.lag(vintage).over(vintage_window) + vintage) / 2, F.lit(float("-inf"))
        ).alias("_after"),
        F.coalesce(
            (F.lead(vintage).over(vintage_window) + vintage) / 2, F.lit(float("inf"))
        ).alias("_through"),
        *CENSUS_COLUMNS,
    )
    join_condition = (
        (F.col("zcta") == F.col("_zone"))
        & (year > F.col("_after"))
        & (year <= F.col("_through"))
    )
    return facts.join(vintage_ranges, join_condition, "left").drop(
        "_zone", "_after", "_through"
    )
