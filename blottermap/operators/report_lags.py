"""Lag between an offense's occurrence date and its report date.

Lags are whole days, so a group of any size is partially aggregated into a small histogram before the shuffle.
Quantiles computed from it are exact and cost no more than an approximate sketch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blottermap.operators.relational import drop_null_rows

PERCENTILES = (50, 90, 99)


def lag_percentiles(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute nearest-rank lag percentiles per group for staged offenses that have both dates.

    Also count those rows and how many were reported in a different month than they occurred.
    """
    histogram = (
        drop_null_rows(df, "occur_date", "report_date")
        .groupBy(*group_cols, F.datediff("report_date", "occur_date").alias("lag"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(
                F.trunc("report_date", "month") != F.trunc("occur_date", "month")
            ).alias("other_month"),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("lag")
    cumulative_df = histogram.withColumns(
        {
            "reached": F.sum("rows").over(window),
            "size": F.sum("rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.sum("other_month").alias("other_month_rows"),
        *(
            F.expr(f"min(lag) filter (where 100 * reached >= {p} * size) as p{p}_days")
            for p in PERCENTILES
        ),
    )


def lags_by_category_and_year(df: DataFrame) -> DataFrame:
    return lag_percentiles(
        df.withColumn("report_year", F.year("report_date")),
        "offense_category",
        "report_year",
    )


def lags_by_neighborhood(df: DataFrame) -> DataFrame:
    return lag_percentiles(df.filter("neighborhood is not null"), "neighborhood").drop(
        "other_month_rows"
    )
