"""Nowcast of the final totals for recent months, adjusted for reporting delays.

The reporting delay distribution is estimated from the reverse-time hazard, which accounts for right truncation, that
is, late reports not yet received (Lawless, "Adjustments for reporting delays and the prediction of occurred but not
reported events", 1994). Each month's outstanding rows are estimated from its reported rows and allocated to zones by
historical share. Offenses are scanned once; only daily histograms are collected to the driver.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.dates import HISTORY_START
from blottermap.functions.measures import offense_total
from blottermap.operators.relational import drop_null_rows
from blottermap.storage.scratch import write_scratch_table

BACKTEST_DAYS = range(360, 691, 30)
MONTHS_SHOWN = 12

# A month's daily rate is shrunk towards the trailing year's rate, with a prior worth this many days of observations.
PRIOR_DAYS = 10

OUTSTANDING_SCHEMA = pa.schema(
    [
        ("as_of", pa.date32()),
        ("month_start", pa.date32()),
        ("outstanding", pa.float64()),
    ]
)


def is_reported_before_load() -> Column:
    """Check that the report date is on or before the row's UTC load date. Later dates must be typos."""
    return F.unix_date("report_date") <= F.floor(F.unix_seconds("_loaded_at") / 86_400)


def late_report_nowcast(zoned: DataFrame) -> DataFrame:
    """Nowcast each zone's last twelve event months, ``as_of`` the latest report date and each backtest date.

    ``reported`` is the total known on that date, ``actual`` also includes later reports of events up to that date, and
    ``estimate`` predicts the final total using only the known rows.
    """
    offenses = drop_null_rows(zoned, "zcta", "report_date")
    daily_counts = write_scratch_table(
        offenses.where(
            is_reported_before_load() & (F.col("event_date") >= HISTORY_START)
        )
        .groupBy("zcta", "event_date", "report_date")
        .agg(
            F.count("*").alias("rows"),
            offense_total().alias("total"),
            F.sum(F.log1p(F.coalesce("offense_count", F.lit(0)))).alias("log_counts"),
        ),
        "report-days",
    )
    latest_report_date = (
        daily_counts.agg(F.max("report_date")).first()[0] or HISTORY_START
    )
    as_of_dates = F.lit(
        [latest_report_date - timedelta(days_back) for days_back in (0, *BACKTEST_DAYS)]
    )
    snapshots = (
        daily_counts.withColumn("as_of", F.explode(as_of_dates))
        .where("event_date <= as_of")
        .withColumn("is_known", F.expr("report_date <= as_of"))
    )

    first_month = F.add_months(F.trunc("as_of", "month"), 1 - MONTHS_SHOWN)
    output_month = F.when(
        F.col("event_date") >= first_month, F.trunc("event_date", "month")
    )
    monthly_counts = snapshots.groupBy(
        "as_of", "zcta", output_month.alias("month_start")
    ).agg(
        F.expr("sum(if(is_known, total, 0)) as reported"),
        F.sum("total").alias("actual"),
        F.expr("sum(if(is_known, rows, 0)) as known_rows"),
    )
    monthly_counts = write_scratch_table(monthly_counts, "zone-months")
    zone_counts = (
        monthly_counts.groupBy("as_of", "zcta")
        .agg(F.sum("known_rows").alias("known"))
        .where("known > 0")
    )
    shares = zone_counts.withColumn(
        "share", F.col("known") / F.sum("known").over(Window.partitionBy("as_of"))
    )
    return (
        shares.join(_estimate_outstanding(snapshots.where("is_known")), "as_of")
        .join(monthly_counts, ["as_of", "zcta", "month_start"], "left")
        .fillna(0, ["reported", "actual"])
        .selectExpr(
            "as_of",
            "zcta",
            "month_start",
            "reported",
            "actual",
            "reported + share * outstanding as estimate",
        )
    )


def _estimate_outstanding(reported: DataFrame) -> DataFrame:
    """Estimate the regional total that is still unreported for each ``as_of`` date and output month."""
    unpivoted = reported.selectExpr(
        "*",
        "stack(2, 'lag', greatest(datediff(report_date, event_date), 0), 'age', datediff(as_of, event_date)) "
        "as (span, days)",
    )
    sums = (F.sum(name).alias(name) for name in ("rows", "log_counts"))
    histograms = unpivoted.groupBy("as_of", "span", "days").agg(*sums)
    rows = [
        {"as_of": as_of, "month_start": month, "outstanding": outstanding}
        for as_of, histogram in histograms.toArrow().to_pandas().groupby("as_of")
        for month, outstanding in _estimate_outstanding_by_month(
            as_of, histogram
        ).items()
    ]
    return reported.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, OUTSTANDING_SCHEMA)
    )


def _estimate_outstanding_by_month(
    as_of: date, histogram: pd.DataFrame
) -> dict[date, float]:
    """Estimate each month's unreported total as rows times their geometric mean count, which is robust to outliers."""
    by_lag, by_age = (
        np.bincount(histogram.days, histogram.rows * (histogram.span == span))
        for span in ("lag", "age")
    )
    # The risk set for a lag of exactly d days: rows that are at least d days old and were reported within d days.
    at_risk = by_lag.cumsum() - (by_age.cumsum() - by_age)
    hazard_complement = 1 - by_lag / (at_risk + 1)
    reported_share = np.append(hazard_complement[:0:-1].cumprod()[::-1], 1.0)

    months = (np.datetime64(as_of) - np.arange(len(by_age))).astype("datetime64[M]")
    prior_rate = by_age[:365].sum() / reported_share[:365].sum()
    geometric_mean = np.expm1(histogram.log_counts.sum() / histogram.rows.sum())
    outstanding = {}
    for month in np.datetime64(as_of, "M") - np.arange(MONTHS_SHOWN):
        shares = reported_share[months == month]
        rate = (by_age[months == month].sum() + PRIOR_DAYS * prior_rate) / (
            shares.sum() + PRIOR_DAYS
        )
        outstanding[month.astype("datetime64[D]").item()] = float(
            geometric_mean * rate * (1 - shares).sum()
        )
    return outstanding
