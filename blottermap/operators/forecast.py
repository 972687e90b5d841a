"""A twelve-month forecast per neighborhood, evaluated on held-out months.

The forecast is the region's expected total times the neighborhood's share. The region is large enough to estimate
seasonality and trend reliably. A neighborhood's own seasonality is shrunk towards the region's, depending on how much
of the difference noise could explain. All training months are used, with exponentially decaying weights.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.dates import month_from_number, month_number
from blottermap.functions.measures import offense_total
from blottermap.operators.relational import drop_null_rows
from blottermap.storage.scratch import checkpoint

YEARLY_DECAY = 0.8
SPIKE_RATIO = 1.25

# Offenses cluster, so totals are overdispersed. Up to this multiple of the Poisson variance is treated as noise.
DISPERSION = 3.0

# The calendar starts at the first month with at least this share of the median monthly total. Earlier labels are
# typos: their offenses still count, but the empty months after them are not treated as zeros.
OUTLIER_SHARE = 0.05

# The median minimizes absolute error, so forecasts below this count are rounded to the approximate Poisson median.
SMALL_COUNT = 20


@dataclass(frozen=True)
class _RegionModel:
    """Weighted totals per calendar month, and the matrix that converts such totals into forecasts."""

    history: np.ndarray
    carried_forward: np.ndarray


def forecast_neighborhood_totals(
    mart: DataFrame,
    yearly_decay: float = YEARLY_DECAY,
    spike_ratio: float = SPIKE_RATIO,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` for the twelve months before the latest one, training only on earlier months.

    Each month has ``yearly_decay`` times the weight of the same month a year later. It is a spike if it significantly
    exceeds ``spike_ratio`` times the same calendar month of every other year; an infinite ratio disables detection.
    """
    totals = checkpoint(
        drop_null_rows(mart, "report_month", "neighborhood")
        .groupBy("neighborhood", month_number("report_month").alias("month"))
        .agg(offense_total().alias("total"))
    )
    region_totals = dict(totals.groupBy("month").sum("total").collect())
    first_test_month = max(region_totals, default=0) - 12
    calendar = _training_calendar(
        {month - first_test_month: total for month, total in region_totals.items()}
    )

    offset = F.col("month") - first_test_month
    horizon = F.col("ahead")
    months = totals.filter(offset < 12).withColumns(
        {"back": -F.floor(offset / 12), "ahead": F.pmod(offset, F.lit(12))}
    )
    months = checkpoint(
        months.withColumn(
            "trained", F.when(F.col("back") > 0, _dampen_spikes(calendar, spike_ratio))
        )
    )
    training_totals = months.filter("back > 0").groupBy(offset).sum("trained")
    region_model = _fit_region(dict(training_totals.collect()), calendar, yearly_decay)

    def sum_by_month(value: Column) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.when(horizon == n, value)), F.lit(0))
                for n in range(12)
            )
        )

    neighborhoods = months.groupBy("neighborhood").agg(
        F.count("trained").alias("training_months"),
        sum_by_month(F.col("trained") * F.pow(yearly_decay, F.col("back") - 1)).alias(
            "history"
        ),
        sum_by_month(F.when(F.col("back") == 0, F.col("total"))).alias("actual"),
    )
    mean = F.col("mean")
    return (
        _with_blended_history(neighborhoods.filter("training_months > 0"), region_model)
        .select(
            "*",
            F.posexplode(F.lit(region_model.carried_forward.tolist())).alias(
                "ahead", "factors"
            ),
        )
        .withColumn(
            "mean",
            _array_sum(
                F.zip_with("factors", "history", lambda factor, total: factor * total)
            ),
        )
        .select(
            "neighborhood",
            month_from_number(horizon + first_test_month).alias("report_month"),
            F.col("actual")[horizon].alias("actual"),
            F.when(mean < SMALL_COUNT, F.floor(mean + 1 / 3))
            .otherwise(F.round(mean, 6))
            .alias("forecast"),
        )
    )


def _training_calendar(totals: dict[int, int]) -> np.ndarray:
    """Return the training months as negative offsets from the first test month."""
    training_totals = {
        offset: total for offset, total in totals.items() if offset < 0
    } or {-1: 0}
    median = np.median(list(training_totals.values()))
    return np.arange(
        min(
            offset
            for offset, total in training_totals.items()
            if total >= OUTLIER_SHARE * median
        ),
        0,
    )


def _dampen_spikes(calendar: np.ndarray, spike_ratio: float) -> Column:
    """Return a training month's total, dampening spikes such as one very large case. Larger spikes shrink more."""
    total = F.col("total")
    month_window = Window.partitionBy(
        "neighborhood", "ahead", F.col("back") > 0
    ).orderBy(F.desc("total"), "back")
    baseline = F.coalesce(F.lead(total).over(month_window), F.lit(0))
    threshold = spike_ratio * (baseline + 1) + 3 * F.sqrt(baseline + 1)
    has_other_years = (
        F.lit(np.bincount(calendar % 12, minlength=12).tolist())[F.col("ahead")] > 1
    )
    is_spike = (
        has_other_years & (F.row_number().over(month_window) == 1) & (total > threshold)
    )
    return F.when(
        is_spike, baseline + (threshold - baseline) * F.sqrt(threshold / total)
    ).otherwise(total)


def _fit_region(
    totals: dict[int, float], calendar: np.ndarray, yearly_decay: float
) -> _RegionModel:
    """Fit the regional model to ``totals``, keyed by month offset. Growth is the weighted year-over-year ratio."""

    def decay_weights(offsets: np.ndarray) -> np.ndarray:
        return yearly_decay ** (-(offsets // 12) - 1.0)

    offsets, values = np.array(sorted(totals.items()), float).reshape(-1, 2).T
    history = np.bincount(offsets.astype(int) % 12, decay_weights(offsets) * values, 12)
    series = np.array([totals.get(offset, 0.0) for offset in calendar])
    weights = decay_weights(calendar)
    growth = (weights[12:] @ series[12:] + 1) / (weights[12:] @ series[:-12] + 1)
    exposure = np.bincount(calendar % 12, weights * growth ** (calendar // 12), 12)
    # Calendar months missing from the training data fall back to the mean of the observed months.
    inverse_exposure = np.diag(1 / np.where(exposure > 0, exposure, np.inf))
    return _RegionModel(
        history, np.where(exposure[:, None] > 0, inverse_exposure, 1 / exposure.sum())
    )


def _with_blended_history(
    neighborhoods: DataFrame, region_model: _RegionModel
) -> DataFrame:
    """Shrink each ``history`` towards the regional seasonality. Histories that deviate more are shrunk less."""
    history = F.col("history")
    credibility = F.col("trust")
    seasonality = F.lit(
        (region_model.history / (region_model.history.sum() or 1)).tolist()
    )
    chi2_terms = F.zip_with(
        history,
        "regional",
        lambda a, b: F.coalesce(F.try_divide((a - b) ** 2, b), F.lit(0.0)),
    )
    return (
        neighborhoods.withColumn(
            "regional",
            F.transform(seasonality, lambda share: share * _array_sum(history)),
        )
        .withColumn(
            "trust",
            1 - DISPERSION / F.greatest(_array_sum(chi2_terms) / 11, F.lit(DISPERSION)),
        )
        .withColumn(
            "history",
            F.zip_with(
                history,
                "regional",
                lambda a, b: credibility * a + (1 - credibility) * b,
            ),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
