"""Statistics over daily totals in which days without offenses count as 0.

Most series are sparse, so zero days are never materialized as rows. Every result is derived from sums over the
days with offenses and a few moments of the weather data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blottermap.execution import run_in_parallel
from blottermap.functions.dates import HISTORY_START
from blottermap.functions.measures import padded_sum_of_squares
from blottermap.operators.marts import daily_totals
from blottermap.operators.regression import Moments, feature_moments, weighted_sum

BASELINE_DAYS = 28
DAYS_PER_YEAR = 365.25


def daily_anomaly_scores(
    staged: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the z-score of each neighborhood's daily total against a trailing window of calendar days."""
    baseline_window = (
        Window.partitionBy("neighborhood")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    sum_squares = padded_sum_of_squares(
        F.col("days"), F.try_divide("sum", "days"), F.col("variance"), baseline_days
    )
    return (
        daily_totals(staged, "neighborhood")
        .withColumns(
            {
                "days": F.count("total").over(baseline_window),
                "sum": F.coalesce(F.sum("total").over(baseline_window), F.lit(0)),
                "variance": F.var_pop("total").over(baseline_window),
            }
        )
        .filter(F.col("event_date") >= HISTORY_START + timedelta(days=baseline_days))
        .select(
            "neighborhood",
            "event_date",
            "total",
            (F.col("sum") / baseline_days).alias("baseline_mean"),
            F.sqrt(sum_squares / (baseline_days - 1)).alias("baseline_sd"),
        )
        .withColumn("z_score", F.expr("try_divide(total - baseline_mean, baseline_sd)"))
    )


def daily_weather_correlation(zoned: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute Pearson's r of daily totals with temperature and with precipitation, per zone and category."""

    def build_pearson_expr(column_name: str) -> Column:
        measure = F.col(column_name)
        moments = feature_moments(weather.filter(measure.isNotNull()), [measure])
        total = F.when(measure.isNotNull(), F.col("total"))
        squared_denominator = (
            moments.count
            * float(moments.covariance[0, 0])
            * _sum_of_squares(total, moments)
        )
        return F.try_divide(
            F.sum(total * (measure - float(moments.mean[0]))),
            F.sqrt(squared_denominator),
        )

    r_temp, r_precip = run_in_parallel(
        weather.sparkSession, build_pearson_expr, ["temp_max_c", "precip_mm"]
    )
    return (
        _join_weather_by_date(daily_totals(zoned, "zcta", "offense_category"), weather)
        .groupBy("zcta", "offense_category")
        .agg(
            F.sum("total").alias("total"),
            r_temp.alias("r_temp"),
            r_precip.alias("r_precip"),
        )
    )


def weather_regression(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit an OLS regression of daily totals on temperature, precipitation and time, per neighborhood and category.

    All series share the same days, so the normal equations share one small matrix, which is inverted once.
    """
    features = {
        "per_degree": F.col("temp_max_c"),
        "per_mm": F.col("precip_mm"),
        "per_year": F.datediff("obs_date", F.lit(HISTORY_START)) / DAYS_PER_YEAR,
    }
    valid_weather = weather.filter("temp_max_c is not null and precip_mm is not null")
    moments = feature_moments(valid_weather, list(features.values()))
    whitening = moments.whitening()
    n_days = max(moments.count, 1)

    cross_products = [
        F.sum(F.col("total") * feature)
        for feature in moments.centered(list(features.values()))
    ]
    series_stats = (
        _join_weather_by_date(
            daily_totals(staged, "neighborhood", "offense_category"), valid_weather
        )
        .groupBy("neighborhood", "offense_category")
        .agg(
            (F.sum("total") / n_days).alias("mean"),
            _sum_of_squares(F.col("total"), moments).alias("squares"),
            *(product.alias(name) for name, product in zip(features, cross_products)),
        )
    )
    cross_products = [F.col(name) for name in features]
    slopes = [
        weighted_sum(cross_products, row) for row in whitening @ whitening.T / n_days
    ]
    fit = {
        "intercept": F.col("mean") - weighted_sum(slopes, moments.mean),
        **dict(zip(features, slopes)),
        "r_squared": F.try_divide(
            sum(slope * product for slope, product in zip(slopes, cross_products)),
            "squares",
        ),
    }
    is_defined = (F.col("squares") > 0) & F.lit(whitening.shape[1] == len(features))
    return series_stats.select(
        "neighborhood",
        "offense_category",
        *(F.when(is_defined, value).alias(name) for name, value in fit.items()),
    )


def _join_weather_by_date(totals: DataFrame, weather: DataFrame) -> DataFrame:
    return totals.join(weather, F.col("event_date") == F.col("obs_date"))


def _sum_of_squares(total: Column, moments: Moments) -> Column:
    return padded_sum_of_squares(
        F.count(total), F.avg(total), F.var_pop(total), moments.count
    )
