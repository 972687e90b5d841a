"""Identify zones with more offenses than their demographics predict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.operators.regression import fit_poisson_rate
from blottermap.storage.scratch import checkpoint


def zone_rate_model(demographics: DataFrame) -> DataFrame:
    """Compare each zone's total with a Poisson model's prediction from population, poverty and income."""
    predictors = ["poverty_rate_pct", "median_income"]
    zones = checkpoint(
        demographics.select(
            "zcta", "total_offenses", "population", *predictors
        ).dropna()
    )
    rate = fit_poisson_rate(
        zones, "total_offenses", "population", [F.col(name) for name in predictors]
    )
    return zones.select(
        "zcta",
        "total_offenses",
        (rate * F.col("population")).alias("expected_offenses"),
    ).withColumn("excess_ratio", F.try_divide("total_offenses", "expected_offenses"))
