"""Neighborhood imputation from coordinates.

The model is a multi-resolution grid that stores the most frequent training neighborhood of each occupied cell.
Each point is predicted from the finest grid with a match: its exact address if that was seen, otherwise its block,
and so on. This approximates a nearest-neighbor vote, but needs only aggregations and an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.operators.relational import join_around_hot_keys
from blottermap.operators.staging import filter_valid_coordinates
from blottermap.storage.scratch import checkpoint

# Grid resolutions, from cells of about ten centimetres to one cell for the whole globe.
CELLS_PER_DEGREE = (2.0**20, 512.0, 128.0, 32.0, 8.0, 1.0, 1 / 512)

# Rows reported on or before this day of the month are held out to evaluate the model.
LAST_TEST_DAY = 5

POINT_KEY = ["open_data_lat", "open_data_lon"]
CELL_KEY = ["cell_x", "cell_y", "grid"]


def impute_neighborhood(staged: DataFrame) -> DataFrame:
    """Predict a neighborhood for each point that has held-out rows or rows with a null neighborhood."""
    held_out = F.expr(f"(day(report_date) <= {LAST_TEST_DAY}) is true").alias(
        "held_out"
    )
    counts = checkpoint(
        filter_valid_coordinates(staged)
        .groupBy(*POINT_KEY, "neighborhood", held_out)
        .count()
    )
    points = (
        counts.filter("held_out or neighborhood is null")
        .groupBy(POINT_KEY)
        .agg(
            F.expr("sum(if(neighborhood is null, 0, count)) as test_rows"),
            F.expr("sum(if(neighborhood is null, count, 0)) as blank_rows"),
        )
    )
    return predict_neighborhoods(
        points,
        learn_neighborhoods(counts.filter("not held_out and neighborhood is not null")),
    )


def learn_neighborhoods(counts: DataFrame) -> DataFrame:
    """Fit the model from the row ``count`` per point and neighborhood. Ties go to the name that sorts first."""
    votes = (
        _explode_grid_cells(counts)
        .groupBy(*CELL_KEY, "neighborhood")
        .agg(F.sum("count").alias("votes"))
    )
    return votes.groupBy(CELL_KEY).agg(
        F.expr("min(struct(-votes, neighborhood)).neighborhood as commonest")
    )


def predict_neighborhoods(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_neighborhood`` to distinct points. It is null only if the model is empty."""
    candidates = join_around_hot_keys(_explode_grid_cells(points), model, CELL_KEY)
    finest_match = F.expr(
        "min_by(commonest, grid) filter (where commonest is not null)"
    )
    return candidates.groupBy(points.columns).agg(
        finest_match.alias("predicted_neighborhood")
    )


def _explode_grid_cells(points: DataFrame) -> DataFrame:
    return points.select(
        "*", F.posexplode(F.lit(list(CELLS_PER_DEGREE))).alias("grid", "scale")
    ).selectExpr(
        "* except (scale)",
        "floor((open_data_lon + 180) * scale) as cell_x",
        "floor((open_data_lat + 90) * scale) as cell_y",
    )
