"""The graph of bordering zones, and statistics that compare or blend a zone's rate with its neighbors'."""

from math import ceil, log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.storage.scratch import checkpoint

NEIGHBOR_WEIGHT = 0.5
SMOOTHING_TOLERANCE = 1e-13
STEPS_PER_CHECKPOINT = 6

# A map of up to this many zones is smoothed in one partition, where the steps need no shuffle.
ZONES_PER_TASK = 50_000


def zone_adjacency(geometry: DataFrame) -> DataFrame:
    """Ordered pairs of zones that share a vertex, with the number of distinct points that they share."""
    vertices = geometry.selectExpr("zcta", "explode(flatten(flatten(geom))) as vertex")
    # Vertices along one border have the same set of zones, so pairs are formed once per border, not per vertex.
    borders = (
        vertices.selectExpr("zcta", "get(vertex, 0) as lon", "get(vertex, 1) as lat")
        .groupBy("lon", "lat")
        .agg(F.sort_array(F.collect_set("zcta")).alias("zones"))
        .filter("size(zones) > 1")
        .groupBy("zones")
        .count()
    )
    return (
        borders.withColumn("zcta", F.explode("zones"))
        .withColumn("neighbor_zcta", F.expr("explode(array_remove(zones, zcta))"))
        .groupBy("zcta", "neighbor_zcta")
        .agg(F.sum("count").alias("shared_vertices"))
    )


def rate_autocorrelation(rates: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Local Moran's I (Anselin, 1995): positive where a zone and its neighbors are both high or both low."""
    zones = checkpoint(
        _send_to_neighbors(_with_neighbors(rates, adjacency), "rate")
        .groupBy("zcta")
        .agg(
            F.max("rate").alias("rate"),
            F.count("sent").alias("neighbor_count"),
            F.avg("sent").alias("neighbor_rate"),
        )
        .filter("rate is not null")
    )
    mean, variance = zones.selectExpr(
        "avg(rate)", "if(min(rate) < max(rate), var_pop(rate), null)"
    ).first()
    deviations = (F.col("rate") - F.lit(mean)) * (F.col("neighbor_rate") - F.lit(mean))
    return zones.withColumn("local_i", F.try_divide(deviations, F.lit(variance)))


def smooth_zone_rates(
    rates: DataFrame, adjacency: DataFrame, weight: float = NEIGHBOR_WEIGHT
) -> DataFrame:
    """Solve ``smoothed = (1 - weight) * rate + weight * mean of the neighbors' smoothed`` for all zones at once.

    Each step is at most one shuffle. Chebyshev acceleration (Golub and Varga, 1961) needs about half as many steps
    as plain repetition, and their number is known beforehand, so no job is spent on testing for convergence.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    zones = checkpoint(
        _with_neighbors(rates, adjacency).selectExpr(
            "*", "rate as current", "rate as previous"
        )
    )
    lowest, highest, n_zones = zones.selectExpr(
        "min(rate)", "max(rate)", "count(*)"
    ).first()
    steps = ceil(log(SMOOTHING_TOLERANCE) / log(weight / (1 + sqrt(1 - weight**2))))

    momentum = 1.0
    for step in range(1, steps + 1):
        zones = _smoothing_step(
            zones.coalesce(1) if n_zones <= ZONES_PER_TASK else zones, weight, momentum
        )
        momentum = 1 / (1 - weight**2 * (0.5 if step == 1 else momentum / 4))
        if step % STEPS_PER_CHECKPOINT == 0:
            zones = checkpoint(zones)
    smoothed = F.greatest(F.least("current", F.lit(highest)), F.lit(lowest))
    return zones.select("zcta", "rate", smoothed.alias("smoothed_rate"))


def _smoothing_step(zones: DataFrame, weight: float, momentum: float) -> DataFrame:
    own_values = [F.max(name).alias(name) for name in zones.drop("zcta").columns]
    blend = F.col("rate") + weight * F.expr("coalesce(neighbor_mean - rate, 0)")
    estimate = F.col("previous") + momentum * (blend - F.col("previous"))
    return (
        _send_to_neighbors(zones, "current")
        .groupBy("zcta")
        .agg(F.avg("sent").alias("neighbor_mean"), *own_values)
        .filter("rate is not null")
        .select(
            "zcta",
            "rate",
            "neighbors",
            estimate.alias("current"),
            F.col("current").alias("previous"),
        )
    )


def _with_neighbors(rates: DataFrame, adjacency: DataFrame) -> DataFrame:
    lists = adjacency.groupBy("zcta").agg(
        F.collect_list("neighbor_zcta").alias("neighbors")
    )
    return rates.join(lists, "zcta", "left").selectExpr(
        "zcta", "rate", "coalesce(neighbors, array()) as neighbors"
    )


def _send_to_neighbors(zones: DataFrame, value: str) -> DataFrame:
    """Each zone's own row, and for each neighbor a row that is null but for that ``zcta`` and the value ``sent``."""
    own = [
        f"if(receiver = zcta, {name}, null) as {name}"
        for name in zones.drop("zcta").columns
    ]
    return zones.selectExpr(
        "*", "explode(array_append(neighbors, zcta)) as receiver"
    ).selectExpr(
        *own, f"if(receiver != zcta, {value}, null) as sent", "receiver as zcta"
    )
