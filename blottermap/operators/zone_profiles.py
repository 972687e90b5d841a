"""K-means clustering of zones by their offense category shares, weighted by each zone's total.

Categories are free text, so profile dimensionality is unbounded. MLlib first clusters on the shares of the top
categories, which is fast and nearly always gives the final assignments. Lloyd's algorithm then runs on the full
profiles in long format until no assignment changes and no cluster is empty.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.measures import offense_total
from blottermap.operators.filters import filter_zone_month
from blottermap.storage.scratch import checkpoint

NUM_CLUSTERS = 5
INITIAL_CATEGORIES = 128
MAX_ITERATIONS = 1_000

# Squared distances are differences of sums near 1, so digits beyond this precision are floating-point noise.
SQUARED_DISTANCE_DECIMALS = 14
PROFILE_TOLERANCE = 1e-6


def cluster_zone_profiles(
    mart: DataFrame, k: int = NUM_CLUSTERS, start_categories: int = INITIAL_CATEGORIES
) -> DataFrame:
    """Return each zone's ``cluster_no`` and the ``distance`` to its centroid.

    If there are at most ``k`` distinct profiles, each gets its own cluster.
    """
    totals = (
        filter_zone_month(mart)
        .groupBy("zcta", "offense_category")
        .agg(offense_total().alias("amount"))
    )
    counts = checkpoint(totals.filter("offense_category is not null and amount > 0"))
    assignments = _initialize_clusters(counts, k, start_categories)
    for _ in range(MAX_ITERATIONS):
        nearest_df = checkpoint(_assign_nearest_centroids(counts, assignments))
        n_reassigned, used_ids, farthest_zcta = nearest_df.selectExpr(
            "count_if(nearest != cluster_no)",
            "collect_set(nearest)",
            f"max_by(zcta, distance) filter (where distance > {PROFILE_TOLERANCE})",
        ).first()
        assignments = nearest_df.selectExpr(
            "zcta", "total", "nearest as cluster_no", "distance"
        )
        if n_reassigned:
            continue
        if len(used_ids) == k or farthest_zcta is None:
            return assignments.replace(
                {old: new for new, old in enumerate(sorted(used_ids))},
                subset="cluster_no",
            )
        # Reseed an empty cluster with the zone farthest from its centroid.
        reseeded_id = F.when(
            F.col("zcta") == farthest_zcta, min(set(range(k)) - set(used_ids))
        )
        assignments = assignments.withColumn(
            "cluster_no", F.coalesce(reseeded_id, "cluster_no")
        )
    raise ArithmeticError(f"The clusters did not settle in {MAX_ITERATIONS} passes")


def _initialize_clusters(counts: DataFrame, k: int, top_n: int) -> DataFrame:
    """Return each zone's ``total`` and initial ``cluster_no`` from k-means on the ``top_n`` largest categories."""
    totals = counts.groupBy("offense_category").agg(F.sum("amount").alias("size"))
    top_categories = [
        row.offense_category
        for row in totals.orderBy(F.desc("size"), "offense_category").take(top_n)
    ]
    zone_total = F.sum("amount")
    if not top_categories:
        return counts.groupBy("zcta").agg(
            zone_total.alias("total"), F.lit(0).alias("cluster_no")
        )
    map_entry = F.when(
        F.col("offense_category").isin(top_categories),
        F.struct("offense_category", "amount"),
    )
    shares = F.transform(
        F.lit(top_categories),
        lambda key: F.zeroifnull(F.try_element_at("mix", key)) / F.col("total"),
    )
    profiles = checkpoint(
        counts.groupBy("zcta")
        .agg(
            zone_total.alias("total"),
            F.map_from_entries(F.collect_list(map_entry)).alias("mix"),
        )
        .select("zcta", "total", array_to_vector(shares).alias("features"))
    )
    kmeans = KMeans(
        k=k,
        seed=0,
        weightCol="total",
        predictionCol="cluster_no",
        tol=1e-12,
        maxIter=MAX_ITERATIONS,
    )
    return kmeans.fit(profiles).transform(profiles).drop("features")


def _assign_nearest_centroids(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Recompute the centroids, then add each zone's ``nearest`` cluster ID and the ``distance`` to that centroid."""
    weights = dict(assignments.groupBy("cluster_no").sum("total").collect()) or {0: 1}
    joined_df = counts.join(assignments.select("zcta", "total", "cluster_no"), "zcta")
    means = [
        F.expr(f"sum(if(cluster_no = {j}, amount, 0)) / {weight} as centre_{j}")
        for j, weight in weights.items()
    ]
    centroids = checkpoint(joined_df.groupBy("offense_category").agg(*means))
    sq_norms = centroids.selectExpr(
        *(f"sum(centre_{j} * centre_{j})" for j in weights)
    ).first()

    # |profile - centroid|^2 = |centroid|^2 + sum(share * (share - 2 * centroid)) over the categories present in a zone.
    sq_dists = [
        F.round(
            F.lit(sq_norm)
            + F.expr(f"sum(amount / total * (amount / total - 2 * centre_{j}))"),
            SQUARED_DISTANCE_DECIMALS,
        )
        for j, sq_norm in zip(weights, sq_norms)
    ]
    candidates = [
        F.struct(sq_dist.alias("square"), F.lit(j).alias("nearest"))
        for j, sq_dist in zip(weights, sq_dists)
    ]
    return (
        joined_df.join(centroids, "offense_category")
        .groupBy("zcta", "total", "cluster_no")
        .agg(F.array_min(F.array(*candidates)).alias("best"))
        .selectExpr(
            "zcta",
            "total",
            "cluster_no",
            "best.nearest",
            "sqrt(abs(best.square)) as distance",
        )
    )
