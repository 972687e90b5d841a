"""Sketches and samples for queries that would otherwise shuffle every case or address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blottermap.functions.parsing import clean_text, parse_month_label
from blottermap.operators.relational import drop_null_rows
from blottermap.operators.zoning import ZoneGrid, assign_zones
from blottermap.storage.scratch import checkpoint

# 2**14 registers give a standard error of about 0.8%. Small groups are stored sparsely and counted almost exactly.
SKETCH_BITS = 14

FREQUENT_ONE_IN = 1_000
BUCKETS_PER_FREQUENT_ADDRESS = 16

SAMPLE_SIZE = 100
SAMPLED_COLUMNS = (
    "case_number",
    "offense_category",
    "offense_count",
    "report_date",
    "open_data_lat",
    "open_data_lon",
)


def approx_distinct_cases(staged: DataFrame) -> DataFrame:
    """Estimate distinct cases per neighborhood and report month, and their rollups, by merging HyperLogLog sketches."""
    sketches = (
        staged.dropna(subset=["case_number", "neighborhood"])
        .groupBy("neighborhood", "report_month_year")
        .agg(F.hll_sketch_agg("case_number", SKETCH_BITS).alias("sketch"))
    )
    monthly_sketches = sketches.withColumn(
        "report_month", parse_month_label(F.col("report_month_year"))
    )
    grain = F.get(
        F.lit(["both", "neighborhood", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        drop_null_rows(monthly_sketches, "report_month")
        .cube("neighborhood", "report_month")
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_cases"),
        )
        .select("grain", "neighborhood", "report_month", "approx_cases")
    )


def frequent_addresses(offenses: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Return the addresses with a frequency of at least ``1 / one_in``, with their exact row counts.

    A first pass counts a fixed number of hash buckets (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    A frequent address implies a frequent bucket, so the second pass prunes the others and most of the long tail.
    """
    addresses = offenses.select(clean_text(F.col("address")).alias("address")).dropna()
    bucket = F.pmod(F.hash("address"), F.lit(BUCKETS_PER_FREQUENT_ADDRESS * one_in))
    bucket_counts = checkpoint(addresses.groupBy(bucket.alias("bucket")).count())
    min_count = (bucket_counts.select(F.sum("count")).first()[0] or 0) / one_in
    candidates = addresses.filter(
        bucket.isin(
            [
                row.bucket
                for row in bucket_counts.filter(F.col("count") >= min_count).collect()
            ]
        )
    )
    return (
        candidates.groupBy("address")
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") >= min_count)
    )


def zone_sizes(staged: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Return each zone's row count as ``zone_rows``, looking up each distinct point once."""
    points = staged.groupBy("open_data_lon", "open_data_lat").count()
    return (
        assign_zones(points, grid)
        .groupBy("zcta")
        .agg(F.sum("count").alias("zone_rows"))
    )


def sample_map_points(
    zoned: DataFrame, zone_counts: DataFrame, k: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``k`` rows per zone, uniformly without replacement, with weights that sum to ``zone_sizes``.

    The sample is each zone's ``k`` lowest random draws. Only draws below a threshold are shuffled (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", 2013): a few hundred rows regardless of zone size.
    """
    # By the Chernoff bound, the probability that fewer than k draws fall below this threshold is under 1e-50 for any k.
    threshold = (4 * k + 128) / F.col("zone_rows")
    # Zone codes have five digits, so the counts table is always small enough to broadcast.
    return (
        zoned.join(F.broadcast(zone_counts), "zcta")
        .select("zcta", *SAMPLED_COLUMNS, "zone_rows", F.rand(seed).alias("draw"))
        .filter(F.col("draw") < threshold)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("zcta").orderBy("draw"))
        )
        .filter(F.col("place") <= k)
        .selectExpr(
            "zcta",
            *SAMPLED_COLUMNS,
            f"zone_rows / least(zone_rows, {k}) as sample_weight",
        )
    )
