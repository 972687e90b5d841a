"""Hotspot detection with a space-time scan statistic.

1. A Poisson regression estimates the region's monthly rate per resident from season, weather and trend. A zone's
   *expected* total is that rate times its population. Its *usual* total also adjusts for its own long-run level.
2. Each zone with any number of its nearest neighbors forms a cluster. A cluster is an **emerging** hotspot over any
   month range that exceeds both totals, and a **persistent** one if its other months exceed the expected total.
3. All clusters centered on a zone, from the zone alone to the whole map, are scanned in one task.
4. Candidates that stay significant after a Bonferroni correction are selected greedily by score, skipping those that
   overlap a selected hotspot of the same kind.

Once offenses are aggregated, the cost depends only on the number of zones and months.
"""

from collections.abc import Iterator
from datetime import date
from math import log
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blottermap.execution import run_in_parallel
from blottermap.functions.dates import month_from_number, month_number
from blottermap.functions.measures import offense_total
from blottermap.functions.sphere import is_valid_lat_lon
from blottermap.operators import scan_statistic
from blottermap.operators.enrichment import join_nearest_vintage
from blottermap.operators.filters import filter_zone_month
from blottermap.operators.proximity import nearest_zones
from blottermap.operators.relational import union_all
from blottermap.storage.scratch import checkpoint, write_scratch_table

SIGNIFICANCE = 0.05

# Without a last report date, the study ends at the last month with at least this share of the median monthly total.
STRAY_SHARE = 0.05

TOTALS = ("observed", "expected", "usual")
CANDIDATE_SCHEMA = """kind string, center_zcta string, zone_count int, zones array<string>, first_month int, last_month int,
    observed long, expected double, usual double, score double"""
MEDIAN_SQUARED_NORMAL = NormalDist().inv_cdf(0.75) ** 2

# Pickle the scan module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(scan_statistic)


def zone_locations(labels: DataFrame, geometry: DataFrame) -> DataFrame:
    """Return one point per zone: its label point, falling back to the mean of its boundary vertices."""
    valid_labels = labels.where(is_valid_lat_lon("intpt_lat", "intpt_lon")).select(
        "zcta", "intpt_lat", "intpt_lon"
    )
    vertices = geometry.join(valid_labels, "zcta", "left_anti").selectExpr(
        "zcta", "explode(flatten(flatten(geom))) as v"
    )
    return valid_labels.union(
        vertices.groupBy("zcta").agg(F.avg(F.get("v", 1)), F.avg(F.get("v", 0)))
    )


def emerging_hotspots(
    mart: DataFrame,
    acs: DataFrame,
    weather: DataFrame,
    locations: DataFrame,
    significance: float = SIGNIFICANCE,
    last_report: date | None = None,
) -> DataFrame:
    """Detect hotspots among populated zones, ordered emerging before persistent and then by descending score.

    The study period runs through the month of ``last_report``. Months with no offenses are treated as missing data
    and excluded. A zone without a location can only be a single-zone hotspot.
    """
    spark = mart.sparkSession
    populated_acs = acs.where("population > 0")
    locations = locations.where(is_valid_lat_lon("intpt_lat", "intpt_lon"))
    zones = populated_acs.select("zcta").distinct().join(locations, "zcta", "left")
    observed = filter_zone_month(mart).groupBy(
        "zcta", month_number("month_start").alias("month")
    )
    observed, zones = run_in_parallel(
        spark, checkpoint, [observed.agg(offense_total().alias("observed")), zones]
    )
    months = _select_study_months(
        dict(observed.groupBy("month").sum("observed").collect()), last_report
    )
    n_zones = zones.count()
    series, neighbors = run_in_parallel(
        spark,
        lambda build: checkpoint(build()),
        [
            lambda: _build_zone_series(observed, populated_acs, weather, months),
            lambda: _find_nearest_zones(zones, zones, max(n_zones, 1)),
        ],
    )

    # By the Chernoff bound, the probability of reaching a log likelihood ratio of s by chance is at most exp(-s).
    dispersion = _estimate_dispersion(series)
    n_tests = max(1.0, (n_zones * len(months)) ** 2 / 2)
    candidates = checkpoint(
        _find_candidate_clusters(
            series, neighbors, months, dispersion * log(n_tests / significance)
        )
    )

    score = F.col("score") / dispersion
    hotspots = _select_disjoint_clusters(candidates).orderBy(
        "kind", F.desc("score"), "center_zcta"
    )
    return hotspots.select(
        "kind",
        "center_zcta",
        "zone_count",
        F.array_join("zones", ",").alias("zones"),
        month_from_number(F.col("first_month")).alias("first_month"),
        month_from_number(F.col("last_month")).alias("last_month"),
        *TOTALS,
        F.try_divide("observed", "expected").alias("relative_risk"),
        score.alias("score"),
        (n_tests * F.exp(-score)).alias("p_value"),
    )


def _select_study_months(
    monthly_totals: dict[int, int], last_report: date | None
) -> list[int]:
    """Return the sorted months through the last reported month. Later dates are treated as data entry errors."""
    if last_report:
        last_month = last_report.year * 12 + last_report.month - 1
    else:
        median_total = np.median(list(monthly_totals.values()) or [0])
        last_month = max(
            (
                month
                for month, total in monthly_totals.items()
                if total >= STRAY_SHARE * median_total
            ),
            default=0,
        )
    return sorted(month for month in monthly_totals if month <= last_month)


def _build_zone_series(
    observed: DataFrame, acs: DataFrame, weather: DataFrame, months: list[int]
) -> DataFrame:
    """Return one row per zone, with an array of monthly values for each of ``TOTALS``."""
    month_spine = (
        acs.select("zcta")
        .distinct()
        .withColumn("month", F.explode(F.lit(months).cast("array<int>")))
    )
    zone_months = checkpoint(
        join_nearest_vintage(month_spine, acs, year=F.floor(F.col("month") / 12))
        .join(observed, ["zcta", "month"], "left")
        .selectExpr("zcta", "month", "population", "coalesce(observed, 0) as observed")
    )
    rates = F.lit(_estimate_regional_rates(zone_months, weather)).cast("array<double>")
    sorted_months = F.sort_array(
        F.collect_list(F.struct("month", "population", "observed"))
    )
    level_expr = (
        "try_divide(total, aggregate(expected, 0D, (so_far, each) -> so_far + each))"
    )
    return (
        zone_months.groupBy("zcta")
        .agg(sorted_months.alias("m"), F.sum("observed").alias("total"))
        .select(
            "zcta",
            "total",
            "m.observed",
            F.zip_with("m.population", rates, lambda a, b: a * b).alias("expected"),
        )
        .withColumn("level", F.expr(f"coalesce({level_expr}, 0)"))
        .selectExpr(
            "zcta",
            "observed",
            "expected",
            "transform(expected, each -> each * level) as usual",
            "level",
        )
    )


def _estimate_regional_rates(zone_months: DataFrame, weather: DataFrame) -> list[float]:
    """Estimate each month's expected rate per resident, collecting one row per month to the driver.

    Months without weather data use their observed regional rate, as do the last two, which may be incomplete.
    """
    monthly_weather = weather.groupBy(month_number("obs_date").alias("month")).agg(
        F.avg("temp_max_c"), F.avg("precip_mm")
    )
    days = F.day(F.last_day(month_from_number(F.col("month"))))
    rows = (
        zone_months.groupBy("month")
        .agg(F.sum("observed"), F.sum("population"), days)
        .join(monthly_weather, "month", "left")
    )
    month, observed, population, days, high_c, daily_mm = (
        np.array(sorted(rows.collect()), float).reshape(-1, 6).T
    )
    angle = month * 2 * np.pi / 12
    features = np.column_stack(
        [
            np.sin(angle),
            np.cos(angle),
            high_c,
            daily_mm,
            month - month[:1],
            np.ones_like(month),
        ]
    )
    fit_mask = np.isfinite(features).all(axis=1) & (month < month.max(initial=0) - 1)
    fitted = observed.copy()
    fitted[fit_mask] = _fit_poisson(
        features[fit_mask], observed[fit_mask], (population * days)[fit_mask]
    )
    return (fitted / population).tolist()


def _fit_poisson(
    features: np.ndarray, counts: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Fit a Poisson regression by iteratively reweighted least squares and return the fitted counts."""
    fitted = counts + 0.5
    for _ in range(25):
        working_response = np.log(fitted / exposure) + counts / fitted - 1
        weight = np.sqrt(fitted)
        coefficients = np.linalg.lstsq(
            features * weight[:, None], working_response * weight
        )[0]
        fitted = np.maximum(exposure * np.exp(features @ coefficients), 1e-12)
    return fitted


def _estimate_dispersion(series: DataFrame) -> float:
    """Estimate the Poisson overdispersion caused by clustered offenses, using the median to be robust to hotspots."""
    zone_months = series.selectExpr("inline(arrays_zip(observed, usual))").where(
        "usual >= 5"
    )
    median_sq_residual = (
        zone_months.selectExpr(
            "percentile_approx(pow(observed - usual, 2) / usual, 0.5)"
        ).first()[0]
        or 0.0
    )
    return max(1.0, median_sq_residual / MEDIAN_SQUARED_NORMAL)


def _find_nearest_zones(
    centers: DataFrame, zones: DataFrame, n_neighbors: int
) -> DataFrame:
    """Pair each center with itself and its nearest zones, with the distance rank in ``place``."""
    has_location = "intpt_lat is not null"
    nearest = nearest_zones(
        centers.where(has_location),
        zones.where(has_location),
        "intpt_lat",
        "intpt_lon",
        k=n_neighbors,
    )
    return union_all([nearest, centers.where(f"not {has_location}")]).selectExpr(
        "zcta as center_zcta",
        "posexplode(array_union(array(zcta), coalesce(nearest.zcta, array()))) as (place, zcta)",
    )


def _find_candidate_clusters(
    series: DataFrame, neighbors: DataFrame, months: list[int], min_score: float
) -> DataFrame:
    """Return the significant clusters around each center."""
    schema = to_arrow_schema(StructType.fromDDL(CANDIDATE_SCHEMA))

    def scan_center(center: str, members: pa.StructArray) -> Iterator[dict]:
        flattened = {name: members.field(name).flatten() for name in TOTALS}
        totals = {
            name: by_zone.to_numpy().reshape(-1, len(months)).cumsum(0, float)
            for name, by_zone in flattened.items()
        }
        for kind, size, first, last, score in scan_statistic.scan(
            *totals.values(), min_score
        ):
            zones = sorted(members.field("zcta")[:size].to_pylist())
            sums = {
                name: values[size - 1, first : last + 1].sum()
                for name, values in totals.items()
            }
            cluster = {
                "kind": kind,
                "center_zcta": center,
                "zone_count": size,
                "zones": zones,
            }
            yield cluster | sums | {
                "first_month": months[first],
                "last_month": months[last],
                "score": score,
            }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centers = zip(batch["center_zcta"].to_pylist(), batch["members"])
            rows = [
                row
                for center, members in centers
                for row in scan_center(center, members.values)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    members = F.sort_array(F.collect_list(F.struct("place", "zcta", *TOTALS))).alias(
        "members"
    )
    n_partitions = series.sparkSession.sparkContext.defaultParallelism
    members_by_center = (
        neighbors.join(series, "zcta")
        .repartition(n_partitions, "center_zcta")
        .groupBy("center_zcta")
        .agg(members)
    )
    return members_by_center.mapInArrow(scan_batches, CANDIDATE_SCHEMA)


def _select_disjoint_clusters(candidates: DataFrame) -> DataFrame:
    """Select clusters greedily by score. Each round keeps those ranked first in all their cells and drops overlaps."""
    cell_key = ["kind", "zcta", "month"]
    months_expr = "explode(sequence(first_month, if(kind = 'emerging', last_month, first_month))) as month"
    ranked = candidates.withColumn(
        "rank", F.expr("struct(-score as weakness, center_zcta, kind, first_month)")
    )
    cells = ranked.selectExpr("*", "explode(zones) as zcta").selectExpr(
        "rank", "kind", "zcta", months_expr
    )
    selected = [ranked.select("rank").limit(0)]
    while not cells.isEmpty():
        with_best_rank = cells.join(
            cells.groupBy(cell_key).agg(F.min("rank").alias("best")), cell_key
        )
        top_ranked = (
            with_best_rank.groupBy("rank")
            .agg(F.expr("every(rank = best) as wins"))
            .where("wins")
        )
        selected.append(write_scratch_table(top_ranked.select("rank"), "hotspots"))
        covered_cells = cells.join(selected[-1], "rank", "left_semi").select(cell_key)
        resolved = (
            cells.join(covered_cells, cell_key, "left_semi").select("rank").distinct()
        )
        cells = write_scratch_table(
            cells.join(resolved, "rank", "left_anti"), "hotspot-cells"
        )
    return ranked.join(union_all(selected), "rank", "left_semi").drop("rank")
