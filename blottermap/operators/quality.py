"""Data quality checks on how staging and the marts handle dirty input."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.functions.dates import HISTORY_START
from blottermap.functions.measures import offense_total
from blottermap.functions.parsing import (
    parse_coordinate,
    parse_count,
    parse_hour,
    parse_month_label,
    parse_us_date,
)
from blottermap.operators.zoning import ZoneGrid, covering_zones

PROFILED_COLUMNS = {
    "offense_count": parse_count,
    "open_data_lat": parse_coordinate,
    "open_data_lon": parse_coordinate,
    "occur_date": parse_us_date,
    "report_date": parse_us_date,
    "occur_time": parse_hour,
    "report_month_year": parse_month_label,
}


def audit_parser(
    raw_df: DataFrame, columns: Sequence[str], parser: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct raw value in ``columns`` with its parsed value and row count."""
    raw_values = raw_df.unpivot([], list(columns), "column_name", "raw_value")
    return raw_values.groupBy("column_name", "raw_value").agg(
        parser(F.col("raw_value")).alias("parsed_value"),
        F.count("*").alias("row_count"),
    )


def find_unparseable_offenses(offenses: DataFrame) -> DataFrame:
    """Return raw rows with non-blank values that fail to parse, listing the affected columns in ``faulty_columns``."""
    checks = [
        F.when((F.trim(name) != "") & parser(F.col(name)).isNull(), name)
        for name, parser in PROFILED_COLUMNS.items()
    ]
    invalid_df = offenses.withColumn(
        "faulty_columns", F.concat_ws(",", *checks)
    ).filter("faulty_columns != ''")
    return invalid_df.withColumn("faulty_columns", F.split("faulty_columns", ","))


def quality_profile(offenses: DataFrame, unparseable_df: DataFrame) -> DataFrame:
    """Count missing, valid and unparseable values per load and column.

    ``unparseable_df`` is the materialized output of ``find_unparseable_offenses``, which avoids parsing values twice.
    """
    missing_counts = [
        F.expr(
            f"struct('{name}' as column_name, count(*) - count_if(trim({name}) != '') as missing_rows)"
        )
        for name in PROFILED_COLUMNS
    ]
    loads = offenses.groupBy("_loaded_at").agg(
        F.count("*").alias("rows"), F.array(*missing_counts).alias("columns")
    )
    parse_errors = unparseable_df.select(
        "_loaded_at", F.explode("faulty_columns").alias("column_name")
    )
    return (
        loads.select("_loaded_at", "rows", F.inline("columns"))
        .join(
            parse_errors.groupBy(parse_errors.columns).count(),
            parse_errors.columns,
            "left",
        )
        .withColumn("unreadable_rows", F.coalesce("count", F.lit(0)))
        .withColumn("valid_rows", F.expr("rows - missing_rows - unreadable_rows"))
        .select(*parse_errors.columns, "missing_rows", "valid_rows", "unreadable_rows")
    )


def reconcile_marts(zoned_df: DataFrame) -> DataFrame:
    """Reconcile mart totals by counting offenses by rollup membership and reason for exclusion from the map."""
    zone_status = (
        F.when(F.col("event_date").isNull(), "no_date")
        .when(
            F.col("open_data_lat").isNull() | F.col("open_data_lon").isNull(),
            "no_point",
        )
        .when(F.col("zcta").isNull(), "no_zone")
        .when(F.col("event_date") < HISTORY_START, "before_floor")
        .otherwise("shown")
    )
    return zoned_df.groupBy(
        F.col("report_month_year").isNotNull().alias("in_neighborhood_mart"),
        (
            F.col("occur_date").isNotNull()
            & parse_hour(F.col("occur_time")).isNotNull()
        ).alias("in_hourly_rollup"),
        zone_status.alias("zone_status"),
    ).agg(F.count("*").alias("row_count"), offense_total().alias("total"))


def check_zone_points(
    geometry: DataFrame, points: DataFrame, grid: ZoneGrid
) -> DataFrame:
    """For each zone in either table, report whether it covers its own label point and which zone covers that point."""
    coverage = (
        covering_zones(points, grid, "intpt_lon", "intpt_lat", output="cover")
        .groupBy("zcta")
        .agg(
            F.expr("bool_or(cover = zcta) as covers_own"),
            F.min("cover").alias("covering_zcta"),
        )
    )
    return (
        geometry.selectExpr("zcta", "true as drawn")
        .join(points, "zcta", "full")
        .join(coverage, "zcta", "left")
        .selectExpr(
            "zcta",
            "drawn is true as has_geometry",
            "intpt_lat",
            "intpt_lon",
            "case when drawn and intpt_lat is not null then covers_own is true end as inside_own",
            "covering_zcta",
        )
    )
