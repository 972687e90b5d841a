"""Queries for each model layer, from the staging tables to the materialized marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.functions.measures import offense_total
from blottermap.plans import mart_build
from blottermap.plans.layout import NEIGHBORHOOD_MART, ZONE_MART
from blottermap.plans.models import Models
from blottermap.queries.workspace import open_warehouse


def stg_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offense rows, cleaned and typed."""
    return Models.from_folder(spark, data_dir).offenses.drop("event_date")


def stg_acs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return census measures per zone and vintage, including the poverty rate."""
    return Models.from_folder(spark, data_dir).acs


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily weather observations."""
    return Models.from_folder(spark, data_dir).weather


def stg_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable zone boundaries."""
    return Models.from_folder(spark, data_dir).geometry


def stg_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable zone label points."""
    return Models.from_folder(spark, data_dir).zone_points


def join_point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each offense to the zone that covers its location."""
    return Models.from_folder(spark, data_dir).zoned_offenses.drop(
        "occur_time", "event_date"
    )


def join_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each offense with its zone and that day's weather."""
    return (
        Models.from_folder(spark, data_dir)
        .offenses_with_weather()
        .drop("occur_time", "event_date")
    )


def join_nearest_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone's monthly total to the census vintage nearest to that month's year."""
    return Models.from_folder(spark, data_dir).zone_totals_with_census(by=())


def join_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the zone mart totals to the monthly weather."""
    return Models.from_folder(spark, data_dir).zone_totals_with_weather()


def agg_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily high temperature and total precipitation per month."""
    return Models.from_folder(spark, data_dir).monthly_weather


def agg_offense_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offense totals by hour, category, neighborhood, report label and month of occurrence."""
    return Models.from_folder(spark, data_dir).hourly_rollup()


def mart_neighborhood(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the neighborhood mart and return it."""
    warehouse = open_warehouse(spark, data_dir, root)
    mart_build.build_marts(warehouse, [NEIGHBORHOOD_MART])
    return warehouse.read(NEIGHBORHOOD_MART.name)


def mart_zone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the zone mart and return it."""
    warehouse = open_warehouse(spark, data_dir, root)
    mart_build.build_marts(warehouse, [ZONE_MART])
    return warehouse.read(ZONE_MART.name).drop("offense_rows")


def build_marts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write both marts, register their upstream layers as views, and return a summary per mart and month."""
    warehouse = open_warehouse(spark, data_dir, root)
    mart_build.build_marts(warehouse).register_views()
    neighborhoods, zones = (
        warehouse.read(mart.name).withColumn("mart", F.lit(mart.name))
        for mart in (NEIGHBORHOOD_MART, ZONE_MART)
    )
    return (
        zones.unionByName(
            neighborhoods.withColumnRenamed("report_month", "month_start"),
            allowMissingColumns=True,
        )
        .groupBy("mart", "month_start")
        .agg(
            F.count("*").alias("mart_rows"),
            offense_total().alias("total"),
            F.count("acs_year").alias("rows_with_survey"),
            F.count(F.coalesce("month_avg_high_temp_c", "month_total_precip_mm")).alias(
                "rows_with_weather"
            ),
        )
    )
