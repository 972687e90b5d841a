"""The model layers, from raw tables to marts, as lazy DataFrames."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blottermap.execution import estimate_input_bytes, repartition_if_small
from blottermap.operators import enrichment, marts, staging, trends
from blottermap.operators.relational import with_pushdown_barrier
from blottermap.operators.zoning import ZoneGrid, assign_zones, build_zone_grid
from blottermap.plans import layout
from blottermap.plans.layout import GRID_BORDERS, GRID_INTERIORS, GRID_MARKER
from blottermap.sources.tables import ParquetTableSource, TableSource
from blottermap.storage.files import HadoopDirectory
from blottermap.storage.warehouse import COMMIT_LOG_DIR, Table, Warehouse

# Approximate size of a raw offense row in Parquet. Only used to tune the zone grid.
BYTES_PER_OFFENSE = 20


class MartsNotBuiltError(LookupError):
    """Raised when a query needs a mart that has not been built in the warehouse."""


class Models:
    """Staging, intermediate and mart models over one set of raw tables. Tables are read on demand."""

    def __init__(self, tables: TableSource):
        self.tables = tables

    @staticmethod
    def from_folder(spark: SparkSession, data_dir: str) -> "Models":
        """Create models from a raw table directory or a warehouse. Warehouse marts are read rather than recomputed."""
        if HadoopDirectory(spark, data_dir).exists(COMMIT_LOG_DIR):
            return BuiltModels(Warehouse(spark, data_dir))
        return Models(ParquetTableSource(spark, data_dir))

    @cached_property
    def raw_offenses(self) -> DataFrame:
        return self.tables.read("offenses")

    @cached_property
    def offenses(self) -> DataFrame:
        return staging.stage_offenses(self.raw_offenses)

    @cached_property
    def acs(self) -> DataFrame:
        return staging.stage_acs(self.tables.read("acs_zcta"))

    @cached_property
    def weather(self) -> DataFrame:
        return staging.stage_weather(self.tables.read("weather_daily"))

    @cached_property
    def geometry(self) -> DataFrame:
        return staging.stage_zone_geometry(self.tables.read("zcta_geometry"))

    @cached_property
    def zone_points(self) -> DataFrame:
        return staging.stage_zone_points(self.tables.read("zcta_reference"))

    @cached_property
    def monthly_weather(self) -> DataFrame:
        return enrichment.agg_weather_monthly(self.weather)

    @cached_property
    def zone_grid(self) -> ZoneGrid:
        if isinstance(self.tables, Warehouse) and GRID_MARKER in self.tables.marks:
            lookup_dfs = (
                self.tables.read(table.name) for table in (GRID_INTERIORS, GRID_BORDERS)
            )
            return ZoneGrid(*lookup_dfs, **self.tables.marks[GRID_MARKER])
        return self.grid_for(self.geometry)

    @cached_property
    def zoned_offenses(self) -> DataFrame:
        return self.locate(self.raw_offenses)

    def locate(
        self, raw_offenses_df: DataFrame, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Stage the given raw offenses and assign each to its zone."""
        staged_df = staging.stage_offenses(repartition_if_small(raw_offenses_df), keep)
        # Stop predicate pushdown here, so month filters run after date parsing but before the spatial join.
        return assign_zones(
            with_pushdown_barrier(staged_df, "event_date"), self.zone_grid
        )

    def grid_for(self, zones_df: DataFrame) -> ZoneGrid:
        """Build a zone grid for the given boundaries, tuned to the estimated offense count."""
        return build_zone_grid(
            zones_df,
            expected_points=estimate_input_bytes(self.raw_offenses)
            // BYTES_PER_OFFENSE,
        )

    def offenses_with_weather(self) -> DataFrame:
        return enrichment.join_daily_weather(self.zoned_offenses, self.weather)

    def neighborhood_mart(self, by: Sequence[str] = marts.MART_DIMENSIONS) -> DataFrame:
        return marts.neighborhood_mart(self.offenses, by)

    def hourly_rollup(self, by: Sequence[str] = marts.HOURLY_DIMENSIONS) -> DataFrame:
        return marts.hourly_rollup(self.offenses, by)

    def zone_totals(self, by: Sequence[str] = marts.MART_DIMENSIONS) -> DataFrame:
        return marts.zone_totals(self.zoned_offenses, by)

    def zone_totals_with_census(
        self, by: Sequence[str] = marts.MART_DIMENSIONS
    ) -> DataFrame:
        return enrichment.join_nearest_vintage(self.zone_totals(by), self.acs)

    def zone_totals_with_weather(self) -> DataFrame:
        """Join monthly weather to zone totals at the full mart grain, as the dashboard's precipitation metric needs."""
        return enrichment.join_monthly_weather(self.zone_totals(), self.monthly_weather)

    def zone_mart(self) -> DataFrame:
        return marts.zone_mart(self.zone_totals(), self.acs, self.monthly_weather)

    def freshness(self) -> DataFrame:
        return trends.freshness(self.raw_offenses)

    def mapped_geometry(self) -> DataFrame:
        """Return the boundaries used to assign offenses to zones in the zone mart."""
        return self.geometry

    def register_views(self) -> list[str]:
        """Register the staging and intermediate models as temp views and return the view names."""
        views = {
            "stg_offenses": self.offenses,
            "stg_acs": self.acs,
            "stg_weather": self.weather,
            "stg_zone_geometry": self.geometry,
            "stg_zone_points": self.zone_points,
            "zoned_offenses": self.zoned_offenses,
            "offenses_with_weather": self.offenses_with_weather(),
            "monthly_weather": self.monthly_weather,
            "hourly_rollup": self.hourly_rollup(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)


class BuiltModels(Models):
    """Warehouse-backed models that read the last materialized marts without scanning the offense table."""

    tables: Warehouse

    def neighborhood_mart(self, by: Sequence[str] = marts.MART_DIMENSIONS) -> DataFrame:
        return self._rolled_up(
            layout.NEIGHBORHOOD_MART, set(marts.MART_DIMENSIONS) - set(by)
        )

    def hourly_rollup(self, by: Sequence[str] = marts.HOURLY_DIMENSIONS) -> DataFrame:
        return self._rolled_up(
            layout.HOURLY_ROLLUP, set(marts.HOURLY_DIMENSIONS) - set(by)
        )

    def zone_totals(self, by: Sequence[str] = marts.MART_DIMENSIONS) -> DataFrame:
        unused_cols = (*enrichment.CENSUS_COLUMNS, *enrichment.MONTHLY_WEATHER_COLUMNS)
        return self._rolled_up(
            layout.ZONE_MART, set(marts.MART_DIMENSIONS) - set(by), unused_cols
        )

    def zone_totals_with_census(
        self, by: Sequence[str] = marts.MART_DIMENSIONS
    ) -> DataFrame:
        return self._rolled_up(
            layout.ZONE_MART,
            set(marts.MART_DIMENSIONS) - set(by),
            enrichment.MONTHLY_WEATHER_COLUMNS,
        )

    def zone_totals_with_weather(self) -> DataFrame:
        return self.zone_mart().drop(*enrichment.CENSUS_COLUMNS)

    def zone_mart(self) -> DataFrame:
        return self._built(layout.ZONE_MART)

    def freshness(self) -> DataFrame:
        return self._built(layout.FRESHNESS)

    def mapped_geometry(self) -> DataFrame:
        return self._built(layout.MAPPED_GEOMETRY)

    def _built(self, table: Table) -> DataFrame:
        if not self.tables.stores(table.name):
            raise MartsNotBuiltError(
                f"{table.name} has not been built in {self.tables.folder.path}; run build-marts first"
            )
        return self.tables.read(table.name)

    def _rolled_up(
        self,
        table: Table,
        dropped_dimensions: set[str],
        unused_cols: Sequence[str] = (),
    ) -> DataFrame:
        df = self._built(table).drop(*dropped_dimensions, *unused_cols)
        if not dropped_dimensions:
            return df
        measure_cols = [
            name for name in ("offense_count", "offense_rows") if name in df.columns
        ]
        return df.groupBy(df.drop(*measure_cols).columns).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
