"""Serve dashboard queries from materialized warehouse tables, without reading raw offenses or rebuilding anything."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from blottermap.execution import run_in_parallel
from blottermap.operators import seasons, trends, zone_stats
from blottermap.operators.filters import NO_FILTERS, Filters
from blottermap.plans.models import BuiltModels
from blottermap.storage.scratch import checkpoint
from blottermap.storage.warehouse import Warehouse


class _RequestContext:
    """A request's filters and the lazily loaded tables shared by its queries."""

    def __init__(self, warehouse: Warehouse, filters: Filters):
        self.built = BuiltModels(warehouse)
        self.filters = filters

    @cached_property
    def neighborhoods(self) -> DataFrame:
        return self.built.neighborhood_mart()

    @cached_property
    def zones(self) -> DataFrame:
        return self.built.zone_mart()

    @cached_property
    def series(self) -> DataFrame:
        return seasons.dashboard_series(self.zones, self.filters)


DASHBOARD_QUERIES: dict[str, Callable[[_RequestContext], DataFrame]] = {
    "geo_features": lambda ctx: zone_stats.geo_features(
        ctx.zones, ctx.built.mapped_geometry(), ctx.filters
    ),
    "demographics": lambda ctx: zone_stats.demographics(ctx.zones, ctx.filters),
    "heatmap": lambda ctx: seasons.heatmap(ctx.zones, ctx.filters),
    "precip_by_category": lambda ctx: seasons.precip_by_category(
        ctx.zones, ctx.filters
    ),
    "filter_options": lambda ctx: trends.filter_options(ctx.neighborhoods),
    "trend": lambda ctx: trends.trend(ctx.neighborhoods, ctx.filters),
    "by_category": lambda ctx: trends.by_category(ctx.neighborhoods, ctx.filters),
    "category_by_year": lambda ctx: trends.category_by_year(
        ctx.neighborhoods, ctx.filters
    ),
    "top_neighborhoods": lambda ctx: trends.top_neighborhoods(
        ctx.neighborhoods, ctx.filters
    ),
    "mart_summary": lambda ctx: trends.mart_summary(ctx.neighborhoods),
    "by_hour": lambda ctx: trends.by_hour(ctx.built.hourly_rollup(), ctx.filters),
    "freshness": lambda ctx: ctx.built.freshness(),
    "weather_monthly": lambda ctx: seasons.weather_monthly(ctx.series),
    "seasonality": lambda ctx: seasons.seasonality(ctx.series),
    "correlation_points": lambda ctx: seasons.correlation_points(ctx.series),
    "correlation": lambda ctx: seasons.correlation(ctx.series).drop("months"),
    "precip_points": lambda ctx: seasons.precip_points(ctx.series),
    "precip_buckets": lambda ctx: seasons.precip_buckets(ctx.series),
    "precip_correlation": lambda ctx: seasons.precip_correlation(ctx.series),
}


def run_dashboard_query(
    warehouse: Warehouse, name: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Run one of ``DASHBOARD_QUERIES``, reading only the selected months. Raises ``MartsNotBuiltError`` without marts."""
    return DASHBOARD_QUERIES[name](_RequestContext(warehouse, filters))


def run_all_dashboard_queries(
    warehouse: Warehouse, filters: Filters = NO_FILTERS
) -> dict[str, DataFrame]:
    """Run all ``DASHBOARD_QUERIES``, computing the monthly series shared by the weather charts only once."""
    ctx = _RequestContext(warehouse, filters)
    ctx.series = checkpoint(ctx.series)
    return dict(
        zip(
            DASHBOARD_QUERIES,
            run_in_parallel(
                warehouse.spark, lambda query: query(ctx), DASHBOARD_QUERIES.values()
            ),
        )
    )
