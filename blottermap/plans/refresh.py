"""The scheduled refresh pipeline: ingest offenses, ingest dimensions, then build marts."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from blottermap.plans.dimension_ingest import DimensionLoadResult, ingest_dimensions
from blottermap.plans.mart_build import MONTHLY_MARTS, build_marts
from blottermap.plans.offense_ingest import ingest_offenses
from blottermap.plans.offense_runs import OffenseLoadResult
from blottermap.sources.checks import read_required_download
from blottermap.sources.region import REGION_STATES
from blottermap.sources.tables import TableSource
from blottermap.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Per-stage results of a completed refresh."""

    offenses: OffenseLoadResult
    dimensions: DimensionLoadResult
    built: list[str]


def refresh(
    warehouse: Warehouse,
    downloads: TableSource,
    years: Collection[str] | None = None,
    full_refresh: bool = False,
    states: Sequence[str] = REGION_STATES,
    marts: Sequence[Table] = MONTHLY_MARTS,
) -> RefreshResult:
    """Run the three stages in order, stopping at the first failure and re-raising its error.

    Each stage is a single commit, so readers see only completed stages. It is safe to rerun after a failure.
    """
    with _log_stage("offense ingest"):
        offenses = ingest_offenses(
            warehouse,
            read_required_download(downloads, "offense_files"),
            years,
            full_refresh,
        )
    with _log_stage("dimension ingest"):
        dimensions = ingest_dimensions(warehouse, downloads, full_refresh, states)
    with _log_stage("mart build"):
        build_marts(warehouse, marts)
    return RefreshResult(offenses, dimensions, [table.name for table in marts])


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error("The refresh stopped in the %s: %s", name, error)
        raise
    log.info("Finished the %s", name)
