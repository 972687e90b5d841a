"""Incremental load tracking for offense files: find pending runs, validate them and log the outcome.

Files with the same ``run_at`` form one download run, identified by that timestamp in microseconds. A run is rejected
entirely if it has an invalid file or is missing a requested year. A job commits its rows together with a per-year
watermark (the latest loaded run) and an audit log of every run and file. This makes restarts idempotent, prevents
late-arriving older runs from overwriting data, and detects files added to an already loaded run.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.schemas import RAW_TABLES
from blottermap.sources.checks import DownloadValidationError
from blottermap.sources.offense_csv import (
    FILE_KEY,
    validate_offense_files,
    parse_offense_records,
    load_file_bodies,
)
from blottermap.storage.scratch import checkpoint
from blottermap.storage.warehouse import Change, Table, Warehouse

MIN_RUN_TIME = -(2**63)
MAX_REPORTED_BAD_FILES = 10
LATE_FILE_REASON = "it landed after its run was loaded"
CHANGED_FILE_REASON = "it changed after it was loaded"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunValidation:
    """Validation result for one download run."""

    at: int
    years: set[str]
    missing_years: list[str]
    bad_files: int
    record_count: int

    @property
    def is_sound(self) -> bool:
        return not self.missing_years and not self.bad_files

    @property
    def instant(self) -> datetime:
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=self.at)


class ValidatedRuns:
    """Download runs with every file validated. Collects one row per run to the driver, regardless of file count.

    Files outside the requested ``years`` are ignored. ``rejection_reasons`` maps names of files to reject to a reason.
    """

    def __init__(
        self,
        files: DataFrame,
        years: Collection[str] = (),
        rejection_reasons: Mapping[str, str] | None = None,
    ):
        self._parts = load_file_bodies(
            files.filter(F.col("file_year").isin(list(years))) if years else files
        )
        reason = F.coalesce(
            "reason", _lookup_value(F.col("file_name"), rejection_reasons or {})
        )
        self.files = checkpoint(
            validate_offense_files(self._parts).withColumn("reason", reason)
        )
        run_stats = self.files.groupBy(_run().alias("run")).agg(
            F.collect_set("file_year").alias("years"),
            F.count("reason").alias("bad_files"),
            F.sum("record_count").alias("records"),
            F.sum("body_bytes").alias("body_bytes"),
            F.max("largest_body").alias("largest_body"),
        )
        if years:
            run_stats = (
                files.select(_run().alias("run"))
                .distinct()
                .join(run_stats, "run", "left")
            )
        rows = sorted(run_stats.fillna(0).collect())
        self.all = [
            RunValidation(
                row.run,
                run_years,
                sorted(set(years) - run_years),
                row.bad_files,
                row.records,
            )
            for row in rows
            for run_years in [set(row.years or ())]
        ]
        self.sound = [run for run in self.all if run.is_sound]
        self.newest_by_year = {year: run.at for run in self.sound for year in run.years}
        self._sizes = max((row.largest_body for row in rows), default=0), sum(
            row.body_bytes for row in rows
        )

    def records(self, file_filter: Column) -> DataFrame:
        """Parse the files of valid runs that match ``file_filter`` into the offense table schema."""
        parts = _filter_by_runs(self._parts, [run.at for run in self.sound]).filter(
            file_filter
        )
        return parse_offense_records(parts, *self._sizes).select(
            RAW_TABLES["offenses"].names
        )

    def newest_records(self) -> DataFrame:
        """Return each year's records from the latest valid run containing that year."""
        return self.records(
            _run() == lookup_run_for_year(F.col("file_year"), self.newest_by_year)
        )

    def describe_faults(self, run: RunValidation) -> str:
        bad_files = (
            _filter_by_runs(self.files, [run.at])
            .filter("reason is not null")
            .orderBy("file_name")
            .take(MAX_REPORTED_BAD_FILES)
        )
        errors = [f"no file for {year}" for year in run.missing_years] + [
            f"{f.file_name}: {f.reason}" for f in bad_files
        ]
        suffix = (
            f"; and {run.bad_files - len(bad_files)} more"
            if run.bad_files > len(bad_files)
            else ""
        )
        return f"Rejected the offense run of {run.instant:%Y-%m-%d %H:%M:%S} ({'; '.join(errors)}{suffix})"


@dataclass(frozen=True)
class Journal:
    """A job's watermark key, audit log tables and policy for out-of-order downloads.

    Files added to an already loaded run are rejected unless ``takes_late_files`` is set. Modified files are always
    rejected. With ``in_time_order``, a single watermark applies across all years and any older run is skipped.
    """

    name: str
    takes_late_files: bool = False
    in_time_order: bool = False

    @property
    def mark(self) -> str:
        return f"{self.name}_runs"

    @property
    def run_log(self) -> Table:
        return Table(f"{self.name}_run_log")

    @property
    def file_log(self) -> Table:
        return Table(f"{self.name}_file_log")


@dataclass(frozen=True)
class OffenseLoadResult:
    """Summary of a load. See the audit logs of its ``Journal`` for details."""

    years: list[str]
    loaded_runs: int
    rejected_runs: int


class PendingLoad:
    """The runs to process in one job invocation. ``full_refresh`` ignores the stored watermarks."""

    def __init__(
        self,
        warehouse: Warehouse,
        journal: Journal,
        files: DataFrame,
        years: Collection[str] | None = None,
        full_refresh: bool = False,
    ):
        self._warehouse = warehouse
        self._journal = journal
        self._full_refresh = full_refresh
        self._years = sorted(map(str, years or ()))
        self._listing = files.select(
            *FILE_KEY, F.col("bytes") if "bytes" in files.columns else _unknown_size()
        )
        self.loaded = {} if full_refresh else warehouse.marks.get(journal.mark, {})

        late_files = self._late_files()
        self._is_waiting = (_run() > self._loaded_run()) | F.col("file_name").isin(
            list(late_files)
        )
        if self.loaded:
            # Runs are validated as a whole. A run is also pending if it should contain a requested year but does not.
            pending_conditions = (
                [self._is_waiting & F.col("file_year").isin(self._years)]
                if self._years
                else [self._is_waiting]
            )
            pending_conditions += [
                _run() > self.loaded.get(year, MIN_RUN_TIME) for year in self._years
            ]
            pending_runs = (
                self._listing.filter(
                    F.array_contains(F.array(*pending_conditions), True)
                )
                .select(_run())
                .distinct()
            )
            files = _filter_by_runs(files, [row[0] for row in pending_runs.collect()])
        rejection_reasons = {
            name: reason
            for name, reason in late_files.items()
            if reason == CHANGED_FILE_REASON or not journal.takes_late_files
        }
        self.runs = ValidatedRuns(files, self._years, rejection_reasons)
        self.replaced = {
            y: run
            for y, run in self.runs.newest_by_year.items()
            if run > self.loaded.get(y, MIN_RUN_TIME)
        }

    def records(self) -> DataFrame:
        """Return the records from valid runs that have not yet been loaded or superseded."""
        return self.runs.records(self._is_waiting)

    def commit(self, writes: Iterable[Change]) -> OffenseLoadResult:
        """Commit a job's writes together with its watermarks and audit logs.

        If years were requested, raises ``DownloadValidationError`` after the commit when one of them has no valid run
        or the latest run was rejected.
        """
        watermarks = self.loaded | self.replaced
        self._warehouse.commit(
            [*writes, *self._log_entries()],
            {self._journal.mark: watermarks} if self.replaced else {},
        )
        errors = [
            self.runs.describe_faults(run) for run in self.runs.all if not run.is_sound
        ]
        for error in errors:
            log.warning("%s", error)
        if (
            set(self._years) - set(watermarks)
            or self._years
            and errors
            and not self.runs.all[-1].is_sound
        ):
            raise DownloadValidationError(
                errors[-1]
                if errors
                else f"offense_files: none for {', '.join(self._years)}"
            )
        return OffenseLoadResult(
            sorted(self.replaced), len(self.runs.sound), len(errors)
        )

    def _loaded_run(self) -> Column:
        """Return the watermark that a file's run timestamp must exceed."""
        if self._journal.in_time_order:
            return F.lit(max(self.loaded.values(), default=MIN_RUN_TIME))
        return lookup_run_for_year(F.col("file_year"), self.loaded)

    def _late_files(self) -> dict[str, str]:
        """Return the files added or modified after their run was loaded, as a mapping of file name to reason."""
        if not self.loaded or not self._warehouse.stores(self._journal.file_log.name):
            return {}
        loaded_files = self._warehouse.read(self._journal.file_log.name).filter(
            "loaded"
        )
        joined = self._listing.filter(_run() == self._loaded_run()).join(
            loaded_files.select(
                *FILE_KEY, "loaded", F.col("bytes").alias("loaded_bytes")
            ),
            FILE_KEY,
            "left",
        )
        reason = F.when(F.col("loaded").isNull(), LATE_FILE_REASON).when(
            F.col("bytes") != F.col("loaded_bytes"), CHANGED_FILE_REASON
        )
        return dict(joined.select("file_name", reason.alias("why")).dropna().collect())

    def _log_entries(self) -> list[Change]:
        if not self.runs.all:
            return []
        entries = {
            "mode": ["full_refresh" if self._full_refresh else "incremental"]
            * len(self.runs.all),
            "run_at": [run.instant for run in self.runs.all],
            "loaded": [run.is_sound for run in self.runs.all],
            "missing_years": pa.array(
                [",".join(run.missing_years) or None for run in self.runs.all],
                pa.string(),
            ),
            "bad_files": [run.bad_files for run in self.runs.all],
            "record_count": [run.record_count for run in self.runs.all],
        }
        runs = self._warehouse.spark.createDataFrame(pa.table(entries)).coalesce(1)
        is_loaded = _run().isin([run.at for run in self.runs.sound]).alias("loaded")
        files = self.runs.files.join(self._listing, FILE_KEY).select(
            *FILE_KEY, "bytes", is_loaded, "record_count", "reason"
        )
        now = F.lit(datetime.now(UTC))
        logs = {self._journal.run_log: runs, self._journal.file_log: files}
        return [
            table.append(df.withColumn("judged_at", now)) for table, df in logs.items()
        ]


def lookup_run_for_year(year: Column, runs_by_year: Mapping[str, int]) -> Column:
    """Look up the run timestamp for a year, defaulting to ``MIN_RUN_TIME``."""
    return F.coalesce(_lookup_value(year, runs_by_year), F.lit(MIN_RUN_TIME))


def _lookup_value(key: Column, mapping: Mapping) -> Column:
    keys_by_value = {
        value: [k for k in mapping if mapping[k] == value]
        for value in set(mapping.values())
    }
    return F.coalesce(
        *(F.when(key.isin(keys), value) for value, keys in keys_by_value.items()),
        F.lit(None),
    )


def _unknown_size() -> Column:
    """Return a null ``bytes`` column. Unlike landing files, table rows do not grow, so their names identify them."""
    return F.lit(None).cast("bigint").alias("bytes")


def _run() -> Column:
    return F.unix_micros("run_at")


def _filter_by_runs(files: DataFrame, runs: Collection[int]) -> DataFrame:
    timestamps_sql = ", ".join(f"timestamp_micros({run})" for run in sorted(set(runs)))
    return files.filter(f"run_at in ({timestamps_sql})" if timestamps_sql else "false")
