"""Export offenses as one CSV file per year, matching the published format that the load jobs expect."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.csv_text import format_csv_record
from blottermap.functions.dates import HISTORY_START
from blottermap.functions.parsing import label_year
from blottermap.schemas import OFFENSE_FIELDS
from blottermap.storage.files import HadoopDirectory

# ``monotonically_increasing_id`` starts each partition at a multiple of this value.
IDS_PER_TASK = 2**33


def write_yearly_files(offenses: DataFrame, path: str, run_at: datetime) -> list[str]:
    """Write one ``offenses_<year>_<timestamp>.csv`` per report year and return the file names.

    The year comes from the end of the trimmed ``report_month_year`` and defaults to the year of ``HISTORY_START``.
    A file can have only one writer, so each year streams through a single task without sorting or buffering. Files
    are renamed into place only once all are complete, and never overwrite existing ones. ``offenses`` is read twice.
    """
    year_col = F.coalesce(
        label_year(F.trim("report_month_year")), F.lit(str(HISTORY_START.year))
    )
    years = sorted(row[0] for row in offenses.select(year_col).distinct().collect())
    partition_id = (
        (F.array_position(F.lit(years).cast("array<string>"), year_col) - 1)
        .cast("int")
        .alias("writer")
    )
    records = offenses.select(
        partition_id, format_csv_record(OFFENSE_FIELDS).alias("line")
    ).repartitionById(len(years) or 1, "writer")
    is_first_row = F.monotonically_increasing_id() % IDS_PER_TASK == 0
    lines = records.select(
        F.concat_ws("\n", F.when(is_first_row, ",".join(OFFENSE_FIELDS)), "line")
    )

    output_dir = HadoopDirectory(offenses.sparkSession, path)
    temp_dir = f"_draft-{uuid4().hex}"
    lines.write.option("maxRecordsPerFile", 0).text(
        output_dir.path_of(temp_dir), "none", "\n"
    )
    part_files = (
        [name for name in output_dir.names(temp_dir) if name.startswith("part-")]
        if years
        else []
    )
    file_names = [
        f"offenses_{year}_{run_at.astimezone(UTC):%Y%m%dT%H%M%S}.csv" for year in years
    ]
    for part, name in list(zip(part_files, file_names, strict=True)):
        if not output_dir.rename_if_free(f"{temp_dir}/{part}", name):
            raise FileExistsError(output_dir.path_of(name))
    return file_names
