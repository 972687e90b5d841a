"""Parse zone label points from zipped gazetteer files. Archives are decompressed on the executors."""

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.functions.parsing import parse_finite_number, strip_whitespace
from blottermap.sources.region import filter_to_region

LINES_PER_CHUNK = 10_000

# Layout of the tab-separated gazetteer. Field indexes are zero-based.
HEADER_PREFIX = "GEOID"
ZONE_FIELD = 0
LATITUDE_FIELD = 5
LONGITUDE_FIELD = 6


def judge_archives(files: DataFrame) -> DataFrame:
    """Validate each archive and return its ``file_name`` and rejection ``reason`` (null if readable)."""
    return _unzip(files, with_lines=False).select("file_name", "reason")


def scan_zipped_text(files: DataFrame) -> DataFrame:
    """Return the numbered lines of the first ``.txt`` member of each readable archive."""
    return (
        _unzip(files, with_lines=True)
        .select(
            "file_name",
            "first_line_no",
            F.posexplode("lines").alias("offset", "line_text"),
        )
        .select(
            "file_name",
            (F.col("first_line_no") + F.col("offset")).alias("line_no"),
            "line_text",
        )
    )


def scan_gazetteer(files: DataFrame, region: DataFrame) -> DataFrame:
    """Return the region's label points from all archives, dropping lines without two finite coordinates."""
    fields = F.split("line_text", "\t")
    points = (
        scan_zipped_text(files)
        .filter(~F.col("line_text").startswith(HEADER_PREFIX))
        .select(
            "file_name",
            strip_whitespace(F.get(fields, ZONE_FIELD)).alias("zcta"),
            parse_finite_number(F.get(fields, LATITUDE_FIELD)).alias("intpt_lat"),
            parse_finite_number(F.get(fields, LONGITUDE_FIELD)).alias("intpt_lon"),
        )
    )
    return filter_to_region(points.dropna(), region)


def _unzip(files: DataFrame, with_lines: bool) -> DataFrame:
    """Emit a validation row per archive, followed (if ``with_lines``) by its lines in chunks to bound memory usage."""
    arrow_schema = pa.schema(
        {
            "file_name": pa.string(),
            "reason": pa.string(),
            "first_line_no": pa.int64(),
            "lines": pa.list_(pa.string()),
        }
    )

    # These functions are nested so they are serialized by value and executors do not need to import this package.
    def open_text_member(body: bytes) -> io.TextIOWrapper:
        archive = zipfile.ZipFile(io.BytesIO(body))
        member = next(
            (entry for entry in archive.infolist() if entry.filename.endswith(".txt")),
            None,
        )
        if member is None:
            raise zipfile.BadZipFile("no .txt member")
        # The checksum is only verified at EOF, so read the whole member before emitting any lines.
        with archive.open(member) as member_file:
            while member_file.read(2**20):
                pass
        return io.TextIOWrapper(
            archive.open(member), encoding="utf-8", errors="replace", newline="\n"
        )

    def iter_archive_rows(body: bytes) -> Iterator[dict]:
        try:
            text_file = open_text_member(body)
        except MemoryError:
            raise
        except Exception as error:
            # Catch broadly because each decompressor raises its own exception types for corrupt input.
            yield {"reason": f"not a usable zip archive: {error}"}
            return
        yield {"reason": None}
        line_no = 1
        while with_lines and (chunk := list(islice(text_file, LINES_PER_CHUNK))):
            yield {
                "first_line_no": line_no,
                "lines": [
                    line.removesuffix("\r\n").removesuffix("\n") for line in chunk
                ],
            }
            line_no += len(chunk)

    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, body in zip(batch["file_name"], batch["body"]):
                for row in iter_archive_rows(body.as_py()):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_name": file_name.as_py(), **row}], arrow_schema
                    )

    output_schema = (
        "file_name string, reason string, first_line_no bigint, lines array<string>"
    )
    return files.select("file_name", "body").mapInArrow(unzip_batches, output_schema)
