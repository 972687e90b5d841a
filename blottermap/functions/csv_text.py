"""Strict CSV parsing for a column that holds entire files.

Spark's CSV reader skips blank lines, accepts unterminated quotes at EOF and cannot distinguish ``""`` from an
empty field, so it would load files that should be rejected. Every quantifier below is possessive: matching
takes linear time and constant stack space, regardless of file or field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+"'
_FIELD = rf'[^",\n]*+(?:{_QUOTED}[^",\n]*+)*+'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|\r(?!\n))*+'


def csv_validation_error(content: Column, n_fields: int) -> Column:
    """Return null if the file is a header followed by records of ``n_fields`` fields, otherwise an error message."""
    valid_csv_pattern = (
        rf"\A{_RECORD}\r?+(?:\n{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}+)*+\n?\z"
    )
    balanced_quotes_pattern = rf'\A(?:[^"]++|{_QUOTED})*+\z'
    return F.when(
        ~content.rlike(valid_csv_pattern),
        F.when(
            content.rlike(balanced_quotes_pattern),
            f"a record does not have {n_fields} fields",
        ).otherwise("a quote never closes"),
    )


def split_csv_records(content: Column) -> Column:
    """Split a file into records, header first. Line terminators are stripped; quoted line breaks are preserved."""
    return F.regexp_extract_all(content, F.lit(rf"\G(?!\z)({_RECORD})(?:\r?\n|\z)"), 1)


def csv_record_count(content: Column) -> Column:
    """Count the data records in a valid CSV file by counting unquoted line breaks, excluding a trailing one."""
    unquoted = F.regexp_replace(content, _QUOTED, "")
    line_breaks = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit("\n"), F.lit(""))
    )
    return line_breaks - content.endswith("\n").cast("int")


def format_csv_record(columns: Sequence[str]) -> Column:
    """Serialize columns as a CSV record that round-trips through ``parse_csv_record``."""

    def format_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(value.isNull(), "")
            .when(value.rlike(r'[",\r\n]|\A\z'), quoted)
            .otherwise(value)
        )

    return F.concat_ws(",", *(format_field(F.col(name)) for name in columns))


def parse_csv_record(record: Column) -> Column:
    """Parse a CSV record into an array. An empty field becomes null, or an empty string if it is quoted."""

    def unquote_field(field: Column) -> Column:
        # Strip the outer quotes and unescape doubled quotes in one pass.
        unescaped = F.regexp_replace(field, r'\A"|"("?)', "$1")
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    # Fast path: most records have no quotes or empty fields, and a plain split is several times faster.
    is_plain = ~(
        record.contains('"')
        | record.contains(",,")
        | record.startswith(",")
        | record.endswith(",")
    )
    return F.when(is_plain, F.split(record, ",")).otherwise(
        F.transform(fields, unquote_field)
    )
