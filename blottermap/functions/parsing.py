"""Parsers from source strings to typed values. Malformed input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the value formats accepted in the source files.
DIGITS = "[0-9]+"
COORDINATE = r"-?[0-9]+(?:\.[0-9]+)?"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
YEAR = "(?!0000)[0-9]{4}"
US_DATE = "[0-9]{1,2}/[0-9]{1,2}/" + YEAR
ISO_MONTH = YEAR + "-[0-9]{2}"
ISO_DATE = ISO_MONTH + "-[0-9]{2}"
CLOCK_TIME = "([01]?[0-9]|2[0-3]):?[0-9]{2}"
MONTH_NAME = "(?i:january|february|march|april|may|june|july|august|september|october|november|december)"
MONTH_LABEL = f"{MONTH_NAME} +{YEAR}"

# Unicode whitespace and the byte order mark.
WHITESPACE = r"[\p{IsWhite_Space}\x{FEFF}]"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def clean_text(text: Column) -> Column:
    """Trim spaces and convert empty strings to null. Case, tabs and line breaks are preserved."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def parse_count(text: Column) -> Column:
    """Parse digits as an ``int``: ``007`` is 7, while ``-1``, ``+1``, ``1.0`` and values that overflow are null."""
    return _cast_if_matches(text, f" *+{DIGITS} *+", "int")


def parse_coordinate(text: Column) -> Column:
    """Parse degrees in plain decimal notation, without a range check. ``.5`` and ``1e3`` become null."""
    return _cast_if_matches(text, f" *+{COORDINATE} *+", "double")


def parse_acs_int(text: Column, data_type: str = "bigint") -> Column:
    """Parse a census estimate. Negative sentinels for suppressed values, such as ``-666666666``, become null."""
    return _cast_if_matches(strip_whitespace(text), DIGITS, data_type)


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = _cast_if_matches(strip_whitespace(text), DECIMAL_NUMBER, "double")
    return F.when(is_finite(number), number)


def parse_us_date(text: Column) -> Column:
    """Parse a valid date in month/day/year format."""
    # Reordering the parts and casting is faster than format parsing and independent of the session's parser policy.
    trimmed = F.trim(text)
    month_and_day = F.replace(
        F.substring_index(trimmed, "/", 2), F.lit("/"), F.lit("-")
    )
    reordered = F.concat(F.substring_index(trimmed, "/", -1), F.lit("-"), month_and_day)
    return F.when(matches(trimmed, US_DATE), reordered.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, ISO_DATE, "date")


def parse_iso_month(text: Column) -> Column:
    """Parse a valid month in strict ``YYYY-MM`` format and return its first day."""
    return _cast_if_matches(text, ISO_MONTH, "date")


def parse_hour(text: Column) -> Column:
    """Extract the hour (0-23) from ``H:MM``, ``HH:MM``, ``HMM`` or ``HHMM``. Minutes are not range-checked."""
    trimmed = F.trim(text)
    hours_and_minutes = F.replace(trimmed, F.lit(":"), F.lit("")).try_cast("int")
    return F.when(matches(trimmed, CLOCK_TIME), (hours_and_minutes / 100).cast("int"))


def parse_month_label(text: Column) -> Column:
    """Parse a label such as ``March 2023`` or ``MAY  2023`` into the first day of that month."""
    trimmed = F.trim(text)
    first_day = F.try_to_date(
        F.concat(F.left(trimmed, F.lit(3)), F.right(trimmed, F.lit(4))), "MMMyyyy"
    )
    return F.when(matches(trimmed, MONTH_LABEL), first_day)


def label_year(text: Column) -> Column:
    """Extract a raw report label's four-digit year suffix, which determines the yearly file that overwrites the row."""
    suffix = F.right(text, F.lit(4))
    return F.when(matches(suffix, "[0-9]{4}"), suffix)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(matches(text, pattern), text.try_cast(data_type))
