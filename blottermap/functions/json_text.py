"""Strict JSON parsing, plus GeoJSON parsing and serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blottermap.functions.parsing import is_finite
from blottermap.schemas import MULTIPOLYGON

COORDINATE_DECIMALS = 9

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with ``from_json``, rejecting single quotes and ``NaN``."""
    return F.from_json(text, schema, _STRICT_PARSE_OPTIONS)


def is_json(text: Column, opening_char: str) -> Column:
    """Check whether ``text`` is exactly one valid JSON value starting with ``opening_char`` (a bracket or brace)."""
    # from_json ignores content after the first value. Append a sentinel that cannot occur in the text: it is
    # parsed as the second array element only if the preceding text is exactly one value.
    sentinel = F.md5(text)
    values = parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')), "array<string>"
    )
    return text.rlike(rf"\A\s*+\{opening_char}") & F.get(values, 1).eqNullSafe(sentinel)


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite JSON number. Other values, including strings and booleans, are null."""
    number = value.try_cast("double")
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        & is_finite(number),
        number,
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, preserving null fields and microsecond timestamp precision."""
    return F.to_json(value, _WRITE_OPTIONS)


def multipolygon_from_geojson(geometry_type: Column, coordinates: Column) -> Column:
    """Parse the ``coordinates`` string of a GeoJSON geometry into a multipolygon.

    A Polygon becomes a single-element array. Unsupported types and incorrectly nested coordinates return null.
    """
    wrapped = F.concat(F.lit("["), coordinates, F.lit("]"))
    polygons = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", wrapped
    )
    return F.from_json(polygons, MULTIPOLYGON, _STRICT_PARSE_OPTIONS)


def multipolygon_to_geojson(geom: Column) -> Column:
    """Serialize a multipolygon as a GeoJSON geometry string."""

    def round_nested(nested: Column, depth: int) -> Column:
        if depth == 0:
            return F.round(nested, COORDINATE_DECIMALS)
        return F.transform(nested, lambda element: round_nested(element, depth - 1))

    return F.to_json(
        F.struct(
            F.lit("MultiPolygon").alias("type"),
            round_nested(geom, 4).alias("coordinates"),
        )
    )


def geojson_feature(properties: Column, geometry: Column) -> Column:
    """Build a GeoJSON feature string from a properties struct and a geometry string."""
    template = '{"type":"Feature","properties":%s,"geometry":%s}'
    return F.format_string(template, to_json_with_nulls(properties), geometry)
