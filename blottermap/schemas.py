"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Rings of [longitude, latitude] vertices. The first is the exterior ring and the rest are holes.
POLYGON = ArrayType(ArrayType(ArrayType(DOUBLE)))
MULTIPOLYGON = ArrayType(POLYGON)

# The fields of an offense file, in file order.
OFFENSE_FIELDS = (
    "address",
    "case_number",
    "council_district",
    "crime_against",
    "custom_crime_against",
    "custom_crime_category",
    "neighborhood",
    "occur_date",
    "occur_time",
    "offense_category",
    "offense_count",
    "offense_type",
    "open_data_lat",
    "open_data_lon",
    "open_data_x",
    "open_data_y",
    "report_date",
    "report_month_year",
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Raw tables populated by previous loads.
RAW_TABLES = {
    "offenses": columns(**dict.fromkeys(OFFENSE_FIELDS, TEXT), _loaded_at=TIMESTAMP),
    "zcta_geometry": columns(zcta=TEXT, geom=MULTIPOLYGON, _loaded_at=TIMESTAMP),
    "zcta_reference": columns(
        zcta=TEXT, intpt_lat=DOUBLE, intpt_lon=DOUBLE, _loaded_at=TIMESTAMP
    ),
    "acs_zcta": columns(
        zcta=TEXT,
        acs_year=TEXT,
        population=LONG,
        poverty_universe=LONG,
        poverty_count=LONG,
        median_household_income=INT,
        _loaded_at=TIMESTAMP,
    ),
    "weather_daily": columns(
        obs_date=DATE, temp_max_c=DOUBLE, precip_mm=DOUBLE, _loaded_at=TIMESTAMP
    ),
}

# Downloads pending ingestion.
DOWNLOAD_TABLES = {
    "offense_files": columns(
        file_name=TEXT, run_at=TIMESTAMP, file_year=TEXT, body=TEXT
    ),
    "zone_county_lines": columns(line_no=LONG, line_text=TEXT),
    "boundary_features": columns(feature_no=LONG, feature_json=TEXT),
    "gazetteer_files": columns(file_name=TEXT, fetched_at=TIMESTAMP, body=BinaryType()),
    "acs_files": columns(file_name=TEXT, acs_year=TEXT, body=TEXT),
    "weather_files": columns(file_name=TEXT, fetched_at=TIMESTAMP, body=TEXT),
}

# Filter parameters for batched dashboard requests.
FILTER_SETS = columns(
    filter_id=LONG, start_month=TEXT, end_month=TEXT, neighborhood=TEXT, category=TEXT
)

INPUT_TABLES = {**RAW_TABLES, **DOWNLOAD_TABLES, "filter_sets": FILTER_SETS}
