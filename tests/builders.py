"""Builders for small test inputs. All data is synthetic."""

import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blottermap.operators.staging import stage_offenses
from blottermap.schemas import INPUT_TABLES, OFFENSE_FIELDS

LOADED_AT = datetime(2026, 1, 1, tzinfo=UTC)
ACS_HEADER = [
    "NAME",
    "people",
    "universe",
    "poor",
    "income",
    "zip code tabulation area",
]


def day(day_of_month: int) -> datetime:
    """Return a download timestamp later than ``LOADED_AT``."""
    return datetime(2026, 3, day_of_month, 9, 0, 0, 123456, tzinfo=UTC)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from dictionaries. Omitted columns other than ``_loaded_at`` default to null."""
    return pa.Table.from_pylist(
        [{"_loaded_at": LOADED_AT, **row} for row in rows],
        to_arrow_schema(INPUT_TABLES[name]),
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_staged_offenses(spark, rows: list[dict]) -> DataFrame:
    return stage_offenses(table(spark, "offenses", rows))


def append_parquet_files(data_dir, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``, and return the directory path."""
    for name, rows in tables.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, counting duplicates and ignoring order."""
    return Counter(collect_rows(df, *columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def offense(**overrides) -> dict:
    """Build a raw offense with ``overrides`` applied. The default is valid, in zone 00001 of ``make_sample_dataset``."""
    defaults = {
        "address": "1 MAIN ST",
        "case_number": "c1",
        "neighborhood": "North",
        "occur_date": "3/5/2023",
        "occur_time": "0905",
        "offense_category": "Theft",
        "offense_count": "1",
        "offense_type": "Bike",
        "open_data_lat": "0.5",
        "open_data_lon": "0.5",
        "report_date": "3/6/2023",
        "report_month_year": "March 2023",
    }
    return dict.fromkeys(OFFENSE_FIELDS) | defaults | overrides


def csv_record(values) -> str:
    def encode_field(value: str | None) -> str:
        if value is None:
            return ""
        return (
            '"' + value.replace('"', '""') + '"'
            if value == "" or set(value) & set(',"\r\n')
            else value
        )

    return ",".join(map(encode_field, values))


def offense_file(
    run_day: int, year: str, content: list[dict] | str, part: int = 0
) -> dict:
    """Build a downloaded offense file from a list of records or a raw body."""
    if not isinstance(content, str):
        content = "header\n" + "".join(
            csv_record(row[name] for name in OFFENSE_FIELDS) + "\n" for row in content
        )
    return {
        "file_name": f"offenses_{year}_{run_day}_{part}.csv",
        "run_at": day(run_day),
        "file_year": year,
        "body": content,
    }


def square(west: float, south: float, side: float = 1.0) -> list[list[float]]:
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def geojson_feature(zcta, coordinates, geometry_type: str = "Polygon") -> str:
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": {"ZCTA5CE20": zcta}, "geometry": geometry}
    )


def make_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def county_line(zone: str, county: str) -> str:
    return f"1|{zone}||||||||{county}|name"


def gazetteer_line(zone: str, lat, lon) -> str:
    return f"{zone}\t1\t2\t3\t4\t{lat}\t{lon}"


def acs_file(year: str, content: list[list] | str) -> dict:
    body = content if isinstance(content, str) else json.dumps([ACS_HEADER, *content])
    return {"file_name": f"acs_{year}.json", "acs_year": year, "body": body}


def weather_file(run_day: int, content: dict[str, tuple] | str) -> dict:
    """Build a weather response from a mapping of date to (temperature, precipitation), or from a raw body."""
    if not isinstance(content, str):
        max_temps, precip = zip(*content.values())
        content = json.dumps(
            {
                "daily": {
                    "time": list(content),
                    "temperature_2m_max": max_temps,
                    "precipitation_sum": precip,
                }
            }
        )
    return {
        "file_name": f"weather_{run_day}.json",
        "fetched_at": day(run_day),
        "body": content,
    }


def make_numbered_rows(
    number_column: str, text_column: str, texts: list[str]
) -> list[dict]:
    return [
        {number_column: number, text_column: text}
        for number, text in enumerate(texts, start=1)
    ]


def make_sample_dataset(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build all input tables for two adjacent stored zones. The downloads add a third zone and newer data."""
    zones = {"00001": 0.0, "00002": 1.0, "00003": 2.0}
    stored_zones = list(zones)[:2]
    points = "\n".join(
        [
            "GEOID",
            *(gazetteer_line(zone, 0.25, west + 0.25) for zone, west in zones.items()),
        ]
    )
    old_dates = {
        "occur_date": "6/1/2022",
        "report_date": "6/1/2022",
        "report_month_year": "June 2022",
    }
    return {
        "offenses": [
            offense(),
            offense(
                case_number="c2", open_data_lon="1.5", offense_count="2", **old_dates
            ),
        ],
        "zcta_geometry": [
            {"zcta": zone, "geom": [[square(zones[zone], 0.0)]]}
            for zone in stored_zones
        ],
        "zcta_reference": [
            {"zcta": zone, "intpt_lat": 0.5, "intpt_lon": zones[zone] + 0.5}
            for zone in stored_zones
        ],
        "acs_zcta": [
            {"zcta": zone, "acs_year": "2022", "population": 1000}
            for zone in stored_zones
        ],
        "weather_daily": [
            {
                "obs_date": datetime(2023, 3, 5).date(),
                "temp_max_c": 10.0,
                "precip_mm": 1.0,
            }
        ],
        "offense_files": [
            offense_file(
                1, "2023", [offense(offense_count="5"), offense(case_number="c3")]
            )
        ],
        "zone_county_lines": make_numbered_rows(
            "line_no", "line_text", [county_line(zone, "41051") for zone in zones]
        ),
        "boundary_features": make_numbered_rows(
            "feature_no",
            "feature_json",
            [
                geojson_feature(zone, [square(west, 0.0)])
                for zone, west in zones.items()
            ],
        ),
        "gazetteer_files": [
            {
                "file_name": "points.zip",
                "fetched_at": day(1),
                "body": make_zip({"points.txt": points}),
            }
        ],
        "acs_files": [
            acs_file(year, [["x", year, "100", "10", "500", zone] for zone in zones])
            for year in ("2022", "2023")
        ],
        "weather_files": [
            weather_file(1, {"2023-03-05": (20.0, 2.0), "2023-03-06": (22.0, 3.0)})
        ],
        "filter_sets": [{"filter_id": 1}],
    } | overrides


def write_landing_files(landing_dir, dataset: dict[str, list[dict]]) -> str:
    """Write the downloads from ``make_sample_dataset`` to ``landing_dir`` as raw files."""
    files = {
        "zone_county_lines/zones.txt": "\n".join(
            line["line_text"] for line in dataset["zone_county_lines"]
        ),
        "boundary_features/zones.geojson": json.dumps(
            {
                "features": [
                    json.loads(row["feature_json"])
                    for row in dataset["boundary_features"]
                ]
            }
        ),
    }
    for name in ("offense_files", "gazetteer_files", "acs_files", "weather_files"):
        files |= {f"{name}/{file['file_name']}": file["body"] for file in dataset[name]}
    for name, body in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    return str(landing_dir)
