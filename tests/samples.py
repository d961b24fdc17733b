"""Raw test records. All are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT

ZONE_LINE = (
    "2,2019-03-09 17:05:10,2019-03-09 17:17:40,2,3.10,1,N,12,3,"
    "1,12.50,0.5,0.5,2.00,0,0.3,18.30,2.5"
)
GPS_LINE = (
    "1,2012-05-01 08:00:00,2012-05-01 08:20:00,1,4.2,-73.98,40.75,1,N,-73.95,40.78,"
    "Cash,14,0.5,0.5,0,0,15"
)
ZONE_HEADER = ",".join(ZONE_LAYOUT.raw_names)
GPS_HEADER = ",".join(GPS_LAYOUT.raw_names)
NAN, INFINITY = float("nan"), float("inf")

_DELIVERY_FIELDS = [("file_month", pa.date32()), ("received_at", pa.timestamp("us"))]
_ZONE_FIELDS = ("locationid", "borough", "zone_name", "service_zone")
_RING_TYPE = pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    "zone_trips": _string_fields(*ZONE_LAYOUT.raw_names) + _DELIVERY_FIELDS,
    "late_zone_trips": _string_fields(*ZONE_LAYOUT.raw_names) + _DELIVERY_FIELDS,
    "gps_trips": _string_fields(*GPS_LAYOUT.raw_names) + _DELIVERY_FIELDS,
    "trip_files": [
        *_string_fields("file_name", "header_line"),
        ("modified_at", pa.timestamp("us")),
    ],
    "trip_file_lines": [
        ("line_id", pa.int64()),
        *_string_fields("file_name", "line_text"),
    ],
    "zone_lookup": _string_fields(*_ZONE_FIELDS),
    "zone_lookup_editions": [
        ("edition_date", pa.date32()),
        *_string_fields(*_ZONE_FIELDS),
    ],
    "zone_outlines": [
        ("outline_id", pa.int64()),
        *_string_fields("locationid"),
        ("ring", _RING_TYPE),
    ],
}


def zone_record(
    start: str | None = None, minutes: float = 12.5, **changes: object
) -> dict:
    """Build a valid zone-layout record, with an optional ``start`` time and field overrides."""
    record = dict(zip(ZONE_LAYOUT.raw_names, ZONE_LINE.split(","), strict=True))
    record |= {"file_month": date(2019, 3, 1), "received_at": datetime(2019, 4, 5)}
    if start:
        end = datetime.fromisoformat(start) + timedelta(seconds=round(minutes * 60))
        record |= {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": str(end)}
    assert set(changes) <= set(record), changes
    return record | changes


def gps_record(**changes: object) -> dict:
    """Build a valid GPS-layout record, with optional field overrides."""
    record = dict(zip(GPS_LAYOUT.raw_names, GPS_LINE.split(","), strict=True))
    record |= {"file_month": date(2012, 5, 1), "received_at": datetime(2012, 6, 5)}
    assert set(changes) <= set(record), changes
    return record | changes


def _to_arrow_table(table_name: str, rows: list[dict | tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table_name: str, rows: list[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def create_zone_trips_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, "zone_trips", list(records))


def write_dataset(
    folder: Path, rows_by_table: dict[str, list], base: Path | None = None
) -> str:
    """Write one Parquet file per table, appending the rows to those of ``base`` if given."""
    for name in SCHEMAS:
        table = _to_arrow_table(name, rows_by_table.get(name, []))
        if base:
            base_table = pq.read_table(
                base / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_delivery(folder: Path, name: str, *records: dict) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table("zone_trips", list(records)), folder / f"{name}.parquet"
    )


def write_landing_file(
    folder: Path, name: str, *lines: str, line_end: str = "\n"
) -> str:
    """Write a landing file, gzipped if ``name`` ends in ``.gz``, and return the folder path."""
    folder.mkdir(exist_ok=True)
    content = "".join(line + line_end for line in lines).encode()
    (folder / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    return str(folder)


def square_ring(west: float, south: float, side: float) -> list[dict]:
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return [{"lon": west + x, "lat": south + y} for x, y in corners]


def _edge_case_zone_records() -> list[dict]:
    changes = [
        {},
        {"trip_distance": "03.1", "total_amount": "1.83e1"},
        {"tip_amount": "3.00", "file_month": date(2019, 2, 1)},
        {"pulocationid": "1", "dolocationid": "23"},
        {"dolocationid": "31", "total_amount": "8.30"},
        {"vendorid": " 2"},
        {"vendorid": None, "payment_type": None},
        {"vendorid": "9", "payment_type": "-7"},
        {"vendorid": "99999999999", "passenger_count": "2.0"},
        {"trip_distance": "0.0005", "passenger_count": "0"},
        {"trip_distance": "0.004", "tip_amount": "-1"},
        {"trip_distance": "1.005", "total_amount": "2.675", "tip_amount": "0.125"},
        {"trip_distance": "\t2.5\t", "passenger_count": "\t+3 "},
        {"trip_distance": "200", "total_amount": "1000", "fare_amount": "1e300"},
        {"trip_distance": "200.01"},
        {"trip_distance": "12345678.9"},
        {"trip_distance": "NaN"},
        {"trip_distance": "-Infinity"},
        {"total_amount": "0", "congestion_surcharge": "-2.505"},
        {"total_amount": "NaN"},
        {"total_amount": "7", "tip_amount": "NaN", "congestion_surcharge": "NaN"},
        {"total_amount": "7", "tip_amount": "NaN", "congestion_surcharge": "NaN"},
        {"total_amount": "8", "congestion_surcharge": "Infinity", "extra": "1e9"},
        {"pulocationid": None, "dolocationid": "n/a"},
        {"pulocationid": "-4", "dolocationid": "266"},
        {"tpep_dropoff_datetime": "2019-02-30 00:00:00"},
        {"tpep_dropoff_datetime": "2019-03-09 18:00"},
        {"tpep_dropoff_datetime": " 2019-03-09 18:00:00\t"},
        dict.fromkeys(ZONE_LAYOUT.raw_names),
    ]
    return [
        *[zone_record()] * 40,
        *(zone_record(**change) for change in changes),
        zone_record("2016-01-01 00:00:00", 1 / 60),
        zone_record("2017-06-01 23:00:00", 60),
        zone_record("2017-06-02 00:00:00", 3 * 24 * 60),
        zone_record("2019-12-31 23:59:59", 400 * 24 * 60),
        zone_record("2020-01-01 00:00:00"),
        zone_record("2018-01-01 12:00:00", 0),
        *(
            zone_record(f"2018-07-04 21:00:{n:02}", total_amount=str(n**4 % 900))
            for n in range(4)
        ),
        *(zone_record(f"2018-07-04 21:01:{n:02}") for n in range(20)),
    ]


def _edge_case_files() -> dict[str, list[str]]:
    quoted_line = ZONE_LINE.replace(",N,", ',"N, or so",').replace(",2.00,", ',"",')
    return {
        "yellow_tripdata_2019-03 [100% copy]+1.csv.gz": [
            ZONE_HEADER.upper().replace(",", " , "),
            "",
            ZONE_LINE,
            "   ",
            "\t",
            quoted_line,
            ZONE_LINE.replace(",N,", ',"C:\\",'),
            ZONE_LINE.replace(",N,", ", ñ🚕 ,"),
            ZONE_LINE + ",,",
            "# transfer resumed",
            ",",
            ZONE_HEADER.upper().replace(",", " , "),
            "3000000000" + ZONE_LINE[1:],
        ],
        "yellow_tripdata_2012-05b.csv.gz": [
            GPS_HEADER,
            "3000000000" + GPS_LINE[1:],
            GPS_LINE,
        ],
        "yellow_tripdata_2016-00.csv.gz": [GPS_HEADER],
        "Yellow_tripdata_2017-01.csv.gz": [ZONE_HEADER, ZONE_LINE],
        "notes.txt": ["a,b", "1,2019-01-01 00:00:00", "99999999999999999999", "1,,3"],
        **{
            name: ["a,b", "1,2", "\t", "3"]
            for name in ("_x.csv.gz", ".x", "x.bz2", "~%41:~")
        },
    }


def edge_case_tables() -> dict[str, list]:
    """Return rows for every table: boundary values, duplicates, key collisions and malformed data."""
    files = _edge_case_files()
    lines = [(name, line) for name, content in files.items() for line in content[1:]]
    lines.append(("yellow_tripdata_2019-99.csv.gz", ZONE_LINE))
    first_arrival = datetime(2020, 7, 1)
    second_arrival = datetime(2020, 8, 1)
    return {
        "zone_trips": _edge_case_zone_records(),
        "late_zone_trips": [
            zone_record(
                tip_amount="1.00", passenger_count="1", received_at=first_arrival
            ),
            zone_record(tip_amount=None, received_at=second_arrival),
            zone_record(total_amount="7", tip_amount="NaN", congestion_surcharge="NaN"),
            zone_record(
                "2018-02-02 02:02:02", tip_amount="5", received_at=first_arrival
            ),
            zone_record(
                "2018-02-02 02:02:02", tip_amount="4", received_at=first_arrival
            ),
            zone_record(
                "2018-02-02 02:02:02", tip_amount="3", received_at=second_arrival
            ),
            zone_record(
                "2016-02-02 02:02:02", trip_distance="0", received_at=second_arrival
            ),
        ],
        "gps_trips": [
            *[gps_record()] * 5,
            gps_record(vendor_id="CMT", payment_type=" credit card "),
            gps_record(payment_type=None, trip_distance="0"),
            gps_record(payment_type="crédito", trip_distance="1e7", total_amount="-1"),
            gps_record(pickup_longitude="-75", pickup_latitude="42"),
            gps_record(pickup_longitude="NaN", dropoff_latitude="Infinity"),
            gps_record(pickup_longitude="-Infinity", dropoff_longitude=None),
            gps_record(
                pickup_longitude="10.5",
                pickup_latitude="10.5",
                dropoff_longitude="1e300",
            ),
            gps_record(**dict.fromkeys(GPS_LAYOUT.raw_names)),
        ],
        "trip_files": [
            (name, content[0], datetime(2018, 1, 1)) for name, content in files.items()
        ],
        "trip_file_lines": [
            (-1000 + 7 * index, *line) for index, line in enumerate(lines)
        ][::-1],
        "zone_lookup": [
            ("12", " Queens ", ' A "quoted", name\\ ', None),
            ("12", None, None, None),
            ("300", "EWR\t", "Two\nlines", "x"),
            (None, None, None, None),
        ],
        "zone_lookup_editions": [
            (date(2017, 2, 2), None, "Bronx", "An edition without a usable row", None),
            (date(2019, 3, 9), " 012", None, "Listed for a day", None),
            (date(2019, 3, 9), "12", None, None, None),
            (date(2019, 3, 10), "12", None, " Listed for a day ", None),
        ],
        "zone_outlines": [
            (-1, "7", square_ring(10, 10, 1)),
            (-2, " 5 ", square_ring(-50, -50, 80)),
            (-3, "x", square_ring(-74, 40.7, 1)),
            (-4, "1", None),
            (-5, "1", square_ring(-74, 40.7, 1)[:2]),
            (-6, "1", [*square_ring(-74, 40.7, 1), {"lon": NAN, "lat": 40.7}]),
            (-7, "1", [*square_ring(-74, 40.7, 1), None]),
        ],
    }
