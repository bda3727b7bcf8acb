"""Small synthetic inputs, deliberately corrupted to be dense with edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import make_arrow_table, trip
from tripmart.sources.schemas import INPUT_COLUMNS, SOURCE_COLUMNS

_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_VALUES = {
    "bigint": [None, 0, -5, 999, 2**40],
    "timestamp_ntz": [None],
    "double": [
        *_NULL_AND_NON_FINITE,
        0.0,
        -0.0,
        -3.5,
        0.004,
        1.005,
        2.675,
        -2.675,
        4.5,
        6.215,
        2.0**31,
    ],
    "string": [None, "", " y", "Y", "é", "\U0001f695", "～"],
}

# Period and lookback boundaries, both DST transitions, and clearly out-of-range years.
_BASE_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 15),
    datetime(2024, 1, 15, 23, 59, 55),
    datetime(2024, 2, 29, 23, 50),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 29, 6),
    datetime(2024, 6, 1, 6),
    datetime(2024, 8, 30),
    datetime(2024, 9, 2),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 55),
]
_OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2023, 6, 1),
    datetime(2087, 3, 14),
]
_OFFSETS = [0, 0, -1e-6, 0.25, 3, 5, 5.000001, 10, 599.999999, 600, 1200, 3600]
_DURATIONS = [0, -60, 0.5, 59.75, 600, 600, 600, 603, 605, 1200, 10800, 10800.000001]

# Ingestion times on and around the run cutoffs, with file names that are unsafe as directory names.
_LOADS = [
    (datetime(2024, 2, 5, 3, 0, 0, 500), "a/b c%20+=.parquet"),
    (datetime(2024, 4, 1), "A/b c%20+=.parquet"),
    (datetime(2024, 6, 30, 23, 59, 59, 999999), ""),
    (datetime(2024, 7, 1), "a/b c%20+=.parquet"),
    (datetime(2024, 7, 1), "é" * 300),
    (datetime(2024, 9, 5), ""),
    (datetime(2024, 10, 1), "a/b c%20+=.parquet"),
    (datetime(2025, 1, 5), "last"),
    (datetime(2025, 3, 1), "last"),
]

_ZONES = [
    (1, "North", "Quay", "Core"),
    (2, "North", "Quay", None),
    (3, "north", "Quay ", "N/A"),
    (4, None, None, ""),
    (5, None, None, "Core"),
    (6, "*", 'Mills, "Lower"', "Core"),
    (7, "Süd", "N/A", "Outer"),
]
_PAYMENTS = [
    (1, " Card "),
    (2, 'Notes, "coins"'),
    (3, "two\r\nlines\\"),
    (4, " Card "),
    (5, ""),
]
_CSV_LINES = [
    '1,"North","Quay, East","Core"',
    '1,North,"""Quay""",',
    '2,"",, Core ',
    "003,N/A,Süd\\,#x",
    '"4","a""",",",""""',
    "5,too,few",
    "5,one,too,many,",
    " 6,a,b,c",
    "-6,a,b,c",
    "٦,a,b,c",
    "1234567890123456789,a,b,c",
    ",,,",
    " ",
    "",
    None,
]


def write_edge_case_inputs(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables with edge-case data and return the directory path."""
    rng = random.Random(seed)
    trips = _generate_bronze_trips(rng)
    tables = {
        "bronze_trips": trips,
        "trip_extracts": [_generate_extract_row(rng, row) for row in trips],
        "fare_corrections": _generate_corrections(rng, trips),
        "fare_versions": [_generate_version(rng) for _ in range(700)],
        "fare_inquiries": [
            _generate_inquiry(rng, inquiry_id) for inquiry_id in range(300)
        ],
        "zone_lookup": _rows_to_dicts("zone_lookup", _ZONES),
        "payment_lookup": _rows_to_dicts("payment_lookup", _PAYMENTS),
        "zone_csv_lines": _rows_to_dicts(
            "zone_csv_lines", _generate_zone_editions(rng)
        ),
        "access_grants": _rows_to_dicts(
            "access_grants", [_generate_grant(rng) for _ in range(30)]
        ),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def write_empty_inputs(data_dir: Path) -> str:
    """Write all input tables with no rows and return the directory path."""
    for name in INPUT_COLUMNS:
        pq.write_table(make_arrow_table(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def _rows_to_dicts(table_name: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(INPUT_COLUMNS[table_name], row)) for row in rows]


def _generate_bronze_trips(rng: random.Random) -> list[dict]:
    rows = []
    for ingested_at, source_file in _LOADS:
        timestamps = [
            ts for ts in _BASE_TIMESTAMPS if ts < ingested_at
        ] * 3 + _OUT_OF_RANGE_TIMESTAMPS
        for _ in range(220):
            row = (
                rng.choice(rows[-500:])
                if rows and rng.random() < 0.45
                else _generate_trip(rng, timestamps)
            )
            row = row | {"_ingested_at": ingested_at, "_source_file": source_file}
            rows.append(row)
            while rng.random() < 0.35:
                rows.append(
                    rng.choice([row, _corrupt_row(rng, row), _negate_amounts(row)])
                )
    return rows


def _generate_trip(rng: random.Random, timestamps: list[datetime]) -> dict:
    fare = rng.choice([10.0, 10.0, 12.0, 12.005, 14.0, 20.0, 1.0, 80.0])
    row = trip(
        rng.choice(timestamps) + timedelta(seconds=rng.choice(_OFFSETS)),
        rng.choice(_DURATIONS),
        vendorid=rng.choice([1, 1, 2, None]),
        pulocationid=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, None]),
        dolocationid=rng.choice([2, 2, 2, 1, 3]),
        payment_type=rng.choice([1, 1, 1, 2, 3, 4, 5]),
        passenger_count=rng.choice([1.0, 1.0, 4.9, 5.0]),
        fare_amount=fare,
        total_amount=rng.choice([fare + 6, fare + 6, fare + 6.015, -fare]),
    )
    return _corrupt_row(rng, row) if rng.random() < 0.5 else row


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    columns = rng.sample(list(SOURCE_COLUMNS), 2)
    return row | {
        name: rng.choice(_EDGE_CASE_VALUES[SOURCE_COLUMNS[name]]) for name in columns
    }


def _negate_amounts(row: dict) -> dict:
    return row | {
        name: -row[name] for name in ("fare_amount", "total_amount") if row[name]
    }


def _generate_extract_row(rng: random.Random, row: dict) -> dict:
    year, month = rng.choice([(2023, 12), (2024, 1), (2024, 2), (2024, 10), (2025, 1)])
    delivery_times = [datetime(2024, 2, 3), datetime(2024, 6, 30), datetime(2024, 7, 1)]
    return row | {
        "extract_year": year,
        "extract_month": month,
        "delivered_at": rng.choice(delivery_times[: 1 + month % 3]),
        "core_zone_fee": rng.choice([None, 0.75, math.nan]),
    }


def _generate_corrections(rng: random.Random, trips: list[dict]) -> list[dict]:
    target_trips = rng.sample(trips, 150)
    deltas = [*_NULL_AND_NON_FINITE, 0.0, 0.004, 0.005, 5.0, 5.0, -5.0, -5.0, 1.115]
    rows = [
        rng.choice(target_trips)
        | {
            "correction_id": i,
            "fare_delta": rng.choice(deltas),
            "requested_at": datetime.max,
        }
        for i in range(400)
    ]
    return rows + rng.sample(rows, 50)


def _random_history_timestamp(rng: random.Random) -> datetime:
    month_start = datetime(rng.choice([2023, 2023, 2024]), rng.randint(1, 6), 1)
    return month_start + timedelta(microseconds=rng.choice([0, 0, 1, -1]))


def _random_history_trip_id(rng: random.Random) -> str:
    if rng.random() < 0.4:
        return "busy"
    return f"{rng.choice(['t', 't', 'T', ' t'])}{rng.randint(1, 50)}"


def _generate_version(rng: random.Random) -> dict:
    return {
        "trip_id": _random_history_trip_id(rng),
        "fare_amount": rng.choice([*_NULL_AND_NON_FINITE, 5.0, 5.0, 5.0, 5.0]),
        "total_amount": rng.choice([*_NULL_AND_NON_FINITE, 7.005, 7.005, 7.005, -8.0]),
        "payment_type_id": rng.choice([None, 1, 1, 2]),
        "pickup_at": datetime(2023, rng.randint(1, 2), 1),
        "valid_from": _random_history_timestamp(rng),
        "valid_to": rng.choice(
            [None, _random_history_timestamp(rng), _random_history_timestamp(rng)]
        ),
    }


def _generate_inquiry(rng: random.Random, inquiry_id: int) -> dict:
    return {
        "inquiry_id": inquiry_id,
        "trip_id": None if rng.random() < 0.05 else _random_history_trip_id(rng),
        "asked_for": rng.choice(
            [
                None,
                *_OUT_OF_RANGE_TIMESTAMPS,
                *(_random_history_timestamp(rng) for _ in range(20)),
            ]
        ),
    }


def _generate_zone_editions(rng: random.Random) -> list[tuple]:
    sizes = {
        date(2024, 1, 15): 15,
        date(2024, 3, 10): 15,
        date(2024, 9, 1): 0,
        date(2025, 6, 1): 5,
    }
    return [
        (edition, line_number, line)
        for edition, size in sizes.items()
        for line_number, line in enumerate(
            ["9,a,header,line", *rng.sample(_CSV_LINES, size)], start=1
        )
    ]


def _generate_grant(rng: random.Random) -> tuple:
    borough = rng.choice(["*", "North", "North", "north", "North ", "Süd", None])
    return rng.randint(1, 14), rng.choice(["analyst", "auditor"]), borough
