"""Tests for the raw zone, CSV lookups and the catalog. All input files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import bronze, make_extract_row, make_input_df, trip
from tripmart import Warehouse
from tripmart.models.staging import clean_trips_view_sql
from tripmart.plans.fact import refresh_fact
from tripmart.sources.catalog import Catalog
from tripmart.sources.lookups import ZONE_FIELDS, parse_zone_lines, read_csv, write_csv
from tripmart.sources.raw import LandingError, land_extracts, month_folder, scan_raw
from tripmart.sources.schemas import INPUT_COLUMNS, to_ddl

LOADED_AT = datetime(2025, 4, 1)


def put(warehouse: Warehouse, path: str, **columns) -> None:
    file = Path(warehouse.raw.path, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), file)


def random_text(rng: random.Random, alphabet: str) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, 5)))


def test_landing_overwrites_only_requested_months(spark, warehouse):
    root = warehouse.raw.path
    first_extracts = [
        make_extract_row(1, vendorid=1),
        make_extract_row(1, vendorid=1),
        make_extract_row(2, vendorid=1),
    ]
    land_extracts(make_input_df(spark, "trip_extracts", first_extracts), root)
    second_extracts = [
        make_extract_row(1, 2, vendorid=2),
        make_extract_row(2, 2, vendorid=2),
        make_extract_row(2, 3, vendorid=3, pickup=datetime(1999, 9, 9)),
    ]
    land_extracts(
        make_input_df(spark, "trip_extracts", second_extracts), root, 2024, [2]
    )
    landed_df = scan_raw(spark, root).select(month_folder().alias("folder"), "vendorid")
    january = "year=2024/month=01"
    february = "year=2024/month=02"
    assert collect_sorted_rows(landed_df) == [(january, 1), (january, 1), (february, 3)]


def test_landing_missing_month_fails_before_writing(spark, warehouse):
    with pytest.raises(LandingError, match=r"\[2\]"):
        land_extracts(
            make_input_df(spark, "trip_extracts", [make_extract_row(1)]),
            warehouse.raw.path,
            2024,
            [1, 2],
        )
    assert not warehouse.raw.exists()


def test_scan_raw_widens_mixed_numeric_and_string_column_to_string(spark, warehouse):
    put(warehouse, "a.parquet", badge=[8])
    put(warehouse, "b.parquet", badge=["007"])
    assert collect_sorted_rows(scan_raw(spark, warehouse.raw.path), "badge") == [
        ("007",),
        ("8",),
    ]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        None,
        "N/A",
        "\\N",
        *(random_text(rng, 'a ,"\\#é\n\r\t') for _ in range(2000)),
    ]
    rows = [
        {"payment_type_id": n, "payment_type_description": t}
        for n, t in enumerate(texts)
    ]
    lookup = make_input_df(spark, "payment_lookup", rows)
    path = str(tmp_path / "lookup")
    write_csv(lookup, path)
    assert_same_rows(
        read_csv(spark, path, to_ddl(INPUT_COLUMNS["payment_lookup"])), lookup
    )


def make_csv_lines_df(spark, lines):
    rows = (
        {"edition_date": date(2024, 1, 1), "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=2)
    )
    return make_input_df(spark, "zone_csv_lines", rows)


def test_parse_zone_lines_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    lines, expected = [], []
    for line_no in range(2, 3000):
        fields = [
            random_text(rng, 'a ,"\\#é\t\0') for _ in range(rng.choice([2, 3, 3, 3, 4]))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [line_no, *fields]
        )
        lines.append(buffer.getvalue())
        record = (
            (line_no, *(field or None for field in fields))
            if len(fields) == 3
            else (None,) * 4
        )
        expected.append((line_no, *record))
    assert (
        collect_sorted_rows(
            parse_zone_lines(make_csv_lines_df(spark, lines)), "line_no", *ZONE_FIELDS
        )
        == expected
    )


def test_catalog_publishes_layers_and_reflects_later_loads(spark, warehouse):
    catalog = Catalog(warehouse, prefix="published_")
    for trip_count, pickup in enumerate(
        [datetime(2024, 1, 5), datetime(2024, 2, 5)], start=1
    ):
        warehouse.table("trips").append(bronze(spark, trip(pickup), trip(pickup)))
        refresh_fact(warehouse, warehouse.read("trips"))
        catalog.publish_tables()
        view_sql = clean_trips_view_sql(catalog.name("bronze", "trips"))
        catalog.publish_view("silver", "clean_trips", view_sql)
        assert spark.table("published_bronze.trips").count() == 2 * trip_count
        assert spark.table("published_silver.clean_trips").count() == trip_count
        assert spark.table("published_silver.trip_fact").count() == trip_count
