"""Tests for the raw file ingestion jobs: outputs, reports and input validation."""

from datetime import UTC, date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_city import make_station_reading
from tests.support import parse_datetime, get_query_plan, rows, write_parquet_file
from zonepulse.operators.trips import hourly_zone_counts, valid_pickups
from zonepulse.plans import ingest
from zonepulse.queries.dataset import PERIOD
from zonepulse.schemas import (
    COUNTS_SCHEMA,
    WEATHER_MEASURES,
    STATION_READINGS_SCHEMA,
    ZONE,
)
from zonepulse.sources import files
from zonepulse.sources.history import read_pickups
from zonepulse.sources.tables import EmptyResultError

TAXI_SCHEMA = "tpep_pickup_datetime timestamp_ntz, PULocationID int"
HIRE_SCHEMA = "pickup_datetime timestamp_ntz, PULocationID bigint, Operator string"
TEN = parse_datetime("2024-01-05 10:00")
ELEVEN = parse_datetime("2024-01-05 11:00")
JANUARY = date(2024, 1, 1), date(2024, 1, 31)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out" / "table.parquet")


@pytest.fixture
def taxi_file(tmp_path) -> str:
    trips = [
        (ELEVEN, 1),
        (TEN, 2),
        (TEN, 1),
        (parse_datetime("2024-01-05 10:59:59"), 1),
        (None, 1),
        (TEN, None),
    ]
    return write_parquet_file(tmp_path / "in" / "taxi.parquet", TAXI_SCHEMA, trips)


def test_ingest_writes_sorted_counts_and_returns_report(spark, taxi_file, out):
    report = ingest.ingest_trips(spark, taxi_file, out)
    assert [tuple(row.values()) for row in pq.read_table(out).to_pylist()] == [
        (TEN, 1, 2),
        (TEN, 2, 1),
        (ELEVEN, 1, 1),
    ]
    assert (report.n_rows, report.first_time, report.last_time, report.n_keys) == (
        3,
        TEN,
        ELEVEN,
        2,
    )


def test_time_range_is_start_inclusive_and_end_exclusive(spark, taxi_file, out):
    assert rows(
        ingest.ingest_trips(spark, taxi_file, out, start=TEN, end=ELEVEN).rows
    ) == [(TEN, 1, 2), (TEN, 2, 1)]


def test_ingest_handles_schema_drift_across_files(spark, tmp_path, out):
    trip_by_schema = {
        TAXI_SCHEMA: (TEN, 7),
        "pickup_datetime string, pulocationid double": ("2024-01-05T10:15:00", 7.0),
        "Pickup_Datetime timestamp, PULocationID string": (
            parse_datetime("2024-01-05 15:30").replace(tzinfo=UTC),
            "007",
        ),
    }
    for index, (schema, trip) in enumerate(trip_by_schema.items()):
        write_parquet_file(tmp_path / "in" / f"{index}.parquet", schema, [trip])
    assert rows(ingest.ingest_trips(spark, str(tmp_path / "in"), out).rows) == [
        (TEN, 7, 3)
    ]


@pytest.mark.parametrize(
    "schema", [TAXI_SCHEMA.replace("tpep_", "green_"), TAXI_SCHEMA.replace("PU", "DO")]
)
def test_missing_column_error_includes_file_name(
    spark, taxi_file, tmp_path, out, schema
):
    invalid_path = write_parquet_file(tmp_path / "strange.parquet", schema, [(TEN, 1)])
    with pytest.raises(ValueError, match="strange.parquet: Missing column"):
        ingest.ingest_trips(spark, [taxi_file, invalid_path], out)


def test_append_accumulates_counts_and_empty_result_leaves_output_unchanged(
    spark, taxi_file, out
):
    for _ in range(2):
        ingest.ingest_trips(spark, taxi_file, out, append=True)
    for append in (False, True):
        with pytest.raises(EmptyResultError):
            ingest.ingest_trips(
                spark, taxi_file, out, start="2030-01-01", append=append
            )
    assert rows(spark.read.parquet(out)) == [(TEN, 1, 4), (TEN, 2, 2), (ELEVEN, 1, 2)]


def test_hourly_counts_use_column_pruning_predicate_pushdown_and_one_shuffle(
    spark, city
):
    plan = get_query_plan(
        hourly_zone_counts(
            valid_pickups(read_pickups(spark, city.path("hire_trips")), **PERIOD)
        )
    )
    assert (
        "ReadSchema: struct<pulocationid:bigint,pickup_datetime:timestamp_ntz>" in plan
    )
    assert (
        "GreaterThanOrEqual(pickup_datetime" in plan
        and "IsNotNull(pulocationid)" in plan
    )
    assert "partial_count" in plan and plan.count("hashpartitioning") == 1


def test_normalization_renames_pickup_column_and_is_idempotent(spark, tmp_path):
    write_parquet_file(
        tmp_path / "january.parquet", HIRE_SCHEMA, [(TEN, 1, " a"), (None, None, None)]
    )
    write_parquet_file(
        tmp_path / "february.parquet", HIRE_SCHEMA, [(ELEVEN, 2, "b")] * 2
    )
    for _ in range(2):
        february_path, january_path = ingest.normalize_hire_files(spark, str(tmp_path))
    assert january_path.endswith("/january_normalized.parquet")
    assert spark.read.parquet(january_path).columns == [
        "tpep_pickup_datetime",
        "PULocationID",
        "Operator",
    ]
    assert rows(spark.read.parquet(january_path)) == [
        (None, None, None),
        (TEN, 1, " a"),
    ]
    assert rows(spark.read.parquet(february_path)) == [(ELEVEN, 2, "b")] * 2


def test_normalization_writes_nothing_if_any_input_is_invalid(
    spark, tmp_path, taxi_file
):
    path_a, path_b = (
        write_parquet_file(
            tmp_path / folder / "hire.parquet", HIRE_SCHEMA, [(TEN, 1, "a")]
        )
        for folder in "ab"
    )
    for input_paths, expected_error in (
        ([path_a, taxi_file], "Missing column pickup_datetime"),
        ([path_a, path_b], "would both"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            ingest.normalize_hire_files(spark, input_paths, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_invalid_trips_are_quarantined_with_rejection_reason(spark, city, out):
    audit_pdf = ingest.audit_trips(spark, city.feed_paths, out, **PERIOD).toPandas()
    counts_by_reason = dict(spark.read.parquet(out).groupBy("reason").count().collect())
    assert counts_by_reason == {
        reason: audit_pdf[f"n_{reason}"].sum()
        for reason in ("no_time", "no_zone", "out_of_range")
    }


def write_station_file(path, readings: list[dict], reverse: bool = False) -> None:
    header = [
        "Station_ID",
        "Station_name",
        "Year",
        "Month",
        "Day",
        "Hour",
        "Minute",
        "Latitude",
        "Longitude",
    ]
    header += ["Elevation", "remarks", *WEATHER_MEASURES]
    header = header[::-1] if reverse else header
    readings_with_defaults = (
        {"Year": 2024, "Month": 1, "Day": 5, "Hour": 10, "Minute": 0} | reading
        for reading in readings
    )
    records = [
        header,
        *(
            [str(reading.get(column, "")) for column in header]
            for reading in readings_with_defaults
        ),
    ]
    path.write_text("".join("|".join(record) + "\n" for record in records))


@pytest.fixture
def station_folder(tmp_path) -> str:
    folder = tmp_path / "stations"
    folder.mkdir()
    station_a_readings = [
        {"Station_ID": "A", "temperature": 2, "precipitation": 0.25},
        {"Station_ID": "A", "temperature": " 4 ", "precipitation": 0.75, "Minute": 30},
        {"Station_ID": "a ", "temperature": "M", "Day": 31, "Hour": 23, "Minute": 59},
        {"Station_ID": "A", "Month": 2, "Day": 1, "Hour": 0},
        {"Station_ID": "A", "Hour": 24},
    ]
    write_station_file(folder / "A.psv", station_a_readings)
    write_station_file(
        folder / "B.psv", [{"Station_ID": "B", "temperature": 9}], reverse=True
    )
    (folder / "silent.psv").touch()
    return str(folder)


def test_station_ingest_resolves_columns_by_name_and_includes_end_date(
    spark, station_folder, tmp_path
):
    report = ingest.ingest_stations(spark, station_folder, str(tmp_path), *JANUARY)
    assert report.path.endswith("weather_hourly_2024-01-01_to_2024-01-31.parquet")
    assert (report.n_rows, report.first_time, report.last_time) == (
        4,
        TEN,
        parse_datetime("2024-01-31 23:59"),
    )
    expected = [("A", 2, 1), ("A", 4, 1), ("B", 9, 0), ("a ", None, 0)]
    assert rows(report.rows, "station_id", "temperature", "is_rain") == expected


@pytest.mark.parametrize("pattern, n_rows", [("*.psv", 2), ("{station}.psv", 3)])
def test_station_list_filters_rows_or_files(
    spark, station_folder, tmp_path, pattern, n_rows
):
    assert (
        ingest.ingest_stations(
            spark, f"{station_folder}/{pattern}", str(tmp_path), *JANUARY, ["A"]
        ).n_rows
        == n_rows
    )


@pytest.mark.parametrize("ending", ["", "/"])
def test_station_ingest_reads_parquet_directory_not_written_by_spark(
    spark, tmp_path, ending
):
    folder = tmp_path / "readings.parquet"
    for station in "AB":
        write_parquet_file(
            folder / f"part-{station}.parquet",
            STATION_READINGS_SCHEMA,
            [make_station_reading(station, TEN, temperature="2")],
        )
    report = ingest.ingest_stations(spark, f"{folder}{ending}", str(tmp_path), *JANUARY)
    assert rows(report.rows, "station_id", "temperature") == [("A", 2), ("B", 2)]


def test_quoted_station_names_are_preserved(spark, tmp_path):
    names = ["North\nField", "Pier | 4", '"Old Pier', 'The "Narrows"', ""]
    write_station_file(
        tmp_path / "A.psv",
        [{"Station_name": '"' + name.replace('"', '""') + '"'} for name in names],
    )
    report = ingest.ingest_stations(
        spark, str(tmp_path / "A.psv"), str(tmp_path), *JANUARY
    )
    assert rows(report.rows, "station_name") == [(name,) for name in sorted(names)]


# Synthetic, deliberately malformed records: an unquoted newline, an extra field, and unbalanced quotes.
@pytest.mark.parametrize(
    "names", [["North\nField"], ["Pier | 4"], ['"Old Pier', "Quay"], ['"Old Pier'] * 2]
)
def test_malformed_station_record_raises_and_writes_nothing(spark, tmp_path, names):
    write_station_file(
        tmp_path / "A.psv", [{"Station_name": name} for name in ["Sound", *names]]
    )
    with pytest.raises(Exception, match="A.psv"):
        ingest.ingest_stations(
            spark, str(tmp_path / "A.psv"), str(tmp_path / "out"), *JANUARY
        )
    assert not list((tmp_path / "out").iterdir())


def test_station_ingest_rejects_empty_station_list_and_empty_result(
    spark, station_folder, tmp_path
):
    with pytest.raises(ValueError, match="station list is empty"):
        ingest.ingest_stations(spark, station_folder, str(tmp_path), *JANUARY, [])
    with pytest.raises(EmptyResultError):
        ingest.ingest_stations(
            spark, station_folder, str(tmp_path), *JANUARY, ["unknown"]
        )


def test_citywide_weather_is_mean_of_station_means(
    spark, station_folder, tmp_path, out
):
    observations_path = ingest.ingest_stations(
        spark, station_folder, str(tmp_path), *JANUARY, ["A", "B"]
    ).path
    citywide_df = ingest.roll_up_weather(spark, observations_path, out)
    by_station_df = spark.read.parquet(out.replace("table", "table_by_station"))
    measures = ("temperature", "precipitation", "wind_gust", "is_rain")
    assert rows(by_station_df, "station_id", *measures) == [
        ("A", 3, 1, None, 1),
        ("B", 9, 0, None, 0),
    ]
    assert rows(citywide_df, "hour", *measures) == [(TEN, 6, 0.5, None, 1)]
    with pytest.raises(FileNotFoundError):
        ingest.roll_up_weather(spark, str(tmp_path / "missing.parquet"), out)


@pytest.mark.parametrize(
    "fill, temperatures",
    [(False, [None, 5, 7, None, 5, None]), (True, [None, 5, 7, 7, 5, 5])],
)
def test_store_features_unions_files_and_forward_fills_per_zone(
    spark, tmp_path, out, fill, temperatures
):
    hours = [parse_datetime(f"2024-01-01 0{hour}:00") for hour in range(4)]
    string_hour_schema = "trip_count int, PULocationID int, hour string"
    counts_paths = [
        write_parquet_file(
            tmp_path / "c1.parquet",
            COUNTS_SCHEMA,
            [(hour, 1, 1) for hour in (*hours, None)],
        ),
        write_parquet_file(
            tmp_path / "c2.parquet",
            string_hour_schema,
            [(1, 2, str(hours[1])), (1, 2, str(hours[3])), (1, 2, "noon")],
        ),
    ]
    weather_paths = [
        write_parquet_file(
            tmp_path / "w1.parquet",
            "hour timestamp_ntz, temperature double",
            [(hours[1], 5), (None, 1)],
        ),
        write_parquet_file(
            tmp_path / "w2.parquet",
            "temperature int, hour timestamp_ntz",
            [(7, hours[2])],
        ),
    ]
    features_df = ingest.store_features(
        spark, counts_paths, weather_paths, out, fill_weather=fill
    )
    assert [
        row[2:] for row in rows(features_df, ZONE, "hour", "temperature", "is_holiday")
    ] == [(temperature, 1) for temperature in temperatures]


@pytest.mark.parametrize(
    "id_column", ["locationid int", "LocationID double", "PULocationID bigint"]
)
def test_store_zones_accepts_id_column_aliases_and_missing_attributes(
    spark, tmp_path, out, id_column
):
    shapes_path = write_parquet_file(
        tmp_path / "shapes.parquet",
        f"{id_column}, zone string, area double",
        [(4, " Pier", 1.5)] * 2,
    )
    zones_df = ingest.store_zones(spark, shapes_path, out)
    assert (zones_df.dtypes, rows(zones_df)) == (
        [(ZONE, "bigint"), ("zone_name", "string")],
        [(4, " Pier")] * 2,
    )


def test_append_recovers_from_crash_between_renames_without_data_loss(
    spark, taxi_file, out, monkeypatch
):
    original_rows = rows(ingest.ingest_trips(spark, taxi_file, out).rows)
    original_move = files.move

    def simulate_crash(*_):
        raise SystemExit

    def move_then_crash(*args):
        """Perform the first rename, then fail all later moves and cleanup, even in exception handlers."""
        original_move(*args)
        monkeypatch.setattr(files, "move", simulate_crash)
        monkeypatch.setattr(files.TempDirectory, "remove", simulate_crash)

    monkeypatch.setattr(files, "move", move_then_crash)
    with pytest.raises(SystemExit):
        ingest.ingest_trips(spark, taxi_file, out, append=True)
    monkeypatch.undo()
    assert not Path(out).exists()
    retry_report = ingest.ingest_trips(spark, taxi_file, out, append=True)
    assert rows(retry_report.rows) == [
        (hour, zone, 2 * count) for hour, zone, count in original_rows
    ]
