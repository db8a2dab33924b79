"""Synthetic raw tables for a small test city, including deliberately corrupted values.

Demand has built-in weekly seasonality and a rain effect, and is skewed: one zone has over a third of the trips.
The date range spans both DST transitions, a year boundary and a leap day.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import parse_datetime, write_parquet_file
from tests.trees import random_trees
from zonepulse import schemas

FIRST_HOUR = parse_datetime("2023-10-28 00:00")
LAST_HOUR = parse_datetime("2024-03-12 23:00")
HOURS = [
    FIRST_HOUR + timedelta(hours=step)
    for step in range((LAST_HOUR - FIRST_HOUR) // timedelta(hours=1) + 1)
]
DAY_WITHOUT_TRIPS = date(2023, 12, 18)
DAY_WITHOUT_WEATHER = date(2024, 3, 5)
HUGE_ZONE = 2**40 + 1
NEW_ZONE = 300
CLOSED_ZONE = 12

# Zone id -> (mean trips per hour, peak hour of day). Demand triples around the peak hour.
ZONES = {
    147: (5.0, 8),
    7: (1.5, 22),
    0: (1.0, 8),
    -5: (0.5, 22),
    HUGE_ZONE: (0.3, 14),
    999: (0.01, 3),
}
ZONES |= {NEW_ZONE: (1.0, 14), CLOSED_ZONE: (0.6, 3)}

OUT_OF_RANGE_TIMES = [
    "1969-12-31 23:30:00",
    "1985-01-21 10:00:00",
    "1986-01-20 10:00:00",
    "2020-06-19 10:00:00",
    "2021-06-18 10:00:00",
    "2021-12-31 23:59:59",
    "2022-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2038-01-19 03:14:08",
]


def is_rainy_hour(hour: datetime) -> bool:
    return (hour - FIRST_HOUR) // timedelta(hours=5) % 11 == 0


def trips(rng: random.Random) -> list[tuple]:
    """Generate trip records as (zone, pickup time, file month) tuples."""
    records = []
    for hour in HOURS:
        for zone, (base_rate, peak_hour) in ZONES.items():
            is_active = {
                NEW_ZONE: hour >= parse_datetime("2024-02-20"),
                CLOSED_ZONE: hour < parse_datetime("2024-01-01"),
            }.get(zone, True)
            if not is_active or hour.date() == DAY_WITHOUT_TRIPS:
                continue
            mean_trips = (
                base_rate
                * (3 if abs(hour.hour - peak_hour) <= 1 else 1)
                * (1.8 if is_rainy_hour(hour) else 1)
            )
            surge_factor = 8 if hour.day == 20 and 9 <= hour.hour <= 11 else 1
            for _ in range(
                int(mean_trips * surge_factor * rng.uniform(0.7, 1.3) + rng.random())
            ):
                ingested_at = hour + timedelta(
                    days=31 if rng.random() < 0.03 and hour.month != 3 else 0
                )
                records.append(
                    (
                        zone,
                        hour + timedelta(seconds=rng.randrange(3600)),
                        ingested_at.date().replace(day=1),
                    )
                )
    march = date(2024, 3, 1)
    records += [(7, parse_datetime(time), march) for time in OUT_OF_RANGE_TIMES]
    records += [
        (None, LAST_HOUR, march),
        (7, None, march),
        (None, None, march),
        (7, parse_datetime("2024-03-01"), date(2024, 2, 1)),
    ]
    return records + rng.sample(records, 200)


def text_trips() -> list[tuple]:
    zones = [
        "7.0",
        "007",
        " 7 ",
        "7.7",
        "7.",
        "+7",
        "-5.9",
        "7e0",
        ".7e1",
        "7d",
        "7f",
        "0x7",
        "NaN",
        "1e30",
        "1e15",
    ]
    zones += ["999999999999999", "７", "", "7\n", "\t7", None]
    times = [
        "2024-03-10 02:30:00",
        "2024-02-29T23:59:59.9999999",
        " 2024-01-05 10:00:00  ",
        "2023-02-29 10:00:00",
    ]
    times += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05",
        "2024-01-05 10:00:00Z",
        "2024-1-5 10:00:00",
    ]
    times += [
        "2024-01-05 10:00:00.",
        "2024-01-05 10:00:00\n",
        "0000-00-00 00:00:00",
        "",
        None,
    ]
    return [(zone, time, date(2024, 1, 1)) for zone in zones for time in times]


def make_station_reading(
    station_id: str | None, time: datetime, **measurements
) -> dict:
    time_fields = dict(
        zip(
            ("obs_year", "obs_month", "obs_day", "obs_hour", "obs_minute"),
            time.timetuple(),
        )
    )
    return {
        "station_id": station_id,
        "station_name": "FIELD",
        "latitude": 40.5,
        **time_fields,
        **measurements,
    }


def station_readings(rng: random.Random) -> list[dict]:
    dirty_values = [
        None,
        "",
        "T",
        "NaN",
        "inf",
        "3f",
        "1,5",
        "1e999",
        "−3.5",
        " 4.5 ",
        "+.5",
        "5.",
        "1.2e1",
        "0x10",
    ]

    def format_or_corrupt(value: float) -> str | None:
        return rng.choice(dirty_values) if rng.random() < 0.08 else f"{value:.1f}"

    records = []
    for hour in HOURS[3:]:
        for station_id in ("A", "B", "a "):
            if hour.date() == DAY_WITHOUT_WEATHER or rng.random() < (
                0.97 if station_id == "a " else 0.2
            ):
                continue
            for minute in (0, 30, 59) if is_rainy_hour(hour) else (51,):
                measurements = {
                    name: format_or_corrupt(rng.gauss(10, 5))
                    for name in schemas.WEATHER_MEASURES
                    if name != "wind_gust"
                }
                measurements["precipitation"] = (
                    format_or_corrupt(rng.uniform(0.2, 2))
                    if is_rainy_hour(hour)
                    else rng.choice(["0.0", None])
                )
                records.append(
                    make_station_reading(
                        station_id, hour.replace(minute=minute), **measurements
                    )
                )
    records += [
        make_station_reading(
            station_id, parse_datetime("2024-01-09 10:00"), temperature="40"
        )
        for station_id in (None, "", 'pipe|"quote')
    ]
    records += [
        make_station_reading("B", parse_datetime(time), temperature="1")
        for time in ("2022-12-31 23:59", "2024-12-31 23:59", "2025-01-01")
    ]
    invalid_time_fields = [
        {"obs_hour": 24},
        {"obs_minute": 60},
        {"obs_month": 2, "obs_day": 30},
        {"obs_year": None},
    ]
    records += [
        make_station_reading("A", parse_datetime("2024-01-09 10:00"), temperature="99")
        | fields
        for fields in invalid_time_fields
    ]
    return records + rng.sample(records, 100)


def make_weather_body(first_local_hour: str, hours: int = 72, **overrides) -> str:
    """Build a weather API response body, with optional overrides for the `hourly` fields."""
    times = [
        f"{parse_datetime(first_local_hour) + timedelta(hours=step):%Y-%m-%dT%H:%M}"
        for step in range(hours)
    ]
    hourly = {
        "time": times,
        "temperature_2m": [
            None if step % 17 == 5 else step / 4 - 3 for step in range(hours)
        ],
        "relative_humidity_2m": [40 + step % 50 for step in range(hours)],
        "precipitation": [[0, 0.0, 0.4, None][step % 4] for step in range(hours)],
        "wind_speed_10m": [3.6 * (step % 9) for step in range(hours)],
    }
    return json.dumps({"timezone": "America/New_York", "hourly": hourly | overrides})


def weather_responses() -> list[tuple]:
    day = "2024-01-08"
    valid_body = make_weather_body(day)
    times = json.loads(valid_body)["hourly"]["time"]
    bodies = [
        valid_body,
        valid_body,
        json.dumps(json.loads(valid_body), indent=2),
        make_weather_body(day, time=times[::-1]),
        make_weather_body(day, time=times[:30] + times[29:-1]),
        make_weather_body(day, hours=50),
        make_weather_body(day, hours=0),
        make_weather_body(day, time=[None, *times[1:]]),
        make_weather_body(day, time=["2024-02-30T00:00", *times[1:]]),
        make_weather_body(day, time=[f"{time}:00" for time in times]),
        make_weather_body(day, time="soon"),
        make_weather_body(day, precipitation=[0] * 71),
        make_weather_body(day, precipitation=["0.5"] * 72),
        make_weather_body(day, precipitation=None),
        valid_body.replace("hourly", "Hourly"),
        valid_body[:-1],
        valid_body + " trailing",
        f"[{valid_body}]",
        "<html>busy</html>",
        "",
        None,
    ]
    records = [
        (100 - index, parse_datetime(f"{day} 15:00"), body)
        for index, body in enumerate(bodies)
    ]
    return records + [
        (1, parse_datetime("2023-11-04 16:20:05"), make_weather_body("2023-11-04")),
        (
            2,
            parse_datetime("2024-03-09 14:59:59.5"),
            make_weather_body("2024-03-09", precipitation=[1] * 72),
        ),
        (3, parse_datetime("2024-03-09 14:59:59.5"), make_weather_body("2024-03-09")),
        (4, parse_datetime("2024-03-11 10:00"), '{"error": true}'),
    ]


def make_forecast_document(
    document_id: int, generated_at: str | None, entries: list | None, **metadata
) -> dict:
    field_names = ("hour", schemas.ZONE, "prediction")
    predictions = entries and [
        entry and dict(zip(field_names, entry)) for entry in entries
    ]
    return {
        "document_id": document_id,
        "generated_at": generated_at,
        "predictions": predictions,
        **metadata,
    }


def forecast_documents(rng: random.Random) -> list[dict]:
    def make_entries(start_utc: str, hours: int) -> list[tuple]:
        timestamps = [
            f"{parse_datetime(start_utc) + timedelta(hours=step):%Y-%m-%dT%H:%M:%S}Z"
            for step in range(hours)
        ]
        return [
            (hour, zone, rng.choice([0, 0.5, 2, 25, 74.9, 350, 750]))
            for hour in timestamps
            for zone in ZONES
        ]

    dirty_entries = [
        ("2023-11-05T01:00:00-04:00", 147, 1),
        ("2023-11-05T01:00:00-05:00", 147, 0.25),
        ("2023-11-05T11:30:00.000+05:30", 7, float("nan")),
        ("2023-11-05T06:00:00Z", 0, float("-inf")),
        ("2023-11-05T07:00:00Z", 0, -2),
        ("2023-11-05T07:30:00.25Z", 7, None),
        ("2023-11-05T07:00:00", 7, 9),
        ("2023-11-05T24:00:00Z", 7, 9),
        ("2023-02-29T07:00:00Z", 7, 9),
        ("2023-11-05T07:00:00Z", None, 9),
        (None, 7, 9),
        None,
    ]
    shared_entries = make_entries("2024-03-10 05:00", 6)
    return [
        make_forecast_document(
            9,
            "2023-11-05T02:00:00Z",
            make_entries("2023-11-05 03:00", 6),
            horizon_hours=6,
            zone_count=8,
            model_path="a",
        ),
        make_forecast_document(
            3,
            "2023-11-04T22:59:59.999999-04:00",
            make_entries("2023-11-05 04:00", 6) + dirty_entries,
            prediction_count=48,
        ),
        make_forecast_document(
            4,
            "2023-11-05T02:30:00Z",
            make_entries("2023-11-05 01:00", 6)[::-1],
            model_path="a",
        ),
        make_forecast_document(
            5,
            "2024-03-10T04:15:00+00:00",
            shared_entries,
            model_path="b",
            horizon_hours=48,
        ),
        make_forecast_document(
            6, "2024-03-10T04:15:00+00:00", shared_entries, model_path="b"
        ),
        make_forecast_document(
            7,
            "2024-03-11T00:00:00.000001Z",
            make_entries("2024-03-11 01:00", 300),
            model_path="",
        ),
        make_forecast_document(1, "pending", shared_entries),
        make_forecast_document(2, None, [None]),
        make_forecast_document(10, "2024-01-01T00:00:00Z", []),
        make_forecast_document(11, "2024-01-02T00:10:00Z", None),
    ]


ZONE_SHAPES = [
    (147, "Harbor", "Old Town", "Core", "POLYGON ((0 0, 0 1, 1 1, 0 0))"),
    (147, "harbor", "Älvsby", "Core", "POLYGON ((1 1, 1 2, 2 2, 1 1))"),
    (147, "harbor", "Älvsby", "Core", "POLYGON ((1 1, 1 2, 2 2, 1 1))"),
    (7, "", "", None, None),
    (0, "Harbor", " ", None, None),
    (-5, "Unknown", None, None, None),
    (55, None, "No Trips", None, None),
]

MODEL_SCORES = [
    ("b", 1.0, 0.5),
    ("b", 1.0, 0.5),
    (" a", 1.0, 0.7),
    ('blend, "wide"\nsecond line', 0.5, 0.7),
    ("é", float("inf"), 0.1),
    ("", 0.1, 0.1),
    (None, 0.1, 0.1),
    ("diverged", float("nan"), 0.1),
    ("unscored", 0.1, None),
]


def write(folder: Path) -> None:
    rng = random.Random(7)
    feeds = {schemas.TAXI_PICKUP_COLUMN: [], schemas.FHV_PICKUP_COLUMN: []}
    for zone, pickup_time, file_month in trips(rng):
        pickup_column = rng.choice(list(feeds))
        feeds[pickup_column].append(
            {schemas.ZONE: zone, pickup_column: pickup_time, "file_month": file_month}
        )
    zones_schema = "locationid bigint, borough string, zone_name string, service_zone string, geometry_wkt string"
    tables = {
        "taxi_trips": (schemas.TAXI_TRIPS_SCHEMA, feeds[schemas.TAXI_PICKUP_COLUMN]),
        "hire_trips": (schemas.FHV_TRIPS_SCHEMA, feeds[schemas.FHV_PICKUP_COLUMN]),
        "text_trips": (
            "pulocationid string, tpep_pickup_datetime string, file_month date",
            text_trips(),
        ),
        "station_readings": (schemas.STATION_READINGS_SCHEMA, station_readings(rng)),
        "weather_responses": (schemas.WEATHER_RESPONSES_SCHEMA, weather_responses()),
        "forecast_documents": (
            schemas.FORECAST_DOCUMENTS_SCHEMA,
            forecast_documents(rng),
        ),
        "taxi_zones": (zones_schema, ZONE_SHAPES),
        "model_scores": (schemas.MODEL_SCORES_SCHEMA, MODEL_SCORES),
        "model_trees": (schemas.MODEL_TREES_SCHEMA, random_trees(rng, 9)),
    }
    for name, (schema, records) in tables.items():
        write_parquet_file(folder / f"{name}.parquet", schema, records)
