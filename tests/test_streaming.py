"""Streaming results must match batch results regardless of arrival order or mid-batch failures."""

import json
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_city import (
    make_forecast_document,
    make_station_reading,
    make_weather_body,
)
from tests.support import (
    parse_datetime,
    before_every_write,
    get_query_plan,
    rows,
    fail_before_commit,
    table,
    write_parquet_file,
)
from zonepulse import schemas
from zonepulse.plans import refresh
from zonepulse.plans.forecasting import Forecaster
from zonepulse.queries.dataset import PERIOD
from zonepulse.schemas import FHV_PICKUP_COLUMN, TAXI_PICKUP_COLUMN, ZONE
from zonepulse.sources.store import TableStore
from zonepulse.streaming import forecasts, history
from zonepulse.streaming.runner import Arrivals

JANUARY = parse_datetime("2024-01-07 02:00")
MARCH = parse_datetime("2024-03-10 02:00")
SCHEMAS = {
    "taxi": f"{TAXI_PICKUP_COLUMN} timestamp_ntz, {ZONE} bigint",
    "hire": f"{FHV_PICKUP_COLUMN} timestamp_ntz, {ZONE} bigint",
    "stations": schemas.STATION_READINGS_SCHEMA,
    "responses": schemas.WEATHER_RESPONSES_SCHEMA,
    "documents": schemas.FORECAST_DOCUMENTS_SCHEMA,
}


class LandingZone:
    """Input directories and output table store for a streaming test."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.store = TableStore(spark, str(folder / "store"))
        self.arrivals = {name: Arrivals(str(folder / name)) for name in SCHEMAS}
        self.trips = history.TripArrivals(
            self.arrivals["taxi"], self.arrivals["hire"], **PERIOD
        )
        self.stations = history.StationArrivals(self.arrivals["stations"])
        for name in SCHEMAS:
            (folder / name).mkdir()

    def deliver(self, start, stop_once: bool = False, **records_by_source) -> None:
        """Write one file per source and run the stream to completion. `stop_once` injects a failure and restart."""
        version = self.store.latest_version()
        for name, records in records_by_source.items():
            write_parquet_file(
                self.folder / name / f"{version}.parquet", SCHEMAS[name], records
            )
        if stop_once:
            with fail_before_commit(version + 1), pytest.raises(
                StreamingQueryException
            ):
                start(self.store).awaitTermination()
        start(TableStore(self.store.spark, self.store.root)).awaitTermination()


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_late_trips_are_counted_after_future_timestamp_outlier(landing):
    def start_stream(store):
        return history.stream_counts(store, landing.trips)

    future_hour = parse_datetime("2024-12-31 23:00")
    landing.deliver(
        start_stream,
        taxi=[(MARCH, 1), (future_hour, 1), (parse_datetime("2038-01-01"), 1)],
        hire=[(MARCH, 1), (None, 1)],
    )
    landing.deliver(start_stream, hire=[(MARCH, None)])
    landing.deliver(start_stream, stop_once=True, hire=[(JANUARY, 1), (MARCH, 1)])
    assert rows(landing.store.read(refresh.COUNTS)) == [
        (JANUARY, 1, 1),
        (MARCH, 1, 3),
        (future_hour, 1, 1),
    ]


def test_batch_replayed_after_commit_is_skipped(landing, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "_expire", raise_interrupted)
        landing.deliver(
            lambda store: history.stream_counts(store, landing.trips), taxi=[(MARCH, 1)]
        )
    restarted_query = history.stream_counts(landing.store, landing.trips)
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress["batchId"] == 0
    assert rows(landing.store.read(refresh.COUNTS)) == [(MARCH, 1, 1)]


def test_late_trip_in_existing_hour_increments_profile_trips_but_not_hours(landing):
    def start_stream(store):
        return history.stream_profile(store, landing.trips)

    landing.deliver(start_stream, taxi=[(JANUARY, 1), (JANUARY, 2)])
    landing.deliver(
        start_stream, stop_once=True, hire=[(JANUARY, 1), (MARCH, 2), (MARCH, 2)]
    )
    assert rows(landing.store.read(refresh.PROFILE)) == [
        (1, 146, 1, 2, 2),
        (2, 146, 2, 3, 1.5),
    ]


def test_station_split_across_batches_is_weighted_once(landing):
    def start_stream(store):
        return history.stream_weather(store, landing.stations)

    first_batch = [
        make_station_reading("A", MARCH, temperature="2"),
        make_station_reading("B", MARCH, temperature="9"),
        make_station_reading(None, MARCH),
    ]
    landing.deliver(start_stream, stations=first_batch)
    landing.deliver(
        start_stream,
        stop_once=True,
        stations=[make_station_reading("A", MARCH, temperature="4", precipitation="1")],
    )
    weather_df = landing.store.read(refresh.CITY_WEATHER)
    assert rows(
        weather_df, "hour", "temperature", "precipitation", "is_rain", "n_stations"
    ) == [(MARCH, 6, 0.5, 1, 2)]


def test_trips_and_weather_join_regardless_of_arrival_order(landing):
    def start_stream(store):
        return history.stream_features(store, landing.trips, landing.stations)

    unmatched_hour = parse_datetime("2024-02-01")
    landing.deliver(
        start_stream,
        stations=[
            make_station_reading("A", MARCH, temperature="9"),
            make_station_reading("A", parse_datetime("2024-04-01")),
        ],
    )
    landing.deliver(
        start_stream, taxi=[(JANUARY, 1), (JANUARY, 2), (unmatched_hour, 1)]
    )
    late_records = {
        "hire": [(MARCH, 1), (JANUARY, 1)],
        "stations": [make_station_reading("A", JANUARY, temperature="1")],
    }
    landing.deliver(start_stream, stop_once=True, **late_records)
    feature_rows = rows(
        landing.store.read(refresh.FEATURES),
        "hour",
        ZONE,
        "trip_count",
        "temperature",
        "is_rain",
    )
    assert feature_rows == [
        (JANUARY, 1, 2, 1, 0),
        (JANUARY, 2, 1, 1, 0),
        (unmatched_hour, 1, 1, None, None),
        (MARCH, 1, 1, 9, 0),
    ]


def test_only_newer_valid_response_replaces_forecast(landing, city, tmp_path):
    forecaster = Forecaster.load(city.path("model_trees"), city.baseline)
    output_path = tmp_path / "forecast.json"
    body = make_weather_body("2024-01-08")

    def process_responses(*responses, stop_once=False):
        records = [
            (response_id, parse_datetime(f"2024-01-08 {time}"), text)
            for response_id, time, text in responses
        ]
        landing.deliver(
            lambda store: forecasts.stream_forecasts(
                store, landing.arrivals["responses"], forecaster, str(output_path)
            ),
            stop_once,
            responses=records,
        )
        return rows(
            landing.store.read(forecasts.PUBLISHED_FORECASTS)
            .groupBy("response_id")
            .count()
        )

    assert process_responses((1, "12:00", None)) == [] and not output_path.exists()
    assert process_responses((5, "10:00", body), (9, "09:00", body)) == [(5, 7 * 48)]
    assert process_responses((4, "10:00", body), (2, "13:00", "{}")) == [(5, 7 * 48)]
    assert process_responses((3, "11:30", body), stop_once=True) == [(3, 7 * 48)]
    assert (
        json.loads(output_path.read_text())["generated_at"]
        == "2024-01-08T11:30:00+00:00"
    )
    assert rows(
        landing.store.read(forecasts.REJECTED_RESPONSES), "response_id", "status"
    ) == [(1, "bad_json"), (2, "no_time")]


def test_late_document_does_not_overwrite_newer_predictions(landing):
    def start_stream(store):
        return forecasts.stream_latest_predictions(store, landing.arrivals["documents"])

    def make_document(document_id, generated_time, predictions_by_zone):
        entries = [
            ("2024-01-02T00:00:00Z", zone, value)
            for zone, value in predictions_by_zone.items()
        ]
        return make_forecast_document(
            document_id, f"2024-01-01T{generated_time}:00Z", entries
        )

    landing.deliver(
        start_stream, documents=[make_document(5, "12:00", {1: 10, 2: 20, 3: 30})]
    )
    late_documents = [
        make_document(9, "11:00", {1: 0, 4: 40}),
        make_document(6, "12:00", {2: 21, 3: None}),
    ]
    landing.deliver(start_stream, stop_once=True, documents=late_documents)
    latest_predictions = rows(
        landing.store.read(forecasts.LATEST_PREDICTIONS),
        ZONE,
        "prediction",
        "document_id",
    )
    assert latest_predictions == [(1, 10, 5), (2, 21, 6), (3, 30, 5), (4, 40, 9)]


def test_entries_from_single_document_file_are_sorted_with_enough_partitions(
    spark, landing, monkeypatch
):
    monkeypatch.setattr("zonepulse.operators.frames._ROWS_PER_TASK", 10)
    n_documents = 2 * spark.sparkContext.defaultParallelism
    plans = []
    entries = [("2024-01-02T00:00:00Z", zone, 1) for zone in range(10)]
    documents = [
        make_forecast_document(document_id, "2024-01-01T12:00:00Z", entries)
        for document_id in range(n_documents)
    ]
    write_parquet_file(
        landing.folder / "documents" / "all.parquet",
        SCHEMAS["documents"],
        [*documents, make_forecast_document(-1, None, None)],
    )
    with before_every_write(lambda df: plans.append(get_query_plan(df))):
        forecasts.stream_latest_predictions(
            landing.store, landing.arrivals["documents"]
        ).awaitTermination()
    assert re.search(rf"rangepartitioning\(generated_at.*, {n_documents}\)", plans[0])
    latest_predictions = rows(
        landing.store.read(forecasts.LATEST_PREDICTIONS), ZONE, "document_id"
    )
    assert latest_predictions == [(zone, n_documents - 1) for zone in range(10)]


def test_alert_is_raised_once_and_trip_count_is_updated(spark, landing):
    hour = "2024-01-07T02:00:00-05:00"
    on_time_document = make_forecast_document(
        1, "2024-01-07T06:00:00Z", [(hour, 1, 0.1), (hour, 2, 1), (hour, 3, 0.1)]
    )
    late_document = make_forecast_document(
        2, "2024-01-07T07:00:00Z", [(hour, 1, 99), (hour, 4, 0)]
    )
    documents_df = table(
        spark, schemas.FORECAST_DOCUMENTS_SCHEMA, [on_time_document, late_document]
    )

    def start_stream(store):
        return forecasts.stream_alerts(store, landing.trips, documents_df)

    landing.deliver(
        start_stream, taxi=[(JANUARY, zone) for zone in (1, 1, 2, 2, 3, 4, 4)]
    )
    landing.deliver(start_stream, stop_once=True, hire=[(JANUARY, 1), (JANUARY, 2)])
    assert rows(
        landing.store.read(forecasts.ALERTS), ZONE, "trip_count", "raised_in_version"
    ) == [(1, 3, 1), (2, 3, 2)]


def test_trip_batch_reads_only_matching_forecast_partitions(spark, landing):
    entries = [
        ("2024-01-07T02:00:00-05:00", 1, 0.1),
        ("2024-02-07T02:00:00-05:00", 1, 0.1),
    ]
    documents_df = table(
        spark,
        schemas.FORECAST_DOCUMENTS_SCHEMA,
        [make_forecast_document(1, "2024-01-01T06:00:00Z", entries)],
    )
    input_files = []
    with before_every_write(lambda df: input_files.extend(df.inputFiles())):
        landing.deliver(
            lambda store: forecasts.stream_alerts(store, landing.trips, documents_df),
            taxi=[(JANUARY, 1)] * 2,
        )
    assert {
        path.split("/")[-2] for path in input_files if "/expected_trips/" in path
    } == {"part=2024-01-01"}
    assert landing.store.read(forecasts.ALERTS).count() == 1
