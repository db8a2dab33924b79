"""Streaming jobs that incrementally update counts, weather, features and the hour-of-week profile.

Each job requires its own store and maintains the corresponding table from `zonepulse.plans.refresh`.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.clock import TimestampLike
from zonepulse.operators.frames import drop_incomplete, union_tables
from zonepulse.operators.trips import pickups, valid_pickups
from zonepulse.operators.weather import observations
from zonepulse.plans import refresh
from zonepulse.schemas import (
    FHV_TRIPS_SCHEMA,
    WEATHER_MEASURES,
    STATION_READINGS_SCHEMA,
    TAXI_TRIPS_SCHEMA,
)
from zonepulse.sources.store import TableStore, Transaction
from zonepulse.streaming.runner import Arrivals, start_store_stream


@dataclass(frozen=True)
class TripArrivals:
    """Streaming source of taxi and for-hire vehicle pickups, filtered to `start <= pickup_time < end`."""

    taxi: Arrivals
    hire: Arrivals
    start: TimestampLike | None = None
    end: TimestampLike | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        trip_streams = [
            self.taxi.stream(spark, TAXI_TRIPS_SCHEMA),
            self.hire.stream(spark, FHV_TRIPS_SCHEMA),
        ]
        return valid_pickups(
            union_tables([pickups(trips) for trips in trip_streams]),
            self.start,
            self.end,
        )


@dataclass(frozen=True)
class StationArrivals:
    """Streaming source of weather station readings from `first_day` to `last_day`, inclusive."""

    readings: Arrivals
    first_day: date = date.min
    last_day: date = date.max

    def stream(self, spark: SparkSession) -> DataFrame:
        observations_df = observations(
            self.readings.stream(spark, STATION_READINGS_SCHEMA),
            self.first_day,
            self.last_day,
        )
        return observations_df.select("station_id", "datetime", *WEATHER_MEASURES)


def stream_counts(
    store: TableStore, trips: TripArrivals, every: str | None = None
) -> StreamingQuery:
    """Maintain `COUNTS`, the trip counts per hour and zone."""
    return start_store_stream(
        store, trips.stream(store.spark), refresh.add_trips, every
    )


def stream_profile(
    store: TableStore, trips: TripArrivals, every: str | None = None
) -> StreamingQuery:
    """Maintain `PROFILE`, each zone's mean count per hour of the week."""
    return start_store_stream(
        store, trips.stream(store.spark), refresh.add_to_profile, every
    )


def stream_weather(
    store: TableStore, stations: StationArrivals, every: str | None = None
) -> StreamingQuery:
    """Maintain `CITY_WEATHER`, updating past hours when late observations arrive."""
    return start_store_stream(
        store, stations.stream(store.spark), refresh.add_observations, every
    )


def stream_features(
    store: TableStore,
    trips: TripArrivals,
    stations: StationArrivals,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `FEATURES` from trip and weather data that arrive independently.

    One query reads all three input directories, so the table has a single writer and neither stream blocks the other.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            refresh.update_features(
                txn,
                drop_incomplete(batch_df, "pickup_time"),
                drop_incomplete(batch_df, "datetime"),
            )
        finally:
            batch_df.unpersist()

    return start_store_stream(
        store,
        union_tables([trips.stream(store.spark), stations.stream(store.spark)]),
        process_batch,
        every,
    )
