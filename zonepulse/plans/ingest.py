"""Jobs that ingest raw files into the count, weather, feature and zone tables.

Each job publishes its output only once it is complete, overwriting any previous version.
"""

import posixpath
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonepulse.functions.clock import TimestampLike
from zonepulse.operators import trips, weather
from zonepulse.operators.features import build_feature_table
from zonepulse.operators.frames import coerce_types
from zonepulse.operators.zones import zone_dimension
from zonepulse.schemas import WEATHER_MEASURES, ZONE, ZONE_HOUR_KEYS
from zonepulse.session import map_concurrently
from zonepulse.sources import files
from zonepulse.sources.history import read_counts, read_hourly_tables, read_pickups
from zonepulse.sources.scratch import materialize
from zonepulse.sources.tables import (
    EmptyResultError,
    TableReport,
    read_parquet,
    write_validated_parquet,
    write_parquet,
)
from zonepulse.sources.weather import read_station_files

# File name suffixes for derived tables.
NORMALIZED_SUFFIX = "_normalized"
BY_STATION_SUFFIX = "_by_station"


def normalize_hire_files(
    spark: SparkSession, inputs: files.InputPaths, out_folder: str | None = None
) -> list[str]:
    """Copy each for-hire file to `<name>_normalized.parquet`, with the taxi feed's name for the pickup time.

    Copies go to `out_folder`, or beside their input, where a rerun does not take them for input again.
    Every file is checked before any is written. Returns the paths of the copies.
    """
    source_by_target = {}
    for path in files.expand_inputs(spark, inputs, ".parquet"):
        stem = posixpath.splitext(files.name_of(path))[0]
        target = files.join(
            out_folder or files.parent_of(path), f"{stem}{NORMALIZED_SUFFIX}.parquet"
        )
        if (
            not stem.endswith(NORMALIZED_SUFFIX)
            and source_by_target.setdefault(target, path) != path
        ):
            raise ValueError(
                f"{source_by_target[target]} and {path} would both be written to {target}"
            )
    if not source_by_target:
        raise ValueError(f"All inputs are normalized already: {inputs!r}")

    def read_and_normalize(target: str) -> tuple[DataFrame, str]:
        with files.blaming(source_by_target[target]):
            return (
                trips.normalize_trip_schema(
                    spark.read.parquet(source_by_target[target])
                ),
                target,
            )

    map_concurrently(
        spark,
        lambda write_args: write_parquet(*write_args),
        map_concurrently(spark, read_and_normalize, source_by_target),
    )
    return list(source_by_target)


def ingest_trips(
    spark: SparkSession,
    inputs: files.InputPaths,
    out: str,
    time_columns: Sequence[str] = trips.PICKUP_COLUMNS,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    append: bool = False,
) -> TableReport:
    """Count trips with `start <= pickup < end` per hour and zone, and write the counts sorted by those keys.

    The pickup time is the first of `time_columns` present in each file. Raises an error if no trips are found.
    With `append` the counts are added to those at `out`, so ingesting a file twice double-counts it;
    use `zonepulse.plans.deliveries` to track processed files.
    """
    counts_df = trips.hourly_zone_counts(
        trips.valid_pickups(read_pickups(spark, inputs, time_columns), start, end)
    )
    if append and files.exists(spark, out):
        new_counts_df = materialize(counts_df, "added_counts")
        if new_counts_df.isEmpty():
            raise EmptyResultError(f"No trips to add to {out}")
        counts_df = trips.merge_counts(read_counts(spark, out), new_counts_df)
    return write_validated_parquet(
        counts_df.orderBy(*ZONE_HOUR_KEYS), out, "hour", ZONE
    )


def audit_trips(
    spark: SparkSession,
    feeds: Mapping[str, files.InputPaths],
    quarantine_path: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Quarantine rejected rows with their rejection reason, and return a row count audit per feed and month."""
    trips_df = trips.union_feeds(
        {feed: read_parquet(spark, inputs) for feed, inputs in feeds.items()}
    )
    write_parquet(trips.dropped_trips(trips_df, start, end), quarantine_path)
    return trips.audit_files(trips_df, start, end)


def observations_filename(first_day: date, last_day: date) -> str:
    return f"weather_hourly_{first_day}_to_{last_day}.parquet"


def ingest_stations(
    spark: SparkSession,
    inputs: files.InputPaths,
    out_folder: str,
    first_day: date,
    last_day: date,
    station_ids: Sequence[str] | None = None,
) -> TableReport:
    """Parse station files into typed observations and write them to a table named after the date range.

    Includes all stations if `station_ids` is None. Raises an error if it is empty or no rows are found.
    """
    observations_df = weather.observations(
        read_station_files(spark, inputs, station_ids), first_day, last_day
    )
    out = files.join(out_folder, observations_filename(first_day, last_day))
    return write_validated_parquet(observations_df, out, "datetime", "station_id")


def roll_up_weather(
    spark: SparkSession, observations: files.InputPaths, out: str
) -> DataFrame:
    """Write hourly citywide weather to `out`, and hourly per-station weather next to it with suffix `_by_station`."""
    observations_df = read_parquet(
        spark,
        observations,
        lambda df: coerce_types(df, ["datetime"], numbers=WEATHER_MEASURES),
    )
    station_hourly_df = weather.station_hourly_weather(
        weather.station_totals(observations_df)
    )
    written_df = write_parquet(
        station_hourly_df.sortWithinPartitions(*weather.STATION_HOUR),
        files.with_suffix(out, BY_STATION_SUFFIX),
    )
    return write_parquet(
        weather.citywide_hourly_weather(written_df).orderBy("hour"), out
    )


def store_features(
    spark: SparkSession,
    counts: files.InputPaths,
    city_weather: files.InputPaths,
    out: str,
    fill_weather: bool = False,
) -> DataFrame:
    """Build and write the feature table from count files and citywide weather files, each unioned by column name."""
    features_df = build_feature_table(
        read_counts(spark, counts),
        read_hourly_tables(spark, city_weather),
        fill_weather,
    )
    return write_parquet(features_df, out)


def store_zones(spark: SparkSession, shapes: files.InputPaths, out: str) -> DataFrame:
    """Write the zone dimension table, using the same join key as trips and forecasts."""
    return write_parquet(read_parquet(spark, shapes, zone_dimension), out)
