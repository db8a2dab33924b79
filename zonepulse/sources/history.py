"""Readers for trip files and the hourly tables derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators.frames import (
    coerce_types,
    drop_incomplete,
    resolve_column_name,
)
from zonepulse.operators.trips import PICKUP_COLUMNS, pickups
from zonepulse.schemas import WEATHER_MEASURES, ZONE, ZONE_HOUR_KEYS
from zonepulse.sources.files import InputPaths
from zonepulse.sources.tables import read_parquet


def read_pickups(
    spark: SparkSession,
    inputs: InputPaths,
    time_columns: Sequence[str] = PICKUP_COLUMNS,
) -> DataFrame:
    """Read pickups from trip files whose column names and types may differ.

    Raises an error if a file has none of the `time_columns` or lacks the zone column.
    """
    return read_parquet(spark, inputs, lambda trips_df: pickups(trips_df, time_columns))


def read_hourly_tables(spark: SparkSession, inputs: InputPaths) -> DataFrame:
    """Read count, weather or feature tables, union them by column name and drop rows without a valid `hour`."""

    def normalize_types(df: DataFrame) -> DataFrame:
        id_cols, measure_cols = (
            [name for name in names if name in df.columns]
            for names in ([ZONE], WEATHER_MEASURES)
        )
        return coerce_types(
            df,
            times=[resolve_column_name(df, "hour")],
            ids=id_cols,
            numbers=measure_cols,
        )

    return drop_incomplete(read_parquet(spark, inputs, normalize_types), "hour")


def read_counts(spark: SparkSession, inputs: InputPaths) -> DataFrame:
    """Read hourly trip counts from count or feature tables."""
    return read_hourly_tables(spark, inputs).select(*ZONE_HOUR_KEYS, "trip_count")
