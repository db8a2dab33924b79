"""Access to a folder of raw tables and the tables derived from them."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonepulse import schemas
from zonepulse.models.ensemble import TreeModel
from zonepulse.models.registry import load_model
from zonepulse.operators import responses, trips, weather
from zonepulse.operators.baselines import (
    Baseline,
    fit_baseline,
    holdout_rows,
    temporal_split,
)
from zonepulse.operators.documents import explode_predictions
from zonepulse.operators.features import build_feature_table, build_tree_features
from zonepulse.operators.frames import union_tables
from zonepulse.operators.zones import zone_dimension
from zonepulse.sources import files
from zonepulse.sources.scratch import create_scratch_path

# Default date range for queries. Rows outside it have invalid timestamps caused by clock errors.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 12, 31)
PERIOD = {"start": FIRST_DAY, "end": LAST_DAY + timedelta(days=1)}

FEEDS = {"taxi": "taxi_trips", "hire": "hire_trips"}

_UNUSED_MEASURES = [
    measure
    for measure in schemas.WEATHER_MEASURES
    if measure not in schemas.MODEL_WEATHER_MEASURES
]

_SCHEMAS = {
    "taxi_trips": schemas.TAXI_TRIPS_SCHEMA,
    "hire_trips": schemas.FHV_TRIPS_SCHEMA,
    "station_readings": schemas.STATION_READINGS_SCHEMA,
    "weather_responses": schemas.WEATHER_RESPONSES_SCHEMA,
    "forecast_documents": schemas.FORECAST_DOCUMENTS_SCHEMA,
    "model_scores": schemas.MODEL_SCORES_SCHEMA,
}


@dataclass(frozen=True)
class Study:
    """Location of the raw tables and the inclusive date range they cover."""

    folder: str
    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY


# Input to a query. A plain path uses the default date range.
DatasetSource = str | Study


class Dataset:
    """Loads the `<name>.parquet` tables in a folder and builds derived tables.

    Counts and features are materialized to scratch tables on first use, so each query scans the trips once,
    regardless of how many passes it makes over the much smaller hourly tables.
    """

    def __init__(self, spark: SparkSession, folder: DatasetSource):
        config = folder if isinstance(folder, Study) else Study(folder)
        self.spark = spark
        self.folder = str(config.folder)
        self.first_day = config.first_day
        self.last_day = config.last_day
        self.period = {
            "start": config.first_day,
            "end": config.last_day + timedelta(days=1),
        }

    def path(self, table: str) -> str:
        return files.join(self.folder, f"{table}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def output(self, name: str) -> str:
        """Return a new scratch path for job output, since queries must not modify the input folder."""
        return create_scratch_path(self.spark, name)

    def stored(self, df: DataFrame, name: str) -> str:
        """Write a DataFrame to a scratch table for a job to read, and return its path."""
        path = self.output(f"{name}.parquet")
        df.write.parquet(path)
        return path

    @cached_property
    def feeds(self) -> dict[str, DataFrame]:
        return {feed: self.table(name) for feed, name in FEEDS.items()}

    @property
    def feed_paths(self) -> dict[str, str]:
        return {feed: self.path(name) for feed, name in FEEDS.items()}

    @property
    def pickups(self) -> DataFrame:
        return union_tables(
            [
                trips.pickups(feed_df, keep=["file_month"])
                for feed_df in self.feeds.values()
            ]
        )

    @property
    def valid_pickups(self) -> DataFrame:
        return trips.valid_pickups(self.pickups, **self.period)

    @cached_property
    def counts_path(self) -> str:
        return self.stored(self.counts_for_one_pass, "counts")

    @property
    def counts_for_one_pass(self) -> DataFrame:
        return trips.hourly_zone_counts(self.valid_pickups)

    @property
    def counts(self) -> DataFrame:
        return self.spark.read.schema(schemas.COUNTS_SCHEMA).parquet(self.counts_path)

    @cached_property
    def split_counts(self) -> DataFrame:
        return temporal_split(self.counts)

    @property
    def baseline(self) -> Baseline:
        return fit_baseline(self.split_counts)

    @property
    def observations(self) -> DataFrame:
        return weather.observations(
            self.table("station_readings"), self.first_day, self.last_day
        )

    @property
    def station_hours(self) -> DataFrame:
        return weather.station_hourly_weather(weather.station_totals(self.observations))

    @property
    def city_weather(self) -> DataFrame:
        return weather.citywide_hourly_weather(self.station_hours)

    @property
    def features_for_one_pass(self) -> DataFrame:
        return build_feature_table(self.counts_for_one_pass, self.city_weather)

    @cached_property
    def features_path(self) -> str:
        """Path to the materialized feature table. Measures that no model uses are dropped to avoid parsing them."""
        return self.stored(
            self.features_for_one_pass.drop(*_UNUSED_MEASURES), "features"
        )

    @cached_property
    def split_features(self) -> DataFrame:
        features_df = self.spark.read.schema(schemas.FEATURES_SCHEMA).parquet(
            self.features_path
        )
        return temporal_split(features_df.drop(*_UNUSED_MEASURES))

    @property
    def tree_holdout(self) -> DataFrame:
        return holdout_rows(build_tree_features(self.split_features))

    @cached_property
    def model(self) -> TreeModel:
        return load_model(self.spark, self.path("model_trees"))

    @property
    def examined_responses(self) -> DataFrame:
        return responses.examine_responses(self.table("weather_responses"))

    @property
    def documents(self) -> DataFrame:
        return self.table("forecast_documents")

    @property
    def published_predictions(self) -> DataFrame:
        return explode_predictions(self.documents)

    @property
    def zones(self) -> DataFrame:
        return zone_dimension(self.spark.read.parquet(self.path("taxi_zones")))
