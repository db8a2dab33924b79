"""Incrementally merge new trips and station observations into stored tables without rereading earlier raw files.

Each function rewrites only the partitions affected by the new rows. The streaming jobs call them once
per micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.calendar import week_hour
from zonepulse.operators import weather
from zonepulse.operators.baselines import PROFILE_KEYS
from zonepulse.operators.features import feature_changes, build_feature_table
from zonepulse.operators.trips import sum_by_key, hourly_zone_counts, merge_counts
from zonepulse.schemas import ZONE, ZONE_HOUR_KEYS
from zonepulse.sources.store import StoredTable, TableStore, Transaction

COUNTS = StoredTable("counts", schemas.COUNTS_SCHEMA, "hour")
STATION_TOTALS = StoredTable("station_totals", weather.STATION_TOTALS_SCHEMA, "hour")
CITY_WEATHER = StoredTable(
    "city_weather", f"{schemas.CITY_WEATHER_SCHEMA}, n_stations bigint", "hour"
)
FEATURES = StoredTable("features", schemas.FEATURES_SCHEMA, "hour")
PROFILE = StoredTable(
    "profile",
    f"{ZONE} bigint, week_hour int, n_hours bigint, trips bigint, mean_trips double",
    group="week_hour div 24",
)


def add_trips(update: Transaction, valid: DataFrame) -> list[str]:
    """Merge valid pickups into the stored counts, and return the affected partitions."""
    return update.merge(COUNTS, hourly_zone_counts(valid), merge_counts)


def add_observations(update: Transaction, observed: DataFrame) -> list[str]:
    """Merge station observations, recompute the citywide weather, and return the affected partitions.

    Totals are stored per station and hour, so stations are weighted equally however their observations are batched.
    """
    partitions = update.merge(
        STATION_TOTALS,
        weather.station_totals(observed),
        lambda *dfs: sum_by_key(dfs, weather.STATION_HOUR),
    )
    if partitions:
        station_hourly_df = weather.station_hourly_weather(
            update.read(STATION_TOTALS, partitions)
        )
        update.overwrite(
            CITY_WEATHER,
            weather.citywide_hourly_weather(station_hourly_df, count_stations=True),
        )
    return partitions


def update_features(update: Transaction, valid: DataFrame, observed: DataFrame) -> None:
    """Update the feature table with new pickups and observations, regardless of arrival order."""
    new_counts_df, trip_partitions = update.stage(COUNTS, hourly_zone_counts(valid))
    partitions = {*trip_partitions, *add_observations(update, observed)}
    if partitions:
        counts_df = merge_counts(
            update.read(FEATURES, partitions).select(new_counts_df.columns),
            new_counts_df,
        )
        update.overwrite(
            FEATURES,
            build_feature_table(counts_df, update.read(CITY_WEATHER, partitions)),
        )


def add_to_profile(update: Transaction, valid: DataFrame) -> None:
    """Update the hour-of-week profile, using the stored counts to identify new zone-hours."""
    new_counts_df, partitions = update.stage(COUNTS, hourly_zone_counts(valid))
    if not partitions:
        return
    existing_counts_df = update.read(COUNTS, partitions)
    update.overwrite(COUNTS, merge_counts(existing_counts_df, new_counts_df))
    increments_df = (
        new_counts_df.join(
            existing_counts_df.withColumnRenamed("trip_count", "known_count"),
            list(ZONE_HOUR_KEYS),
            "left",
        )
        .groupBy(ZONE, week_hour("hour").alias("week_hour"))
        .agg(
            F.count_if(F.isnull("known_count")).alias("n_hours"),
            F.sum("trip_count").alias("trips"),
        )
    )

    def add_mean_trips(profile_df: DataFrame) -> DataFrame:
        return profile_df.withColumn("mean_trips", F.try_divide("trips", "n_hours"))

    update.merge(
        PROFILE,
        add_mean_trips(increments_df),
        lambda *dfs: add_mean_trips(sum_by_key(dfs, PROFILE_KEYS)),
    )


def refresh_features(
    store: TableStore, name: str, valid: DataFrame, observed: DataFrame
) -> DataFrame:
    """Apply a named batch of pickups and observations to the stored feature table exactly once.

    Returns the table as of that batch's commit, with a `change` column. The call is idempotent: rerunning
    the same batch name changes nothing and returns the same result.
    """
    batch_key = f"refresh:{name}"
    with store.update() as update:
        if batch_key not in update.marks:
            update_features(update, valid, observed)
            update.marks[batch_key] = update.version + 1
    version = update.marks[batch_key]
    return feature_changes(
        store.snapshot(version - 1).read(FEATURES),
        store.snapshot(version).read(FEATURES),
    )
