"""The train/holdout split, and the historical means used as baselines and model features.

These functions operate on hourly counts, so a zone has at most 8,784 rows per year regardless of trip volume.
This bounds the size of every window partitioned by zone, here and in the other operators.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.calendar import week_hour
from zonepulse.functions.clock import hours_between, wall_clock
from zonepulse.schemas import BASELINE_MEAN, HOLDOUT_DAYS, HOURS_PER_WEEK, ZONE

PROFILE_KEYS = [ZONE, "week_hour"]


def holdout_start(
    history_df: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> datetime | None:
    """Return the latest hour minus `holdout_days`, or `None` if the history is empty."""
    latest_hour = history_df.agg(F.max("hour")).first()[0]
    return None if latest_hour is None else latest_hour - timedelta(days=holdout_days)


def temporal_split(
    history_df: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Add `week_hour` and `is_holdout`, which is true from `holdout_start` onward. Earlier rows form the training set."""
    is_holdout = F.col("hour") >= wall_clock(holdout_start(history_df, holdout_days))
    return history_df.withColumns(
        {"is_holdout": is_holdout, "week_hour": week_hour("hour")}
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("NOT is_holdout")


def holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("is_holdout")


def week_hour_profile(train_df: DataFrame) -> DataFrame:
    """Compute the mean trip count per zone and hour of week, over the hours that had trips."""
    return train_df.groupBy(PROFILE_KEYS).agg(F.avg("trip_count").alias(BASELINE_MEAN))


def zone_mean(train_df: DataFrame) -> DataFrame:
    return train_df.groupBy(ZONE).agg(F.avg("trip_count").alias("zone_mean"))


def global_mean(train_df: DataFrame) -> DataFrame:
    """Return a single row with the mean trip count over all rows, which differs from the mean of the profile values."""
    return train_df.agg(F.avg("trip_count").alias("baseline_global_mean"))


def distinct_zones(df: DataFrame) -> DataFrame:
    return df.select(ZONE).distinct()


def add_baseline_feature(
    df: DataFrame, profile_df: DataFrame, fallback: Column
) -> DataFrame:
    """Join each row to its profile value, using `fallback` if the zone had no trips in that hour of the week."""
    return df.join(profile_df, PROFILE_KEYS, "left").withColumn(
        BASELINE_MEAN, F.coalesce(BASELINE_MEAN, fallback)
    )


def with_training_means(split_df: DataFrame) -> DataFrame:
    """Return the holdout rows with their profile value and `zone_mean`, each null if no training data matches."""
    train_df = training_rows(split_df)
    return (
        holdout_rows(split_df)
        .join(week_hour_profile(train_df), PROFILE_KEYS, "left")
        .join(zone_mean(train_df), ZONE, "left")
    )


def lag_count_by_rows(lag_rows: int = HOURS_PER_WEEK) -> Column:
    """Return the zone's count `lag_rows` rows earlier. Hours without trips have no row, so gaps increase the time lag."""
    return F.lag("trip_count", lag_rows).over(Window.partitionBy(ZONE).orderBy("hour"))


def with_hourly_lags(counts_df: DataFrame, lags: dict[str, int]) -> DataFrame:
    """Add a column per lag with the zone's count exactly that many hours earlier, or null if that hour has no row."""
    indexed_df = counts_df.withColumn(
        "hour_number", hours_between(wall_clock("1970-01-01"), "hour")
    )
    zone_window = Window.partitionBy(ZONE).orderBy("hour_number")
    lag_columns = {
        name: F.max("trip_count").over(zone_window.rangeBetween(-lag, -lag))
        for name, lag in lags.items()
    }
    return indexed_df.withColumns(lag_columns).drop("hour_number")


@dataclass(frozen=True)
class Baseline:
    """The historical aggregates needed for forecasting, and their source."""

    profile: DataFrame
    global_mean: float | None
    zones: DataFrame
    source: str

    @property
    def fallback(self) -> Column:
        return F.lit(self.global_mean).cast("double")

    def summary(self) -> DataFrame:
        """Return one row per zone with the count and sum of its profile values."""
        profile_stats_df = self.profile.groupBy(ZONE).agg(
            F.count("*").alias("n"), F.sum(BASELINE_MEAN).alias("cell_sum")
        )
        return self.zones.join(profile_stats_df, ZONE, "left").select(
            F.lit(self.source).alias("baseline_source"),
            ZONE,
            F.coalesce("n", F.lit(0)).alias("n_cells"),
            "cell_sum",
            self.fallback.alias("baseline_global_mean"),
        )


def fit_baseline(split_df: DataFrame, all_zones: bool = False) -> Baseline:
    """Fit the baseline on the training set. If `all_zones` is true, its zone list also includes holdout-only zones."""
    train_df = training_rows(split_df)
    zones_df = distinct_zones(split_df if all_zones else train_df)
    return Baseline(
        week_hour_profile(train_df),
        global_mean(train_df).first()[0],
        zones_df,
        source="features",
    )
