"""Build the feature table: hourly trip counts with weather and calendar columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonepulse.functions.calendar import calendar_columns, week_hour
from zonepulse.functions.clock import hour_bucket, hours_between
from zonepulse.functions.demand import log_target
from zonepulse.operators.baselines import (
    add_baseline_feature,
    global_mean,
    training_rows,
    week_hour_profile,
)
from zonepulse.schemas import (
    MODEL_WEATHER_MEASURES,
    TREE_FEATURES,
    ZONE,
    ZONE_HOUR_KEYS,
)


def _cumulative_zone_window() -> WindowSpec:
    return (
        Window.partitionBy(ZONE)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def forward_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls with the last non-null value in the same zone, regardless of its age."""
    window = _cumulative_zone_window()
    return df.withColumns(
        {column: F.last(column, ignorenulls=True).over(window) for column in columns}
    )


def build_feature_table(
    counts_df: DataFrame, weather_df: DataFrame, fill_weather: bool = False
) -> DataFrame:
    """Enrich hourly counts with weather and calendar columns.

    `weather_df` should have one row per hour; a duplicate hour duplicates that hour's counts.
    Forward fill runs after the join, so a zone carries weather forward only from hours in which it had trips.
    """
    features_df = counts_df.join(weather_df, "hour", "left")
    if fill_weather:
        features_df = forward_fill(
            features_df, [column for column in weather_df.columns if column != "hour"]
        )
    return features_df.withColumns(calendar_columns("hour"))


def build_calendar_table(df: DataFrame, time_column: str) -> DataFrame:
    """Return the calendar columns for each distinct hour in `time_column`."""
    hours_df = df.select(hour_bucket(time_column).alias("hour")).distinct()
    return hours_df.withColumns(
        calendar_columns("hour") | {"week_hour": week_hour("hour")}
    )


def build_tree_features(split_df: DataFrame) -> DataFrame:
    """Build the tree models' features and target from a feature table with a train/holdout split.

    The baseline feature is fitted on training rows only, so no holdout count leaks into a feature.
    """
    train_df = training_rows(split_df)
    features_df = add_baseline_feature(
        split_df, week_hour_profile(train_df), global_mean(train_df).scalar()
    )
    feature_columns = [feature for feature in TREE_FEATURES if feature != ZONE]
    return features_df.select(
        *ZONE_HOUR_KEYS,
        "is_holdout",
        *feature_columns,
        "trip_count",
        log_target("trip_count").alias("log_count"),
    )


def weather_coverage(
    features_df: DataFrame, measures: Sequence[str] = MODEL_WEATHER_MEASURES
) -> DataFrame:
    """Report, per zone and measure, the null count, how many nulls `forward_fill` fills, and the maximum fill age."""
    window = _cumulative_zone_window()
    age_exprs, summary_structs = {}, []
    for measure in measures:
        age_column = f"{measure}_age"
        is_missing = F.isnull(measure)
        last_observed_hour = F.max(F.when(~is_missing, F.col("hour"))).over(window)
        age_exprs[age_column] = F.when(
            is_missing, hours_between(last_observed_hour, "hour")
        )
        summary_structs.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count("*").alias("n_rows"),
                F.count_if(is_missing).alias("n_missing"),
                F.count(age_column).alias("n_filled"),
                F.max(age_column).alias("max_age_hours"),
            )
        )
    by_zone_df = (
        features_df.withColumns(age_exprs)
        .groupBy(ZONE)
        .agg(F.array(*summary_structs).alias("measures"))
    )
    return by_zone_df.select(ZONE, F.inline("measures"))


def feature_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add a `change` column to a refreshed feature table, classifying each row against the previous version."""
    old_values_df = before_df.select(
        *ZONE_HOUR_KEYS,
        F.col("trip_count").alias("old_count"),
        F.col("is_rain").alias("old_rain"),
    )
    change_type = (
        F.when(F.isnull("old_count"), "inserted")
        .when(F.col("trip_count") != F.col("old_count"), "recounted")
        .when(F.isnull("old_rain") & F.isnotnull("is_rain"), "weather_added")
        .otherwise("unchanged")
    )
    return after_df.join(old_values_df, list(ZONE_HOUR_KEYS), "left").select(
        *after_df.columns, change_type.alias("change")
    )
