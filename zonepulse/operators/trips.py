"""Aggregate trip records into hourly counts per pickup zone.

Trips are the only very large input. The counting operators use map-side partial aggregation to avoid skew,
so a zone with a third of all trips shuffles no more rows than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.clock import TimestampLike, hour_bucket
from zonepulse.operators.frames import (
    coerce_types,
    resolve_column_name,
    in_period,
    estimate_partition_count,
    union_tables,
)
from zonepulse.schemas import (
    FHV_PICKUP_COLUMN,
    TAXI_PICKUP_COLUMN,
    ZONE,
    ZONE_HOUR_KEYS,
)

PICKUP_COLUMNS = (TAXI_PICKUP_COLUMN, FHV_PICKUP_COLUMN)

# Validation outcomes for an input row. The first three exclude it from the counts.
DROPPED_OUTCOMES = ("no_time", "no_zone", "out_of_range")
COUNTED_OUTCOMES = ("late", "early", "on_time")


def normalize_trip_schema(fhv_trips: DataFrame) -> DataFrame:
    """Rename the for-hire vehicle (FHV) pickup time column to match the taxi feed."""
    return fhv_trips.withColumnRenamed(
        resolve_column_name(fhv_trips, FHV_PICKUP_COLUMN), TAXI_PICKUP_COLUMN
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, ordering the columns as `feed`, common columns, then feed-specific columns."""
    tagged_feeds = [
        trips.withColumnRenamed(FHV_PICKUP_COLUMN, TAXI_PICKUP_COLUMN).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, trips in feeds.items()
    ]
    combined = union_tables(tagged_feeds)
    common_columns = set.intersection(*(set(trips.columns) for trips in tagged_feeds))
    return combined.select(
        sorted(combined.columns, key=lambda column: column not in common_columns)
    )


def pickups(
    trips: DataFrame,
    time_columns: Sequence[str] = PICKUP_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and cast `pickup_time` and the zone from any typed or string feed, passing through the `keep` columns."""
    pickup_time = F.col(resolve_column_name(trips, *time_columns)).alias("pickup_time")
    zone = F.col(resolve_column_name(trips, ZONE)).alias(ZONE)
    return coerce_types(
        trips.select(pickup_time, zone, *keep), times=["pickup_time"], ids=[ZONE]
    )


def valid_pickups(
    rows: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Filter to pickups with a non-null zone and `start <= pickup_time < end`."""
    return rows.filter(in_period("pickup_time", start, end) & F.isnotnull(ZONE))


def hourly_zone_counts(valid_trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count trips per wall-clock hour and zone. Duplicates are counted, and hours without trips are omitted."""
    hour = hour_bucket("pickup_time").alias("hour")
    return valid_trips.groupBy(*by, hour, ZONE).agg(F.count("*").alias("trip_count"))


def sum_by_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union tables with the same columns and sum every non-key column by `keys`."""
    combined = union_tables(tables)
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name not in keys)
    )


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Sum count tables by zone and hour, so late-arriving trips are added to their pickup hour."""
    return sum_by_key(tables, ZONE_HOUR_KEYS)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each zone-hour in `before` with its `old_count` and its count in `after`, or 0 if missing."""
    old_counts = before.select(*ZONE_HOUR_KEYS, F.col("trip_count").alias("old_count"))
    return old_counts.join(
        after.select(*ZONE_HOUR_KEYS, "trip_count"), list(ZONE_HOUR_KEYS), "left"
    ).fillna({"trip_count": 0})


def _classify_trip(start: TimestampLike | None, end: TimestampLike | None) -> Column:
    pickup_month = F.trunc(F.to_date(TAXI_PICKUP_COLUMN), "month")
    file_month = F.trunc("file_month", "month")
    return (
        F.when(F.isnull(TAXI_PICKUP_COLUMN), "no_time")
        .when(F.isnull(ZONE), "no_zone")
        .when(~in_period(TAXI_PICKUP_COLUMN, start, end), "out_of_range")
        .when(pickup_month < file_month, "late")
        .when(pickup_month > file_month, "early")
        .otherwise("on_time")
    )


def dropped_trips(
    trips: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Return the rows from `union_feeds` that are excluded from the counts, with a rejection `reason`."""
    is_valid = in_period(TAXI_PICKUP_COLUMN, start, end) & F.isnotnull(ZONE)
    return trips.filter(~is_valid).withColumn("reason", _classify_trip(start, end))


def audit_files(
    trips: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Count rows by outcome, and exact duplicates, per feed and `file_month` in the output of `union_feeds`.

    Nearly all rows are unique, so aggregation state grows with task input. Rows are therefore first repartitioned by
    a full-row hash, with the partition count scaled to the row count. Duplicates are co-located and share one group.
    """
    occurrences = F.col("copies")
    n_partitions = estimate_partition_count(trips.sparkSession, trips.count())
    repartitioned = trips.withColumn("_row_hash", F.hash(*trips.columns)).repartition(
        n_partitions, "_row_hash"
    )
    deduplicated = repartitioned.groupBy(*repartitioned.columns).agg(
        F.count("*").alias("copies")
    )
    outcome_counts = (
        F.sum(F.when(F.col("outcome") == outcome, occurrences).otherwise(0)).alias(
            f"n_{outcome}"
        )
        for outcome in DROPPED_OUTCOMES + COUNTED_OUTCOMES
    )
    return (
        deduplicated.withColumn("outcome", _classify_trip(start, end))
        .groupBy("feed", "file_month")
        .agg(
            F.sum(occurrences).alias("n_rows"),
            *outcome_counts,
            F.sum(occurrences - 1).alias("n_repeats"),
        )
    )
