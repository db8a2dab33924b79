"""Compute quantiles, distinct counts and heavy hitters using compact, mergeable summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.calendar import week_hour
from zonepulse.functions.clock import hour_bucket
from zonepulse.operators.frames import drop_incomplete
from zonepulse.schemas import WEATHER_MEASURES, ZONE
from zonepulse.sources.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Distinct-count sketches retain 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def demand_quantiles(
    counts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of hourly trip counts per zone. They share one sketch, so they are monotonic."""
    estimates = F.percentile_approx(
        "trip_count",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    by_zone = counts.groupBy(ZONE).agg(
        F.count("*").alias("n_hours"), estimates.alias("estimates")
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    return by_zone.select(ZONE, "n_hours", pairs).select(
        ZONE, "pct", "n_hours", "estimate"
    )


def weather_medians(observations: DataFrame) -> DataFrame:
    """Return the non-null count and approximate median per station, month and measure, omitting all-null groups."""
    measure_stats = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.percentile_approx(measure, 0.5, QUANTILE_ACCURACY).alias("estimate"),
        )
        for measure in WEATHER_MEASURES
    )
    return (
        drop_incomplete(observations, "station_id")
        .groupBy(
            "station_id", F.trunc(F.to_date("datetime"), "month").alias("month_start")
        )
        .agg(F.array(*measure_stats).alias("measures"))
        .select("station_id", "month_start", F.inline("measures"))
        .filter("n_values > 0")
    )


def build_delivery_sketches(valid_trips: DataFrame) -> DataFrame:
    """Return the trip count and a sketch of distinct zone-hours for each `file_month`.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    hashed_keys = valid_trips.select(
        "file_month", F.xxhash64(hour_bucket("pickup_time"), ZONE).alias("zone_hour")
    )
    return hashed_keys.groupBy("file_month").agg(
        F.count("*").alias("n_trips"),
        F.theta_sketch_agg("zone_hour", SKETCH_BITS).alias("sketch"),
    )


def estimate_delivery_growth(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct zone-hour counts from the monthly sketches."""
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS)
    monthly = sketches.groupBy("file_month").agg(
        F.sum("n_trips").alias("n_trips"), merged_sketch.alias("sketch")
    )
    cumulative_sketch = F.aggregate(
        F.collect_list("sketch").over(Window.orderBy("file_month")),
        F.col("sketch"),
        lambda acc, sketch: F.theta_union(acc, sketch, SKETCH_BITS),
    )
    return monthly.select(
        "file_month",
        "n_trips",
        F.theta_sketch_estimate("sketch").alias("zone_hours"),
        F.theta_sketch_estimate(cumulative_sketch).alias("zone_hours_to_date"),
    )


def busiest_slots(valid_trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (zone, hour of week) slots that account for at least `min_share` of all trips.

    Counts are exact: each task needs only 168 counters per zone, which is no more memory than a
    reasonably accurate heavy-hitter sketch would use.
    """
    slots = valid_trips.groupBy(ZONE, week_hour("pickup_time").alias("week_hour"))
    slot_counts = materialize(slots.agg(F.count("*").alias("estimated_trips")), "slots")
    with_total = slot_counts.withColumn(
        "total_trips", slot_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(
        F.col("estimated_trips") / F.col("total_trips") >= min_share
    )
