"""Citywide and borough-level demand time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.clock import TimestampLike
from zonepulse.operators.frames import in_period
from zonepulse.operators.zones import zone_attribute
from zonepulse.schemas import ZONE
from zonepulse.sources.scratch import materialize

TREND_MEASURES = ("temperature", "precipitation")


def citywide_hourly_demand(counts: DataFrame) -> DataFrame:
    """Return the total trip count and the number of zones with trips for each hour."""
    return counts.groupBy("hour").agg(
        F.sum("trip_count").alias("trips"), F.count("*").alias("n_zones")
    )


def zone_daily_demand(counts: DataFrame) -> DataFrame:
    return counts.groupBy(F.to_date("hour").alias("day"), ZONE).agg(
        F.sum("trip_count").alias("trips")
    )


def daily_series(features: DataFrame) -> DataFrame:
    """Return daily trip totals and mean hourly weather, filling gaps in the date range with 0 trips.

    Aggregating by hour first weights each hour's weather equally, regardless of how many zones had trips.
    """
    agg_exprs = [
        F.sum("trips").alias("trips"),
        *(F.avg(measure).alias(measure) for measure in TREND_MEASURES),
    ]
    hourly = (
        features.withColumnRenamed("trip_count", "trips")
        .groupBy("hour")
        .agg(*agg_exprs)
    )
    daily = materialize(
        hourly.groupBy(F.to_date("hour").alias("day")).agg(*agg_exprs), "days"
    )
    date_spine = daily.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return date_spine.join(daily, "day", "left").fillna({"trips": 0})


def rolling_means(
    daily: DataFrame, column: str, sizes: Sequence[int], *partition_columns: str
) -> DataFrame:
    """Add trailing means such as `trips_7d`, null until the window is full. Expects one row per group and day."""
    means = {}
    for size in sizes:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy("day")
            .rowsBetween(1 - size, Window.currentRow)
        )
        means[f"{column}_{size}d"] = F.when(
            F.count(column).over(window) == size, F.avg(column).over(window)
        )
    return daily.withColumns(means)


def daily_trend(
    features: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    sizes: Sequence[int] = (7, 28),
) -> DataFrame:
    """Return the daily series for `start <= day < end`, with rolling means computed within that range."""
    smoothed = rolling_means(
        daily_series(features).filter(in_period("day", start, end)), "trips", sizes
    )
    return smoothed.select(
        "day", "trips", *(f"trips_{size}d" for size in sizes), *TREND_MEASURES
    )


def daily_trips_by_period(
    counts: DataFrame, period_column: str, sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily trip totals and rolling means within each period, filling date gaps with 0 trips."""
    daily = counts.groupBy(period_column, F.to_date("hour").alias("day")).agg(
        F.sum("trip_count").alias("trips")
    )
    date_spine = daily.groupBy(period_column).agg(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return rolling_means(
        date_spine.join(daily, [period_column, "day"], "left").fillna({"trips": 0}),
        "trips",
        sizes,
        period_column,
    )


def borough_daily_demand(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips per day and borough, with the borough's share of the daily total and its busiest zone."""
    with_borough = zone_daily_demand(counts).join(
        zone_attribute(zones, "borough"), ZONE, "left"
    )
    busiest_zone = F.min_by(ZONE, F.struct(-F.col("trips"), ZONE))
    borough_totals = (
        with_borough.fillna({"borough": "Unknown"})
        .groupBy("day", "borough")
        .agg(F.sum("trips").alias("trips"), busiest_zone.alias("busiest_zone"))
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("day"))
    return borough_totals.select(
        "day", "borough", "trips", share.alias("share"), "busiest_zone"
    )
