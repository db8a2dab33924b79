"""Analyze zone demand patterns: rain and holiday effects, surges and autocorrelation.

Several of these are defined on a dense, zero-filled zone-by-hour grid. The grid is never materialized:
zeros do not affect a sum, so sums over the sparse counts and the number of hours are sufficient.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.calendar import holiday_flag, week_hour
from zonepulse.functions.clock import add_hours, hours_between, wall_clock
from zonepulse.operators.baselines import distinct_zones, with_hourly_lags
from zonepulse.operators.trends import zone_daily_demand
from zonepulse.schemas import HOURS_PER_WEEK, ZONE
from zonepulse.sources.scratch import materialize


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def rain_effect(counts_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compare each zone's trips in rainy hours with its mean in dry hours at the same hour of week.

    Only hours with weather data and at least one trip in any zone are included. Each dry hour is weighted by
    the ratio of rainy to dry hours at its hour of week, so expected trips reduce to a weighted sum.
    """
    is_rainy = F.col("is_rain") == 1
    hour_of_week_window = Window.partitionBy(week_hour("hour"))
    n_rainy = F.count_if(is_rainy).over(hour_of_week_window)
    n_dry = F.count_if(~is_rainy).over(hour_of_week_window)
    hours_df = weather_df.join(counts_df.select("hour").distinct(), "hour").select(
        "hour",
        (is_rainy & (n_dry > 0)).alias("is_compared"),
        F.when(~is_rainy, n_rainy / n_dry).alias("stands_for"),
    )
    by_zone_df = (
        counts_df.join(hours_df, "hour", "left")
        .groupBy(ZONE)
        .agg(
            _sum_or_zero(F.when(F.col("is_compared"), F.col("trip_count"))).alias(
                "rain_trips"
            ),
            _sum_or_zero(F.col("stands_for") * F.col("trip_count")).alias(
                "expected_trips"
            ),
        )
    )
    return by_zone_df.select(
        ZONE,
        hours_df.agg(F.count_if("is_compared")).scalar().alias("n_rain_hours"),
        "rain_trips",
        "expected_trips",
        F.try_divide("rain_trips", "expected_trips").alias("uplift"),
    )


def holiday_effect(counts_df: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare each zone's trips on each holiday with the same weekday up to `weeks` weeks before and after.

    Other holidays and days with no trips citywide are excluded from the comparison.
    """
    daily_df = materialize(zone_daily_demand(counts_df), "zone_days")
    is_target_holiday = F.col("day") == F.col("holiday")
    comparison_days_df = (
        daily_df.select("day")
        .distinct()
        .withColumn("weeks_apart", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))))
        .select("day", F.date_add("day", 7 * F.col("weeks_apart")).alias("holiday"))
        .filter(
            (holiday_flag("holiday") == 1)
            & (is_target_holiday | (holiday_flag("day") == 0))
        )
    )
    totals_df = (
        daily_df.join(comparison_days_df, "day")
        .groupBy("holiday", ZONE)
        .agg(
            F.sum(F.when(is_target_holiday, F.col("trips"))).alias("trips"),
            F.sum(F.when(~is_target_holiday, F.col("trips"))).alias("other_trips"),
        )
    )
    # There are only about eleven holidays per year, so attach them to every zone as one small array.
    holidays_df = comparison_days_df.groupBy("holiday").agg(
        F.count_if(~is_target_holiday).alias("n_days"),
        F.bool_or(is_target_holiday).alias("had_trips"),
    )
    holiday_array = (
        holidays_df.filter("had_trips")
        .agg(F.collect_list(F.struct("holiday", "n_days")))
        .scalar()
    )
    zone_holidays_df = (
        distinct_zones(daily_df)
        .withColumn("holidays", holiday_array)
        .select(ZONE, F.inline("holidays"))
    )
    baseline = F.try_divide("other_trips", "n_days")
    return (
        zone_holidays_df.join(totals_df, ["holiday", ZONE], "left")
        .fillna({"trips": 0, "other_trips": 0})
        .select(
            "holiday",
            ZONE,
            "trips",
            "n_days",
            baseline.alias("usual_trips"),
            F.try_divide("trips", baseline).alias("ratio"),
        )
    )


def detect_demand_surges(
    counts_df: DataFrame, factor: int = 3, min_trips: int = 5
) -> DataFrame:
    """Find runs of consecutive hours in which a zone has at least `factor` times its baseline trips.

    The baseline is the zone's leave-one-out mean for that hour of week, so a surge cannot inflate its own baseline.
    """
    trip_count = F.col("trip_count")
    n_others = F.col("n_others")
    other_trips = F.col("other_trips")
    window = Window.partitionBy(ZONE, week_hour("hour"))
    surge_hours_df = counts_df.withColumns(
        {
            "n_others": F.count("*").over(window) - 1,
            "other_trips": F.sum(trip_count).over(window) - trip_count,
        }
    ).filter(
        (n_others > 0)
        & (trip_count >= min_trips)
        & (trip_count * n_others >= factor * other_trips)
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the run.
    run_id = add_hours(
        "hour", -F.row_number().over(Window.partitionBy(ZONE).orderBy("hour"))
    )
    return (
        surge_hours_df.withColumn("run", run_id)
        .groupBy(ZONE, "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.count("*").alias("n_hours"),
            F.sum(trip_count).alias("trips"),
            F.sum(other_trips / n_others).alias("usual_trips"),
            F.max(trip_count).alias("peak_count"),
        )
        .drop("run")
    )


def autocorrelation(
    counts_df: DataFrame, lags: Sequence[int] = (1, 24, HOURS_PER_WEEK)
) -> DataFrame:
    """Compute the Pearson autocorrelation of each zone's hourly series at each lag, given in hours.

    Each series spans the table's full time range. Its sums are integers, stored as decimals to avoid rounding error.
    """
    first_hour, last_hour = counts_df.agg(F.min("hour"), F.max("hour")).first()
    n_hours = (
        0 if first_hour is None else (last_hour - first_hour) // timedelta(hours=1) + 1
    )
    lagged_df = with_hourly_lags(
        counts_df, {f"lag_{lag}": lag for lag in lags}
    ).withColumns(
        {
            "position": hours_between(wall_clock(first_hour), "hour"),
            "trips": F.col("trip_count").cast("decimal(18)"),
        }
    )
    trips = F.col("trips")
    position = F.col("position")

    def compute_correlation(lag: int) -> Column:
        n_pairs = max(n_hours - lag, 0)

        def compute_scaled_covariance(
            products: Column, left: Column, right: Column
        ) -> Column:
            return (
                n_pairs * _sum_or_zero(products)
                - _sum_or_zero(left) * _sum_or_zero(right)
            ).cast("double")

        later = F.when(position >= lag, trips)
        earlier = F.when(position < n_pairs, trips)
        later_variance, earlier_variance = (
            compute_scaled_covariance(x * x, x, x) for x in (later, earlier)
        )
        covariance = compute_scaled_covariance(
            trips * F.col(f"lag_{lag}"), later, earlier
        )
        return F.struct(
            F.lit(lag).alias("lag_hours"),
            F.lit(n_pairs).cast("bigint").alias("n_pairs"),
            F.try_divide(covariance, F.sqrt(later_variance * earlier_variance)).alias(
                "correlation"
            ),
        )

    by_zone_df = lagged_df.groupBy(ZONE).agg(
        F.array(*map(compute_correlation, lags)).alias("lags")
    )
    return by_zone_df.select(ZONE, F.inline("lags"))
