"""Monitor the forecast service for document completeness, freshness, stability, accuracy and input quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.clock import (
    add_hours,
    ceil_hour,
    floor_hour,
    hours_between,
    utc_to_local,
    seconds_between,
)
from zonepulse.functions.metrics import bias, mae, scores
from zonepulse.functions.parsing import parse_instant
from zonepulse.operators.documents import (
    covered_hours,
    filter_dated_predictions,
    explode_predictions,
    with_entries,
)
from zonepulse.operators.frames import drop_incomplete
from zonepulse.operators.ordering import with_position
from zonepulse.schemas import (
    CITY_TIMEZONE,
    MODEL_WEATHER_MEASURES,
    ZONE,
    ZONE_HOUR_KEYS,
)

# The weather service reports wind speed in km/h, while stations report m/s.
_SERVICE_UNITS_PER_STATION_UNIT = {"wind_speed": 3.6}

# A standard deviation below this is rounding noise.
_STDDEV_TOLERANCE = 1e-9

_HOURS_PER_YEAR = 365 * 24


def audit_documents(documents_df: DataFrame) -> DataFrame:
    """Check that each document is a complete zone-by-hour grid of valid values and that its header counts match."""
    entries = F.col("entries")
    arrays_to_count = {
        "n_entries": F.col("predictions"),
        "n_kept": entries,
        "n_zones": F.array_distinct(entries[ZONE]),
        "n_hours": F.array_distinct(entries["hour_utc"]),
        "n_bad_values": F.filter(
            entries["prediction"], lambda value: value.isNull() | (value < 0)
        ),
    }
    entry_counts_df = with_entries(documents_df).withColumns(
        {
            name: F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")
            for name, array in arrays_to_count.items()
        }
    )
    return entry_counts_df.selectExpr(
        "document_id",
        *arrays_to_count,
        """n_entries > 0 AND n_entries = n_kept AND n_entries = n_zones * n_hours AND n_bad_values = 0
            AS is_complete""",
        """(prediction_count = n_entries AND zone_count = n_zones AND horizon_hours = n_hours) IS NOT FALSE
            AS header_agrees""",
    )


def _get_generation_times(documents_df: DataFrame) -> DataFrame:
    """Return each document's generation time, dropping unparseable ones. Predictions are not scanned."""
    generation_times_df = documents_df.select(
        "document_id", parse_instant("generated_at").alias("generated_utc")
    )
    return drop_incomplete(generation_times_df, "generated_utc")


def freshness(documents_df: DataFrame, refresh_seconds: int = 3600) -> DataFrame:
    """Return the live document at each UTC hour boundary, with its age and remaining forecast hours.

    Only the latest document before an hour boundary can be live at that boundary, so the timeline has at most
    one row per hour regardless of the number of documents.
    """
    next_live_from = F.lead("live_from").over(Window.orderBy("live_from"))
    timeline_df = (
        _get_generation_times(documents_df)
        .groupBy(ceil_hour("generated_utc").alias("live_from"))
        .agg(
            F.max_by("document_id", F.struct("generated_utc", "document_id")).alias(
                "document_id"
            )
        )
        .withColumn(
            "last_offset",
            F.coalesce(hours_between("live_from", next_live_from) - 1, F.lit(0)),
        )
    )
    # A document misdated by centuries stays live for millions of hours, so generate them one year at a time.
    year_offsets = F.sequence(F.lit(0), "last_offset", F.lit(_HOURS_PER_YEAR))
    hour_offsets = F.sequence(
        "year_offset",
        F.least(F.col("year_offset") + (_HOURS_PER_YEAR - 1), "last_offset"),
    )
    live_hours_df = (
        documents_df.join(timeline_df, "document_id")
        .withColumns(
            {"generated_utc": parse_instant("generated_at"), "covered": covered_hours()}
        )
        .withColumn("year_offset", F.explode(year_offsets))
        .withColumn(
            "at_utc",
            F.explode(
                F.transform(hour_offsets, lambda offset: add_hours("live_from", offset))
            ),
        )
    )
    age_seconds = seconds_between("generated_utc", "at_utc")
    remaining_hours = F.filter("covered", lambda hour: hour >= F.col("at_utc"))
    return live_hours_df.select(
        "at_utc",
        "document_id",
        age_seconds.alias("age_seconds"),
        F.coalesce(F.array_size(remaining_hours), F.lit(0))
        .cast("bigint")
        .alias("hours_left"),
        (age_seconds > refresh_seconds).alias("is_stale"),
    )


def accuracy_by_lead(
    documents_df: DataFrame, counts_df: DataFrame, timezone: str = CITY_TIMEZONE
) -> DataFrame:
    """Score published predictions against actual counts, by model and lead time in hours.

    Within the time range of `counts_df`, a missing zone-hour is treated as zero trips.
    """
    hourly_scores_df = (
        filter_dated_predictions(explode_predictions(documents_df, "model_path"))
        .withColumn("hour", utc_to_local("hour_utc", timezone))
        .join(counts_df, list(ZONE_HOUR_KEYS), "left")
        .fillna({"trip_count": 0, "model_path": "unknown"})
        .groupBy("model_path", "generated_utc", "hour_utc")
        .agg(F.max("hour").alias("hour"), *scores(), bias())
    )
    # Timestamp arithmetic is expensive, so defer the rest of it until after aggregating across zones.
    first_hour, last_hour = (
        counts_df.agg(agg_func("hour")).scalar() for agg_func in (F.min, F.max)
    )
    lead_hours = hours_between(floor_hour("generated_utc"), floor_hour("hour_utc"))
    weighted_means = (
        F.expr(f"sum({name} * n_scored) / sum(n_scored)").alias(name)
        for name in ("mae", "smape", "bias")
    )
    return (
        hourly_scores_df.filter(F.col("hour").between(first_hour, last_hour))
        .groupBy("model_path", lead_hours.alias("lead_hours"))
        .agg(F.sum("n_scored").alias("n_scored"), *weighted_means)
    )


def _merge_revision_summaries(
    summaries_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge the revision summaries of consecutive forecast chunks, including revisions across chunk boundaries."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    first = F.col("first_prediction")
    last = F.col("last_prediction")
    return (
        summaries_df.withColumns(
            {
                "previous": F.lag(last).over(window),
                "following": F.lead(first).over(window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            F.max(F.when(F.isnull("previous"), first)).alias("first_prediction"),
            F.max(F.when(F.isnull("following"), last)).alias("last_prediction"),
            F.max(F.greatest("largest_step", F.abs(first - F.col("previous")))).alias(
                "largest_step"
            ),
        )
    )


def summarize_revisions(documents_df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Summarize how the prediction for each zone and hour changed across successive forecasts.

    Any number of documents may cover one hour, so aggregation runs in two stages: the archive is split by
    generation time into chunks of `chunk_size` documents, which are summarized separately and then merged.
    """
    keys = ("hour_utc", ZONE)
    order_by = ("generated_utc", "document_id")
    initial_summary = {"n_forecasts": F.lit(1), "largest_step": F.lit(0.0)}
    initial_summary |= dict.fromkeys(
        ["first_prediction", "last_prediction"], F.col("prediction")
    )
    indexed_df, _ = with_position(
        _get_generation_times(documents_df), order_by, "position"
    )
    chunks_df = indexed_df.selectExpr(
        "document_id", f"position div {chunk_size} AS stretch"
    )
    predictions_df = filter_dated_predictions(
        explode_predictions(documents_df.join(chunks_df, "document_id"), "stretch")
    )
    summaries_df = _merge_revision_summaries(
        predictions_df.withColumns(initial_summary), [*keys, "stretch"], order_by
    )
    return _merge_revision_summaries(summaries_df, keys, ["stretch"]).filter(
        "n_forecasts > 1"
    )


def latest_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each zone and hour. Ties are broken by highest document id."""
    window = Window.partitionBy("hour_utc", ZONE).orderBy(
        F.desc("generated_utc"), F.desc("document_id")
    )
    latest_df = (
        filter_dated_predictions(predictions_df)
        .withColumn("age", F.row_number().over(window))
        .filter("age = 1")
    )
    return latest_df.select(
        "hour_utc", ZONE, "prediction", "document_id", "generated_utc"
    )


def latest_predictions_before_hour(
    predictions_df: DataFrame, timezone: str = CITY_TIMEZONE
) -> DataFrame:
    """For each zone and local hour, return the latest prediction generated before that hour began."""
    window = Window.partitionBy(*ZONE_HOUR_KEYS).orderBy(
        F.desc("generated_utc"), F.desc("document_id"), "hour_utc"
    )
    return (
        filter_dated_predictions(predictions_df)
        .filter("generated_utc < hour_utc")
        .withColumn("hour", utc_to_local("hour_utc", timezone))
        .withColumn("age", F.row_number().over(window))
        .filter("age = 1")
        .select(*ZONE_HOUR_KEYS, "prediction", "document_id")
    )


def weather_forecast_error(
    horizons_df: DataFrame, city_weather_df: DataFrame
) -> DataFrame:
    """Compare forecast and observed weather, in station units, per forecast step and measure."""
    pairs = (
        F.struct(
            F.lit(measure).alias("measure"),
            (
                horizons_df[measure] / _SERVICE_UNITS_PER_STATION_UNIT.get(measure, 1)
            ).alias("forecast"),
            city_weather_df[measure].alias("observed"),
        )
        for measure in MODEL_WEATHER_MEASURES
    )
    matched_df = horizons_df.join(
        city_weather_df, horizons_df["local_hour"] == city_weather_df["hour"]
    )
    return (
        drop_incomplete(
            matched_df.select("step", F.inline(F.array(*pairs))), "forecast", "observed"
        )
        .groupBy("step", "measure")
        .agg(
            F.count("*").alias("n_pairs"),
            bias("observed", "forecast"),
            mae("observed", "forecast"),
        )
    )


def feature_drift(split_df: DataFrame, horizons_df: DataFrame) -> DataFrame:
    """Compare the weather features passed to the model across training, holdout and serving data.

    `shift` is the distance from the training mean in training standard deviations. Units are deliberately
    not converted, so a unit mismatch shows up as drift.
    """
    history_df = split_df.selectExpr(
        "if(is_holdout, 'holdout', 'train') AS population", *MODEL_WEATHER_MEASURES
    )
    serving_df = horizons_df.select(
        F.lit("serving").alias("population"), *MODEL_WEATHER_MEASURES
    )
    stats_df = (
        history_df.unionByName(serving_df)
        .unpivot("population", list(MODEL_WEATHER_MEASURES), "feature", "value")
        .groupBy("feature", "population")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("stddev_value"),
        )
    )
    train_mean, train_stddev = (
        F.max(F.when(F.col("population") == "train", F.col(name))).over(
            Window.partitionBy("feature")
        )
        for name in ("mean_value", "stddev_value")
    )
    shift = F.when(
        train_stddev >= _STDDEV_TOLERANCE,
        (F.col("mean_value") - train_mean) / train_stddev,
    )
    return stats_df.withColumn("shift", shift)
