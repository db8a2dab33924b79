"""Jobs that prepare the serving baseline and publish forecasts."""

import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.clock import wall_clock
from zonepulse.models.ensemble import TreeModel
from zonepulse.models.registry import load_model
from zonepulse.operators import responses
from zonepulse.operators.baselines import Baseline, fit_baseline, temporal_split
from zonepulse.operators.serving import build_inference_features, round_predictions
from zonepulse.schemas import (
    BASELINE_MEAN,
    CITY_TIMEZONE,
    HOLDOUT_DAYS,
    HORIZON_HOURS,
    ZONE,
)
from zonepulse.sources import files
from zonepulse.sources.history import read_counts
from zonepulse.sources.scratch import materialize
from zonepulse.sources.serving import (
    read_baseline,
    write_baseline,
    write_forecast_document,
)
from zonepulse.sources.store import StoredTable, TableStore
from zonepulse.sources.tables import EmptyResultError, write_parquet
from zonepulse.sources.weather import read_weather_responses

log = logging.getLogger(__name__)

PAST_RUNS = StoredTable(
    "past_runs",
    f"start_utc timestamp_ntz, response_id bigint, step int, hour_utc timestamp_ntz, {ZONE} bigint, prediction bigint",
    "start_utc",
)

# Responses are fetched hourly, so the latest valid one is considered stale beyond this age.
FRESH_WEATHER_MAX_AGE = timedelta(hours=6)


class NoUsableWeather(ValueError):
    """Raised when no valid weather response is available for a forecast."""


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast options. `holidays` flags holidays in the horizon; by default all days are treated as non-holidays."""

    horizon_hours: int = HORIZON_HOURS
    timezone: str = CITY_TIMEZONE
    holidays: bool = False

    def examine(
        self, responses_df: DataFrame, now: datetime | None = None
    ) -> DataFrame:
        return responses.examine_responses(
            responses_df, now, self.horizon_hours, self.timezone
        )


@dataclass(frozen=True)
class Forecaster:
    """Generates forecasts from weather responses using a model and its baseline."""

    model_path: str
    model: TreeModel
    baseline: Baseline
    settings: ForecastSettings = ForecastSettings()

    @classmethod
    def load(
        cls,
        model_path: str,
        baseline: Baseline,
        settings: ForecastSettings = ForecastSettings(),
    ) -> "Forecaster":
        return cls(
            model_path,
            load_model(baseline.profile.sparkSession, model_path),
            baseline,
            settings,
        )

    def predict(self, validated_df: DataFrame) -> DataFrame:
        """Return an integer prediction for every zone and horizon hour of each valid response."""
        horizon_df = responses.explode_horizons(validated_df, self.settings.timezone)
        scored_df = round_predictions(
            self.model.score(
                build_inference_features(
                    self.baseline, horizon_df, self.settings.holidays
                )
            )
        )
        return scored_df.withColumnRenamed("hour_label", "hour").select(
            "start_utc",
            "response_id",
            "step",
            "hour_utc",
            "hour",
            ZONE,
            BASELINE_MEAN,
            "prediction",
        )

    def publish(
        self,
        predictions: DataFrame,
        generated_utc: datetime,
        weather_source: str,
        out: str,
    ) -> "Forecast":
        """Overwrite the forecast at `out`, as the map's JSON document for a `.json` path and as Parquet otherwise."""
        summary = predictions.agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("step") == 1).alias("n_zones"),
            F.min_by("hour", "step").alias("first_hour"),
            F.max_by("hour", "step").alias("last_hour"),
        ).first()
        if not summary.n_rows:
            raise EmptyResultError("The baseline has no zones to forecast")
        header = {
            "generated_at": generated_utc.replace(tzinfo=UTC).isoformat(
                timespec="seconds"
            ),
            "timezone": self.settings.timezone,
            "horizon_hours": self.settings.horizon_hours,
            "zone_count": summary.n_zones,
            "prediction_count": summary.n_rows,
            "model_path": self.model_path,
            "weather_source": weather_source,
            "baseline_source": self.baseline.source,
        }
        if out.endswith(".json"):
            write_forecast_document(predictions, header, out)
        else:
            write_parquet(
                predictions.withColumns(
                    {name: F.lit(value) for name, value in header.items()}
                ),
                out,
            )
        return Forecast(out, header, summary.first_hour, summary.last_hour, predictions)


@dataclass(frozen=True)
class Forecast:
    """A published forecast. The header holds its provenance and its zone and row counts."""

    path: str
    header: dict
    first_hour: str
    last_hour: str
    rows: DataFrame = field(repr=False)


def store_baseline(
    spark: SparkSession,
    history: files.InputPaths,
    profile: str,
    metadata: str,
    holdout_days: int = HOLDOUT_DAYS,
) -> Baseline:
    """Save the profile, global mean and zone list of the training rows in a count or feature table."""
    write_baseline(
        fit_baseline(temporal_split(read_counts(spark, history), holdout_days)),
        profile,
        metadata,
    )
    return read_baseline(spark, profile, metadata)


def resolve_baseline(
    spark: SparkSession,
    profile: str | None,
    metadata: str | None,
    history: files.InputPaths | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> Baseline:
    """Load the saved baseline if both its files exist; otherwise recompute it for all zones in `history`."""
    if (
        profile
        and metadata
        and files.exists(spark, profile)
        and files.exists(spark, metadata)
    ):
        return read_baseline(spark, profile, metadata)
    if history is None:
        raise FileNotFoundError(
            f"No saved baseline at {profile} and {metadata}, and no history to recompute it"
        )
    log.warning("No saved baseline; recomputing it from %s", history)
    counts_df = read_counts(spark, history)
    if counts_df.isEmpty():
        raise EmptyResultError(f"The history has no zones: {history!r}")
    return fit_baseline(temporal_split(counts_df, holdout_days), all_zones=True)


def load_latest_weather(
    spark: SparkSession,
    weather: str,
    now: datetime | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> tuple[DataFrame, datetime]:
    """Return the latest response at `weather` that passes validation and its fetch time, or raise `NoUsableWeather`.

    The archive is scanned backwards in exponentially growing windows, so usually only a few response bodies are read.
    """
    responses_df = read_weather_responses(spark, weather, now)
    fetched_col = F.col("fetched_utc")
    if now is not None:
        responses_df = responses_df.filter(fetched_col <= wall_clock(now))
    earliest, latest = responses_df.agg(F.min(fetched_col), F.max(fetched_col)).first()
    window_end = latest
    lookback = FRESH_WEATHER_MAX_AGE
    while window_end is not None:
        window_start = window_end - min(lookback, window_end - earliest)
        validated_df = settings.examine(
            responses_df.filter(
                fetched_col.between(wall_clock(window_start), wall_clock(window_end))
            ),
            now,
        )
        if (
            latest_response := responses.get_latest_valid_response(
                validated_df
            ).toArrow()
        ).num_rows:
            fetched_utc = latest_response["fetched_utc"][0].as_py()
            if (age := (now or latest) - fetched_utc) > FRESH_WEATHER_MAX_AGE:
                log.warning(
                    "The newest usable weather is stale: it was fetched %s earlier, at %s",
                    age,
                    fetched_utc,
                )
            return (
                spark.createDataFrame(latest_response, validated_df.schema),
                fetched_utc,
            )
        window_end = window_start if window_start > earliest else None
        lookback = 8 * lookback
    status_counts = dict(
        settings.examine(responses_df, now).groupBy("status").count().collect()
    )
    raise NoUsableWeather(
        f"No response at {weather} covers {settings.horizon_hours} hours: {status_counts}"
    )


def publish_forecast(
    spark: SparkSession,
    model: str,
    weather: str | None,
    out: str,
    profile: str | None = None,
    metadata: str | None = None,
    history: files.InputPaths | None = None,
    now: datetime | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> Forecast:
    """Forecast every zone for the hours after `now` using the latest valid weather response, and publish the result.

    A naive `now` is treated as UTC. It defaults to the response's fetch time; the system clock is never read.
    During a weather service outage, pass `now` with `weather=None`, and the model treats all weather measures
    as missing. A failed run leaves the previous forecast in place.
    """
    if now is not None and now.tzinfo is not None:
        now = now.astimezone(UTC).replace(tzinfo=None)
    forecaster = Forecaster.load(
        model, resolve_baseline(spark, profile, metadata, history), settings
    )
    if weather is not None:
        response_df, fetched_utc = load_latest_weather(spark, weather, now, settings)
        now = now or fetched_utc
    elif now is not None:
        response_df = responses.create_placeholder_response(
            spark, now, settings.horizon_hours, settings.timezone
        )
    else:
        raise ValueError("A forecast without weather needs the current time")
    predictions_df = materialize(forecaster.predict(response_df), "forecast")
    return forecaster.publish(predictions_df, now, weather or "none", out)


def backfill_forecasts(
    store: TableStore, forecaster: Forecaster, weather: str, periods_per_step: int = 12
) -> DataFrame:
    """Backfill forecasts for every past start hour with valid weather, and return all stored runs.

    Only runs that are missing from the store or based on a superseded response are computed. They are committed
    in batches of `periods_per_step` partitions, so a restart loses at most one batch and writes no duplicates.
    Stored runs are not checked against the forecaster, so each model needs its own store.
    """
    snapshot = store.snapshot()
    validated_df = forecaster.settings.examine(
        read_weather_responses(store.spark, weather)
    )
    expected_df = responses.get_latest_valid_response_per_start(validated_df)
    completed_df = (
        snapshot.read(PAST_RUNS).select("start_utc", "response_id").distinct()
    )
    missing_df = materialize(
        expected_df.join(completed_df, completed_df.columns, "left_anti"),
        "missing_runs",
    )

    def upsert_runs(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.join(
            new_df.select("start_utc").distinct(), "start_utc", "left_anti"
        ).unionByName(new_df)

    partition_col = snapshot.partition_of(PAST_RUNS).cast("string")
    partitions = sorted(
        name for (name,) in missing_df.select(partition_col).distinct().collect()
    )
    for offset in range(0, len(partitions), periods_per_step):
        batch_df = missing_df.filter(
            partition_col.isin(partitions[offset : offset + periods_per_step])
        )
        with store.update() as update:
            update.merge(PAST_RUNS, forecaster.predict(batch_df), upsert_runs)
    return store.read(PAST_RUNS)
