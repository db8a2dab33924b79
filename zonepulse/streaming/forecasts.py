"""Streams that publish forecasts, maintain the latest predictions and alert when demand exceeds the forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse.operators.documents import (
    repartition_by_generation_time,
    explode_predictions,
)
from zonepulse.operators.monitoring import (
    latest_predictions_before_hour,
    latest_predictions,
)
from zonepulse.operators.responses import get_latest_valid_response
from zonepulse.plans import refresh
from zonepulse.plans.forecasting import Forecaster
from zonepulse.schemas import (
    CITY_TIMEZONE,
    COUNTS_SCHEMA,
    FORECAST_DOCUMENTS_SCHEMA,
    WEATHER_RESPONSES_SCHEMA,
    ZONE,
    ZONE_HOUR_KEYS,
)
from zonepulse.sources.scratch import create_scratch_path
from zonepulse.sources.store import StoredTable, TableStore, Transaction
from zonepulse.streaming.history import TripArrivals
from zonepulse.streaming.runner import Arrivals, start_store_stream

PUBLISHED_FORECASTS = StoredTable(
    "published",
    f"response_id bigint, step int, hour_utc timestamp_ntz, hour string, {ZONE} bigint, prediction bigint",
)
REJECTED_RESPONSES = StoredTable(
    "rejected", f"{WEATHER_RESPONSES_SCHEMA}, status string", "fetched_utc"
)
LATEST_PREDICTIONS = StoredTable(
    "latest_predictions",
    f"hour_utc timestamp_ntz, {ZONE} bigint, prediction double, document_id bigint, generated_utc timestamp_ntz",
    "hour_utc",
)
ALERTS = StoredTable(
    "alerts",
    f"{COUNTS_SCHEMA}, prediction double, document_id bigint, raised_in_version int",
    "hour",
)

_ACTIVE_RESPONSE_KEY = "response_in_use"
_EXPECTED_DEMAND_SCHEMA = (
    f"hour timestamp_ntz, {ZONE} bigint, prediction double, document_id bigint"
)


def stream_forecasts(
    store: TableStore,
    responses: Arrivals,
    forecaster: Forecaster,
    document_path: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite `PUBLISHED_FORECASTS`, and `document_path` if given, whenever a newer valid response arrives.

    Invalid responses are appended to `REJECTED_RESPONSES` with their status. The active response is committed with
    its forecast, so neither a late-arriving older response nor a restart can restore a stale forecast.
    """

    def publish_if_newer(txn: Transaction, validated_df: DataFrame) -> None:
        latest = (
            get_latest_valid_response(validated_df)
            .select("fetched_utc", "response_id")
            .first()
        )
        sort_key = (
            [latest.fetched_utc.isoformat(timespec="microseconds"), latest.response_id]
            if latest
            else []
        )
        if sort_key > txn.marks.get(_ACTIVE_RESPONSE_KEY, []):
            txn.overwrite(
                PUBLISHED_FORECASTS,
                forecaster.predict(get_latest_valid_response(validated_df)),
            )
            txn.marks[_ACTIVE_RESPONSE_KEY] = sort_key
            if document_path:
                forecaster.publish(
                    txn.read(PUBLISHED_FORECASTS),
                    latest.fetched_utc,
                    responses.folder,
                    document_path,
                )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = forecaster.settings.examine(batch_df).persist()
        try:
            txn.merge(
                REJECTED_RESPONSES,
                validated_df.filter("status != 'ok'"),
                lambda existing_df, new_df: existing_df.unionByName(new_df),
            )
            publish_if_newer(txn, validated_df)
        finally:
            validated_df.unpersist()

    return start_store_stream(
        store,
        responses.stream(store.spark, WEATHER_RESPONSES_SCHEMA),
        process_batch,
        every,
    )


def stream_latest_predictions(
    store: TableStore, documents: Arrivals, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently generated prediction for each zone and hour into `LATEST_PREDICTIONS`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = latest_predictions(
            explode_predictions(repartition_by_generation_time(batch_df))
        )
        txn.merge(
            LATEST_PREDICTIONS,
            updates_df,
            lambda existing_df, new_df: latest_predictions(
                existing_df.unionByName(new_df)
            ),
        )

    return start_store_stream(
        store,
        documents.stream(store.spark, FORECAST_DOCUMENTS_SCHEMA),
        process_batch,
        every,
    )


def stream_alerts(
    store: TableStore,
    trips: TripArrivals,
    documents: DataFrame,
    factor: float = 2,
    min_trips: int = 2,
    timezone: str = CITY_TIMEZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into `ALERTS` the zone-hours with at least `min_trips` and over `factor` times their latest forecast.

    Each zone-hour raises at most one alert. Its count keeps updating while `raised_in_version` retains the store
    version that first raised it, so a notifier can identify unsent alerts. Forecasts use the same
    partitioning as the counts, so each batch reads only the affected partitions.
    """
    forecast_table = StoredTable("expected_trips", _EXPECTED_DEMAND_SCHEMA, "hour")
    with TableStore(
        store.spark,
        create_scratch_path(store.spark, "forecasts"),
        store.snapshot().period,
    ).update() as forecast_txn:
        forecast_txn.overwrite(
            forecast_table,
            latest_predictions_before_hour(
                explode_predictions(repartition_by_generation_time(documents)), timezone
            ),
        )

    def merge_alerts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(*ZONE_HOUR_KEYS)
            .agg(
                F.max("trip_count").alias("trip_count"),
                *(
                    F.min_by(name, "raised_in_version").alias(name)
                    for name in ("prediction", "document_id")
                ),
                F.min("raised_in_version").alias("raised_in_version"),
            )
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        trip_count = F.col("trip_count")
        affected_partitions = refresh.add_trips(txn, batch_df)
        alerts_df = (
            txn.read(refresh.COUNTS, affected_partitions)
            .join(
                forecast_txn.read(forecast_table, affected_partitions),
                list(ZONE_HOUR_KEYS),
            )
            .filter(
                (trip_count >= min_trips) & (trip_count > factor * F.col("prediction"))
            )
            .withColumn("raised_in_version", F.lit(txn.version + 1))
        )
        txn.merge(ALERTS, alerts_df, merge_alerts)

    return start_store_stream(store, trips.stream(store.spark), process_batch, every)
