"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse.models.boosting import PRESETS
from zonepulse.operators.documents import clean_entries
from zonepulse.operators.evaluation import leaderboard
from zonepulse.operators.frames import summarize_table
from zonepulse.operators.serving import run_totals
from zonepulse.operators.trips import hourly_zone_counts, valid_pickups
from zonepulse.operators.weather import observations
from zonepulse.plans import (
    deliveries,
    explaining,
    forecasting,
    ingest,
    periods,
    promotion,
    refresh,
    retrain,
    schedule,
    training,
)
from zonepulse.queries import (
    backtests,
    demand,
    documents,
    features,
    models,
    serving,
    trips,
    weather,
)
from zonepulse.queries.dataset import FIRST_DAY, LAST_DAY, Study
from zonepulse.schemas import (
    CITY_TIMEZONE,
    FORECAST_DOCUMENTS_SCHEMA,
    HOLDOUT_DAYS,
    HORIZON_HOURS,
    ZONE,
)
from zonepulse.session import start_session
from zonepulse.sources.history import read_pickups
from zonepulse.sources.scores import read_model_scores
from zonepulse.sources.serving import read_forecast_entries
from zonepulse.sources.store import PARTITION_PERIOD_EXPRS, StoredTable, TableStore
from zonepulse.sources.tables import read_parquet, write_parquet
from zonepulse.sources.weather import read_station_files
from zonepulse.streaming import forecasts
from zonepulse.streaming.history import (
    StationArrivals,
    TripArrivals,
    stream_counts,
    stream_features,
    stream_profile,
    stream_weather,
)
from zonepulse.streaming.runner import Arrivals

log = logging.getLogger(__name__)


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    trips, weather, features, demand, backtests, models, serving, documents
)

STORED_TABLES = {
    table.name: table
    for module in (refresh, forecasting, forecasts)
    for table in vars(module).values()
    if isinstance(table, StoredTable)
}


def _query(spark, query, folder, out=None, first_day=FIRST_DAY, last_day=LAST_DAY):
    """Run a named query on a folder of raw tables, and show or write the result."""
    log.info(
        "The history is taken to run from %s to %s; see --first-day and --last-day",
        first_day,
        last_day,
    )
    result = QUERIES[query](spark, Study(folder, first_day, last_day))
    return write_parquet(result, out) if out else result


def _peek(spark, inputs, time_column="hour", key_column=ZONE):
    """Summarize a Parquet table and show its earliest rows."""
    df = read_parquet(spark, inputs)
    summarize_table(df, time_column, key_column).show()
    return df.orderBy(time_column, key_column)


def _audit(spark, taxi, hire, out, start=None, end=None):
    """Reconcile row counts for both feeds by file month, and quarantine rejected rows."""
    return ingest.audit_trips(
        spark, {"taxi": taxi, "hire": hire}, out, start, end
    ).orderBy("feed", "file_month")


def _deliver(
    spark, store, name, inputs, start=None, end=None, correction=False, period="month"
):
    """Append a named delivery of trip files to the stored counts, or replace it with a correction."""
    table_store = TableStore(spark, store, period)
    counts_df = hourly_zone_counts(
        valid_pickups(read_pickups(spark, inputs), start, end)
    )
    (deliveries.replace_delivery if correction else deliveries.append_delivery)(
        table_store, name, counts_df
    )
    return summarize_table(table_store.read(deliveries.TOTALS), "hour", ZONE)


def _refresh(spark, store, name, trips, stations, first_day, last_day, period="month"):
    """Idempotently merge a named batch of new trip and station files into the stored feature table."""
    pickups_df = valid_pickups(
        read_pickups(spark, trips), first_day, last_day + timedelta(days=1)
    )
    obs_df = observations(read_station_files(spark, stations), first_day, last_day)
    return (
        refresh.refresh_features(
            TableStore(spark, store, period), name, pickups_df, obs_df
        )
        .groupBy("change")
        .count()
    )


def _export(spark, store, table, out):
    """Export the current version of a stored table as plain Parquet, for jobs that read from paths."""
    return write_parquet(TableStore(spark, store).read(STORED_TABLES[table]), out)


def _forecast(
    spark,
    model,
    out,
    weather=None,
    profile=None,
    metadata=None,
    history=None,
    now=None,
    horizon_hours=HORIZON_HOURS,
    timezone=CITY_TIMEZONE,
    holidays=False,
):
    """Forecast every zone over the horizon using the latest usable weather, and publish the result."""
    settings = forecasting.ForecastSettings(horizon_hours, timezone, holidays)
    now = now or datetime.now(UTC)
    return forecasting.publish_forecast(
        spark, model, weather, out, profile, metadata, history, now, settings
    )


def _read_forecast(spark, inputs, out):
    """Write cleaned predictions from the first input that has any. The JSON forecasts may be of any size."""
    return write_parquet(clean_entries(read_forecast_entries(spark, inputs)), out)


def _schedule(
    spark, model, weather, out, run_log, profile=None, metadata=None, history=None
):
    """Replay the hourly schedule over all landed weather data, log every run and publish the last forecast."""
    forecaster = forecasting.Forecaster.load(
        model, forecasting.resolve_baseline(spark, profile, metadata, history)
    )
    return (
        schedule.run_schedule(forecaster, weather, out, run_log)
        .groupBy("status")
        .count()
    )


def _backtest(
    spark,
    history,
    out_folder,
    first_day=None,
    last_day=None,
    by_year=False,
    holdout_days=HOLDOUT_DAYS,
):
    """Evaluate the baselines and report daily demand for a count or feature table covering any period."""
    report = periods.evaluate_periods(
        spark, history, out_folder, first_day, last_day, by_year, holdout_days
    )
    return report.scores.orderBy("period_year", "model_name")


def _backfill(spark, store, model, weather, profile=None, metadata=None, history=None):
    """Backfill forecasts for every past hour with usable weather, skipping runs already stored."""
    forecaster = forecasting.Forecaster.load(
        model, forecasting.resolve_baseline(spark, profile, metadata, history)
    )
    return run_totals(
        forecasting.backfill_forecasts(TableStore(spark, store), forecaster, weather)
    )


def _leaderboard(spark, scores):
    """Rank the models in a CSV score log."""
    return leaderboard(read_model_scores(spark, scores)).orderBy("mae_rank")


def _stream_counts(
    spark,
    store,
    taxi,
    hire,
    start=None,
    end=None,
    with_profile=False,
    period="day",
    every=None,
):
    """Incrementally update the hourly counts, and optionally the hour-of-week profile, as trip files land."""
    source = TripArrivals(Arrivals(taxi), Arrivals(hire), start, end)
    return (stream_profile if with_profile else stream_counts)(
        TableStore(spark, store, period), source, every
    )


def _stream_weather(
    spark,
    store,
    readings,
    first_day=date.min,
    last_day=date.max,
    period="day",
    every=None,
):
    """Incrementally update the citywide weather as station readings land."""
    source = StationArrivals(Arrivals(readings), first_day, last_day)
    return stream_weather(TableStore(spark, store, period), source, every)


def _stream_features(
    spark, store, taxi, hire, readings, first_day, last_day, period="day", every=None
):
    """Incrementally update the feature table as trip files and station readings land."""
    trip_src = TripArrivals(
        Arrivals(taxi), Arrivals(hire), first_day, last_day + timedelta(days=1)
    )
    station_src = StationArrivals(Arrivals(readings), first_day, last_day)
    return stream_features(
        TableStore(spark, store, period), trip_src, station_src, every
    )


def _stream_forecasts(
    spark, store, responses, model, profile, metadata, out=None, every=None
):
    """Publish a new forecast whenever a newer usable weather response lands."""
    forecaster = forecasting.Forecaster.load(
        model, forecasting.resolve_baseline(spark, profile, metadata)
    )
    return forecasts.stream_forecasts(
        TableStore(spark, store), Arrivals(responses), forecaster, out, every
    )


def _stream_latest(spark, store, archive, period="day", every=None):
    """Maintain the latest prediction per zone and hour as forecast documents land."""
    return forecasts.stream_latest_predictions(
        TableStore(spark, store, period), Arrivals(archive), every
    )


def _stream_alerts(
    spark, store, taxi, hire, archive, start=None, end=None, period="day", every=None
):
    """Raise an alert when a zone's incoming trip count exceeds twice its forecast."""
    source = TripArrivals(Arrivals(taxi), Arrivals(hire), start, end)
    forecasts_df = spark.read.schema(FORECAST_DOCUMENTS_SCHEMA).parquet(archive)
    return forecasts.stream_alerts(
        TableStore(spark, store, period), source, forecasts_df, every=every
    )


COMMANDS = {
    "peek": _peek,
    "audit": _audit,
    "normalize": ingest.normalize_hire_files,
    "counts": ingest.ingest_trips,
    "deliver": _deliver,
    "observations": ingest.ingest_stations,
    "city-weather": ingest.roll_up_weather,
    "features": ingest.store_features,
    "refresh": _refresh,
    "export": _export,
    "zones": ingest.store_zones,
    "backtest": _backtest,
    "linear": training.backtest_linear,
    "train-linear": training.train_linear,
    "train": training.train_model,
    "continue": training.continue_training,
    "outages": training.learn_outage_effect,
    "promote": promotion.train_and_promote,
    "tune": training.tune_model,
    "ablate": training.ablate_features,
    "score": training.score_rows,
    "explain": training.explain_model,
    "report": explaining.write_report,
    "compare": training.compare_model,
    "leaderboard": _leaderboard,
    "baseline": forecasting.store_baseline,
    "forecast": _forecast,
    "read-forecast": _read_forecast,
    "schedule": _schedule,
    "backfill": _backfill,
    "retrain": retrain.retrain_and_forecast,
    "stream-counts": _stream_counts,
    "stream-weather": _stream_weather,
    "stream-features": _stream_features,
    "stream-forecasts": _stream_forecasts,
    "stream-latest": _stream_latest,
    "stream-alerts": _stream_alerts,
    "query": _query,
}


def _input_paths_option(description: str) -> dict:
    return {
        "nargs": "+",
        "metavar": "PATH",
        "help": f"{description}: files, folders or patterns",
    }


# argparse settings for each job parameter. Parameters that are not listed keep their defaults.
OPTIONS = {
    "inputs": _input_paths_option("what to read"),
    "trips": _input_paths_option("trips"),
    "stations": _input_paths_option("station readings"),
    "observations": _input_paths_option("observations"),
    "counts": _input_paths_option("hourly counts"),
    "city_weather": _input_paths_option("citywide weather"),
    "features": _input_paths_option("features"),
    "history": _input_paths_option("hourly counts or features"),
    "shapes": _input_paths_option("records of the zone map"),
    "taxi": {"help": "the folder of street-hail trip files"},
    "hire": {"help": "the folder of for-hire trip files"},
    "readings": {"help": "the folder of station readings, as Parquet files"},
    "responses": {"help": "the folder of weather responses, as Parquet files"},
    "archive": {"help": "the folder of forecast documents, as Parquet files"},
    "every": {
        "help": "such as '1 minute'; without it the stream ends when the waiting files are done"
    },
    "period": {
        "choices": list(PARTITION_PERIOD_EXPRS),
        "help": "how a new store is partitioned",
    },
    "table": {"choices": sorted(STORED_TABLES)},
    "time_column": {},
    "key_column": {},
    "out": {"help": "the path to publish"},
    "out_folder": {"help": "the folder to publish in"},
    "run_folder": {
        "help": "the folder for the stages' outputs; give it again to resume"
    },
    "store": {"help": "the folder of the incrementally updated tables"},
    "name": {"help": "the name by which this batch is recognized if it comes again"},
    "registry": {
        "help": "the folder of saved model runs; a stopped fit resumes from it"
    },
    "run_id": {"help": "YYYYMMDD_HHMMSS; by default the current UTC time"},
    "model": {
        "help": "a saved run, a Parquet table of trees, or a registry's serving.json"
    },
    "incumbent": {"help": "the model in service, if the registry names none yet"},
    "attributions": {"help": "the table that the command explain wrote"},
    "feature": {"help": "the feature of the dependence table"},
    "hour": {
        "type": datetime.fromisoformat,
        "help": "the hour of the waterfall; by default the earliest",
    },
    "zone": {"type": int, "help": "the zone of the waterfall; by default the lowest"},
    "run_log": {"help": "the path of the table of runs"},
    "weather": {"help": "a Parquet table of weather responses, or their .json bodies"},
    "profile": {"help": "the baseline's CSV profile"},
    "metadata": {"help": "the baseline's JSON metadata"},
    "scores": {"help": "a CSV file with the header Model,MAE,sMAPE"},
    "folder": {"help": "the folder of raw tables"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "preset": {"choices": list(PRESETS)},
    "time_columns": {"nargs": "+", "help": "the names that the pickup time may have"},
    "station_ids": {"nargs": "*", "help": "the stations to read; by default all"},
    "start": {"type": datetime.fromisoformat, "help": "the earliest pickup to count"},
    "end": {"type": datetime.fromisoformat, "help": "count pickups before this"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat, "help": "this day is included"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "UTC or with an offset; by default the present",
    },
    "timezone": {"help": f"by default {CITY_TIMEZONE}"},
    "horizon_hours": {"type": int},
    "holdout_days": {"type": int},
    "max_trees": {"type": int, "help": "by default the preset's full size"},
    "alpha": {"type": float, "help": "the ridge penalty"},
    "leaf_sizes": {"type": int, "nargs": "+"},
    "sampling_pcts": {"type": int, "nargs": "+"},
    "sample_size": {"type": int, "help": "explain only so many holdout rows"},
    "append": {"action": "store_true", "help": "add to the counts already at --out"},
    "by_year": {"action": "store_true", "help": "judge each calendar year on its own"},
    "correction": {
        "action": "store_true",
        "help": "the name is stored already, and no trip need be left in it",
    },
    "with_profile": {
        "action": "store_true",
        "help": "must be given from the store's first batch on",
    },
    "fill_weather": {
        "action": "store_true",
        "help": "carry weather forward within each zone",
    },
    "holidays": {
        "action": "store_true",
        "help": "tell the model about holidays in the horizon",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonepulse", description="Hourly ride-demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("zonepulse").setLevel(logging.INFO)
    result = options.pop("job")(spark or start_session(), **options)
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(result)
