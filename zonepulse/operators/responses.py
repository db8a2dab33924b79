"""Validate and parse weather forecast API responses.

Each response is a single row. Validation, parsing and horizon extraction are row-level operations with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.clock import (
    TimestampLike,
    horizon_instants,
    horizon_start,
    iso_timestamp,
    utc_to_local,
    local_to_utc,
    wall_clock,
)
from zonepulse.functions.columns import evaluate_once
from zonepulse.functions.parsing import parse_local_minute
from zonepulse.operators.frames import create_small_df
from zonepulse.schemas import (
    CITY_TIMEZONE,
    HORIZON_HOURS,
    MODEL_WEATHER_MEASURES,
    format_ddl_fields,
)

# Maps each measure to its field name in the response's `hourly` object.
SERVICE_NAMES = {
    "temperature": "temperature_2m",
    "wind_speed": "wind_speed_10m",
    "relative_humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_ARRAY_PATTERN = r"\AARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\([0-9,]+\))>\z"


def _is_single_json_object(body: Column) -> Column:
    """Check that `body` is exactly one complete JSON object with no trailing content.

    Spark's parsers stop after the first value, so the body is wrapped in an array and followed by a sentinel
    that it cannot itself contain. The parser only reaches the sentinel if there is no trailing content.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"marker":"'), sentinel, F.lit('"}]')
    )
    return evaluate_once(
        F.from_json(wrapped_json, "array<struct<marker: string>>", _STRICT_JSON),
        lambda values: F.get(values, 1)["marker"].eqNullSafe(sentinel)
        & F.get(values, 0).isNotNull(),
    )


def _schema_error_status(body: Column, hourly: Column) -> Column:
    """Return the error status for malformed JSON or a schema mismatch, or null if there is neither."""

    def array_length(field: str) -> Column:
        return F.array_size(hourly[field].try_cast("array<variant>"))

    error_status = F.when(~_is_single_json_object(body), "bad_json").when(
        array_length("time").isNull(), "no_time"
    )
    for field in SERVICE_NAMES.values():
        is_valid = F.schema_of_variant(hourly[field]).rlike(_NUMERIC_ARRAY_PATTERN) & (
            array_length(field) == array_length("time")
        )
        error_status = error_status.when(~is_valid.eqNullSafe(True), "bad_arrays")
    return error_status


def _entries(hourly: Column, timezone: str) -> Column:
    """Zip the parallel arrays of a schema-valid response into one array of hourly structs."""
    zipped = F.arrays_zip(
        F.transform(hourly["time"].try_cast("array<string>"), parse_local_minute).alias(
            "local_hour"
        ),
        *(
            hourly[SERVICE_NAMES[measure]].try_cast("array<double>").alias(measure)
            for measure in MODEL_WEATHER_MEASURES
        ),
    )
    return F.transform(
        zipped,
        lambda entry, index: F.struct(
            local_to_utc(entry["local_hour"], timezone).alias("hour_utc"),
            index.alias("entry_index"),
            *(
                entry[name].alias(name)
                for name in ("local_hour", *MODEL_WEATHER_MEASURES)
            ),
        ),
    )


def _extract_horizon(entries: Column, start: Column, horizon_hours: int) -> Column:
    """Return the earliest `horizon_hours` entries at or after `start`, keeping the first per UTC timestamp."""

    def deduplicate_by_hour(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["hour_utc"].eqNullSafe(
                F.get(sorted_entries, index - 1)["hour_utc"]
            ),
        )

    future_entries = F.sort_array(
        F.filter(entries, lambda entry: entry["hour_utc"] >= start)
    )
    return F.slice(evaluate_once(future_entries, deduplicate_by_hour), 1, horizon_hours)


def _with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator to prevent Spark from inlining their expressions into downstream filters."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def examine_responses(
    responses: DataFrame,
    now: TimestampLike | None = None,
    horizon_hours: int = HORIZON_HOURS,
    timezone: str = CITY_TIMEZONE,
) -> DataFrame:
    """Validate and parse each response, adding `start_utc`, `status`, hourly `entries` and `horizon`.

    The horizon starts at the next full hour after the fetch time. If `now` (UTC) is given, it starts at the next
    full hour after `now` instead, and responses fetched later are excluded. The status is the first that applies:

    - `bad_json`: the body is not exactly one complete JSON object;
    - `no_time`: `hourly.time` is missing or is not an array;
    - `bad_arrays`: a measure is not an array of numbers and nulls with the same length as `hourly.time`;
    - `bad_time`: a timestamp is not a valid `YYYY-MM-DDTHH:MM`;
    - `short`: there are fewer than `horizon_hours` distinct UTC timestamps at or after the start;
    - `ok`: the response is valid for forecasting.
    """
    as_of = F.col("fetched_utc") if now is None else wall_clock(now)
    hourly_fields = format_ddl_fields(("time", *SERVICE_NAMES.values()), "variant")
    df = _with_pushdown_barrier(
        responses.filter(F.col("fetched_utc") <= as_of),
        start_utc=horizon_start(as_of, timezone),
        hourly=F.from_json("body", f"hourly struct<{hourly_fields}>", _STRICT_JSON)[
            "hourly"
        ],
    )
    df = df.withColumn("problem", _schema_error_status(F.col("body"), F.col("hourly")))
    df = df.withColumn(
        "unpacked", F.when(F.isnull("problem"), _entries(F.col("hourly"), timezone))
    )
    df = df.withColumn(
        "ahead", _extract_horizon(F.col("unpacked"), F.col("start_utc"), horizon_hours)
    )
    status = (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when(
            F.exists("unpacked", lambda entry: entry["local_hour"].isNull()), "bad_time"
        )
        .when(F.array_size("ahead") < horizon_hours, "short")
        .otherwise("ok")
    )
    df = _with_pushdown_barrier(
        df, status=status, entries=F.col("unpacked"), horizon=F.col("ahead")
    )
    return df.select(
        "response_id",
        "fetched_utc",
        "body",
        "start_utc",
        "status",
        "entries",
        "horizon",
    )


def create_placeholder_response(
    spark: SparkSession,
    now: TimestampLike,
    horizon_hours: int = HORIZON_HOURS,
    timezone: str = CITY_TIMEZONE,
) -> DataFrame:
    """Create a fallback for a missing parsed response, covering the hours after `now` with null measures."""
    null_measures = [
        F.lit(None).cast("double").alias(measure) for measure in MODEL_WEATHER_MEASURES
    ]
    instants = horizon_instants(wall_clock(now), timezone, horizon_hours)
    return create_small_df(
        spark, [{"status": "ok"}], "response_id bigint, status string"
    ).withColumns(
        {
            "start_utc": instants[0],
            "horizon": F.transform(
                instants,
                lambda instant: F.struct(instant.alias("hour_utc"), *null_measures),
            ),
        }
    )


def filter_valid_responses(parsed_responses: DataFrame) -> DataFrame:
    return parsed_responses.filter("status = 'ok'")


def get_latest_valid_response(parsed_responses: DataFrame) -> DataFrame:
    """Return the most recently fetched valid response, if any, breaking ties by highest `response_id`."""
    return (
        filter_valid_responses(parsed_responses)
        .orderBy(F.desc("fetched_utc"), F.desc("response_id"))
        .limit(1)
    )


def get_latest_valid_response_per_start(parsed_responses: DataFrame) -> DataFrame:
    """Return the most recently fetched valid response for each forecast start hour."""
    payload = F.struct("response_id", "fetched_utc", "status", "horizon")
    latest = F.max_by(payload, F.struct("fetched_utc", "response_id"))
    return (
        filter_valid_responses(parsed_responses)
        .groupBy("start_utc")
        .agg(latest.alias("newest"))
        .select("start_utc", "newest.*")
    )


def explode_hourly_entries(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per hourly entry of each well-formed response, including those with status `short`."""
    well_formed = parsed_responses.filter(F.col("status").isin("ok", "short"))
    entries = well_formed.select("response_id", F.inline("entries"))
    return entries.select(
        "response_id", "entry_index", "local_hour", "hour_utc", *MODEL_WEATHER_MEASURES
    )


def last_covered_start(horizon_hours: int) -> Column:
    """Return the latest start time for which a valid response still covers a full horizon."""
    return F.get(
        F.sort_array(F.array_distinct("entries.hour_utc"), asc=False), horizon_hours - 1
    )


def shift_horizon_start(
    parsed_responses: DataFrame, start: Column, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Recompute each response's horizon from `start`, which must not be after its `last_covered_start`."""
    horizon = _extract_horizon(F.col("entries"), F.col("start_utc"), horizon_hours)
    return _with_pushdown_barrier(
        parsed_responses.drop("start_utc"), start_utc=start
    ).withColumn("horizon", horizon)


def explode_horizons(
    parsed_responses: DataFrame, timezone: str = CITY_TIMEZONE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid response and 1-based horizon `step`, passing through the columns in `keep`."""
    steps = filter_valid_responses(parsed_responses).select(
        "response_id",
        "start_utc",
        *keep,
        F.posexplode("horizon").alias("index", "entry"),
    )
    return steps.select(
        "response_id",
        "start_utc",
        (F.col("index") + 1).alias("step"),
        "entry.hour_utc",
        utc_to_local("entry.hour_utc", timezone).alias("local_hour"),
        iso_timestamp("entry.hour_utc", timezone).alias("hour_label"),
        *(f"entry.{measure}" for measure in MODEL_WEATHER_MEASURES),
        *keep,
    )
