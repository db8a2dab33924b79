"""Column names, schemas and defaults shared across jobs."""

# Local time zone, holdout length and forecast horizon.
CITY_TIMEZONE = "America/New_York"
HOLDOUT_DAYS = 28
HORIZON_HOURS = 48

HOURS_PER_WEEK = 168

ZONE = "pulocationid"
ZONE_HOUR_KEYS = ("hour", ZONE)
BASELINE_MEAN = "baseline_week_hour_mean"

# Pickup timestamp columns in the taxi and for-hire vehicle (FHV) feeds.
TAXI_PICKUP_COLUMN = "tpep_pickup_datetime"
FHV_PICKUP_COLUMN = "pickup_datetime"

# All weather station measures, and the subset used by forecasts and models.
WEATHER_MEASURES = (
    "temperature",
    "dew_point_temperature",
    "station_level_pressure",
    "sea_level_pressure",
    "wind_speed",
    "wind_gust",
    "precipitation",
    "relative_humidity",
)
MODEL_WEATHER_MEASURES = (
    "temperature",
    "wind_speed",
    "relative_humidity",
    "precipitation",
)
FLAG_COLUMNS = ("is_rain", "is_weekend", "is_holiday")

# Tree model features, and the features each model family treats as categorical.
TREE_FEATURES = (
    ZONE,
    "week_hour",
    "month",
    "day_of_year",
    "week_of_year",
    BASELINE_MEAN,
    *MODEL_WEATHER_MEASURES,
    *FLAG_COLUMNS,
)
TREE_CATEGORICAL_FEATURES = (ZONE, "week_hour", "month", "week_of_year")
LINEAR_CATEGORICAL_FEATURES = ("hour_of_day", "day_of_week", "month", ZONE)


def format_ddl_fields(names, data_type: str) -> str:
    """Return a DDL schema fragment for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


TAXI_TRIPS_SCHEMA = """
    pulocationid bigint, tpep_pickup_datetime timestamp_ntz, dolocationid bigint,
    tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double,
    total_amount double, file_month date"""

FHV_TRIPS_SCHEMA = """
    pulocationid bigint, pickup_datetime timestamp_ntz, dolocationid bigint, license_num string,
    trip_miles double, trip_time int, base_passenger_fare double, shared_request_flag string,
    file_month date"""

STATION_READINGS_SCHEMA = f"""
    station_id string, station_name string,
    obs_year int, obs_month int, obs_day int, obs_hour int, obs_minute int,
    latitude double, longitude double, elevation double, {format_ddl_fields(WEATHER_MEASURES, "string")}"""

WEATHER_RESPONSES_SCHEMA = "response_id bigint, fetched_utc timestamp_ntz, body string"

FORECAST_HEADER_SCHEMA = """
    generated_at string, timezone string, horizon_hours int, zone_count int, prediction_count int,
    model_path string, weather_source string, baseline_source string"""

FORECAST_ENTRIES_TYPE = (
    "array<struct<hour: string, pulocationid: bigint, prediction: double>>"
)

FORECAST_DOCUMENTS_SCHEMA = (
    f"document_id bigint, {FORECAST_HEADER_SCHEMA}, predictions {FORECAST_ENTRIES_TYPE}"
)

MODEL_SCORES_SCHEMA = "model_name string, mae double, smape double"

TREE_NODES_TYPE = """array<struct<
    feature: string, threshold: double, categories: array<bigint>, missing_left: boolean,
    left_child: int, right_child: int, leaf_value: double, row_count: bigint>>"""

MODEL_TREES_SCHEMA = f"tree_id bigint, nodes {TREE_NODES_TYPE}"

COUNTS_SCHEMA = "hour timestamp_ntz, pulocationid bigint, trip_count bigint"

CITY_WEATHER_SCHEMA = (
    f"hour timestamp_ntz, {format_ddl_fields(WEATHER_MEASURES, 'double')}, is_rain int"
)

FEATURES_SCHEMA = f"""
    {COUNTS_SCHEMA}, {format_ddl_fields(WEATHER_MEASURES, "double")}, is_rain int,
    hour_of_day int, day_of_week int, month int, day_of_year int, week_of_year int,
    is_weekend int, is_holiday int"""
