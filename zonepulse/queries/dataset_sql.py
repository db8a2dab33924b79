"""DuckDB CTEs for the derived tables, shared by the other SQL modules.

Each raw table must be registered as a view with the same name. The CTEs favour simplicity over scalability
so that they share as little logic as possible with the Spark code they validate.
"""

from zonepulse.schemas import WEATHER_MEASURES, TREE_FEATURES


def render_select_list(template: str, columns=WEATHER_MEASURES) -> str:
    """Build a SELECT list by substituting each column name for `@` in the template."""
    return ", ".join(template.replace("@", column) for column in columns)


def week_hour(timestamp: str) -> str:
    return f"((isodow({timestamp}) - 1) * 24 + hour({timestamp}))::INT"


def new_york_time(utc_timestamp: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {utc_timestamp}))"


def parse_decimal(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_iso_timestamp(expr: str) -> str:
    hh_mm_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{hh_mm_pattern}:[0-5][0-9]([.][0-9]+)?(Z|[+-]{hh_mm_pattern})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ)) END"


def tier(trip_count: str) -> str:
    return f"""CASE WHEN {trip_count} < 25 THEN 1 WHEN {trip_count} < 75 THEN 2 WHEN {trip_count} < 150 THEN 3
        WHEN {trip_count} < 350 THEN 4 WHEN {trip_count} < 750 THEN 5 ELSE 6 END"""


def is_holiday(timestamp: str) -> str:
    def is_fixed_date_holiday(day: str) -> str:
        return f"""(strftime({day}, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
            OR (strftime({day}, '%m-%d') = '06-19' AND year({day}) >= 2021))"""

    day = f"{timestamp}::DATE"
    weekday_ordinal = f"((day({day}) + 6) // 7)"
    return f"""(
        (isodow({day}) <= 5 AND {is_fixed_date_holiday(day)})
        OR (isodow({day}) = 5 AND {is_fixed_date_holiday(f"{day} + 1")})
        OR (isodow({day}) = 4 AND month({day}) = 11 AND {weekday_ordinal} = 4)
        OR (isodow({day}) = 1 AND (
            {is_fixed_date_holiday(f"{day} - 1")}
            OR (month({day}) = 1 AND {weekday_ordinal} = 3 AND year({day}) >= 1986)
            OR (month({day}) = 2 AND {weekday_ordinal} = 3)
            OR (month({day}) = 5 AND month({day} + 7) = 6)
            OR (month({day}) = 9 AND {weekday_ordinal} = 1)
            OR (month({day}) = 10 AND {weekday_ordinal} = 2))))"""


ERRORS = """avg(abs(trip_count - prediction)) AS mae,
    avg(2 * abs(trip_count - prediction) / (abs(trip_count) + abs(prediction) + 1e-8)) AS smape"""

CALENDAR_COLUMNS = f"""hour(hour)::INT AS hour_of_day, (isodow(hour) - 1)::INT AS day_of_week,
    month(hour)::INT AS month, dayofyear(hour)::INT AS day_of_year, weekofyear(hour)::INT AS week_of_year,
    (isodow(hour) >= 6)::INT AS is_weekend, {is_holiday("hour")}::INT AS is_holiday"""

PICKUPS = """
pickups AS (
    SELECT 'taxi' AS feed, file_month, tpep_pickup_datetime AS pickup, pulocationid FROM taxi_trips
    UNION ALL
    SELECT 'hire', file_month, pickup_datetime, pulocationid FROM hire_trips),
valid_pickups AS (
    SELECT *, date_trunc('hour', pickup) AS hour FROM pickups
    WHERE pulocationid IS NOT NULL AND year(pickup) IN (2023, 2024))"""

COUNTS = f"""{PICKUPS},
counts AS (SELECT hour, pulocationid, count(*) AS trip_count FROM valid_pickups GROUP BY ALL),
split AS (
    SELECT *, {week_hour("hour")} AS week_hour, hour >= max(hour) OVER () - INTERVAL 28 DAY AS is_holdout
    FROM counts),
profile AS (
    SELECT pulocationid, week_hour, avg(trip_count) AS cell_mean FROM split WHERE NOT is_holdout GROUP BY ALL),
zone_means AS (SELECT pulocationid, avg(trip_count) AS zone_mean FROM split WHERE NOT is_holdout GROUP BY ALL),
global_mean AS (SELECT avg(trip_count) FROM split WHERE NOT is_holdout)"""

WEATHER = f"""
observations AS (
    SELECT *, coalesce(precipitation > 0, false)::INT AS is_rain
    FROM (
        SELECT * REPLACE ({render_select_list(parse_decimal("@") + " AS @")}),
            CASE WHEN obs_hour BETWEEN 0 AND 23 AND obs_minute BETWEEN 0 AND 59
                THEN try(make_timestamp(obs_year, obs_month, obs_day, obs_hour, obs_minute, 0)) END AS datetime
        FROM station_readings)
    WHERE year(datetime) IN (2023, 2024)),
station_hours AS (
    SELECT *, (precipitation > 0)::INT AS is_rain
    FROM (
        SELECT station_id, date_trunc('hour', datetime) AS hour,
            {render_select_list("avg(@) AS @").replace("avg(precipitation)", "coalesce(sum(precipitation), 0)")}
        FROM observations WHERE station_id IS NOT NULL GROUP BY ALL)),
city_weather AS (SELECT hour, {render_select_list("avg(@) AS @")}, max(is_rain) AS is_rain FROM station_hours GROUP BY hour)"""

FEATURES = f"""{COUNTS}, {WEATHER},
features AS (SELECT *, {CALENDAR_COLUMNS} FROM counts LEFT JOIN city_weather USING (hour)),
tree_rows AS (
    SELECT hour, pulocationid, is_holdout, week_hour, month, day_of_year, week_of_year,
        coalesce(cell_mean, (FROM global_mean)) AS baseline_week_hour_mean,
        temperature, wind_speed, relative_humidity, precipitation, is_rain, is_weekend, is_holiday,
        trip_count, ln(1 + trip_count) AS log_count
    FROM features JOIN split USING (hour, pulocationid, trip_count)
    LEFT JOIN profile USING (pulocationid, week_hour))"""

_SERVICE_ARRAYS = (
    "temperature_2m",
    "wind_speed_10m",
    "relative_humidity_2m",
    "precipitation",
)

_ARRAYS_VALID = render_select_list(
    """coalesce(len(@) = len(time) AND len(list_filter(
        @, lambda item: json_type(item) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))) = 0, false)""",
    _SERVICE_ARRAYS,
)

_ARRAY_MEMBERS = render_select_list(
    "CASE WHEN json_type(object, '$.hourly.@') = 'ARRAY' THEN json_extract(object, '$.hourly.@[*]') END AS @",
    ("time", *_SERVICE_ARRAYS),
)

# New York is UTC-4 in summer and UTC-5 in winter. Ambiguous local times resolve to the earlier instant.
RESPONSES = f"""
response_objects AS (
    SELECT response_id, fetched_utc, date_trunc('hour', fetched_utc) + INTERVAL 1 HOUR AS start_utc,
        CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
    FROM weather_responses),
response_arrays AS (
    SELECT *, list_bool_and([{_ARRAYS_VALID}]) AS arrays_fit FROM (SELECT *, {_ARRAY_MEMBERS} FROM response_objects)),
response_items AS (
    SELECT response_id, start_utc, unnest(range(len(time)))::INT AS entry_index, unnest(time) ->> '$' AS written,
        unnest(temperature_2m)::DOUBLE AS temperature, unnest(wind_speed_10m)::DOUBLE AS wind_speed,
        unnest(relative_humidity_2m)::DOUBLE AS relative_humidity, unnest(precipitation)::DOUBLE AS precipitation
    FROM response_arrays WHERE arrays_fit),
response_entries AS (
    SELECT *,
        CASE WHEN strftime(try_strptime(written, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = written
            THEN try_strptime(written, '%Y-%m-%dT%H:%M') END AS local_hour,
        local_hour + to_hours(if({new_york_time("local_hour + INTERVAL 4 HOUR")} = local_hour, 4, 5)) AS hour_utc
    FROM response_items),
statuses AS (
    SELECT response_id, fetched_utc, start_utc,
        CASE WHEN object IS NULL THEN 'bad_json' WHEN time IS NULL THEN 'no_time'
            WHEN NOT arrays_fit THEN 'bad_arrays' WHEN n_bad_times > 0 THEN 'bad_time'
            WHEN coalesce(n_ahead, 0) < 48 THEN 'short' ELSE 'ok' END AS status
    FROM response_arrays LEFT JOIN (
        SELECT response_id, count(*) - count(local_hour) AS n_bad_times,
            count(DISTINCT hour_utc) FILTER (hour_utc >= start_utc) AS n_ahead
        FROM response_entries GROUP BY ALL) USING (response_id)),
horizon_entries AS (
    SELECT * REPLACE ({new_york_time("hour_utc")} AS local_hour) FROM response_entries
    WHERE hour_utc >= start_utc AND response_id IN (SELECT response_id FROM statuses WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY response_id, hour_utc ORDER BY entry_index) = 1),
horizons AS (
    SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY hour_utc))::INT AS step,
        hour_utc, local_hour,
        strftime(local_hour, '%Y-%m-%dT%H:%M:%S-0') || date_diff('hour', local_hour, hour_utc) || ':00' AS hour_label,
        temperature, wind_speed, relative_humidity, precipitation
    FROM horizon_entries QUALIFY step <= 48)"""

NEWEST_HORIZON = f"""{RESPONSES},
next_horizon AS (
    FROM horizons WHERE response_id = (
        SELECT response_id FROM statuses WHERE status = 'ok' ORDER BY fetched_utc DESC, response_id DESC LIMIT 1))"""

# Requires COUNTS and a `next_horizon` CTE.
NEXT_INPUTS = f"""
next_hours AS (SELECT *, {week_hour("local_hour")} AS week_hour FROM next_horizon),
next_inputs AS (
    SELECT pulocationid, hour_utc, week_hour, month(local_hour)::INT AS month,
        dayofyear(local_hour)::INT AS day_of_year, weekofyear(local_hour)::INT AS week_of_year,
        coalesce(cell_mean, (FROM global_mean)) AS baseline_week_hour_mean,
        temperature, wind_speed, relative_humidity, precipitation,
        coalesce(precipitation > 0, false)::INT AS is_rain, (isodow(local_hour) >= 6)::INT AS is_weekend,
        0 AS is_holiday, hour_label, response_id
    FROM zone_means CROSS JOIN next_hours LEFT JOIN profile USING (pulocationid, week_hour))"""

DOCUMENTS = f"""
dated_documents AS (SELECT *, {parse_iso_timestamp("generated_at")} AS generated_utc FROM forecast_documents),
document_entries AS MATERIALIZED (
    SELECT document_id, generated_utc,
        unnest(list_transform(predictions, lambda entry, i: struct_insert(entry, place := i)), recursive := true)
    FROM dated_documents),
published AS (
    SELECT document_id, {parse_iso_timestamp("hour")} AS hour_utc, pulocationid,
        CASE WHEN isfinite(prediction) THEN prediction END AS prediction, generated_utc
    FROM document_entries WHERE hour_utc IS NOT NULL AND pulocationid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id, hour_utc, pulocationid ORDER BY place DESC) = 1)"""


def tree_traversal_cte(name: str, source: str, time_col: str) -> str:
    """Build a CTE called `name` that returns each row's leaf value for every tree. Requires `WITH RECURSIVE`."""
    feature_value = f"CASE node.feature {' '.join(f'''WHEN '{feature}' THEN r.{feature}''' for feature in TREE_FEATURES)} END"
    return f"""
{name}_nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(nodes))) AS place, unnest(nodes) AS node FROM model_trees),
{name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {source}),
{name}_walk AS (
    SELECT row_id, tree_id, 0 AS place FROM {name}_rows CROSS JOIN model_trees
    UNION ALL
    SELECT row_id, tree_id, if(
        CASE WHEN {feature_value} IS NULL THEN node.missing_left
            WHEN node.categories IS NULL THEN {feature_value} <= node.threshold
            ELSE list_contains(node.categories, ({feature_value})::BIGINT) END,
        node.left_child, node.right_child)
    FROM {name}_walk JOIN {name}_nodes USING (tree_id, place) JOIN {name}_rows r USING (row_id)
    WHERE node.feature IS NOT NULL),
{name} AS (
    SELECT {time_col}, pulocationid, tree_id, node.leaf_value AS leaf_value
    FROM {name}_walk JOIN {name}_nodes USING (tree_id, place) JOIN {name}_rows USING (row_id)
    WHERE node.feature IS NULL)"""


SCORED_HOLDOUT = f"""{FEATURES}, {tree_traversal_cte("holdout_leaves", "tree_rows WHERE is_holdout", "hour")},
scored AS (
    SELECT *, exp(log_prediction) - 1 AS prediction
    FROM tree_rows JOIN (SELECT hour, pulocationid, sum(leaf_value) AS log_prediction FROM holdout_leaves GROUP BY ALL)
        USING (hour, pulocationid))"""

# Requires COUNTS and a `next_horizon` CTE.
NEXT_FORECAST_CTES = f"""{NEXT_INPUTS}, {tree_traversal_cte("forecast_leaves", "next_inputs", "hour_utc")},
forecast AS (
    SELECT *, greatest(round_even(exp(output) - 1, 0), 0)::BIGINT AS prediction
    FROM next_inputs JOIN (SELECT hour_utc, pulocationid, sum(leaf_value) AS output FROM forecast_leaves GROUP BY ALL)
        USING (hour_utc, pulocationid))"""
