"""DuckDB reference SQL for the queries in `zonepulse.queries.serving`."""

from zonepulse.queries.dataset_sql import (
    COUNTS,
    ERRORS,
    NEWEST_HORIZON,
    NEXT_FORECAST_CTES,
    NEXT_INPUTS,
    RESPONSES,
    SCORED_HOLDOUT,
    WEATHER,
    render_select_list,
    is_holiday,
    tree_traversal_cte,
    new_york_time,
)
from zonepulse.schemas import MODEL_WEATHER_MEASURES

SERVING_BASELINE = f"""
WITH {COUNTS}
SELECT pulocationid, week_hour, cell_mean AS baseline_week_hour_mean, (FROM global_mean) AS baseline_global_mean
FROM profile"""

BASELINES_BY_SOURCE = f"""
WITH {COUNTS},
zones AS (
    SELECT 'serving_baseline' AS baseline_source, pulocationid FROM zone_means
    UNION
    SELECT 'features', pulocationid FROM counts)
SELECT baseline_source, pulocationid, count(cell_mean) AS n_cells, sum(cell_mean) AS cell_sum,
    (FROM global_mean) AS baseline_global_mean
FROM zones LEFT JOIN profile USING (pulocationid) GROUP BY baseline_source, pulocationid"""

MODEL_INPUTS = f"""
WITH {COUNTS}, {NEWEST_HORIZON}, {NEXT_INPUTS} SELECT * EXCLUDE (hour_label, response_id) FROM next_inputs"""

FORECAST = f"""
WITH RECURSIVE {COUNTS}, {NEWEST_HORIZON}, {NEXT_FORECAST_CTES}
SELECT pulocationid, hour_label AS hour, prediction FROM forecast"""

FORECAST_ROUND_TRIP = f"""
WITH RECURSIVE {COUNTS}, {NEWEST_HORIZON}, {NEXT_FORECAST_CTES}
SELECT pulocationid, hour_utc, prediction::DOUBLE AS prediction FROM forecast"""

FORECAST_WITHOUT_WEATHER = f"""
WITH RECURSIVE {COUNTS},
next_horizon AS (
    SELECT timezone('UTC', timezone('America/New_York', latest)) + to_hours(step) AS hour_utc,
        {new_york_time("hour_utc")} AS local_hour,
        {render_select_list("NULL::DOUBLE AS @", (*MODEL_WEATHER_MEASURES, "hour_label", "response_id"))}
    FROM (SELECT max(hour) AS latest, unnest(range(1, 49)) AS step FROM counts)),
{NEXT_FORECAST_CTES}
SELECT pulocationid, hour_utc, prediction FROM forecast"""

FORECAST_INTERVALS = f"""
WITH RECURSIVE {SCORED_HOLDOUT}, {NEWEST_HORIZON}, {NEXT_FORECAST_CTES},
own AS (
    SELECT pulocationid, quantile_cont(log_count - log_prediction, [0.1, 0.9]) AS quantiles
    FROM scored GROUP BY ALL HAVING count(*) >= 30),
shifted AS (
    SELECT *, coalesce(quantiles, (SELECT quantile_cont(log_count - log_prediction, [0.1, 0.9]) FROM scored)) AS shifts
    FROM forecast LEFT JOIN own USING (pulocationid))
SELECT pulocationid, hour_utc, prediction, greatest(exp(output + shifts[1]) - 1, 0) AS lower_bound,
    greatest(exp(output + shifts[2]) - 1, 0) AS upper_bound, quantiles IS NULL AS pooled
FROM shifted"""

# The next two queries traverse every tree for every zone and hour, so they are only practical on small datasets.
SERVING_ERRORS = f"""
WITH RECURSIVE {COUNTS}, {WEATHER}, {RESPONSES},
next_horizon AS (
    FROM horizons JOIN statuses USING (response_id)
    WHERE local_hour BETWEEN (SELECT max(hour) - INTERVAL 28 DAY FROM counts) AND (SELECT max(hour) FROM counts)
    QUALIFY row_number() OVER (PARTITION BY local_hour ORDER BY fetched_utc DESC, response_id DESC) = 1),
{NEXT_INPUTS},
served AS (SELECT *, {new_york_time("hour_utc")} AS hour FROM next_inputs),
both_inputs AS (
    SELECT *, 'serving' AS inputs FROM served
    UNION ALL BY NAME
    SELECT 'observed' AS inputs, served.* REPLACE (
        {render_select_list("seen.@ AS @", (*MODEL_WEATHER_MEASURES, "is_rain"))}, {is_holiday("hour")}::INT AS is_holiday)
    FROM served LEFT JOIN city_weather seen USING (hour)),
{tree_traversal_cte("leaves", "both_inputs", "inputs, hour")},
predicted AS (
    SELECT inputs, hour, pulocationid, greatest(round_even(exp(sum(leaf_value)) - 1, 0), 0) AS prediction
    FROM leaves GROUP BY ALL)
SELECT inputs, trip_count > 0 AS has_trips, count(*) AS n_scored, {ERRORS}, avg(prediction - trip_count) AS bias
FROM (SELECT inputs, prediction, coalesce(trip_count, 0) AS trip_count FROM predicted NATURAL LEFT JOIN counts)
GROUP BY ALL"""

RUN_LOG = f"""
WITH RECURSIVE {COUNTS}, {RESPONSES},
quarters_past AS (
    SELECT unnest(generate_series(date_trunc('hour', min(fetched_utc)), max(fetched_utc) + INTERVAL 1 HOUR,
        INTERVAL 1 HOUR)) + INTERVAL 15 MINUTE AS run_utc, min(fetched_utc) AS earliest, max(fetched_utc) AS latest
    FROM weather_responses),
runs AS (SELECT run_utc FROM quarters_past WHERE run_utc >= earliest AND run_utc < latest + INTERVAL 1 HOUR),
ahead AS MATERIALIZED (
    FROM response_entries JOIN statuses USING (response_id, start_utc)
    JOIN runs ON fetched_utc <= run_utc AND hour_utc >= run_utc + INTERVAL 45 MINUTE
    WHERE status IN ('ok', 'short')
    QUALIFY row_number() OVER (PARTITION BY run_utc, response_id, hour_utc ORDER BY entry_index) = 1
        AND dense_rank() OVER (PARTITION BY run_utc, response_id ORDER BY hour_utc) <= 48),
chosen AS (
    FROM (SELECT run_utc, response_id, fetched_utc FROM ahead GROUP BY ALL HAVING count(*) = 48)
    QUALIFY row_number() OVER (PARTITION BY run_utc ORDER BY fetched_utc DESC, response_id DESC) = 1),
used AS (FROM ahead NATURAL JOIN chosen),
next_horizon AS (
    SELECT DISTINCT * EXCLUDE (run_utc) REPLACE ({new_york_time("hour_utc")} AS local_hour), NULL AS hour_label
    FROM used),
{NEXT_INPUTS}, {tree_traversal_cte("leaves", "next_inputs", "response_id, hour_utc")},
totals AS (
    SELECT run_utc, sum(prediction)::BIGINT AS total_prediction
    FROM used NATURAL JOIN (
        SELECT response_id, hour_utc, pulocationid, greatest(round_even(exp(sum(leaf_value)) - 1, 0), 0) AS prediction
        FROM leaves GROUP BY ALL)
    GROUP BY ALL)
SELECT run_utc, if(response_id IS NULL, 'no_weather', 'published') AS status, response_id,
    date_sub('second', fetched_utc, run_utc) AS weather_age_seconds, total_prediction,
    max(if(response_id IS NULL, NULL, run_utc)) OVER (ORDER BY run_utc) AS live_run_utc
FROM runs NATURAL LEFT JOIN chosen NATURAL LEFT JOIN totals"""
