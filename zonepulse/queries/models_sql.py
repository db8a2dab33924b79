"""DuckDB reference SQL for the queries in `zonepulse.queries.models`."""

from zonepulse.queries.dataset_sql import ERRORS, SCORED_HOLDOUT, tier

HOLDOUT_PREDICTIONS = f"""
WITH RECURSIVE {SCORED_HOLDOUT} SELECT hour, pulocationid, trip_count, log_prediction, prediction FROM scored"""

ERROR_CURVE = f"""
WITH RECURSIVE {SCORED_HOLDOUT},
staged AS (
    SELECT log_count, (row_number() OVER so_far)::INT AS n_trees, sum(leaf_value) OVER so_far AS output
    FROM holdout_leaves JOIN tree_rows USING (hour, pulocationid)
    WINDOW so_far AS (PARTITION BY hour, pulocationid ORDER BY tree_id)),
errors AS MATERIALIZED (SELECT n_trees, avg(abs(output - log_count)) AS l1 FROM staged GROUP BY n_trees),
curve AS (
    SELECT *, (SELECT b.n_trees FROM errors b WHERE b.n_trees <= a.n_trees ORDER BY b.l1, b.n_trees LIMIT 1)
        AS best_round
    FROM errors a)
FROM curve WHERE n_trees <= ALL (SELECT n_trees FROM curve WHERE n_trees - best_round = 100)"""

SEGMENT_ERRORS = f"""
WITH RECURSIVE {SCORED_HOLDOUT}
SELECT dimension, coalesce(level::VARCHAR, 'missing') AS segment, count(*) AS n_rows, {ERRORS},
    avg(prediction - trip_count) AS bias
FROM (SELECT *, hour(hour) AS hour_of_day, isodow(hour) - 1 AS day_of_week, {tier("trip_count")} AS tier FROM scored)
UNPIVOT INCLUDE NULLS (level FOR dimension IN (hour_of_day, day_of_week, is_rain, pulocationid, tier))
GROUP BY ALL"""

INTERVAL_COVERAGE = f"""
WITH RECURSIVE {SCORED_HOLDOUT},
cut AS MATERIALIZED (
    SELECT pulocationid, trip_count, log_prediction, log_count - log_prediction AS residual,
        hour >= max(hour) OVER () - INTERVAL 14 DAY AS is_checked
    FROM scored),
own AS (
    SELECT pulocationid, quantile_cont(residual, [0.1, 0.9]) AS quantiles
    FROM cut WHERE NOT is_checked GROUP BY ALL HAVING count(*) >= 30),
shifted AS (
    SELECT *, coalesce(quantiles, (SELECT quantile_cont(residual, [0.1, 0.9]) FROM cut WHERE NOT is_checked)) AS shifts
    FROM cut LEFT JOIN own USING (pulocationid) WHERE is_checked),
bounded AS (
    SELECT *, greatest(exp(log_prediction + shifts[1]) - 1, 0) AS low,
        greatest(exp(log_prediction + shifts[2]) - 1, 0) AS high
    FROM shifted)
SELECT pulocationid, quantiles IS NULL AS pooled, count(*) AS n_scored,
    count(*) FILTER (trip_count < low - 1e-9) AS n_below, count(*) FILTER (trip_count > high + 1e-9) AS n_above,
    avg((trip_count BETWEEN low - 1e-9 AND high + 1e-9)::INT) AS coverage, avg(high - low) AS mean_width
FROM bounded GROUP BY ALL"""

CORRECTED_ERRORS = f"""
WITH RECURSIVE {SCORED_HOLDOUT},
shifted AS (
    SELECT *, avg(log_count - log_prediction) OVER known AS shift FROM scored
    WINDOW known AS (
        PARTITION BY pulocationid ORDER BY hour
        RANGE BETWEEN INTERVAL 216 HOUR PRECEDING AND INTERVAL 49 HOUR PRECEDING))
SELECT pulocationid, count(*) AS n_scored, count(shift) AS n_corrected, avg(abs(trip_count - prediction)) AS mae,
    avg(abs(trip_count + 1 - exp(log_prediction + coalesce(shift, 0)))) AS corrected_mae
FROM shifted GROUP BY ALL"""

FORECASTER_SCORES = f"""
WITH RECURSIVE {SCORED_HOLDOUT},
lagged AS (
    SELECT hour, pulocationid, lag(trip_count, 168) OVER (PARTITION BY pulocationid ORDER BY hour) AS earlier
    FROM counts),
common AS (
    SELECT trip_count, earlier::DOUBLE AS seasonal_naive, cell_mean AS week_hour, zone_mean, prediction AS stored_model
    FROM scored JOIN lagged USING (hour, pulocationid) JOIN profile USING (pulocationid, week_hour)
    JOIN zone_means USING (pulocationid) WHERE earlier IS NOT NULL)
SELECT model_name, count(prediction) AS n_scored, {ERRORS},
    100 * avg(abs(trip_count - prediction)) / avg(trip_count) AS mae_pct
FROM (VALUES ('seasonal_naive'), ('week_hour'), ('zone_mean'), ('stored_model')) forecasters(model_name)
LEFT JOIN (FROM common UNPIVOT (prediction FOR model_name IN (seasonal_naive, week_hour, zone_mean, stored_model)))
    USING (model_name)
GROUP BY model_name"""
