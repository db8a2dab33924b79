"""DuckDB reference queries for `zonepulse.queries.backtests`."""

from zonepulse.queries.dataset_sql import COUNTS, ERRORS, PICKUPS, week_hour

_COVERAGE_AND_ERRORS = f"count(prediction) AS n_scored, count(*) - count(prediction) AS n_missing, {ERRORS}"

_CALENDAR_PREDICTIONS = f"""{COUNTS},
predicted AS (
    SELECT *, coalesce(cell_mean, zone_mean) AS prediction
    FROM split LEFT JOIN profile USING (pulocationid, week_hour) LEFT JOIN zone_means USING (pulocationid)
    WHERE is_holdout)"""

ROW_LAG_SCORE = f"""
WITH {COUNTS}
SELECT {_COVERAGE_AND_ERRORS}
FROM (SELECT *, lag(trip_count, 168) OVER (PARTITION BY pulocationid ORDER BY hour) AS prediction FROM counts)"""

TIME_LAG_SCORES = f"""
WITH {COUNTS}
SELECT pulocationid, count(*) AS n_rows, count(prediction) AS n_scored, {ERRORS}
FROM counts LEFT JOIN (SELECT hour + INTERVAL 168 HOUR AS hour, pulocationid, trip_count AS prediction FROM counts)
    USING (hour, pulocationid)
GROUP BY pulocationid"""

PROFILE_SCORE = f"""
WITH {_CALENDAR_PREDICTIONS}
SELECT {_COVERAGE_AND_ERRORS} FROM (SELECT trip_count, cell_mean AS prediction FROM predicted)"""

CALENDAR_SCORE = f"""
WITH {_CALENDAR_PREDICTIONS}
SELECT count(*) AS n_holdout, count(prediction) AS n_scored, avg((cell_mean IS NULL)::INT) AS missing_rate_before,
    avg((prediction IS NULL)::INT) AS missing_rate_after, {ERRORS}
FROM predicted"""

CALENDAR_SCORES_BY_ZONE = f"""
WITH {_CALENDAR_PREDICTIONS}
SELECT pulocationid, count(*) AS n_holdout, count(prediction) AS n_scored,
    count(zone_mean) FILTER (cell_mean IS NULL) AS n_fallback, {ERRORS}
FROM predicted GROUP BY pulocationid"""

SCORES_BY_FOLD = f"""
WITH {COUNTS},
folds AS (
    SELECT fold::INT AS fold, (SELECT max(hour) FROM counts) - to_days(28 * (fold + 1)::INT) AS cutoff
    FROM (SELECT unnest(range(date_diff('day', min(hour), max(hour)) // 28 + 1)) AS fold FROM counts)),
past AS (FROM folds JOIN split ON hour < cutoff),
predicted AS (
    SELECT fold, cutoff, trip_count, coalesce(cell_mean, zone_mean) AS prediction
    FROM (FROM folds JOIN split ON hour >= cutoff AND (fold = 0 OR hour < cutoff + INTERVAL 28 DAY))
    LEFT JOIN (SELECT fold, pulocationid, week_hour, avg(trip_count) AS cell_mean FROM past GROUP BY ALL)
        USING (fold, pulocationid, week_hour)
    LEFT JOIN (SELECT fold, pulocationid, avg(trip_count) AS zone_mean FROM past GROUP BY ALL)
        USING (fold, pulocationid))
SELECT fold, cutoff, n_train, count(*) AS n_validation, count(prediction) AS n_scored, {ERRORS}
FROM predicted JOIN (SELECT fold, count(*) AS n_train FROM past GROUP BY fold) USING (fold) GROUP BY ALL"""

SMOOTHED_SCORES = f"""
WITH {COUNTS},
predicted AS (
    SELECT *,
        list(trip_count::DOUBLE) OVER (
            PARTITION BY pulocationid, week_hour ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past
    FROM split)
SELECT pulocationid, count(*) AS n_holdout, count(prediction) AS n_scored, {ERRORS}
FROM (SELECT *, list_reduce(past, lambda level, trips: 0.3 * trips + 0.7 * level) AS prediction FROM predicted)
WHERE is_holdout GROUP BY pulocationid"""

SCORES_BY_YEAR = f"""
WITH {PICKUPS},
counts AS (
    SELECT year(pickup)::INT AS period_year, date_trunc('hour', pickup) AS hour, pulocationid,
        {week_hour("pickup")} AS week_hour, count(*) AS trip_count
    FROM pickups WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL),
dated AS (
    FROM counts JOIN (
        SELECT period_year, sum(trip_count)::BIGINT AS n_trips, max(hour) - INTERVAL 28 DAY AS cutoff
        FROM counts GROUP BY ALL) USING (period_year)),
holdout AS (
    FROM (FROM dated WHERE hour >= cutoff)
    NATURAL LEFT JOIN (
        SELECT period_year, pulocationid, week_hour, avg(trip_count) AS cell_mean
        FROM dated WHERE hour < cutoff GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT period_year, pulocationid, avg(trip_count) AS zone_mean FROM dated WHERE hour < cutoff GROUP BY ALL)),
predicted AS (
    SELECT *, 'seasonal_naive' AS model_name,
        lag(trip_count, 168) OVER (PARTITION BY period_year, pulocationid ORDER BY hour) AS prediction FROM dated
    UNION ALL BY NAME SELECT *, 'week_hour' AS model_name, cell_mean AS prediction FROM holdout
    UNION ALL BY NAME SELECT *, 'calendar' AS model_name, coalesce(cell_mean, zone_mean) AS prediction FROM holdout)
SELECT period_year, model_name, n_trips, cutoff, {_COVERAGE_AND_ERRORS} FROM predicted GROUP BY ALL"""
