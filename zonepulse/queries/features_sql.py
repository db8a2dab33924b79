"""DuckDB reference queries for `zonepulse.queries.features`."""

from zonepulse.queries.dataset_sql import (
    CALENDAR_COLUMNS,
    FEATURES,
    PICKUPS,
    RESPONSES,
    render_select_list,
    week_hour,
)
from zonepulse.schemas import (
    FLAG_COLUMNS,
    LINEAR_CATEGORICAL_FEATURES,
    WEATHER_MEASURES,
    MODEL_WEATHER_MEASURES,
)

_MEASURE_COLUMNS_SQL = render_select_list("@", MODEL_WEATHER_MEASURES)
_CATEGORICAL_COLUMNS_SQL = render_select_list(
    "@", (*LINEAR_CATEGORICAL_FEATURES, *FLAG_COLUMNS)
)

FEATURE_TABLE = f"WITH {FEATURES} FROM features"

FILLED_FEATURE_TABLE = f"""
WITH {FEATURES}
SELECT * REPLACE ({render_select_list("last_value(@ IGNORE NULLS) OVER so_far AS @", (*WEATHER_MEASURES, "is_rain"))})
FROM features WINDOW so_far AS (PARTITION BY pulocationid ORDER BY hour)"""

CALENDAR = f"""
WITH {PICKUPS}
SELECT hour, {CALENDAR_COLUMNS}, {week_hour("hour")} AS week_hour
FROM (SELECT DISTINCT date_trunc('hour', pickup) AS hour FROM pickups WHERE pickup IS NOT NULL)"""

WEATHER_COVERAGE = f"""
WITH {FEATURES},
aged AS (
    SELECT *, max(hour) FILTER (amount IS NOT NULL) OVER (PARTITION BY pulocationid, measure ORDER BY hour) AS known
    FROM features UNPIVOT INCLUDE NULLS (amount FOR measure IN ({_MEASURE_COLUMNS_SQL})))
SELECT pulocationid, measure, count(*) AS n_rows, count(*) - count(amount) AS n_missing,
    count(*) FILTER (known < hour) AS n_filled,
    max(date_diff('hour', known, hour)) FILTER (known < hour) AS max_age_hours
FROM aged GROUP BY ALL"""

TREE_MODEL_INPUTS = f"WITH {FEATURES} FROM tree_rows"

CATEGORY_CODES = f"""
WITH {FEATURES},
levels AS (
    SELECT feature, level, count(*) FILTER (NOT is_holdout) AS n_train, count(*) FILTER (is_holdout) AS n_holdout
    FROM tree_rows UNPIVOT (level FOR feature IN (pulocationid, week_hour, month, week_of_year)) GROUP BY ALL)
SELECT feature, level,
    (SELECT count(*) FROM levels b
        WHERE b.feature = a.feature AND b.n_train > 0 AND (b.level < a.level OR a.n_train = 0))::INT AS code,
    n_train, n_holdout
FROM levels a"""

_STATISTICS_CTES = f"""{FEATURES},
split_features AS (FROM features JOIN split USING (hour, pulocationid, trip_count)),
measured AS (FROM split_features UNPIVOT INCLUDE NULLS (amount FOR feature IN ({_MEASURE_COLUMNS_SQL}))),
levelled AS (
    FROM (SELECT *, pulocationid AS zone FROM split_features)
    UNPIVOT INCLUDE NULLS (level FOR feature IN ({_CATEGORICAL_COLUMNS_SQL}))),
medians AS (SELECT feature, coalesce(median(amount), 0) AS fill_value FROM measured WHERE NOT is_holdout GROUP BY ALL),
levels AS (SELECT feature, level, count(*) AS n FROM levelled WHERE NOT is_holdout GROUP BY ALL),
fitted AS (
    SELECT feature, count(*) - count(amount) AS n_missing, fill_value, avg(coalesce(amount, fill_value)) AS center,
        if(min(amount) < max(amount), stddev_pop(coalesce(amount, fill_value)), 1) AS scale, NULL::BIGINT AS n_levels
    FROM measured JOIN medians USING (feature) WHERE NOT is_holdout GROUP BY feature, fill_value
    UNION ALL
    SELECT feature, coalesce(max(n) FILTER (level IS NULL), 0),
        coalesce(first(level ORDER BY n DESC, level) FILTER (level IS NOT NULL), 0), NULL, NULL, count(level)
    FROM levels GROUP BY feature)"""

PREPROCESSING = f"WITH {_STATISTICS_CTES} FROM fitted"

DESIGN_MATRIX = f"""
WITH {_STATISTICS_CTES},
positions AS (
    SELECT feature, level, (3 + row_number() OVER (
        ORDER BY list_position([{render_select_list("'@'", (*LINEAR_CATEGORICAL_FEATURES, *FLAG_COLUMNS))}], feature), level))::INT AS place
    FROM (
        SELECT feature, level FROM levels WHERE feature NOT IN ({render_select_list("'@'", FLAG_COLUMNS)})
        UNION ALL
        SELECT unnest([{render_select_list("'@'", FLAG_COLUMNS)}]), 1)),
indicators AS (
    SELECT hour, zone AS pulocationid, list(place ORDER BY place) FILTER (place IS NOT NULL) AS ones
    FROM (
        SELECT hour, zone, feature, coalesce(level, fill_value::BIGINT) AS level
        FROM levelled JOIN fitted USING (feature))
    LEFT JOIN positions USING (feature, level) GROUP BY ALL),
scaled AS (
    SELECT hour, pulocationid, is_holdout,
        {render_select_list("max((coalesce(amount, fill_value) - center) / scale) FILTER (feature = '@') AS z_@", MODEL_WEATHER_MEASURES)}
    FROM measured JOIN fitted USING (feature) GROUP BY ALL)
SELECT scaled.*, (SELECT max(place) + 1 FROM positions) AS width, coalesce(ones, []) AS ones
FROM scaled JOIN indicators USING (hour, pulocationid)"""

DRIFT = f"""
WITH {FEATURES}, {RESPONSES},
populations AS (
    SELECT if(is_holdout, 'holdout', 'train') AS population, {_MEASURE_COLUMNS_SQL} FROM tree_rows
    UNION ALL
    SELECT 'serving', {_MEASURE_COLUMNS_SQL} FROM horizons),
moments AS (
    SELECT feature, population, count(*) AS n_rows, count(*) - count(amount) AS n_missing,
        avg(amount) AS mean_value, stddev_pop(amount) AS stddev_value
    FROM populations UNPIVOT INCLUDE NULLS (amount FOR feature IN ({_MEASURE_COLUMNS_SQL})) GROUP BY ALL)
SELECT m.*, CASE WHEN t.stddev_value >= 1e-9 THEN (m.mean_value - t.mean_value) / t.stddev_value END AS shift
FROM moments m LEFT JOIN moments t ON t.feature = m.feature AND t.population = 'train'"""
