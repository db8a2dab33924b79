"""DuckDB reference queries for `zonepulse.queries.demand`."""

from zonepulse.queries.dataset_sql import (
    COUNTS,
    FEATURES,
    WEATHER,
    is_holiday,
    week_hour,
)

ZONE_TABLE = "SELECT locationid AS pulocationid, borough, zone_name, service_zone, geometry_wkt FROM taxi_zones"

CITYWIDE_HOURLY_DEMAND = f"""
WITH {COUNTS} SELECT hour, sum(trip_count)::BIGINT AS trips, count(*) AS n_zones FROM counts GROUP BY hour"""

DAILY_TREND = f"""
WITH {FEATURES},
calendar AS (
    SELECT unnest(generate_series(min(hour)::DATE, max(hour)::DATE, INTERVAL 1 DAY))::DATE AS day FROM counts),
daily_trips AS (SELECT hour::DATE AS day, sum(trip_count) AS total FROM counts GROUP BY ALL),
daily_weather AS (
    SELECT hour::DATE AS day, avg(temperature) AS temperature, avg(precipitation) AS precipitation
    FROM city_weather WHERE hour IN (SELECT hour FROM counts) GROUP BY ALL)
SELECT day, coalesce(total, 0)::BIGINT AS trips,
    CASE WHEN row_number() OVER (ORDER BY day) >= 7 THEN avg(trips) OVER (ORDER BY day ROWS 6 PRECEDING) END
        AS trips_7d,
    CASE WHEN row_number() OVER (ORDER BY day) >= 28 THEN avg(trips) OVER (ORDER BY day ROWS 27 PRECEDING) END
        AS trips_28d,
    temperature, precipitation
FROM calendar LEFT JOIN daily_trips USING (day) LEFT JOIN daily_weather USING (day) WHERE year(day) = 2023"""

BOROUGH_DAILY_DEMAND = f"""
WITH {COUNTS},
zone_days AS (SELECT hour::DATE AS day, pulocationid, sum(trip_count) AS total FROM counts GROUP BY ALL),
located AS (
    SELECT *, coalesce(
        (SELECT max(nullif(z.borough, '')) FROM taxi_zones z WHERE locationid = pulocationid), 'Unknown') AS borough
    FROM zone_days)
SELECT day, borough, sum(total)::BIGINT AS trips, sum(total) / sum(sum(total)) OVER (PARTITION BY day) AS share,
    first(pulocationid ORDER BY total DESC, pulocationid) AS busiest_zone
FROM located GROUP BY day, borough"""

RAIN_EFFECT = f"""
WITH {COUNTS}, {WEATHER},
zones AS (SELECT DISTINCT pulocationid FROM counts),
grid AS (
    SELECT pulocationid, {week_hour("hour")} AS week_hour, is_rain, coalesce(trip_count, 0) AS trips
    FROM (FROM city_weather WHERE hour IN (SELECT hour FROM counts)) CROSS JOIN zones
    LEFT JOIN counts USING (hour, pulocationid)),
dry AS (SELECT pulocationid, week_hour, avg(trips) AS expected FROM grid WHERE is_rain = 0 GROUP BY ALL),
rainy AS (FROM grid JOIN dry USING (pulocationid, week_hour) WHERE is_rain = 1)
SELECT pulocationid, count(trips) AS n_rain_hours, coalesce(sum(trips), 0)::BIGINT AS rain_trips,
    coalesce(sum(expected), 0) AS expected_trips, sum(trips) / nullif(sum(expected), 0) AS uplift
FROM zones LEFT JOIN rainy USING (pulocationid) GROUP BY pulocationid"""

HOLIDAY_EFFECT = f"""
WITH {COUNTS},
active AS (SELECT DISTINCT hour::DATE AS day, {is_holiday("hour")} AS is_holiday FROM counts),
grid AS (
    SELECT day, is_holiday, pulocationid, coalesce(total, 0)::BIGINT AS trips
    FROM active CROSS JOIN (SELECT DISTINCT pulocationid FROM counts)
    LEFT JOIN (SELECT hour::DATE AS day, pulocationid, sum(trip_count) AS total FROM counts GROUP BY ALL)
        USING (day, pulocationid))
SELECT h.day AS holiday, h.pulocationid, h.trips, count(o.day) AS n_days, avg(o.trips) AS usual_trips,
    h.trips / nullif(avg(o.trips), 0) AS ratio
FROM grid h LEFT JOIN grid o
    ON o.pulocationid = h.pulocationid AND NOT o.is_holiday AND abs(o.day - h.day) IN (7, 14, 21, 28)
WHERE h.is_holiday GROUP BY h.day, h.pulocationid, h.trips"""

SURGES = f"""
WITH {COUNTS},
compared AS (
    SELECT a.pulocationid, a.hour, a.trip_count, avg(b.trip_count) AS usual
    FROM split a JOIN split b ON a.pulocationid = b.pulocationid AND a.week_hour = b.week_hour AND a.hour != b.hour
    GROUP BY ALL HAVING a.trip_count >= 5 AND a.trip_count * count(*) >= 3 * sum(b.trip_count)),
marked AS (
    SELECT *, hour - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour) OVER (PARTITION BY pulocationid ORDER BY hour) AS opens
    FROM compared)
SELECT pulocationid, first_hour, count(*) AS n_hours, sum(trip_count)::BIGINT AS trips, sum(usual) AS usual_trips,
    max(trip_count) AS peak_count
FROM (SELECT *, max(hour) FILTER (opens) OVER (PARTITION BY pulocationid ORDER BY hour) AS first_hour FROM marked)
GROUP BY ALL"""

AUTOCORRELATION = f"""
WITH {COUNTS},
series AS (
    SELECT hour, pulocationid, coalesce(trip_count, 0) AS trips
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts)
    CROSS JOIN (SELECT DISTINCT pulocationid FROM counts) LEFT JOIN counts USING (hour, pulocationid)),
pairs AS (
    SELECT *, lag(trips, lag_hours) OVER (PARTITION BY pulocationid, lag_hours ORDER BY hour) AS earlier
    FROM series CROSS JOIN (VALUES (1), (24), (168)) lags(lag_hours))
SELECT pulocationid, lag_hours, count(earlier) AS n_pairs,
    CASE WHEN isfinite(corr(trips, earlier)) THEN corr(trips, earlier) END AS correlation
FROM pairs GROUP BY ALL"""
