"""DuckDB reference SQL for the queries in `zonepulse.queries.trips`."""

from zonepulse.queries.dataset_sql import (
    COUNTS,
    PICKUPS,
    WEATHER,
    parse_decimal,
    week_hour,
)

HOURLY_COUNTS = f"WITH {COUNTS} FROM counts"

COUNTS_WITH_TEXT_FILES = f"""
WITH {PICKUPS},
parsed AS (
    SELECT {parse_decimal("pulocationid")} AS zone, try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) AS pickup
    FROM text_trips
    WHERE regexp_full_match(
        tpep_pickup_datetime,
        ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)? *'))
SELECT hour, pulocationid, count(*) AS trip_count
FROM (
    SELECT hour, pulocationid FROM valid_pickups
    UNION ALL
    SELECT date_trunc('hour', pickup), trunc(zone)::BIGINT FROM parsed
    WHERE abs(zone) < 1e15 AND year(pickup) IN (2023, 2024))
GROUP BY ALL"""

COUNTS_WITH_BATCHES = f"""
WITH {PICKUPS}
SELECT hour, pulocationid, count(*) AS trip_count, count(DISTINCT file_month) AS n_batches
FROM valid_pickups GROUP BY ALL"""

COMBINED_TRIPS = """
SELECT 'taxi' AS feed, pulocationid, tpep_pickup_datetime, dolocationid, file_month, tpep_dropoff_datetime,
    passenger_count, trip_distance, total_amount
FROM taxi_trips
UNION ALL BY NAME
SELECT 'hire' AS feed, pickup_datetime AS tpep_pickup_datetime, * EXCLUDE (pickup_datetime) FROM hire_trips"""

FILE_AUDIT = f"""
WITH {PICKUPS},
classed AS (
    SELECT feed, file_month,
        CASE WHEN pickup IS NULL THEN 1 WHEN pulocationid IS NULL THEN 2 WHEN year(pickup) NOT IN (2023, 2024) THEN 3
            WHEN date_diff('month', file_month, pickup) < 0 THEN 4
            WHEN date_diff('month', file_month, pickup) > 0 THEN 5 ELSE 6 END AS outcome
    FROM pickups),
distinct_rows AS (
    SELECT feed, file_month, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ({COMBINED_TRIPS})) GROUP BY ALL)
SELECT feed, file_month, count(*) AS n_rows,
    count(*) FILTER (outcome = 1) AS n_no_time, count(*) FILTER (outcome = 2) AS n_no_zone,
    count(*) FILTER (outcome = 3) AS n_out_of_range, count(*) FILTER (outcome = 4) AS n_late,
    count(*) FILTER (outcome = 5) AS n_early, count(*) FILTER (outcome = 6) AS n_on_time,
    count(*) - min(n_distinct) AS n_repeats
FROM classed JOIN distinct_rows USING (feed, file_month) GROUP BY feed, file_month"""

TABLE_SUMMARIES = f"""
WITH {COUNTS}, {WEATHER}
SELECT 'taxi_trips' AS dataset, count(*) AS n_rows, min(tpep_pickup_datetime) AS first_time,
    max(tpep_pickup_datetime) AS last_time, count(DISTINCT pulocationid) AS n_keys
FROM taxi_trips
UNION ALL
SELECT 'hire_trips', count(*), min(pickup_datetime), max(pickup_datetime), count(DISTINCT pulocationid)
FROM hire_trips
UNION ALL
SELECT 'counts', count(*), min(hour), max(hour), count(DISTINCT pulocationid) FROM counts
UNION ALL
SELECT 'observations', count(*), min(datetime), max(datetime), count(DISTINCT station_id) FROM observations"""

BUSIEST_SLOTS = f"""
WITH {PICKUPS}
SELECT pulocationid, {week_hour("hour")} AS week_hour, count(*) AS estimated_trips,
    (SELECT count(*) FROM valid_pickups) AS total_trips
FROM valid_pickups GROUP BY 1, 2 HAVING 1000 * count(*) >= (SELECT count(*) FROM valid_pickups)"""
