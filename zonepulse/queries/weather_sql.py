"""DuckDB reference SQL for the queries in `zonepulse.queries.weather`."""

from zonepulse.queries.dataset_sql import RESPONSES, WEATHER

HOURLY_STATION_WEATHER = f"WITH {WEATHER} FROM station_hours"

HOURLY_CITY_WEATHER = f"WITH {WEATHER} FROM city_weather"

OUTAGES = f"""
WITH {WEATHER},
gaps AS (
    SELECT station_id, lag(hour) OVER (PARTITION BY station_id ORDER BY hour) + INTERVAL 1 HOUR AS first_hour,
        hour - INTERVAL 1 HOUR AS last_hour
    FROM station_hours QUALIFY first_hour <= last_hour),
silent AS (SELECT *, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM gaps)
SELECT station_id, first_hour, last_hour, count(*) AS n_hours, count(*) - count(is_rain) AS n_citywide
FROM silent LEFT JOIN city_weather USING (hour) GROUP BY ALL"""

RESPONSE_STATUSES = (
    f"WITH {RESPONSES} SELECT response_id, start_utc, status FROM statuses"
)

RESPONSE_ENTRIES = f"""
WITH {RESPONSES}
SELECT response_id, entry_index, local_hour, hour_utc, temperature, wind_speed, relative_humidity, precipitation
FROM response_entries JOIN statuses USING (response_id) WHERE status IN ('ok', 'short')"""

HORIZONS = f"WITH {RESPONSES} FROM horizons"

FORECAST_ERROR = f"""
WITH {WEATHER}, {RESPONSES},
errors AS (
    SELECT step, f.temperature - o.temperature AS temperature, f.wind_speed / 3.6 - o.wind_speed AS wind_speed,
        f.relative_humidity - o.relative_humidity AS relative_humidity,
        f.precipitation - o.precipitation AS precipitation
    FROM horizons f JOIN city_weather o ON o.hour = f.local_hour)
SELECT step, measure, count(*) AS n_pairs, avg(gap) AS bias, avg(abs(gap)) AS mae
FROM errors UNPIVOT (gap FOR measure IN (temperature, wind_speed, relative_humidity, precipitation))
GROUP BY ALL"""
