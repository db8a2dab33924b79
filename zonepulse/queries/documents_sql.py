"""DuckDB reference queries for `zonepulse.queries.documents`."""

from zonepulse.queries.dataset_sql import COUNTS, DOCUMENTS, ERRORS, new_york_time, tier

PUBLISHED_PREDICTIONS = f"WITH {DOCUMENTS} FROM published"

TIMELINES = f"""
WITH {DOCUMENTS}
SELECT document_id, hour_utc, (row_number() OVER (PARTITION BY document_id ORDER BY hour_utc) - 1)::INT AS hour_index,
    count(*) AS n_zones, greatest(max(prediction), 1) AS peak
FROM published GROUP BY document_id, hour_utc"""

FIRST_HOUR_PREDICTIONS = f"""
WITH {DOCUMENTS}
SELECT document_id, pulocationid, hour_utc, prediction FROM published
QUALIFY hour_utc = min(hour_utc) OVER (PARTITION BY document_id)"""

MAP_VALUES = f"""
WITH {DOCUMENTS},
shapes AS (
    SELECT locationid AS pulocationid, coalesce(nullif(zone_name, ''), 'Zone ' || locationid) AS label FROM taxi_zones)
SELECT document_id, hour_utc, pulocationid, label, coalesce(p.prediction, 0) AS prediction,
    {tier("coalesce(p.prediction, 0)")} AS tier
FROM (SELECT DISTINCT document_id, hour_utc FROM published) CROSS JOIN shapes
LEFT JOIN published p USING (document_id, hour_utc, pulocationid)"""

TOP_ZONES = f"""
WITH {DOCUMENTS},
zone_names AS (SELECT locationid AS pulocationid, max(nullif(zone_name, '')) AS zone_name FROM taxi_zones GROUP BY ALL)
SELECT document_id, hour_utc,
    (row_number() OVER (PARTITION BY document_id, hour_utc ORDER BY prediction DESC, pulocationid))::INT AS zone_rank,
    pulocationid, coalesce(zone_name, 'Zone ' || pulocationid) AS label, prediction
FROM published LEFT JOIN zone_names USING (pulocationid) WHERE prediction IS NOT NULL QUALIFY zone_rank <= 5"""

DOCUMENT_AUDIT = f"""
WITH {DOCUMENTS},
sizes AS (
    SELECT document_id, n_entries, count(hour_utc) AS n_kept, count(DISTINCT pulocationid) AS n_zones,
        count(DISTINCT hour_utc) AS n_hours,
        count(hour_utc) FILTER (prediction IS NULL OR prediction < 0) AS n_bad_values
    FROM (SELECT document_id, coalesce(len(predictions), 0) AS n_entries FROM forecast_documents)
    LEFT JOIN published USING (document_id) GROUP BY ALL)
SELECT sizes.*,
    n_entries > 0 AND n_entries = n_kept AND n_entries = n_zones * n_hours AND n_bad_values = 0 AS is_complete,
    coalesce(prediction_count = n_entries, true) AND coalesce(zone_count = n_zones, true)
        AND coalesce(horizon_hours = n_hours, true) AS header_agrees
FROM sizes JOIN forecast_documents USING (document_id)"""

FRESHNESS = f"""
WITH {DOCUMENTS},
generations AS (
    SELECT generated_utc, max(document_id) AS document_id,
        date_trunc('hour', generated_utc - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS next_hour
    FROM dated_documents WHERE generated_utc IS NOT NULL GROUP BY generated_utc),
clock AS (SELECT unnest(generate_series(min(next_hour), max(next_hour), INTERVAL 1 HOUR)) AS at_utc FROM generations),
live AS (FROM clock ASOF JOIN generations ON at_utc >= generated_utc),
covered AS (SELECT DISTINCT document_id, hour_utc FROM published)
SELECT at_utc, document_id, (epoch_us(at_utc) - epoch_us(generated_utc)) // 1000000 AS age_seconds,
    count(*) FILTER (hour_utc >= at_utc) AS hours_left, age_seconds > 3600 AS is_stale
FROM live LEFT JOIN covered USING (document_id) GROUP BY at_utc, document_id, generated_utc"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {DOCUMENTS}, {COUNTS},
outcomes AS (
    SELECT coalesce(d.model_path, 'unknown') AS model_path, p.prediction, coalesce(c.trip_count, 0) AS trip_count,
        date_diff('hour', p.generated_utc, p.hour_utc) AS lead_hours
    FROM (SELECT *, {new_york_time("hour_utc")} AS hour FROM published) p
    JOIN forecast_documents d USING (document_id) LEFT JOIN counts c USING (hour, pulocationid)
    WHERE p.prediction IS NOT NULL AND p.generated_utc IS NOT NULL
        AND p.hour BETWEEN (SELECT min(hour) FROM counts) AND (SELECT max(hour) FROM counts))
SELECT model_path, lead_hours, count(*) AS n_scored, {ERRORS}, avg(prediction - trip_count) AS bias
FROM outcomes GROUP BY ALL"""

REVISIONS = f"""
WITH {DOCUMENTS},
histories AS (
    SELECT hour_utc, pulocationid, list(prediction ORDER BY generated_utc, document_id) AS history
    FROM published WHERE prediction IS NOT NULL AND generated_utc IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT hour_utc, pulocationid, len(history) AS n_forecasts, history[1] AS first_prediction,
    history[-1] AS last_prediction,
    list_max([abs(history[i + 1] - history[i]) FOR i IN range(1, len(history))]) AS largest_step
FROM histories"""
