"""DuckDB reference queries for the streaming jobs' output after all available input is processed."""

from wattmill.plans.common_sql import AGREEMENTS, FILES, READINGS, product_days

STREAM_FILE_INGEST = f"WITH {FILES} SELECT * FROM file_rows"

# The job keeps the minimum `source_file` from the first micro-batch containing the key; this query assumes one batch.
STREAM_DROP_RESENDS = f"""
WITH {READINGS}
SELECT meterpoint_id, interval_start, consumption_delta, min(source_file) AS source_file
FROM valid WHERE received_at BETWEEN interval_start AND interval_start + INTERVAL 14 DAY GROUP BY ALL
"""

STREAM_HALF_HOUR_TOTALS = f"""
WITH {READINGS}
SELECT time_bucket(INTERVAL 30 MINUTE, interval_start) AS window_start,
    count(DISTINCT meterpoint_id) AS meterpoint_count, sum(consumption_delta) AS total_kwh
FROM readings GROUP BY ALL
"""

STREAM_PRODUCT_DAILY_UPSERT = f"""
WITH {READINGS}, {AGREEMENTS} {product_days("readings JOIN staged USING (meterpoint_id)")}
"""

STREAM_METER_LAST_READING = f"""
WITH {READINGS}
SELECT meterpoint_id, interval_start AS last_interval, consumption_delta AS last_kwh, source_file,
    max(received_at) OVER meter AS last_received_at, count(*) OVER meter AS rows_seen
FROM valid WHERE interval_start <= received_at WINDOW meter AS (PARTITION BY meterpoint_id)
QUALIFY row_number() OVER (meter ORDER BY interval_start DESC, source_file DESC, row_pos DESC) = 1
"""

STREAM_SILENCE_ALERTS = """
SELECT meterpoint_id, received_at AS last_contact, received_at + INTERVAL 168 HOUR AS alert_at,
    lead(received_at) OVER (PARTITION BY meterpoint_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT meterpoint_id, received_at FROM raw_readings WHERE meterpoint_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM raw_readings)) > alert_at
"""

STREAM_FEED_MONITOR = f"""
WITH {READINGS},
repeated AS (
    SELECT *, meterpoint_id IS NOT NULL AND interval_start IS NOT NULL AS is_valid, unnest(range(6)) AS hours
    FROM parsed
)
SELECT date_trunc('hour', received_at) - INTERVAL 1 HOUR * hours AS window_start, count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows, count(*) FILTER (consumption_delta IS NULL) AS null_values,
    count(*) FILTER (is_valid AND received_at > interval_start + INTERVAL 48 HOUR) AS late_rows
FROM repeated GROUP BY ALL
"""

STREAM_HIGH_USAGE_ALERTS = f"""
WITH {READINGS}
SELECT meterpoint_id, interval_start - INTERVAL 30 MINUTE * steps AS window_start,
    round(sum(consumption_delta), 3) AS window_kwh, count(*) AS readings
FROM (SELECT *, unnest(range(4)) AS steps FROM plausible) GROUP BY ALL HAVING window_kwh > 8
"""
