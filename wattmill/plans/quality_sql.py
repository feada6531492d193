"""DuckDB reference queries for the data quality jobs."""

from wattmill.plans.common_sql import (
    AGREEMENTS,
    READINGS,
    active_on_sql,
    latest_readings_sql,
)

QUARANTINE_READINGS = f"""
WITH {READINGS}
SELECT DISTINCT source_file, row_pos, meterpoint_id, time_text AS interval_start, consumption_delta,
    CASE
        WHEN meterpoint_id IS NULL THEN 'null_meter'
        WHEN time_text IS NULL THEN 'null_time'
        WHEN parsed.interval_start IS NULL THEN 'bad_time'
        WHEN parsed.interval_start > received_at THEN 'future_time'
        WHEN strftime(parsed.interval_start, '%M:%S') NOT IN ('00:00', '30:00') THEN 'off_grid'
        WHEN consumption_delta IS NULL THEN 'null_value'
        WHEN consumption_delta < 0 THEN 'negative_value'
        WHEN consumption_delta > 50 THEN 'huge_value'
    END AS reason,
    reason IN ('null_meter', 'null_time', 'bad_time') AS rejected
FROM parsed WHERE reason IS NOT NULL
"""

READING_QUALITY_REPORT = f"""
WITH {READINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meterpoint_id, interval_start ORDER BY received_at) AS copy FROM parsed
)
SELECT received_at::DATE AS received_date, count(*) AS row_count, count(DISTINCT source_file) AS files,
    count(*) FILTER (meterpoint_id IS NULL) AS null_meters,
    count(*) FILTER (interval_start IS NULL) AS bad_times,
    count(*) FILTER (strftime(interval_start, '%M:%S') NOT IN ('00:00', '30:00')) AS off_grid,
    count(*) FILTER (consumption_delta IS NULL) AS null_values,
    count(*) FILTER (consumption_delta NOT BETWEEN 0 AND 50) AS out_of_range,
    count(*) FILTER (meterpoint_id IS NOT NULL AND interval_start IS NOT NULL AND copy > 1) AS repeats
FROM numbered GROUP BY ALL
"""

DUPLICATE_CONFLICTS = f"""
WITH {READINGS}
SELECT meterpoint_id, interval_start, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT coalesce(consumption_delta, 'inf'::DOUBLE)) AS distinct_values,
    min(consumption_delta) AS min_kwh, max(consumption_delta) AS max_kwh,
    last(consumption_delta ORDER BY source_file, row_pos) AS kept_kwh, max(source_file) AS kept_file
FROM (SELECT DISTINCT * FROM valid) GROUP BY ALL HAVING distinct_values > 1
"""

FILE_LINEAGE = f"""
WITH {READINGS}
SELECT source_file, count(*) AS row_count,
    count(*) FILTER (p.meterpoint_id IS NULL OR p.interval_start IS NULL) AS invalid_rows,
    row_count - invalid_rows - count(r.date) AS superseded_rows, count(r.date) AS kept_rows,
    sum(r.consumption_delta) AS kept_kwh, count(DISTINCT p.meterpoint_id) AS meterpoint_count,
    min(r.interval_start) AS first_interval, max(r.interval_start) AS last_interval
FROM (SELECT DISTINCT * FROM parsed) p LEFT JOIN readings r USING (source_file, row_pos) GROUP BY source_file
"""

DAILY_COMPLETENESS = f"""
WITH {READINGS}, {AGREEMENTS},
days AS (SELECT unnest(generate_series(DATE '2020-12-07', DATE '2021-01-10', INTERVAL 1 DAY))::DATE AS date),
expected AS (SELECT DISTINCT meterpoint_id, date FROM staged JOIN days ON {active_on_sql("date")})
SELECT meterpoint_id, date, count(consumption_delta) AS present,
    CASE present WHEN 48 THEN 'complete' WHEN 0 THEN 'missing' ELSE 'partial' END AS status
FROM expected LEFT JOIN on_grid USING (meterpoint_id, date) GROUP BY meterpoint_id, date
"""

SILENT_METERS = f"""
WITH {READINGS}, {AGREEMENTS},
silent AS (
    SELECT meterpoint_id FROM staged WHERE {active_on_sql("'2021-01-10'")}
    EXCEPT SELECT meterpoint_id FROM readings WHERE date BETWEEN '2021-01-04' AND '2021-01-10'
)
SELECT meterpoint_id, max(interval_start) FILTER (date < '2021-01-04') AS last_interval,
    (DATE '2021-01-10' - last_interval::DATE)::INT AS silent_days
FROM silent LEFT JOIN readings USING (meterpoint_id) GROUP BY meterpoint_id
"""

DELIVERY_LATENCY = f"""
WITH {READINGS},
delays AS (
    SELECT interval_start::DATE AS date,
        date_diff('second', interval_start, date_trunc('second', min(received_at))) AS delay
    FROM valid GROUP BY meterpoint_id, interval_start
)
SELECT date, count(*) AS readings, count(*) FILTER (delay > 172800) AS late_readings,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds, max(delay) AS max_seconds
FROM delays GROUP BY date
"""

LATE_DATA_RESTATEMENTS = f"""
WITH {READINGS}, early AS ({latest_readings_sql("parsed", "received_at < interval_start::DATE + INTERVAL 36 HOUR")})
SELECT r.date, count(e.date) AS early_readings, count(*) AS final_readings,
    count(e.date) FILTER (e.consumption_delta IS DISTINCT FROM r.consumption_delta) AS corrected_readings,
    sum(e.consumption_delta) AS early_kwh, sum(r.consumption_delta) AS final_kwh
FROM readings r LEFT JOIN early e USING (meterpoint_id, interval_start) GROUP BY ALL
"""

HEAVY_SENDING_METERS = """
SELECT received_at::DATE AS received_date, meterpoint_id, count(*) AS row_estimate,
    (sum(count(*)) OVER (PARTITION BY received_date))::BIGINT AS day_rows
FROM raw_readings WHERE meterpoint_id IS NOT NULL GROUP BY received_date, meterpoint_id
QUALIFY row_estimate * 50 >= day_rows
"""

RESENT_FILES = """
WITH contents AS (
    SELECT source_file, min(received_at) AS received_at, count(*) AS row_count,
        to_json(list((row_pos, interval_start, consumption_delta + 0.0, meterpoint_id) ORDER BY row_pos)) AS content
    FROM (SELECT DISTINCT * FROM raw_readings) GROUP BY source_file
)
SELECT source_file, received_at, row_count, first_value(source_file) OVER alike AS original_file,
    first_value(received_at) OVER alike AS original_received_at
FROM contents WINDOW alike AS (PARTITION BY content::VARCHAR ORDER BY received_at, source_file)
QUALIFY source_file <> original_file
"""

METER_ID_REPAIRS = f"""
WITH {READINGS},
matches AS (
    SELECT u.meterpoint_id, min(m.meterpoint_id) AS registered_id
    FROM (SELECT DISTINCT meterpoint_id FROM readings ANTI JOIN meterpoint USING (meterpoint_id)) u
    JOIN meterpoint m ON lower(trim(u.meterpoint_id, ' ')) = lower(trim(m.meterpoint_id, ' '))
    GROUP BY u.meterpoint_id HAVING count(DISTINCT m.meterpoint_id) = 1
)
SELECT r.meterpoint_id, registered_id, count(*) AS readings, count(*) FILTER (k.meterpoint_id IS NULL) AS recoverable
FROM readings r JOIN matches USING (meterpoint_id)
LEFT JOIN readings k ON k.meterpoint_id = registered_id AND k.interval_start = r.interval_start
GROUP BY r.meterpoint_id, registered_id
"""
