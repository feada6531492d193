"""DuckDB reference queries for the loading jobs."""

from wattmill.plans.common_sql import AGREEMENTS, FILES, READINGS, latest_readings_sql

LOAD_READING_FILES = f"""
WITH {FILES} SELECT meterpoint_id, interval_start, consumption_delta, source_file FROM file_readings
"""

RECENT_FILES_LOAD = f"""
WITH {FILES}
SELECT meterpoint_id, interval_start, consumption_delta, source_file, received_at AS modified_at
FROM ({latest_readings_sql("parsed_file_rows", "received_at > '2021-01-16 12:00:00' AND received_at <= '2021-01-17 12:00:00'")})
"""

REJECTED_READING_FILES = (
    f"WITH {FILES} SELECT file_name, reason FROM verdicts WHERE reason IS NOT NULL"
)

FILE_INTAKE_REPORT = f"""
WITH {FILES}
SELECT file_name AS source_file, coalesce(reason, 'loaded') AS status, count(interval_start) AS readings,
    sum(consumption_delta) AS total_kwh
FROM verdicts LEFT JOIN file_readings ON file_name = file_readings.source_file GROUP BY file_name, reason
"""

FILE_HEADER_DRIFT = f"""
WITH {FILES},
headers AS (
    SELECT modified_at, names, ['consumption_delta', 'interval_start', 'meterpoint_id'] AS expected FROM envelopes
    WHERE json_type(document, '$.columns') = 'ARRAY'
        AND len([1 FOR kind IN json_type(document, '$.columns[*]') IF kind = 'VARCHAR']) = len(names)
)
SELECT coalesce(array_to_string(names, ','), '') AS header, count(*) AS files,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen,
    coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])), ','), '')
        AS extra_columns
FROM headers GROUP BY 1, 5, 6
"""

LOAD_REFERENCE_TABLES = f"""
WITH {AGREEMENTS}
SELECT 'agreement' AS source_table, * FROM dated
UNION ALL BY NAME SELECT 'product' AS source_table, * FROM product
UNION ALL BY NAME SELECT 'meterpoint' AS source_table, * FROM meterpoint
"""

STAGE_READINGS = f"""
WITH {READINGS}
SELECT meterpoint_id, interval_start, consumption_delta, source_file,
    make_timestamp(epoch_us(now()))::DATE AS ingestion_date
FROM readings
"""

STAGE_AGREEMENTS = f"""
WITH {AGREEMENTS}
SELECT agreement_id, product_id, meterpoint_id, agreement_valid_from, agreement_valid_to,
    display_name, is_variable, region, account_id
FROM staged
"""
