"""DuckDB reference queries for the storage jobs. File counts have no SQL equivalent."""

from wattmill.plans.common_sql import (
    ATTRIBUTED,
    FILE_STATUS,
    FILES,
    READINGS,
    REGIONS,
    latest_readings_sql,
    product_days,
    parse_date_sql,
)

INCREMENTAL_FILE_LOAD = f"""
WITH {FILES}, {FILE_STATUS},
done AS (SELECT file_name FROM file_status WHERE status = 'done'),
stored AS ({latest_readings_sql("parsed_file_rows", "source_file IN (FROM done)")})
SELECT meterpoint_id, interval_start, r.consumption_delta, r.source_file,
    if(s.source_file IS NULL, 'insert', 'update') AS change_type, s.consumption_delta AS previous_kwh
FROM file_readings r LEFT JOIN stored s USING (meterpoint_id, interval_start) WHERE r.source_file NOT IN (FROM done)
"""

MERGE_FILES_INTO_HISTORY = f"""
WITH {READINGS}, {FILES},
merged AS (
    SELECT date, h.source_file IS NULL AS is_new, coalesce(a.source_file >= h.source_file, false) AS is_replaced,
        if(is_new OR is_replaced, a.consumption_delta, h.consumption_delta) AS kwh
    FROM readings h FULL JOIN file_readings a USING (meterpoint_id, interval_start, date)
)
SELECT date, count(*) AS readings, count(*) FILTER (is_new) AS inserted, count(*) FILTER (is_replaced) AS replaced,
    sum(kwh) AS total_kwh
FROM merged GROUP BY ALL
"""

INCREMENTAL_HALF_HOUR_REFRESH = f"""
WITH {READINGS}
SELECT interval_start, count(DISTINCT meterpoint_id) AS meterpoint_count, sum(consumption_delta) AS total_kwh,
    interval_start IN (SELECT interval_start FROM valid WHERE received_at >= '2021-01-10 12:00:00') AS refreshed
FROM readings GROUP BY interval_start
"""

BACKFILL_PRODUCT_DAYS = f"""
WITH {ATTRIBUTED}
SELECT * FROM ({product_days("attributed")}) WHERE date BETWEEN '2020-12-21' AND '2020-12-27'
UNION ALL
SELECT * FROM ({product_days("readings JOIN staged USING (meterpoint_id)")})
WHERE date NOT BETWEEN '2020-12-21' AND '2020-12-27'
"""

DATE_RANGE_CONSUMPTION = f"""
WITH {READINGS}
SELECT meterpoint_id, date, count(*) AS readings, sum(consumption_delta) AS total_kwh, max(consumption_delta) AS max_kwh
FROM readings WHERE date BETWEEN '2021-01-01' AND '2021-01-03' GROUP BY ALL
"""

REGION_EXPORT = f"""
WITH {READINGS}, {REGIONS}
SELECT region, date, count(*) AS readings, count(DISTINCT meterpoint_id) AS meterpoint_count,
    sum(consumption_delta) AS total_kwh
FROM readings LEFT JOIN regions USING (meterpoint_id) GROUP BY ALL
"""

CLOSED_ACCOUNT_ERASURE = f"""
WITH {ATTRIBUTED},
closed AS (
    SELECT account_id, true AS is_closed FROM agreement GROUP BY account_id
    HAVING count(*) FILTER ({parse_date_sql("agreement_valid_to")} <= '2021-01-01') = count(*)
)
SELECT date, count(is_closed) AS erased, count(*) - erased AS readings,
    count(DISTINCT meterpoint_id) FILTER (is_closed IS NULL) AS meterpoint_count,
    sum(consumption_delta) FILTER (is_closed IS NULL) AS total_kwh
FROM in_force LEFT JOIN closed USING (account_id) GROUP BY date
"""
