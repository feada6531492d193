"""DuckDB reference queries for the ledger jobs."""

from wattmill.plans.common_sql import FILE_STATUS, READINGS

LEDGER_APPEND = f"""
WITH {READINGS},
ledger AS (
    SELECT file_name, logged_at, false AS appended FROM raw_ingestion_log
    UNION ALL SELECT DISTINCT source_file, NULL, true FROM readings
)
SELECT file_name, count(*) AS entries, bool_or(appended) AS appended, min(logged_at) AS first_logged_at
FROM ledger GROUP BY ALL
"""

LEDGER_FILE_STATUS = f"WITH {FILE_STATUS} SELECT * FROM file_status"

LEDGER_AUDIT = """
WITH logged AS (
    SELECT file_name, count(*) AS logs, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM raw_ingestion_log GROUP BY ALL
),
decoded AS (SELECT source_file AS file_name, count(DISTINCT row_pos) AS positions FROM raw_readings GROUP BY ALL)
SELECT file_name,
    CASE
        WHEN logs IS NULL THEN 'not_logged'
        WHEN positions IS NULL AND file_name NOT IN (SELECT file_name FROM reading_files) THEN 'no_such_file'
        WHEN logs > 1 THEN 'logged_again'
    END AS finding,
    coalesce(logs, 0) AS entries, coalesce(positions, 0) AS decoded_rows, first_logged_at, last_logged_at
FROM logged FULL JOIN decoded USING (file_name) WHERE finding IS NOT NULL
"""
