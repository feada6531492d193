"""DuckDB reference queries for the publishing jobs."""

from wattmill.plans.common_sql import (
    AGREEMENTS,
    FILES,
    READINGS,
    active_on_sql,
    latest_readings_sql,
    product_days,
)


def _pairs(readings: str) -> str:
    return f"{readings} JOIN staged USING (meterpoint_id)"


def _half_hour_totals_sql(readings: str) -> str:
    return f"""
    SELECT interval_start, count(DISTINCT meterpoint_id) AS meterpoint_count, sum(consumption_delta) AS total_kwh
    FROM {readings} GROUP BY ALL
    """


def _product_averages_sql(readings: str) -> str:
    return f"""
    SELECT interval_start, display_name, avg(consumption_delta) AS avg_kwh FROM {_pairs(readings)} GROUP BY ALL
    """


_SNAPSHOT = f"""
SELECT agreement_id, meterpoint_id, display_name, is_variable FROM staged WHERE {active_on_sql("'2021-01-01'")}
"""

_PUBLISHED = f"""
{FILES}, {AGREEMENTS},
published AS (
    SELECT 'gold_aggregate_per_half_hour' AS table_name, * FROM ({_half_hour_totals_sql("file_readings")})
    UNION ALL BY NAME SELECT 'gold_avg_half_hour_by_product' AS table_name, * FROM ({_product_averages_sql("file_readings")})
    UNION ALL BY NAME SELECT 'active_agreements' AS table_name, * FROM ({_SNAPSHOT})
    UNION ALL BY NAME
    SELECT 'consumption_per_product_per_day' AS table_name, * FROM ({product_days(_pairs("file_readings"))})
)
"""

METER_BATCH_RUN = f"""
WITH {_PUBLISHED}
SELECT table_name, interval_start, date, display_name, agreement_id, meterpoint_id, is_variable,
    meterpoint_count, total_kwh, avg_kwh
FROM published
"""

METER_INCREMENTAL_RUN = METER_BATCH_RUN

METER_BATCH_RESTART = f"""
WITH {_PUBLISHED}, first_run AS ({latest_readings_sql("parsed_file_rows", "received_at < '2021-01-15'")})
SELECT name AS table_name, count(table_name) AS row_count, sum(meterpoint_count)::BIGINT AS meter_sum,
    sum(coalesce(total_kwh, avg_kwh)) AS kwh_sum
FROM unnest([
    'gold_aggregate_per_half_hour', 'gold_avg_half_hour_by_product',
    'active_agreements', 'consumption_per_product_per_day'
]) AS reports(name) LEFT JOIN published ON name = table_name GROUP BY name
UNION ALL
SELECT 'raw_ingestion_log',
    (SELECT count(DISTINCT source_file) FROM first_run) + (SELECT count(DISTINCT source_file) FROM file_readings),
    NULL, NULL
"""

HALF_HOUR_TOTALS = f"WITH {READINGS} {_half_hour_totals_sql('readings')}"

PRODUCT_HALF_HOUR_AVERAGE = (
    f"WITH {READINGS}, {AGREEMENTS} {_product_averages_sql('readings')}"
)

ACTIVE_AGREEMENTS = f"WITH {AGREEMENTS} {_SNAPSHOT}"

PRODUCT_DAILY_TOTALS = (
    f"WITH {READINGS}, {AGREEMENTS} {product_days(_pairs('readings'))}"
)

PRODUCT_DAILY_UPSERT = f"""
WITH {READINGS}, {AGREEMENTS}, early AS ({latest_readings_sql("parsed", "received_at < '2021-01-01'")}),
runs AS (
    SELECT *, 1 AS run FROM ({product_days(_pairs("early"))})
    UNION ALL SELECT *, 2 FROM ({product_days(_pairs("readings"))}) WHERE date >= '2020-12-28'
)
SELECT * EXCLUDE (run) FROM runs QUALIFY run = max(run) OVER (PARTITION BY display_name, date)
"""

READINGS_WITH_AGREEMENTS = f"""
WITH {READINGS}, {AGREEMENTS}
SELECT meterpoint_id, interval_start, consumption_delta, agreement_id, product_id, agreement_valid_from,
    agreement_valid_to, display_name, is_variable, region, account_id
FROM {_pairs("readings")}
"""

UNATTRIBUTED_CONSUMPTION = f"""
WITH {READINGS}, {AGREEMENTS}
SELECT meterpoint_id,
    CASE
        WHEN NOT EXISTS (FROM meterpoint m WHERE m.meterpoint_id = r.meterpoint_id) THEN 'unknown_meter'
        WHEN NOT EXISTS (FROM agreement a WHERE a.meterpoint_id = r.meterpoint_id) THEN 'no_agreement'
        ELSE 'unusable_agreement'
    END AS reason,
    count(*) AS readings, sum(consumption_delta) AS total_kwh,
    min(interval_start) AS first_interval, max(interval_start) AS last_interval
FROM readings r ANTI JOIN staged USING (meterpoint_id) GROUP BY meterpoint_id
"""

REPORT_RECONCILIATION = f"""
WITH {READINGS}, {AGREEMENTS},
counted AS (
    SELECT date, consumption_delta AS kwh, (SELECT count(*) FROM staged s WHERE s.meterpoint_id = r.meterpoint_id) AS n
    FROM readings r
)
SELECT date, coalesce(sum(kwh), 0) AS metered_kwh, coalesce(sum(kwh * n), 0) AS reported_kwh,
    coalesce(sum(kwh) FILTER (n = 0), 0) AS dropped_kwh, coalesce(sum(kwh * (n - 1)) FILTER (n > 1), 0) AS repeated_kwh
FROM counted GROUP BY ALL
"""
