"""DuckDB reference queries for the agreement jobs."""

from wattmill.plans.common_sql import AGREEMENTS, active_on_sql

AGREEMENT_VALIDATION = f"""
WITH {AGREEMENTS},
counted AS (
    SELECT *, (SELECT count(*) FROM product p WHERE p.product_id = a.product_id) AS products,
        (SELECT count(*) FROM meterpoint m WHERE m.meterpoint_id = a.meterpoint_id) AS meters
    FROM checked_agreements a
),
checks AS (
    SELECT agreement_id, agreement_valid_from IS NULL AS null_start,
        agreement_valid_from IS NOT NULL AND starts IS NULL AS bad_start,
        agreement_valid_to IS NOT NULL AND ends IS NULL AS bad_end, ends <= starts AS empty_range,
        products = 0 AS unknown_product, meters = 0 AS unknown_meter,
        products > 1 AS ambiguous_product, meters > 1 AS ambiguous_meter, account_id IS NULL AS null_account,
        agreement_id > min(agreement_id) OVER (
            PARTITION BY agreement_valid_from, agreement_valid_to, meterpoint_id, product_id, account_id
        ) AS double_entry
    FROM counted
)
SELECT agreement_id, issue
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (agreement_id)) INTO NAME issue VALUE failed) WHERE failed
"""

AGREEMENT_OVERLAPS = f"""
WITH {AGREEMENTS}
SELECT a.agreement_id, b.agreement_id AS other_agreement_id, meterpoint_id,
    greatest(a.starts, b.starts) AS overlap_from,
    nullif(least(a.ends, b.ends), DATE 'infinity') AS overlap_to, (overlap_to - overlap_from)::INT AS overlap_days
FROM covering a JOIN covering b USING (meterpoint_id)
WHERE a.agreement_id < b.agreement_id AND a.starts < b.ends AND b.starts < a.ends
"""

SUPPLY_PERIODS = f"""
WITH {AGREEMENTS},
openings AS (
    SELECT DISTINCT meterpoint_id, starts AS period_from FROM covering a
    WHERE NOT EXISTS (
        FROM covering b WHERE b.meterpoint_id = a.meterpoint_id AND b.starts < a.starts AND a.starts <= b.ends
    )
),
periods AS (
    SELECT c.meterpoint_id, period_from, nullif(max(ends), DATE 'infinity') AS period_to, count(*) AS agreements
    FROM covering c ASOF JOIN openings o ON c.meterpoint_id = o.meterpoint_id AND starts >= period_from GROUP BY ALL
)
SELECT *, (period_from - lag(period_to) OVER (PARTITION BY meterpoint_id ORDER BY period_from))::INT AS gap_days
FROM periods
"""

ACTIVE_AGREEMENTS_DAILY = f"""
WITH {AGREEMENTS},
days AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2021-01-31', INTERVAL 1 DAY))::DATE AS date)
SELECT date, display_name, count(DISTINCT agreement_id) AS agreement_count,
    count(DISTINCT meterpoint_id) AS meterpoint_count
FROM staged JOIN days ON {active_on_sql("date")} GROUP BY ALL
"""

PRODUCT_SWITCHES = f"""
WITH {AGREEMENTS},
moves AS (
    SELECT *, lag(product_id) OVER history AS from_product_id, lag(account_id) OVER history AS from_account_id
    FROM covering WINDOW history AS (PARTITION BY meterpoint_id ORDER BY starts, agreement_id)
)
SELECT date_trunc('month', starts)::DATE AS month_start, from_product_id, product_id AS to_product_id,
    count(*) AS switches, count(*) FILTER (from_account_id = account_id) AS same_account
FROM moves WHERE from_product_id <> product_id GROUP BY ALL
"""

ACCOUNT_METER_GROUPS = """
WITH RECURSIVE holdings AS (SELECT DISTINCT meterpoint_id, account_id FROM agreement WHERE meterpoint_id IS NOT NULL),
reached(origin, meterpoint_id) AS (
    SELECT meterpoint_id, meterpoint_id FROM holdings
    UNION
    SELECT origin, meterpoint_id
    FROM (SELECT DISTINCT origin, account_id FROM reached JOIN holdings USING (meterpoint_id))
    JOIN holdings USING (account_id)
    WHERE origin < meterpoint_id
),
members AS (SELECT meterpoint_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT meterpoint_id) AS group_meters, count(DISTINCT account_id) AS group_accounts
    FROM members JOIN holdings USING (meterpoint_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
"""
