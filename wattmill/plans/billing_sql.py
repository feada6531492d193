"""DuckDB reference queries for the billing jobs."""

from wattmill.plans.common_sql import (
    AGREEMENTS,
    ATTRIBUTED,
    READINGS,
    REGIONS,
    supplied_days_sql,
    parse_date_sql,
)

_BAND = """CASE
    WHEN hour(interval_start) < 7 THEN 'night'
    WHEN hour(interval_start) IN (16, 17, 18) AND isodow(interval_start) <= 5 THEN 'peak'
    ELSE 'day'
END"""

_RATE = f"CASE {_BAND} WHEN 'night' THEN night_rate WHEN 'peak' THEN peak_rate ELSE day_rate END"


def _daily_prices_sql(first_day: str, last_day: str) -> str:
    return f"""
    SELECT * FROM tariff_rate
    JOIN (SELECT day::DATE AS date FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) t(day))
        ON {parse_date_sql("valid_from")} <= date
    WHERE (valid_to IS NULL OR date < {parse_date_sql("valid_to")})
        AND night_rate + day_rate + peak_rate + standing_charge IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY valid_from DESC, rate_id DESC) = 1
    """


TIME_OF_USE_CONSUMPTION = f"""
WITH {ATTRIBUTED},
banded AS (SELECT *, {_BAND} AS band FROM attributed)
SELECT account_id, date_trunc('month', date)::DATE AS month_start, count(*) AS readings,
    sum(if(band = 'night', consumption_delta, 0)) AS night_kwh,
    sum(if(band = 'day', consumption_delta, 0)) AS day_kwh,
    sum(if(band = 'peak', consumption_delta, 0)) AS peak_kwh
FROM banded GROUP BY ALL
"""

UNBILLED_PERIODS = f"""
WITH {ATTRIBUTED},
unbilled AS (
    SELECT *, date - dense_rank() OVER (PARTITION BY meterpoint_id ORDER BY date)::INT AS run
    FROM in_force WHERE agreement_id IS NULL
)
SELECT meterpoint_id, min(date) AS first_date, max(date) AS last_date, count(*) AS readings,
    sum(consumption_delta) AS total_kwh
FROM unbilled GROUP BY meterpoint_id, run
"""

COINCIDENT_PEAK_DEMAND = f"""
WITH {READINGS},
demand AS (SELECT date, interval_start, round(sum(consumption_delta), 3) AS kwh FROM plausible GROUP BY ALL),
peaks AS (
    SELECT interval_start, true AS at_peak FROM demand
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY kwh DESC, interval_start) = 1
    ORDER BY kwh DESC, interval_start LIMIT 3
)
SELECT meterpoint_id, count(at_peak) AS peaks_read, 2 * avg(consumption_delta) FILTER (at_peak) AS coincident_kw,
    2 * max(consumption_delta) AS own_peak_kw, coincident_kw / nullif(own_peak_kw, 0) AS coincidence_factor
FROM plausible LEFT JOIN peaks USING (interval_start) GROUP BY meterpoint_id
"""

ACCOUNT_MONTHLY_BILL = f"""
WITH {READINGS}, {AGREEMENTS},
days AS (
    FROM ({supplied_days_sql("2020-12-01", "2021-01-31")})
    LEFT JOIN ({_daily_prices_sql("2020-12-01", "2021-01-31")}) USING (product_id, date)
),
charged AS (
    SELECT account_id, meterpoint_id, date, standing_charge,
        sum(consumption_delta) FILTER ({_BAND} = 'night') AS night,
        sum(consumption_delta) FILTER ({_BAND} = 'day') AS day,
        sum(consumption_delta) FILTER ({_BAND} = 'peak') AS peak,
        sum(consumption_delta * {_RATE}) AS energy
    FROM days LEFT JOIN readings USING (meterpoint_id, date) GROUP BY ALL
)
SELECT account_id, date_trunc('month', date)::DATE AS month_start, count(*) AS meter_days,
    count(*) - count(standing_charge) AS unpriced_days, coalesce(sum(night), 0) AS night_kwh,
    coalesce(sum(day), 0) AS day_kwh, coalesce(sum(peak), 0) AS peak_kwh, coalesce(sum(energy), 0) AS energy_pence,
    coalesce(sum(standing_charge), 0) AS standing_pence, energy_pence + standing_pence AS total_pence
FROM charged GROUP BY 1, 2
"""

CHEAPEST_TARIFF_OFFER = f"""
WITH {READINGS}, {AGREEMENTS},
offers AS (SELECT * EXCLUDE (date) FROM ({_daily_prices_sql("2021-01-11", "2021-01-11")}) SEMI JOIN product USING (product_id)),
quotes AS (
    SELECT meterpoint_id, product_id,
        round(sum(consumption_delta * {_RATE}) + standing_charge * count(DISTINCT date), 5) AS pence
    FROM plausible, offers GROUP BY meterpoint_id, product_id, standing_charge
),
best AS (FROM quotes QUALIFY row_number() OVER (PARTITION BY meterpoint_id ORDER BY pence, product_id) = 1)
SELECT m.meterpoint_id, best.product_id AS best_product_id, best.pence AS best_pence,
    today.product_id AS current_product_id, quotes.pence AS current_pence, quotes.pence - best.pence AS saving_pence
FROM (SELECT DISTINCT meterpoint_id FROM plausible) m LEFT JOIN best USING (meterpoint_id)
LEFT JOIN ({supplied_days_sql("2021-01-11", "2021-01-11")}) today USING (meterpoint_id)
LEFT JOIN quotes ON quotes.meterpoint_id = m.meterpoint_id AND quotes.product_id = today.product_id
"""

REGION_SETTLEMENT_VOLUMES = f"""
WITH {READINGS}, {AGREEMENTS}, {REGIONS},
kept AS (
    SELECT meterpoint_id, interval_start, consumption_delta AS kwh FROM plausible
    WHERE date BETWEEN '2020-12-07' AND '2021-01-10'
),
profiles AS (SELECT interval_start, avg(kwh) AS profile FROM kept GROUP BY ALL),
factors AS (
    SELECT meterpoint_id, sum(kwh) / nullif(sum(profile), 0) AS factor
    FROM kept JOIN profiles USING (interval_start) GROUP BY ALL
),
due AS (
    SELECT meterpoint_id, unnest(range(date, date + 1, INTERVAL 30 MINUTE)) AS interval_start
    FROM ({supplied_days_sql("2020-12-07", "2021-01-10")})
)
SELECT region, interval_start, count(*) AS supplied_meters, count(*) - count(kwh) AS estimated_meters,
    coalesce(sum(kwh), 0) AS metered_kwh,
    coalesce(sum(coalesce(factor, 1) * profile) FILTER (kwh IS NULL), 0) AS estimated_kwh,
    metered_kwh + estimated_kwh AS settled_kwh
FROM due LEFT JOIN kept USING (meterpoint_id, interval_start) LEFT JOIN profiles USING (interval_start)
LEFT JOIN factors USING (meterpoint_id) LEFT JOIN regions USING (meterpoint_id) GROUP BY 1, 2
"""
