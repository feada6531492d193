"""DuckDB reference queries for the consumption jobs. Approximate and sampling jobs have none."""

from wattmill.plans.common_sql import (
    ATTRIBUTED,
    READINGS,
    REGIONS,
    product_days,
    parse_date_sql,
)

DATED_READING_ATTRIBUTION = f"""
WITH {ATTRIBUTED}
SELECT meterpoint_id, interval_start, consumption_delta, agreement_id, product_id, account_id, display_name
FROM in_force
"""

DATED_PRODUCT_DAILY_TOTALS = f"WITH {ATTRIBUTED} {product_days('attributed')}"

ACCOUNT_MONTHLY_CONSUMPTION = f"""
WITH {ATTRIBUTED}
SELECT account_id, date_trunc('month', date)::DATE AS month_start, count(DISTINCT meterpoint_id) AS meterpoint_count,
    count(*) AS readings, coalesce(sum(consumption_delta), 0) AS total_kwh,
    coalesce(sum(consumption_delta) FILTER (is_variable = 1), 0) AS variable_kwh
FROM attributed GROUP BY ALL
"""

CONSUMPTION_SUBTOTALS = f"""
WITH {ATTRIBUTED}, {REGIONS}
SELECT grouping(region, display_name, date)::INT AS subtotal, region, display_name, date,
    count(DISTINCT meterpoint_id) AS meterpoint_count, sum(consumption_delta) AS total_kwh
FROM attributed LEFT JOIN regions USING (meterpoint_id) GROUP BY CUBE (region, display_name, date) HAVING count(*) > 0
"""

PRODUCT_LOAD_PROFILE = f"""
WITH {ATTRIBUTED}
SELECT display_name, isodow(p.date) > 5 AS weekend, slot, count(*) AS readings,
    avg(p.consumption_delta) AS avg_kwh, max(p.consumption_delta) AS max_kwh
FROM plausible p JOIN attributed USING (meterpoint_id, interval_start) GROUP BY ALL
"""

REGION_DAILY_PEAK = f"""
WITH {READINGS}, {REGIONS},
demand AS (
    SELECT region, date, interval_start, round(sum(consumption_delta), 3) AS kwh, count(*) AS meters
    FROM plausible LEFT JOIN regions USING (meterpoint_id) GROUP BY ALL
)
SELECT region, date, first(interval_start ORDER BY kwh DESC, interval_start) AS peak_interval, max(kwh) AS peak_kwh,
    first(meters ORDER BY kwh DESC, interval_start) AS meters_at_peak, avg(kwh) AS mean_kwh,
    avg(kwh) / nullif(max(kwh), 0) AS load_factor
FROM demand GROUP BY ALL
"""

TOP_CONSUMERS = f"""
WITH {READINGS}, {REGIONS},
weeks AS (
    SELECT region, date_trunc('week', date)::DATE AS week_start, meterpoint_id,
        round(sum(consumption_delta), 3) AS total_kwh, max(consumption_delta) AS peak_kwh
    FROM plausible LEFT JOIN regions USING (meterpoint_id) GROUP BY ALL
)
SELECT region, week_start,
    (row_number() OVER (PARTITION BY region, week_start ORDER BY total_kwh DESC, meterpoint_id))::INT AS place,
    meterpoint_id, total_kwh, peak_kwh
FROM weeks QUALIFY place <= 10
"""

ROLLING_WEEKLY_CONSUMPTION = f"""
WITH {READINGS}, days AS (SELECT meterpoint_id, date, sum(consumption_delta) AS kwh FROM plausible GROUP BY ALL)
SELECT meterpoint_id, d.date, d.kwh AS day_kwh,
    sum(e.kwh) FILTER (d.date - e.date BETWEEN 0 AND 6) AS week_kwh,
    count(*) FILTER (d.date - e.date BETWEEN 0 AND 6) AS week_days,
    sum(e.kwh) FILTER (d.date - e.date BETWEEN 7 AND 13) AS previous_week_kwh
FROM days d JOIN days e USING (meterpoint_id) GROUP BY ALL
"""

STANDBY_LOAD = f"""
WITH {READINGS},
days AS (
    SELECT meterpoint_id, count(*) AS readings, min(consumption_delta) AS lowest, sum(consumption_delta) AS kwh
    FROM plausible GROUP BY meterpoint_id, date HAVING count(*) >= 40
)
SELECT meterpoint_id, count(*) AS days, 2 * median(lowest) AS standby_kw,
    sum(least(standby * readings, kwh)) / nullif(sum(kwh), 0) AS standby_share
FROM (SELECT *, median(lowest) OVER (PARTITION BY meterpoint_id) AS standby FROM days) GROUP BY meterpoint_id
"""

WEATHER_CORRECTED_CONSUMPTION = f"""
WITH {READINGS}, {REGIONS},
cold AS (
    SELECT region, {parse_date_sql("weather_date")} AS date, greatest(0, 15.5 - avg(temperature_c)) AS x
    FROM region_weather WHERE temperature_c BETWEEN -50 AND 50 GROUP BY ALL
),
used AS (SELECT meterpoint_id, date, 48 * avg(consumption_delta) AS y FROM plausible GROUP BY ALL HAVING count() >= 40),
days AS (
    FROM used JOIN regions USING (meterpoint_id)
    JOIN (SELECT *, avg(x) OVER (PARTITION BY region, month(date), day(date)) AS normal FROM cold) USING (region, date)
),
varied AS (FROM days WINDOW own AS (PARTITION BY meterpoint_id) QUALIFY max(x) OVER own - min(x) OVER own >= 0.001),
lines AS (
    SELECT meterpoint_id, avg(y) AS base, 0 AS slope FROM days GROUP BY 1
    UNION SELECT meterpoint_id, 0, sum(x * y) / sum(x * x) FROM varied GROUP BY 1
    UNION SELECT meterpoint_id, regr_intercept(y, x), regr_slope(y, x) FROM varied GROUP BY 1
)
SELECT meterpoint_id, count(*) AS days, sum(y) AS observed_kwh, base AS daily_base_kwh, slope AS kwh_per_degree_day,
    slope * sum(x) AS heating_kwh, observed_kwh - heating_kwh + slope * sum(normal) AS corrected_kwh
FROM days JOIN lines USING (meterpoint_id) WHERE base >= 0 AND slope >= 0 GROUP BY meterpoint_id, base, slope
QUALIFY row_number() OVER (PARTITION BY meterpoint_id ORDER BY sum((y - base - slope * x) ** 2)) = 1
"""
