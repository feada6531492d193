"""DuckDB reference queries for the time series jobs."""

from wattmill.plans.common_sql import READINGS

METER_DAY_PROFILES = f"""
WITH {READINGS},
slots AS (SELECT *, unnest(range(48)) AS slot FROM (SELECT DISTINCT meterpoint_id, date FROM on_grid))
SELECT meterpoint_id, date, list(consumption_delta ORDER BY slot) AS slot_kwh, count(consumption_delta) AS present,
    sum(consumption_delta) AS total_kwh
FROM slots LEFT JOIN on_grid USING (meterpoint_id, date, slot) GROUP BY ALL
"""

READING_GAPS = f"""
WITH {READINGS}
SELECT meterpoint_id,
    lag(interval_start) OVER (PARTITION BY meterpoint_id ORDER BY interval_start) + INTERVAL 30 MINUTE AS gap_start,
    interval_start - INTERVAL 30 MINUTE AS gap_end,
    date_diff('minute', gap_start, interval_start) // 30 AS missing_intervals
FROM on_grid WHERE consumption_delta IS NOT NULL QUALIFY missing_intervals > 0
"""

STUCK_METER_RUNS = f"""
WITH {READINGS},
numbered AS (
    SELECT *, interval_start - INTERVAL 30 MINUTE
        * row_number() OVER (PARTITION BY meterpoint_id, consumption_delta ORDER BY interval_start) AS run
    FROM on_grid WHERE consumption_delta IS NOT NULL
)
SELECT meterpoint_id, min(interval_start) AS run_start, max(interval_start) AS run_end, count(*) AS intervals,
    consumption_delta AS stuck_kwh
FROM numbered GROUP BY meterpoint_id, consumption_delta, run HAVING count(*) >= 12
"""

FILL_SHORT_GAPS = f"""
WITH {READINGS},
gaps AS (
    SELECT meterpoint_id, interval_start AS before, consumption_delta AS a, lead(consumption_delta) OVER series AS b,
        date_diff('minute', interval_start, lead(interval_start) OVER series) // 30 - 1 AS n
    FROM plausible WINDOW series AS (PARTITION BY meterpoint_id ORDER BY interval_start) QUALIFY n BETWEEN 1 AND 4
)
SELECT meterpoint_id, before + INTERVAL 30 MINUTE * i AS interval_start, a + (b - a) * i / (n + 1) AS estimated_kwh,
    n::INT AS gap_length
FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM gaps)
"""

ESTIMATED_DAILY_CONSUMPTION = f"""
WITH {READINGS},
kept AS (SELECT * FROM plausible WHERE date BETWEEN '2020-12-07' AND '2021-01-10'),
days AS (
    SELECT meterpoint_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM kept GROUP BY meterpoint_id
),
usual AS (SELECT meterpoint_id, isodow(date) AS weekday, slot, avg(consumption_delta) AS mean FROM kept GROUP BY ALL),
half_hours AS (
    SELECT meterpoint_id, date, consumption_delta AS actual, if(actual IS NULL, mean, NULL) AS estimate
    FROM (SELECT *, isodow(date) AS weekday, unnest(range(48)) AS slot FROM days)
    LEFT JOIN kept USING (meterpoint_id, date, slot) LEFT JOIN usual USING (meterpoint_id, weekday, slot)
)
SELECT meterpoint_id, date, count(actual) AS actual_intervals, count(estimate) AS estimated_intervals,
    48 - count(actual) - count(estimate) AS unfilled_intervals,
    coalesce(sum(actual), 0) AS actual_kwh, coalesce(sum(estimate), 0) AS estimated_kwh
FROM half_hours GROUP BY ALL
"""

CONSUMPTION_OUTLIERS = f"""
WITH {READINGS},
centred AS (
    SELECT *, median(consumption_delta) OVER (PARTITION BY meterpoint_id, slot) AS median_kwh
    FROM on_grid WHERE consumption_delta IS NOT NULL
)
SELECT meterpoint_id, interval_start, consumption_delta, median_kwh,
    median(abs(consumption_delta - median_kwh)) OVER alike AS mad_kwh,
    0.6745 * (consumption_delta - median_kwh) / nullif(mad_kwh, 0) AS score
FROM centred WINDOW alike AS (PARTITION BY meterpoint_id, slot) QUALIFY count(*) OVER alike >= 7 AND abs(score) > 3.5
"""

CLIPPED_METER_BASELINE = f"""
WITH RECURSIVE {READINGS},
passes(meterpoint_id, pass, kwh) AS (
    SELECT meterpoint_id, 0, consumption_delta FROM readings WHERE consumption_delta IS NOT NULL
    UNION ALL
    SELECT meterpoint_id, pass + 1, kwh FROM passes WHERE pass < 5 WINDOW meter AS (PARTITION BY meterpoint_id)
    QUALIFY min(kwh) OVER meter = max(kwh) OVER meter
        OR round(abs(kwh - avg(kwh) OVER meter) / stddev_pop(kwh) OVER meter, 11) <= 3
),
sizes AS (
    SELECT meterpoint_id, pass, count(*) AS n, avg(kwh) AS mean, stddev_pop(kwh) AS spread FROM passes GROUP BY ALL
)
SELECT meterpoint_id, max(n) AS readings, min(n) AS kept, (count(DISTINCT n) - 1)::INT AS rounds,
    arg_max(mean, pass) AS mean_kwh, arg_max(spread, pass) AS stddev_kwh
FROM sizes GROUP BY ALL
"""
