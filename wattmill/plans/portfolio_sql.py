"""DuckDB reference queries for the portfolio jobs."""

from wattmill.plans.common_sql import AGREEMENTS, READINGS


def _in_force_on_sql(meter_days_sql: str) -> str:
    """Return SQL that left joins each (meter, `day`) row to the agreement in force, with nulls if there is none."""
    return f"""
    SELECT d.*, agreement_id, product_id, account_id, display_name, is_variable
    FROM ({meter_days_sql}) d LEFT JOIN staged s
        ON d.meterpoint_id = s.meterpoint_id AND agreement_valid_from <= day
        AND day < coalesce(agreement_valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY d.meterpoint_id, day ORDER BY agreement_valid_from DESC, agreement_id DESC, id DESC
    ) = 1
    """


def _supplied_on_sql(day: str) -> str:
    meter_days_sql = f"SELECT DISTINCT meterpoint_id, DATE '{day}' AS day FROM staged"
    return f"SELECT * FROM ({_in_force_on_sql(meter_days_sql)}) WHERE agreement_id IS NOT NULL"


_AGREEMENT_BOUNDARIES = """
SELECT DISTINCT * FROM (SELECT meterpoint_id, unnest([agreement_valid_from, agreement_valid_to]) AS day FROM staged)
WHERE day IS NOT NULL
"""

_AGREEMENT_TRANSITIONS = f"""
handovers AS (
    SELECT *, lag(agreement_id) OVER by_day AS earlier_id, lag(display_name) OVER by_day AS earlier_name
    FROM ({_in_force_on_sql(_AGREEMENT_BOUNDARIES)})
    WINDOW by_day AS (PARTITION BY meterpoint_id ORDER BY day)
    QUALIFY agreement_id IS DISTINCT FROM earlier_id
)
"""

METER_TARIFF_HISTORY = f"""
WITH {AGREEMENTS}, {_AGREEMENT_TRANSITIONS}
SELECT meterpoint_id, day AS in_force_from, lead(day) OVER (PARTITION BY meterpoint_id ORDER BY day) AS in_force_to,
    agreement_id, product_id, account_id, display_name, is_variable
FROM handovers QUALIFY agreement_id IS NOT NULL
"""

PORTFOLIO_MOVEMENTS = f"""
WITH {AGREEMENTS},
meters AS (
    SELECT o.display_name AS old_name, c.display_name AS new_name, o.day IS NOT NULL AS had, c.day IS NOT NULL AS has,
        had AND has AND old_name IS DISTINCT FROM new_name AS switched
    FROM ({_supplied_on_sql("2020-12-01")}) o FULL JOIN ({_supplied_on_sql("2021-01-01")}) c USING (meterpoint_id)
),
sides AS (
    SELECT old_name AS display_name, true AS at_opening, * FROM meters WHERE had
    UNION ALL SELECT new_name, false, * FROM meters WHERE has
)
SELECT display_name, count(*) FILTER (at_opening) AS opening, count(*) FILTER (NOT had) AS gained,
    count(*) FILTER (switched AND NOT at_opening) AS switched_in,
    count(*) FILTER (switched AND at_opening) AS switched_out,
    count(*) FILTER (NOT has) AS lost, count(*) FILTER (NOT at_opening) AS closing
FROM sides GROUP BY display_name
"""

AGREEMENT_RETENTION = f"""
WITH {AGREEMENTS},
ages AS (
    SELECT DISTINCT agreement_id, display_name, (least(ends, DATE '2021-01-10') - starts)::INT AS age_days,
        ends <= DATE '2021-01-10' AS has_ended
    FROM staged JOIN covering USING (agreement_id) WHERE starts <= DATE '2021-01-10'
),
endings AS (SELECT display_name, age_days, count(*) AS ended FROM ages WHERE has_ended GROUP BY ALL),
risks AS (
    SELECT e.display_name, e.age_days, count(*) AS at_risk, ended
    FROM endings e JOIN ages a ON a.display_name IS NOT DISTINCT FROM e.display_name AND a.age_days >= e.age_days
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY display_name ORDER BY age_days) AS retained_share FROM risks
"""

TARIFF_SWITCH_IMPACT = f"""
WITH {READINGS}, {AGREEMENTS}, {_AGREEMENT_TRANSITIONS},
days AS (
    SELECT meterpoint_id, date, avg(consumption_delta) * 48 AS own_kwh, avg(own_kwh) OVER (PARTITION BY date) AS all_kwh
    FROM plausible GROUP BY meterpoint_id, date HAVING count(*) >= 40
),
sides AS (
    SELECT meterpoint_id, day AS switch_date, earlier_name AS from_name, display_name AS to_name,
        date >= day AS is_after, count(*) AS days, avg(own_kwh) AS own_kwh, avg(all_kwh) AS all_kwh
    FROM handovers JOIN days USING (meterpoint_id)
    WHERE agreement_id <> earlier_id AND earlier_name IS DISTINCT FROM display_name
        AND date BETWEEN day - 14 AND day + 13
    GROUP BY ALL
)
SELECT meterpoint_id, switch_date, b.from_name, b.to_name, b.days AS days_before, a.days AS days_after,
    b.own_kwh AS before_kwh, a.own_kwh AS after_kwh,
    a.own_kwh / nullif(b.own_kwh, 0) / nullif(a.all_kwh / nullif(b.all_kwh, 0), 0) - 1 AS adjusted_change
FROM sides b JOIN sides a USING (meterpoint_id, switch_date) WHERE a.is_after AND NOT b.is_after
"""
