"""The named subqueries that the SQL statements of the jobs share (DuckDB dialect).

The statements are written for plainness, not for speed, and on purpose not the way the jobs work.
"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _strict_cast_sql(text: str, pattern: str, kind: str) -> str:
    spelled_right = (
        f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {spelled_right} THEN try_cast({text} AS {kind}) END"


def _with_parsed_time_sql(rows: str) -> str:
    time = _strict_cast_sql(
        "trim(interval_start, ' ')", f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}", "TIMESTAMP"
    )
    return f"SELECT * REPLACE ({time} AS interval_start), {rows}.interval_start AS time_text FROM {rows}"


def latest_readings_sql(rows: str, condition: str = "true") -> str:
    """The readings among those parsed `rows` that meet the condition."""
    return f"""
    SELECT *, interval_start::DATE AS date FROM {rows}
    WHERE meterpoint_id IS NOT NULL AND interval_start IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY meterpoint_id, interval_start ORDER BY source_file DESC, row_pos DESC) = 1
    """


def active_on_sql(day: str) -> str:
    return f"agreement_valid_from < {day} AND (agreement_valid_to IS NULL OR agreement_valid_to > {day})"


def parse_date_sql(text: str) -> str:
    return _strict_cast_sql(text, _DATE_PATTERN, "DATE")


def supplied_days_sql(first_day: str, last_day: str) -> str:
    """Each meter's days in a period with the staged agreement in force."""
    return f"""
    SELECT meterpoint_id, day::DATE AS date, product_id, account_id
    FROM staged JOIN generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) t(day)
        ON agreement_valid_from <= day AND day < coalesce(agreement_valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY meterpoint_id, day ORDER BY agreement_valid_from DESC, agreement_id DESC
    ) = 1
    """


def product_days(pairs: str) -> str:
    return f"""
    SELECT display_name, date, count(DISTINCT meterpoint_id) AS meterpoint_count, sum(consumption_delta) AS total_kwh
    FROM {pairs} GROUP BY ALL
    """


READINGS = f"""
parsed AS ({_with_parsed_time_sql("raw_readings")}),
valid AS (SELECT * FROM parsed WHERE meterpoint_id IS NOT NULL AND interval_start IS NOT NULL),
readings AS ({latest_readings_sql("parsed")}),
on_grid AS (
    SELECT *, (hour(interval_start) * 2 + minute(interval_start) // 30)::INT AS slot
    FROM readings WHERE minute(interval_start) IN (0, 30) AND second(interval_start) = 0
),
plausible AS (SELECT * FROM on_grid WHERE consumption_delta BETWEEN 0 AND 50)
"""

FILES = f"""
documents AS (
    SELECT file_name, modified_at, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document
    FROM reading_files WHERE file_name LIKE '%.json'
),
envelopes AS (SELECT *, document ->> '$.columns[*]' AS names, document -> '$.data[*]' AS entries FROM documents),
verdicts AS (
    SELECT *, CASE
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document, '$.columns') IS DISTINCT FROM 'ARRAY'
            OR json_type(document, '$.data') IS DISTINCT FROM 'ARRAY'
            OR len([1 FOR e IN entries IF json_type(e) = 'ARRAY' AND json_array_length(e) = len(names)]) < len(entries)
            THEN 'bad_shape'
        WHEN len([1 FOR n IN names IF n = 'interval_start']) <> 1
            OR len([1 FOR n IN names IF n = 'consumption_delta']) <> 1
            OR len([1 FOR n IN names IF n = 'meterpoint_id']) <> 1
            THEN 'bad_header'
    END AS reason
    FROM envelopes
),
file_cells AS (
    SELECT file_name, modified_at, names, unnest(entries) ->> '$[*]' AS cells, unnest(range(len(entries))) AS row_pos
    FROM verdicts WHERE reason IS NULL
),
file_rows AS (
    SELECT file_name AS source_file, row_pos::INT AS row_pos,
        cells[list_position(names, 'interval_start')] AS interval_start,
        [v FOR v IN [try_cast(cells[list_position(names, 'consumption_delta')] AS DOUBLE)] IF isfinite(v)][1]
            AS consumption_delta,
        cells[list_position(names, 'meterpoint_id')] AS meterpoint_id, modified_at AS received_at
    FROM file_cells
),
parsed_file_rows AS ({_with_parsed_time_sql("file_rows")}),
file_readings AS ({latest_readings_sql("parsed_file_rows")})
"""

AGREEMENTS = f"""
checked_agreements AS (
    SELECT *, {_strict_cast_sql("agreement_valid_from", _DATE_PATTERN, "DATE")} AS starts,
        {_strict_cast_sql("agreement_valid_to", _DATE_PATTERN, "DATE")} AS ends
    FROM agreement
),
dated AS (
    SELECT agreement_id, starts AS agreement_valid_from, ends AS agreement_valid_to,
        meterpoint_id, product_id, account_id
    FROM checked_agreements a
    WHERE (a.agreement_valid_from IS NULL) = (starts IS NULL) AND (a.agreement_valid_to IS NULL) = (ends IS NULL)
),
covering AS (
    SELECT *, agreement_valid_from AS starts, coalesce(agreement_valid_to, DATE 'infinity') AS ends
    FROM dated WHERE meterpoint_id IS NOT NULL AND starts < ends
),
staged AS (SELECT * FROM dated JOIN product USING (product_id) JOIN meterpoint USING (meterpoint_id))
"""

REGIONS = "regions AS (SELECT meterpoint_id, min(region) AS region FROM meterpoint GROUP BY ALL)"

ATTRIBUTED = f"""
{READINGS}, {AGREEMENTS},
in_force AS (
    SELECT r.*, agreement_id, product_id, account_id, display_name, is_variable
    FROM readings r LEFT JOIN staged s
        ON r.meterpoint_id = s.meterpoint_id AND agreement_valid_from <= date
        AND date < coalesce(agreement_valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY r.meterpoint_id, interval_start ORDER BY agreement_valid_from DESC, agreement_id DESC, id DESC
    ) = 1
),
attributed AS (SELECT * FROM in_force WHERE agreement_id IS NOT NULL)
"""

FILE_STATUS = f"""
file_status AS (
    SELECT file_name, count(logged_at) > 0 AS processed, count(logged_at) AS entries,
        max({_strict_cast_sql("logged_at", f"{_DATE_PATTERN} {_TIME_PATTERN}([.][0-9]+)?", "TIMESTAMP")}) AS last_logged_at,
        CASE WHEN entries = 0 THEN 'new' WHEN last_logged_at >= modified_at THEN 'done' ELSE 'changed' END AS status
    FROM reading_files LEFT JOIN raw_ingestion_log USING (file_name) GROUP BY file_name, modified_at
)
"""
