"""Edge-case tests for the quality, ledger and daily reports, using synthetic data and hand-computed results."""

from datetime import date

import pytest

from tests.support import at, make_raw_rows, rows, make_reading_series, write_tables
from wattmill.plans import agreements, consumption, ledger, quality
from wattmill.plans.series import estimated_daily_consumption

DAY = date(2021, 1, 1)
T0 = "2021-01-01 00:00:00"
T1 = "2021-01-01 00:30:00"
T2 = "2021-01-01 01:00:00"


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given input tables and collects its rows."""
    return lambda job, options=(), **tables: rows(
        job(spark, write_tables(tmp_path, **tables), **dict(options))
    )


def make_agreement_tables(*terms):
    """Build the reference tables for agreements given as (start, end, meter) tuples."""
    return {
        "agreement": [
            (agreement_id, *term, "P", "A") for agreement_id, term in enumerate(terms)
        ],
        "product": [(1, "P", "Fixed", 0)],
        "meterpoint": [(meter, None) for meter in sorted({term[2] for term in terms})],
    }


def test_restatements_begin_exactly_36_hours_after_midnight(result):
    on_time_rows = make_raw_rows(
        [(T0, 1.0, "a"), (T1, 2.0, "a"), (T2, None, "a")],
        "1.json",
        "2021-01-02 11:59:59.999999",
    )
    late_rows = make_raw_rows(
        [(T0, 1.0, "a"), (T1, None, "a"), (T2, None, "a"), (T0, 8.0, "b")],
        "2.json",
        "2021-01-02 12:00",
    )
    assert result(
        quality.late_data_restatements, raw_readings=on_time_rows + late_rows
    ) == [(DAY, 3, 4, 1, 3.0, 9.0)]


def test_restatements_count_aligned_and_unaligned_readings(result):
    ts1, ts2, ts3 = (f"2021-01-01 00:00:0{second}" for second in (1, 2, 3))
    on_time_rows = make_raw_rows(
        [(T0, 1.0, "a"), (ts1, 9.0, "a"), (ts1, 2.0, "a"), (ts2, None, "a")],
        "1.json",
        "2021-01-02",
    )
    late_rows = make_raw_rows(
        [(ts1, 4.0, "a"), (ts2, None, "a"), (ts3, 8.0, "a")], "2.json", "2021-01-03"
    )
    assert result(
        quality.late_data_restatements, raw_readings=on_time_rows + late_rows * 2
    ) == [(DAY, 3, 4, 1, 3.0, 13.0)]


def test_quality_counts_overlap_and_duplicates_count_on_their_received_date(result):
    entries = [
        (T0, 50.0, "a"),
        (" 2021-01-01T00:00:00", 50.001, "a"),
        ("2021-01-01 00:00:01", -0.1, None),
    ]
    first_file_rows = make_raw_rows(
        [*entries, (None, None, "a")], "1.json", "2021-01-01 23:59:59"
    )
    second_file_rows = make_raw_rows(
        [(T0, 0.0, "a"), (T0, 0.0, "A")], "2.json", "2021-01-02"
    )
    assert result(
        quality.reading_quality_report,
        raw_readings=first_file_rows + second_file_rows * 2,
    ) == [
        (DAY, 4, 1, 1, 1, 1, 1, 2, 1),
        (date(2021, 1, 2), 4, 1, 0, 0, 0, 0, 0, 3),
    ]


def test_conflicts_treat_null_as_distinct_and_negative_zero_as_zero(result):
    first_file_rows = make_raw_rows(
        [(T0, 3.0, "a"), (T0, 1.0, "a"), (T1, 0.0, "a")], "1.json"
    )
    raw_rows = first_file_rows * 2 + make_raw_rows(
        [(T0, None, "a"), (T1, -0.0, "a")], "2.json"
    )
    assert result(quality.duplicate_conflicts, raw_readings=raw_rows) == [
        ("a", at(T0), 3, 2, 3, 1.0, 3.0, None, "2.json")
    ]


def test_conflict_rules_apply_to_unaligned_readings(result):
    ts1 = "2021-01-01 00:00:01"
    ts2 = "2021-01-01 00:29:59"
    first_file_rows = make_raw_rows(
        [(ts1, 3.0, "a"), (ts1, 1.0, "a"), (ts2, 0.0, "a"), (T0, 7.0, "a")], "1.json"
    )
    raw_rows = first_file_rows * 2 + make_raw_rows(
        [(ts1, 5.0, "a"), (ts1, None, "a"), (ts2, -0.0, "a")], "2.json"
    )
    assert result(quality.duplicate_conflicts, raw_readings=raw_rows) == [
        ("a", at(ts1), 4, 2, 4, 1.0, 5.0, None, "2.json")
    ]


def test_file_lineage_classifies_every_row_as_invalid_superseded_or_kept(result):
    newer_rows = make_raw_rows(
        [
            (T0, 1.0, "a"),
            (T0, 2.0, "a"),
            (T2, None, "a"),
            ("noon", 4.0, "b"),
            (T1, 5.0, None),
        ],
        "2.json",
    )
    assert result(
        quality.file_lineage,
        raw_readings=newer_rows * 2 + make_raw_rows([(T0, 9.0, "a")], "1.json"),
    ) == [
        ("1.json", 1, 0, 1, 0, None, 1, None, None),
        ("2.json", 5, 2, 1, 2, 2.0, 2, at(T0), at(T2)),
    ]


def test_ledger_audit_reports_first_matching_finding_per_file(result):
    raw_rows = [
        row
        for file_name in ("missed", "fine", "twice")
        for row in make_raw_rows([(T0, 1.0, "a")] * 2, file_name) * 2
    ]
    log_entries = [
        ("fine", T0),
        ("twice", T1),
        ("twice", T0),
        ("MISSED", T2),
        ("MISSED", T2),
    ]
    pending_files = [("waiting", at(T0), None)]
    assert result(
        ledger.ledger_audit,
        raw_readings=raw_rows,
        raw_ingestion_log=log_entries,
        reading_files=pending_files,
    ) == [
        ("MISSED", "no_such_file", 2, 0, T2, T2),
        ("missed", "not_logged", 0, 2, None, None),
        ("twice", "logged_again", 2, 2, T0, T1),
    ]


def test_agreement_validation_reports_every_issue(result):
    terms = [
        ("2020-02-29", None, "a", "P", "A"),
        ("2020-02-29", None, "a", "P", "A"),
        ("2021-02-29", "", "A", "p", "A"),
        ("2021-01-01", "2021-01-01", "b", "Q", "A"),
        (None, "2021-01-01", None, "P", None),
    ]
    expected_issues = [
        [],
        ["double_entry"],
        ["bad_end", "bad_start", "unknown_meter", "unknown_product"],
        ["ambiguous_meter", "ambiguous_product", "empty_range"],
        ["null_account", "null_start", "unknown_meter"],
    ]
    assert result(
        agreements.agreement_validation,
        agreement=[(agreement_id, *term) for agreement_id, term in enumerate(terms)],
        product=[(1, "P", "Fixed", 0), (2, "Q", "Flex", 1), (3, "Q", "Flex", 1)],
        meterpoint=[("a", None), ("b", None), ("b", None)],
    ) == [
        (agreement_id, issue)
        for agreement_id, issues in enumerate(expected_issues)
        for issue in issues
    ]


def test_completeness_counts_aligned_non_null_readings_on_strictly_active_days(result):
    entries = [
        *make_reading_series("a", T0, [-1.0] * 48 + [1.0, None]),
        ("2021-01-02 05:00:01", 1.0, "a"),
    ]
    reference_tables = make_agreement_tables(
        ("2020-01-01", None, "a"),
        ("2020-06-01", None, "a"),
        ("2021-01-01", "2021-01-03", "b"),
    )
    period = {"first_day": DAY, "last_day": date(2021, 1, 3)}
    assert result(
        quality.daily_completeness,
        period,
        raw_readings=make_raw_rows(entries),
        **reference_tables,
    ) == [
        ("a", DAY, 48, "complete"),
        ("a", date(2021, 1, 2), 1, "partial"),
        ("a", date(2021, 1, 3), 0, "missing"),
        ("b", date(2021, 1, 2), 0, "missing"),
    ]


def test_silent_meters_counts_null_readings_as_activity_and_ignores_future_readings(
    result,
):
    entries = [
        ("2021-01-03 23:59:59", 1.0, "a"),
        ("2021-01-04 00:00:00", None, "b"),
        ("2021-01-11 00:00:00", 1.0, "c"),
    ]
    reference_tables = make_agreement_tables(
        *[("2020-01-01", None, meter) for meter in "abc"],
        ("2020-01-01", "2021-01-10", "d"),
    )
    silent_meters = result(
        quality.silent_meters, raw_readings=make_raw_rows(entries), **reference_tables
    )
    assert silent_meters == [("a", at("2021-01-03 23:59:59"), 7), ("c", None, None)]


def test_daily_peak_breaks_rounded_ties_by_earliest_interval(result):
    entries = (
        make_reading_series("a", T0, [1.0, 4.0004, 1.0, 51.0])
        + make_reading_series("b", T0, [3.0])
        + make_reading_series("unlisted", T0, [0.0])
    )
    meterpoints = [("a", "North"), ("b", "South"), ("b", "North"), ("b", None)]
    assert result(
        consumption.region_daily_peak,
        raw_readings=make_raw_rows(entries),
        meterpoint=meterpoints,
    ) == [
        (None, DAY, at(T0), 0.0, 1, 0.0, None),
        ("North", DAY, at(T0), 4.0, 2, 3.0, 0.75),
    ]


def test_rolling_weekly_window_uses_calendar_days(result):
    entries = [
        (f"2021-01-{day:02} 00:00:00", kwh, "a")
        for day, kwh in ((1, 1), (7, 2), (8, 4), (14, 8), (15, 16))
    ]
    weekly_totals = result(
        consumption.rolling_weekly_consumption, raw_readings=make_raw_rows(entries)
    )
    assert [row[2:] for row in weekly_totals] == [
        (1, 1, 1, None),
        (2, 3, 2, None),
        (4, 6, 2, 1),
        (8, 12, 2, 3),
        (16, 24, 2, 6),
    ]


def test_estimates_use_same_weekday_within_period(result):
    entries = make_reading_series("a", "2020-11-30", [9.0] * 3) + make_reading_series(
        "a", "2020-12-07", [1.0, 2.0]
    )
    entries += [(" 2020-12-21T00:00:00", 3.0, "a")]
    daily_estimates = result(
        estimated_daily_consumption, raw_readings=make_raw_rows(entries)
    )
    assert [row[2:] for row in daily_estimates[::7]] == [
        (2, 0, 46, 3.0, 0.0),
        (0, 2, 46, 0.0, 4.0),
        (1, 1, 46, 3.0, 2.0),
    ]
    assert len(daily_estimates) == 15 and daily_estimates[1] == (
        "a",
        date(2020, 12, 8),
        0,
        0,
        48,
        0.0,
        0.0,
    )
