"""Tests for the portfolio, billing and repair jobs on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest

from tests.support import at, make_raw_rows, rows, make_reading_series, write_tables
from wattmill.plans import billing, consumption, portfolio, quality


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables. Agreements are (start, end, meter, product), with IDs from 1."""

    def write_inputs(agreements=(), readings=(), raw_rows=()):
        return write_tables(
            tmp_path,
            raw_readings=[*make_raw_rows(readings), *raw_rows],
            agreement=[
                (agreement_id, *fields, "A")
                for agreement_id, fields in enumerate(agreements, 1)
            ],
            product=[(1, "P", "Fixed", 0), (2, "Q", "Flex", 1)],
            meterpoint=[(meter, "North") for meter in "abcd"],
        )

    return write_inputs


def test_agreement_resumes_after_overlapping_agreement_ends(spark, tables):
    agreements = [
        ("2020-02-01", None, "a", "P"),
        ("2020-05-01", "2020-06-01", "a", "Q"),
        ("2020-01-01", "2020-03-01", "a", "Q"),
    ]
    assert [
        row[1:4]
        for row in rows(portfolio.meter_tariff_history(spark, tables(agreements)))
    ] == [
        (date(2020, 1, 1), date(2020, 2, 1), 3),
        (date(2020, 2, 1), date(2020, 5, 1), 1),
        (date(2020, 5, 1), date(2020, 6, 1), 2),
        (date(2020, 6, 1), None, 1),
    ]


def test_portfolio_movements_reconcile_opening_and_closing_counts(spark, tables):
    agreements = [
        ("2020-01-01", None, "a", "P"),
        ("2020-01-01", "2021-01-01", "b", "P"),
        ("2021-01-01", None, "b", "Q"),
        ("2020-01-01", "2020-12-15", "c", "P"),
        ("2020-12-02", None, "d", "Q"),
    ]
    assert rows(portfolio.portfolio_movements(spark, tables(agreements))) == [
        ("Fixed", 3, 0, 0, 1, 1, 1),
        ("Flex", 0, 1, 1, 0, 0, 2),
    ]


def test_retention_censors_active_agreements_at_current_age(spark, tables):
    agreements = [
        ("2020-01-01", "2020-01-03", "a", "P"),
        ("2021-01-05", "2021-12-31", "b", "P"),
        ("2020-01-01", "2020-01-11", "c", "P"),
        ("2020-01-01", None, "d", "P"),
    ]
    assert rows(portfolio.agreement_retention(spark, tables(agreements))) == [
        ("Fixed", 2, 4, 1, pytest.approx(3 / 4)),
        ("Fixed", 10, 2, 1, pytest.approx(3 / 8)),
    ]


def test_tariff_switch_impact_excludes_increase_common_to_all_meters(spark, tables):
    agreements = [
        ("2020-01-01", "2021-01-02", "a", "P"),
        ("2021-01-02", None, "a", "Q"),
    ]
    readings = make_reading_series(
        "a", "2021-01-01", [1.0] * 48 + [2.0] * 44
    ) + make_reading_series("b", "2021-01-01", [0.5] * 48 + [1.0] * 48)
    assert rows(
        portfolio.tariff_switch_impact(spark, tables(agreements, readings))
    ) == [("a", date(2021, 1, 2), "Fixed", "Flex", 1, 1, 48.0, 96.0, 0.0)]


def test_peak_hours_apply_only_on_weekdays(spark, tables):
    friday_and_saturday = tables(
        [("2020-01-01", None, "a", "P")],
        make_reading_series("a", "2021-01-01", [1.0] * 96),
    )
    assert rows(billing.time_of_use_consumption(spark, friday_and_saturday)) == [
        ("A", date(2021, 1, 1), 96, 28.0, 62.0, 6.0)
    ]
    with pytest.raises(ValueError, match="night"):
        billing.time_of_use_consumption(spark, friday_and_saturday, night_until=17)


def test_gap_between_agreements_is_unbilled(spark, tables):
    agreements = [
        ("2020-01-01", "2021-01-02", "a", "P"),
        ("2021-01-04", None, "a", "P"),
    ]
    unbilled_df = billing.unbilled_periods(
        spark,
        tables(agreements, make_reading_series("a", "2021-01-01", [0.5] * 48 * 5)),
    )
    assert rows(unbilled_df) == [("a", date(2021, 1, 2), date(2021, 1, 3), 96, 48.0)]


def test_selects_at_most_one_system_peak_per_day(spark, tables):
    readings = make_reading_series(
        "a", "2021-01-01 23:00", [4.0, 5.0, 2.0]
    ) + make_reading_series("b", "2021-01-01 23:00", [2.0, 0.5, ..., 1.0])
    assert rows(
        billing.coincident_peak_demand(spark, tables(readings=readings), peaks=2)
    ) == [
        ("a", 2, 6.0, 10.0, 0.6),
        ("b", 1, 4.0, 4.0, 1.0),
    ]


def test_outage_does_not_lower_standby_load(spark, tables):
    normal_day = [0.1] * 24 + [0.3] * 24
    outage_day = [0.0] * 24 + [0.4] * 24
    readings = make_reading_series(
        "a", "2021-01-01", normal_day + outage_day + normal_day + [0.0]
    )
    assert rows(consumption.standby_load(spark, tables(readings=readings))) == [
        ("a", 3, 0.2, pytest.approx(0.5))
    ]


def test_duplicate_files_must_match_at_every_row_and_column(spark, tables):
    readings = [*make_reading_series("a", "2021-01-01", [1.0] * 100), ("a", None, None)]
    raw_rows = [
        *make_raw_rows(readings, "first.json", "2021-01-04"),
        *make_raw_rows(readings, "copy.json", "2021-01-05") * 2,
        *make_raw_rows(readings[:-1], "shorter.json"),
        *make_raw_rows(readings[::-1], "reversed.json"),
        *make_raw_rows([*readings[:-1], (None, None, "a")], "moved cell.json"),
    ]
    assert rows(quality.resent_files(spark, tables(raw_rows=raw_rows))) == [
        ("copy.json", at("2021-01-05"), 101, "first.json", at("2021-01-04"))
    ]


def test_meter_id_repair_recovers_only_missing_timestamps(spark, tables):
    readings = [
        *make_reading_series("a", "2021-01-01", [1.0]),
        *make_reading_series(" A", "2021-01-01", [1.0, 2.0, 3.0]),
        *make_reading_series("z", "2021-01-01", [1.0]),
    ]
    assert rows(quality.meter_id_repairs(spark, tables(readings=readings))) == [
        (" A", "a", 3, 2)
    ]
