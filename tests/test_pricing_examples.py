"""Tests for billing, quotes, settlement and weather correction on synthetic cases small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import at, make_raw_rows, rows, make_reading_series, write_tables
from wattmill.plans import billing, consumption

PRODUCTS = [(1, "P", "Fixed", 0), (2, "Q", "Flex", 1)]
METERPOINTS = [(meter, "North") for meter in "abcd"]


def test_bill_applies_time_of_use_rates_and_daily_standing_charge(spark, tmp_path):
    # 2021-01-01 is a Friday.
    kwh_by_time = {
        "01 06:59:59": 1.0,
        "01 07:00:00": 2.0,
        "01 16:00:00": 60.0,
        "02 16:00:00": -4.0,
        "03 12:00:00": 8.0,
    }
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(
            [(f"2021-01-{time}", kwh, "a") for time, kwh in kwh_by_time.items()]
        ),
        agreement=[(1, "2020-12-31", "2021-01-04", "a", "P", None)],
        product=PRODUCTS,
        meterpoint=METERPOINTS,
        tariff_rate=[
            (9, "P", "2020-01-01", "2021-01-03", 1.0, 10.0, 100.0, 20.0),
            (1, "P", "2021-01-02", "2021-01-03", 0.0, 0.0, 0.0, 0.0),
            (2, "P", "2021-01-02", "2021-01-03", 5.0, 5.0, 5.0, 30.0),
            (3, "P", "2021-01-03", "TBC", 1.0, 1.0, 1.0, 1.0),
            (4, "P", "2021-01-03", None, 1.0, None, 1.0, 1.0),
        ],
    )
    assert rows(billing.account_monthly_bill(spark, tables)) == [
        (None, date(2020, 12, 1), 1, 0, 0, 0, 0, 0, 20, 20),
        (None, date(2021, 1, 1), 3, 1, 1, 6, 60, 1 + 20 + 6000 - 20, 50, 6051),
    ]


def test_cheapest_offer_depends_on_time_of_use(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(
            make_reading_series("a", "2021-01-01 23:30", [1.0, 10.0, 51.0])
            + make_reading_series("b", "2021-01-01", [0.0])
        ),
        agreement=[(1, "2021-01-11", None, "a", "P", "A")],
        product=PRODUCTS,
        meterpoint=METERPOINTS,
        tariff_rate=[
            (1, "P", "2020-01-01", None, 10.0, 10.0, 10.0, 5.0),
            (2, "Q", "2021-01-11", None, 2.0, 30.0, 30.0, 5.0),
            (3, "not on sale", "2020-01-01", None, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    offers = rows(billing.cheapest_tariff_offer(spark, tables))
    assert offers == [
        ("a", "Q", 60.0, "P", 120.0, 60.0),
        ("b", "P", 5.0, None, None, None),
    ]


def test_settlement_estimates_missing_readings_from_profile_and_meter_scale(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(
            make_reading_series("a", "2021-01-01", [3.0, 99.0])
            + make_reading_series("unsold", "2021-01-01", [1.0, 4.0])
        ),
        agreement=[
            (agreement_id, "2021-01-01", "2021-01-02", meter, "P", "A")
            for agreement_id, meter in enumerate("ab")
        ],
        product=PRODUCTS,
        meterpoint=METERPOINTS,
    )
    volumes = rows(billing.region_settlement_volumes(spark, tables))
    assert len(volumes) == 48 and volumes[0][:2] == ("North", at("2021-01-01"))
    assert [row[2:] for row in volumes[:3]] == [
        (2, 1, 3, 2, 5),
        (2, 2, 0, 1.5 * 4 + 4, 10),
        (2, 2, 0, 0, 0),
    ]


def test_degree_day_regression_has_non_negative_coefficients(spark, tmp_path):
    slot_kwh_by_meter = {"a": (1.0, 1.5), "b": (1.5, 1.0), "c": (0.0, 2.5)}
    values = {
        meter: [mild_kwh] * 40 + [cold_kwh] * 48
        for meter, (mild_kwh, cold_kwh) in slot_kwh_by_meter.items()
    }
    readings = [
        reading
        for meter in values
        for reading in make_reading_series(meter, "2021-01-01 04:00", values[meter])
    ]
    temperatures = [
        ("2021-01-01", 10),
        ("2021-01-01", 11),
        ("2021-01-02", 5.5),
        ("2021-01-02", 99.9),
        ("2020-01-02", 20),
    ]
    weather_rows = [
        (report_id, "North", *report) for report_id, report in enumerate(temperatures)
    ]
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(readings),
        meterpoint=METERPOINTS,
        region_weather=weather_rows,
    )
    # The two days have 5 and 10 heating degree days; the seasonal normal is 5 for both.
    expected = [
        (2, 120, 24, 4.8, 72, 96),
        (2, 120, 60, 0, 0, 120),
        (2, 120, 0, 9.6, 144, 72),
    ]
    actual = rows(consumption.weather_corrected_consumption(spark, tables))
    assert [row[1:] for row in actual] == [pytest.approx(row) for row in expected]


def test_time_of_use_bands_sum_to_monthly_consumption(spark, awkward_tables):
    band_rows = rows(billing.time_of_use_consumption(spark, awkward_tables))
    monthly_df = consumption.account_monthly_consumption(spark, awkward_tables)
    totals = {
        row[:2]: row[2] or 0
        for row in rows(monthly_df.select("account_id", "month_start", "total_kwh"))
    }
    assert {row[:2]: sum(row[3:]) for row in band_rows} == pytest.approx(
        totals, rel=1e-12, abs=1e-9
    )


def test_standby_load_does_not_exceed_total_consumption(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(
            make_reading_series("a", "2021-01-01", [0.5] * 96 + [0.0] * 48)
        ),
    )
    assert rows(consumption.standby_load(spark, tables)) == [("a", 3, 1.0, 1.0)]
