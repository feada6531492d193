"""Tests for the models against brute-force results, held-out readings and injected patterns."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    make_raw_rows,
    make_df,
    rows,
    make_reading_series,
    run_reference_sql,
    write_tables,
)
from wattmill.models import meter_forecast, neighbours, shapes
from wattmill.operators.readings import build_plausible_profiles
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.plans import models
from wattmill.plans.common_sql import READINGS, REGIONS
from wattmill.schemas import DOUBLE_ARRAY, STRING, schema
from wattmill.sinks.lake import Lake

EVENING_PEAK = 0.15 + np.exp(-(((np.arange(48) - 37) / 4) ** 2))


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_exact_shapes(tables):
    query = f"""
    WITH {READINGS}, means AS (SELECT meterpoint_id, slot, avg(consumption_delta) AS kwh FROM plausible GROUP BY ALL)
    SELECT meterpoint_id, list(kwh ORDER BY slot) FROM means GROUP BY ALL HAVING count(*) = 48 AND sum(kwh) > 0
    """
    return {
        meter: np.array(means) / sum(means)
        for meter, means in rows(run_reference_sql(query, tables))
    }


def make_shapes_df(spark, shapes_by_meter):
    shape_rows = [(meter, list(shape)) for meter, shape in shapes_by_meter.items()]
    return make_df(spark, schema(meterpoint_id=STRING, shape=DOUBLE_ARRAY), shape_rows)


def compute_recall(neighbours_df, shapes_by_meter):
    """Validate the distances, ranks and counts of a nearest-neighbour search, and return its recall."""
    neighbours_by_meter = defaultdict(list)
    for meter, neighbour, rank, distance in rows(neighbours_df):
        assert distance == pytest.approx(
            np.linalg.norm(shapes_by_meter[meter] - shapes_by_meter[neighbour]),
            abs=1e-12,
        )
        neighbours_by_meter[meter].append((distance, neighbour, rank))
    k = min(5, len(shapes_by_meter) - 1)
    all_shapes = np.array(list(shapes_by_meter.values()))
    hits = []
    for meter, shape in shapes_by_meter.items():
        assert [rank for _, _, rank in sorted(neighbours_by_meter[meter])] == list(
            range(1, k + 1)
        )
        assert (
            len({neighbour for _, neighbour, _ in neighbours_by_meter[meter]} - {meter})
            == k
        )
        kth_distance = np.sort(np.linalg.norm(all_shapes - shape, axis=1))[k]
        hits += [
            distance <= kth_distance + 1e-12
            for distance, _, _ in neighbours_by_meter[meter]
        ]
    return np.mean(hits or [1.0])


def test_similar_meters_has_high_recall(spark, tables):
    assert (
        compute_recall(
            models.similar_meters(spark, tables), compute_exact_shapes(tables)
        )
        >= 0.95
    )


def test_candidate_count_grows_sublinearly_on_unclustered_shapes(spark, monkeypatch):
    candidate_counts = []
    original_search = neighbours._search_cells

    def search_and_count_candidates(indexed_df, k):
        cells = np.array(indexed_df.select("cells").toArrow()["cells"].to_pylist())
        candidate_counts.append(
            np.bincount(cells[:, 0], minlength=cells.max() + 1)[cells]
            .sum(axis=1)
            .mean()
        )
        return original_search(indexed_df, k)

    monkeypatch.setattr(neighbours, "_search_cells", search_and_count_candidates)
    for num_meters in (500, 4000):
        shapes_by_meter = {
            f"m{n}": shape
            for n, shape in enumerate(
                np.random.default_rng(0).dirichlet(np.ones(48), num_meters)
            )
        }
        assert (
            compute_recall(
                neighbours.find_nearest_meters(
                    make_shapes_df(spark, shapes_by_meter), 5
                ),
                shapes_by_meter,
            )
            >= 0.9
        )
    assert candidate_counts[1] < 5 * candidate_counts[0]


def test_search_keeps_high_recall_on_unclustered_and_duplicate_shapes(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 40)
    vectors = np.random.default_rng(0).dirichlet(np.ones(48), 1500)
    vectors[1000:] = vectors[0]
    shapes_by_meter = {f"m{index}": shape for index, shape in enumerate(vectors)}
    assert (
        compute_recall(
            neighbours.find_nearest_meters(
                make_shapes_df(spark, shapes_by_meter), 5, recall=0.98
            ),
            shapes_by_meter,
        )
        >= 0.95
    )


@pytest.mark.parametrize("meters", [1, 2, 4, 200])
def test_exhaustive_search_is_exact_for_any_meter_count(spark, meters):
    shapes_by_meter = {
        f"m{index}": shape
        for index, shape in enumerate(np.random.default_rng(1).random((meters, 48)))
    }
    assert (
        compute_recall(
            neighbours.find_nearest_meters(
                make_shapes_df(spark, shapes_by_meter), 5, recall=1
            ),
            shapes_by_meter,
        )
        == 1
    )


def test_segments_are_compact_deterministic_and_persisted(
    spark, medium_tables, settings, tmp_path
):
    shapes_by_meter = compute_exact_shapes(medium_tables)
    result = rows(models.load_shape_clusters(spark, medium_tables, output_dir=tmp_path))
    assert [row[0] for row in result] == list(shapes_by_meter)
    vectors = np.array(list(shapes_by_meter.values()))
    segments = np.array([row[1] for row in result])
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(vectors - centroids[segments], axis=1)
    assert [row[2] for row in result] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.25 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    assigned_df = shapes.assign_segments(
        make_shapes_df(spark, shapes_by_meter),
        Lake(spark, tmp_path).segment_shapes.read(),
    )
    assert [row[:2] for row in rows(assigned_df)] == [row[:2] for row in result]
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert [
        row[:2] for row in rows(models.load_shape_clusters(spark, medium_tables))
    ] == [row[:2] for row in result]


def test_clustering_handles_fewer_shapes_than_segments(spark, tmp_path):
    profiles = {
        "a": [1.0] * 48,
        "b": [2.0] * 48,
        "c": list(EVENING_PEAK),
        "idle": [0.0] * 48,
        "short": [1.0] * 47,
    }
    raw_rows = make_raw_rows(
        [
            reading
            for meter, values in profiles.items()
            for reading in make_reading_series(meter, "2021-01-01", values)
        ]
    )
    a, b, c = rows(
        models.load_shape_clusters(spark, write_tables(tmp_path, raw_readings=raw_rows))
    )
    assert a[1] == b[1] != c[1] and [a[2], b[2], c[2]] == pytest.approx([0, 0, 0])


def test_clustering_finds_rare_outlying_segment(spark, caplog):
    rng = np.random.default_rng(5)
    centroids = np.vstack([rng.dirichlet(np.full(48, 5), 4), np.eye(48)[0]])
    true_labels = np.append(np.arange(2997) % 4, [4] * 3)
    shapes_by_meter = {
        f"m{index:04}": centroids[label] + rng.normal(0, 0.001, 48)
        for index, label in enumerate(true_labels)
    }
    predicted_labels = [
        row[1]
        for row in rows(
            shapes.fit_segments(make_shapes_df(spark, shapes_by_meter), 5).drop("shape")
        )
    ]
    assert (
        len(set(predicted_labels)) == len(set(zip(predicted_labels, true_labels))) == 5
        and "not settled" not in caplog.text
    )
    shapes.fit_segments(make_shapes_df(spark, shapes_by_meter), 2, max_passes=1)
    assert "not settled after 1 passes" in caplog.text


def compute_mae_ratio(forecast_rows):
    """Return the mean absolute error of the forecast (last column) divided by that of the baseline (second to last)."""
    actual, baseline, forecast = np.array(
        [row[2:] for row in forecast_rows], dtype=float
    ).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    return np.nanmean(np.abs(forecast - actual)) / np.nanmean(np.abs(baseline - actual))


def assert_matches_except_forecast(actual, query, tables):
    expected = rows(run_reference_sql(query, tables))
    assert expected and [row[:2] for row in actual] == [row[:2] for row in expected]
    actual_values, expected_values = (
        np.array([row[2:4] for row in table], dtype=float)
        for table in (actual, expected)
    )
    assert np.allclose(actual_values, expected_values, rtol=1e-9, equal_nan=True)


def test_meter_forecast_beats_seasonal_naive_baseline(spark, tables, medium_tables):
    query = f"""
    WITH {READINGS},
    means AS (
        SELECT meterpoint_id, avg(consumption_delta) AS mean FROM plausible WHERE date < '2021-01-04' GROUP BY ALL
    )
    SELECT p.meterpoint_id, p.interval_start, p.consumption_delta, coalesce(w.consumption_delta, mean)
    FROM plausible p JOIN means USING (meterpoint_id)
    LEFT JOIN plausible w ON (w.meterpoint_id, w.slot, w.date) = (p.meterpoint_id, p.slot, p.date - 7)
    WHERE p.date BETWEEN '2021-01-04' AND '2021-01-10'
    """
    result = rows(models.meter_day_ahead_forecast(spark, tables))
    assert_matches_except_forecast(result, query, tables)
    assert compute_mae_ratio(result) <= 0.8 or tables != medium_tables


def test_region_forecast_beats_mean_baseline(spark, tables, medium_tables):
    query = f"""
    WITH {READINGS}, {REGIONS}, placed AS (FROM plausible LEFT JOIN regions USING (meterpoint_id)),
    week AS (
        SELECT region, avg(consumption_delta) AS flat,
            unnest(range(TIMESTAMP '2021-01-04', TIMESTAMP '2021-01-11', INTERVAL 30 MINUTE)) AS interval_start
        FROM placed WHERE date < '2021-01-04' GROUP BY region
    )
    SELECT w.region, w.interval_start, avg(consumption_delta), flat
    FROM week w LEFT JOIN placed p ON p.region IS NOT DISTINCT FROM w.region AND p.interval_start = w.interval_start
    GROUP BY ALL
    """
    result = rows(models.region_demand_forecast(spark, tables))
    assert_matches_except_forecast(result, query, tables)
    assert compute_mae_ratio(result) <= 0.7 or tables != medium_tables


def generate_household_usage(num_meters, seed=2):
    """Generate five weeks of synthetic readings from 2020-12-07, as an array indexed by (meter, day, slot)."""
    rng = np.random.default_rng(seed)
    meter_scales = rng.uniform(0.5, 2, (num_meters, 1, 1))
    day_scales = rng.uniform(0.9, 1.1, (num_meters, 35, 1))
    return (
        EVENING_PEAK
        * meter_scales
        * day_scales
        * rng.uniform(0.8, 1.2, (num_meters, 35, 48))
    )


def write_usage_tables(folder, usage):
    values = usage.reshape(len(usage), -1).round(3).tolist()
    meter_series = [
        make_reading_series(f"m{index:02}", "2020-12-07", meter_values)
        for index, meter_values in enumerate(values)
    ]
    return write_tables(
        folder,
        raw_readings=make_raw_rows(
            [reading for series in meter_series for reading in series]
        ),
    )


@pytest.mark.parametrize(
    "job, first_changed_day, last_day_unaffected",
    [
        (models.meter_day_ahead_forecast, 31, date(2021, 1, 7)),
        (models.region_demand_forecast, 28, date(2021, 1, 10)),
    ],
)
def test_forecast_does_not_leak_future_data(
    spark, tmp_path, job, first_changed_day, last_day_unaffected
):
    def run_forecast(subdir):
        result = rows(job(spark, write_usage_tables(tmp_path / subdir, usage)))
        return [
            (*row[:2], row[4]) for row in result if row[1].date() <= last_day_unaffected
        ]

    usage = generate_household_usage(3)
    original_forecast = run_forecast("before")
    usage[:, first_changed_day:] *= 5
    assert original_forecast and run_forecast("after") == original_forecast


def test_region_forecast_reproduces_daily_profile_from_stale_history(spark, tmp_path):
    daily_profile = [0.1] * 14 + [1.0] * 34
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(
            make_reading_series("m", "1990-10-01", daily_profile * 28)
        ),
    )
    assert [
        row[4] for row in rows(models.region_demand_forecast(spark, tables))
    ] == daily_profile * 7


def test_weights_move_smoothly_from_prior_as_training_set_grows(spark):
    def train_weights(num_examples):
        values = (
            generate_household_usage(1).ravel()[: 48 + num_examples].round(3).tolist()
        )
        day_blocks_df = build_clean_day_blocks(
            make_df(
                spark,
                "raw_readings",
                make_raw_rows(make_reading_series("m", "2020-12-07", values)),
            )
        )
        return dict(
            rows(
                meter_forecast.train(
                    build_plausible_profiles(day_blocks_df), date(2021, 1, 1)
                )
            )
        )

    prior_weights = train_weights(0)
    weights_99 = train_weights(99)
    weights_100 = train_weights(100)
    assert prior_weights == {**dict.fromkeys(weights_100, 0.0), "like_days_kwh": 1.0}
    assert weights_99 == pytest.approx(
        weights_100, abs=0.02
    ) and weights_99 != pytest.approx(prior_weights, abs=0.1)


def test_saved_model_forecast_for_unseen_day_matches_backtest(spark, tmp_path):
    usage = generate_household_usage(3)
    output_dir = tmp_path / "out"
    day = date(2021, 1, 10)
    backtest = rows(
        models.meter_day_ahead_forecast(
            spark, write_usage_tables(tmp_path / "all", usage), output_dir=output_dir
        )
    )
    history_tables = write_usage_tables(tmp_path / "eve", usage[:, :-1])
    forecast = rows(
        models.meter_next_day_forecast(
            spark, history_tables, day=day, output_dir=output_dir
        )
    )
    assert len(forecast) == 3 * 48
    assert forecast == [(*row[:2], row[4]) for row in backtest if row[1].date() == day]


def test_every_meter_with_recent_readings_gets_full_day_forecast(spark, awkward_tables):
    query = f"""
    WITH {READINGS} SELECT DISTINCT meterpoint_id, 48 FROM plausible WHERE date BETWEEN '2020-12-14' AND '2021-01-10'
    """
    forecast = rows(models.meter_next_day_forecast(spark, awkward_tables))
    assert Counter(row[0] for row in forecast) == dict(
        rows(run_reference_sql(query, awkward_tables))
    )
    assert all(0 <= row[2] <= 50 for row in forecast)


def test_meter_that_starts_night_heating_moves_to_night_segment(spark, tmp_path):
    usage = generate_household_usage(8)
    usage[5:, :, :14] += 2
    usage[0, 21:, :14] += 2
    usage[1, 21:] *= 2
    usage[2, 21:] = -1
    result = rows(
        models.load_shape_changes(
            spark, write_usage_tables(tmp_path, usage), segments=2
        )
    )

    evening_segment, night_segment = result[0][1:3]
    assert evening_segment != night_segment
    assert [row[1:3] for row in result[1:]] == [
        (evening_segment, evening_segment)
    ] * 3 + [(night_segment, night_segment)] * 3
    mean_profiles = [
        period.mean(axis=1)
        for period in np.split(np.delete(usage.round(3), 2, axis=0), [21], axis=1)
    ]
    earlier_shapes, later_shapes = (
        profiles / profiles.sum(axis=1, keepdims=True) for profiles in mean_profiles
    )
    assert [row[3] for row in result] == pytest.approx(
        np.linalg.norm(later_shapes - earlier_shapes, axis=1)
    )


@pytest.mark.parametrize("value", [0.0, 0.5])
def test_constant_usage_yields_constant_forecast(spark, tmp_path, value):
    result = rows(
        models.meter_day_ahead_forecast(
            spark, write_usage_tables(tmp_path, np.full((1, 35, 48), value))
        )
    )
    assert [row[4] for row in result] == pytest.approx([value] * 336, abs=1e-3)


def test_injected_anomalies_are_classified_and_shared_cold_day_is_ignored(
    spark, tmp_path
):
    usage = generate_household_usage(30)
    usage[:, 18] *= 1.8
    usage[1, 3] = 0.4
    usage[2, 5, 7] = 999.999
    usage[3, 8, :6] *= -1
    usage[4, 10] *= 0.3
    usage[5, 20:23] = np.resize([0.04, 0.05], 48)
    usage[6, 30, :12] += 3
    usage[7, 22:26] *= 0.2
    usage[8, 31:] *= 0.2
    usage[9, 12, 40] = -0.1
    usage[10, 15, 4:32] = 0.2
    injected = {
        (1, 3): "fault",
        (2, 5): "fault",
        (3, 8): "tampering",
        (4, 10): "tampering",
        (6, 30): "unusual_use",
    }
    injected |= {(5, day): "empty_home" for day in (20, 21, 22)} | {
        (7, day): "empty_home" for day in range(22, 26)
    }
    injected |= {(8, day): "tampering" for day in range(31, 35)} | {
        (9, 12): "fault",
        (10, 15): "fault",
    }

    anomalies = rows(
        models.anomalous_meter_days(spark, write_usage_tables(tmp_path, usage))
    )

    expected = {
        (f"m{meter:02}", date(2020, 12, 7) + timedelta(day)): cause
        for (meter, day), cause in injected.items()
    }
    assert {
        (meter, day): cause for _, meter, day, _, cause, *_ in anomalies
    } == expected
    assert [row[0] for row in anomalies] == list(range(1, len(injected) + 1))
    assert [row[3] for row in anomalies] == sorted(
        (row[3] for row in anomalies), reverse=True
    )


def test_partial_days_and_short_histories_are_scored_on_available_readings(
    spark, tmp_path
):
    normal_usage = generate_household_usage(1).ravel().round(3).tolist()
    readings = make_reading_series("backwards", "2021-01-01", [-5.0] * 35) + [
        ("2021-01-01 00:07:00", 99.0, "off grid")
    ]
    readings += make_reading_series(
        "cut short", "2020-12-07", normal_usage[: 20 * 48 + 10]
    )
    readings += make_reading_series(
        "new",
        "2020-12-07",
        [*normal_usage[: 4 * 48], *(kwh / 20 for kwh in normal_usage[:48])],
    )
    anomalies_df = models.anomalous_meter_days(
        spark, write_tables(tmp_path, raw_readings=make_raw_rows(readings))
    )
    actual = rows(
        anomalies_df.select("place", "meterpoint_id", "impossible_readings", "coverage")
    )
    assert actual == [
        (1, "backwards", 35, 35 / 48),
        (2, "new", 0, 1.0),
        (3, "off grid", 1, 0.0),
    ]


def test_anomaly_rate_is_low_on_sample_data(spark, medium_tables):
    query = f"WITH {READINGS} SELECT count(DISTINCT (meterpoint_id, date)) FROM on_grid"
    [(num_meter_days,)] = rows(run_reference_sql(query, medium_tables))
    cause_counts = Counter(
        row[4] for row in rows(models.anomalous_meter_days(spark, medium_tables))
    )
    assert {"fault", "tampering"} <= set(
        cause_counts
    ) and cause_counts.total() < 0.05 * num_meter_days
