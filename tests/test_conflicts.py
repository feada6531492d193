"""Tests that conflict candidates are found by half-hour interval and confirmed by exact timestamp."""

from tests.support import at, make_raw_rows, make_df, get_executed_plan, rows
from wattmill.operators.quality import find_conflicting_duplicates


def test_conflict_detection_is_exact_and_avoids_sort_merge_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shared_entries = [
        ("2021-01-01 07:30:00", 1.0, "m"),
        ("2021-01-01 07:30:01", 2.0, "m"),
    ]
    entries_a = [("1969-12-31 23:59:59", 3.0, "m"), ("2021-01-01 08:00:00", 0.0, "m")]
    entries_b = [("1969-12-31 23:59:59", None, "m"), ("2021-01-01 08:00:00", -0.0, "m")]
    raw_rows = make_raw_rows(shared_entries + entries_a, "a.json") * 2 + make_raw_rows(
        entries_b + shared_entries, "b.json"
    )
    conflicts_df = find_conflicting_duplicates(make_df(spark, "raw_readings", raw_rows))
    assert rows(conflicts_df) == [
        ("m", at("1969-12-31 23:59:59"), 2, 2, 2, 3.0, 3.0, None, "b.json")
    ]
    assert "ShuffledHashJoin" in get_executed_plan(
        conflicts_df
    ) and "SortMergeJoin" not in get_executed_plan(conflicts_df)
