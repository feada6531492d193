"""Tests that operators which split skewed keys match simple single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id, struct

from tests.support import (
    assert_matches,
    make_raw_rows,
    make_df,
    get_executed_plan,
    rows,
    run_reference_sql,
    write_tables,
)
from wattmill.operators.groups import connected_components
from wattmill.operators.joins import join_skewed
from wattmill.operators.ordering import (
    pair_adjacent_items,
    exact_percentiles,
    with_positions,
)
from wattmill.plans import agreements, agreements_sql, consumption, consumption_sql
from wattmill.schemas import LONG, STRING, schema

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


@pytest.fixture(scope="module")
def groups():
    """Return sorted values by key, covering a hot key, a null key, many ties and a single-row group."""
    rng = random.Random(3)
    values_by_key = {
        "hot": rng.sample(range(-50_000, 50_000), 3000),
        None: rng.sample(range(5000), 20),
        "ties": rng.choices([-1, 1023, 1024], k=60),
        "one": [7],
    }
    return {key: sorted(values) for key, values in values_by_key.items()}


def make_key_value_df(spark, values_by_key):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, value) for key, values in values_by_key.items() for value in values],
    ).repartition(5)


def test_positions_match_full_sort(spark, groups):
    ranked_df = with_positions(
        make_key_value_df(spark, groups), ["key"], ["value"], shiftright("value", 9)
    )
    expected = {
        (key, value, position, len(values))
        for key, values in groups.items()
        for position, value in enumerate(values, 1)
    }
    assert (
        set(rows(ranked_df.select("key", "value", "position", "group_size")))
        == expected
    )


def test_percentiles_match_full_sort(spark, groups):
    percentiles = {"low": 1, "middle": 50, "awkward": 55, "high": 95, "top": 100}
    expected = {
        (
            key,
            *[
                values[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for key, values in groups.items()
    }
    assert (
        set(
            rows(
                exact_percentiles(
                    make_key_value_df(spark, groups), ["key"], "value", percentiles
                )
            )
        )
        == expected
    )


def test_adjacent_items_are_paired_across_bucket_boundaries(spark, groups):
    buckets = [shiftright("value", 12), shiftright("value", 6)]
    pairs_df = pair_adjacent_items(
        make_key_value_df(spark, groups), "key", struct("value"), buckets
    )
    actual = defaultdict(list)
    for key, *pair in rows(
        pairs_df.select("key", col("earlier.value").alias("earlier"), "later.value")
    ):
        actual[key].append(tuple(pair))
    assert actual == {
        key: list(pairwise(values)) for key, values in groups.items() if len(values) > 1
    }


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, groups, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    left_rows = [
        (key, number)
        for key in ("hot", "ties", "unmatched", None)
        for number in range(5)
    ]
    joined_df = join_skewed(
        make_df(spark, schema(key=STRING, number=LONG), left_rows),
        make_key_value_df(spark, groups),
        "key",
    )
    actual = rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:3] for row in actual] == sorted(
        (key, number, value)
        for key, number in left_rows
        if key
        for value in groups.get(key, [])
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 2


@pytest.mark.parametrize("crowd", [0, 600])
def test_mostly_unskewed_keys_use_one_sort_merge_join(spark, settings, crowd):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    left_df = spark.range(2000).toDF("key")
    right_df = left_df.withColumn("value", lit(-1)).union(
        spark.range(crowd).select(lit(0), "id")
    )
    joined_df = join_skewed(left_df, right_df, "key", rarely_crowded=True)
    assert len(joined_df.collect()) == 2000 + crowd
    assert (
        get_executed_plan(joined_df)
        .partition("== Initial Plan ==")[0]
        .count("SortMergeJoin")
        == 1
    )


@pytest.mark.parametrize("conditional", [False, True])
@pytest.mark.parametrize(
    "sizes",
    [{}, {"one": 1, "full": 256, "over": 257, "": 2, None: 300}],
    ids=["none", "odd"],
)
def test_skewed_join_preserves_duplicates_and_never_matches_null_keys(
    spark, sizes, conditional
):
    left_rows = [
        (key, number)
        for key in ("one", "full", "over", "", "unmatched", None)
        for number in (0, 50, 50)
    ]
    right_values = {
        key: [value // 2 for value in range(size)] for key, size in sizes.items()
    }
    condition = col("number") <= col("value") if conditional else None
    input_dfs = make_df(
        spark, schema(key=STRING, number=LONG), left_rows
    ), make_key_value_df(spark, right_values)
    joined_df = join_skewed(*input_dfs, "key", condition, rarely_crowded=True)
    pairs = [
        (key, number, value)
        for key, number in left_rows
        if key is not None
        for value in right_values.get(key, [])
    ]
    assert rows(joined_df) == sorted(
        pair for pair in pairs if not conditional or pair[1] <= pair[2]
    )


def test_connected_components_of_long_chain_large_star_and_small_trees(spark):
    rng = random.Random(4)
    nodes = iter(f"n{node_id}" for node_id in rng.sample(range(10**6), 4000))
    chain, star, *trees = [
        [next(nodes) for _ in range(size)] for size in [1500, 1500, *range(2, 40)]
    ]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise(chain[::-1][:9]),
    ]
    edges += [
        (node, rng.choice(tree[:index]))
        for tree in trees
        for index, node in enumerate(tree)
        if index
    ]
    components = defaultdict(set)
    for node, label in rows(
        connected_components(make_df(spark, schema(a=STRING, b=STRING), edges))
    ):
        components[label].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *trees])
    )
    assert all(label in members for label, members in components.items())


@pytest.fixture(scope="module")
def crowded_meter(tmp_path_factory):
    """Write tables for one meter with 700 nested and overlapping agreements, 300 of which share a start date."""
    rng = random.Random(6)
    base_date = date(2020, 1, 1)
    start_dates = [
        base_date + timedelta(days)
        for days in [100] * 300 + rng.choices(range(0, 400, 5), k=400)
    ]
    end_dates = [
        str(start + timedelta(rng.choice([1, 2, 3, rng.randrange(90)])))
        for start in start_dates
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        raw_readings=make_raw_rows(
            [
                (f"{base_date + timedelta(days)} 12:00:00", 1.0, "m")
                for days in range(-2, 500)
            ]
        ),
        agreement=[
            (agreement_id, str(start), end, "m", rng.choice("PQ"), rng.choice("AB"))
            for agreement_id, start, end in zip(
                rng.sample(range(500_000), 700), start_dates, end_dates
            )
        ],
        product=[(1, "P", "Fixed", 0), (2, "Q", "Flex", 1), (3, "Q", "Flex again", 1)],
        meterpoint=[("m", None)] * 3,
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (
            consumption.dated_reading_attribution,
            consumption_sql.DATED_READING_ATTRIBUTION,
        ),
        (agreements.agreement_overlaps, agreements_sql.AGREEMENT_OVERLAPS),
        (agreements.supply_periods, agreements_sql.SUPPLY_PERIODS),
        (agreements.product_switches, agreements_sql.PRODUCT_SWITCHES),
        (agreements.active_agreements_daily, agreements_sql.ACTIVE_AGREEMENTS_DAILY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_for_meter_with_many_agreements(
    spark, crowded_meter, job, statement
):
    assert_matches(
        job(spark, crowded_meter), run_reference_sql(statement, crowded_meter)
    )
