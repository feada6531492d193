"""Deterministic sampling of meters, stratified by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from wattmill.operators.agreements import with_region
from wattmill.operators.ordering import with_positions
from wattmill.schemas import METER_COL


def sample_stratified_panel(
    df: DataFrame, meterpoint: DataFrame, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly 1 / `downsample_factor` of each region's meters in `df`, rounded up, with `region` and `weight`.

    Meters are ranked by a seeded hash of their ID and the lowest hashes are selected, so the sample
    is independent of row order and of the number of rows per meter. The leading bits of the hash
    split each region into 4,096 bands that are ranked in parallel.
    """

    def get_sample_size(meter_count: Column) -> Column:
        return ceil(meter_count / downsample_factor)

    hashed_meters = with_region(df.select(METER_COL).distinct(), meterpoint).withColumn(
        "lot", xxhash64(lit(seed), METER_COL)
    )
    ranked_meters = with_positions(
        hashed_meters,
        ["region"],
        ["lot", METER_COL],
        shiftright("lot", 52),
        needed=lambda position, group_size: position <= get_sample_size(group_size),
    )
    stratum_size = col("group_size")
    sample_size = get_sample_size(col("group_size"))
    return ranked_meters.filter(col("position") <= sample_size).select(
        METER_COL, "region", (stratum_size / sample_size).alias("weight")
    )
