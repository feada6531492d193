"""Export of readings to regional tenants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    md5,
    regexp_replace,
    substring,
)

from wattmill.operators.agreements import with_region
from wattmill.operators.readings import to_reading_rows
from wattmill.schemas import METER_COL
from wattmill.sinks.lake import Lake


def export_by_region(day_blocks: DataFrame, meterpoint: DataFrame, lake: Lake) -> None:
    """Overwrite the export with one row per reading, partitioned into a self-contained folder per region.

    Range partitioning by region, meter and date balances the tasks, so a large region is written by
    many tasks and a small one ends up in a single file. Only the day blocks are sorted; their readings
    are written as they are unpacked.
    """
    sort_keys = ["tenant", METER_COL, "date"]
    tenant_blocks = with_region(day_blocks, meterpoint).withColumn(
        "tenant", tenant_folder(col("region"))
    )
    sorted_blocks = tenant_blocks.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with lake.region_export.presorted() as table:
        table.overwrite(
            to_reading_rows(sorted_blocks, "region", "tenant"), arranged=True
        )


def tenant_folder(region: Column) -> Column:
    """Build a folder name for a region that is unique on any file system.

    Raw region names can collide: Spark stores empty strings as null, and some file systems ignore case,
    trailing spaces or Unicode normalization form. The name is therefore a readable slug plus a hash of the exact value.
    """
    slug = substring(regexp_replace(lower(region), "[^a-z0-9]+", "-"), 1, 40)
    return coalesce(
        concat(slug, lit("_"), substring(md5(region), 1, 16)), lit("unassigned")
    )
