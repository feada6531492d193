"""Union of multiple tables into one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def tagged_union(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union `tables` by column name, recording each row's table in `tag_col` and filling missing columns with null."""
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
