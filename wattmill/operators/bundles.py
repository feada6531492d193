"""Shuffle and sort rows as bundles: rows with equal string columns, packed into one row with arrays of the other columns.

Most of a raw row's size is its meter ID and file name, which repeat across adjacent rows. Unlike day blocks, bundles
support any schema and preserve every row, including duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from wattmill.schemas import STRING, schema

_ROWS_PER_BATCH = 10_000


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == STRING]


def repartition_and_sort(
    df: DataFrame,
    repartition: Callable[[DataFrame], DataFrame],
    partition_col: str,
    sort_cols: Sequence[str],
) -> DataFrame:
    """Apply `repartition`, drop `partition_col` and sort each partition by `sort_cols`.

    `repartition` receives bundles and may use `partition_col`, the string columns and the first two `sort_cols`.
    Spark sorts the bundles by those two columns. Only a partition's rows that tie on both need to be buffered
    together, to be sorted by the remaining columns.
    """
    leading_cols = list(sort_cols[:2])
    trailing_cols = list(sort_cols[2:])
    group_cols = list(
        dict.fromkeys([partition_col, *leading_cols, *get_string_columns(df)])
    )
    dtypes = {field.name: field.dataType for field in df.schema}
    output_cols = [name for name in dtypes if name != partition_col]

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = pa.table(batch.select(group_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = keys.group_by(group_cols, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            yield pa.record_batch(
                {
                    name: (
                        groups[name].combine_chunks()
                        if name in group_cols
                        else pa.ListArray.from_arrays(
                            row_indices.offsets, batch[name].take(row_indices.values)
                        )
                    )
                    for name in dtypes
                }
            )

    def compute_run_ids(bundles: pa.Table) -> np.ndarray:
        codes = [
            bundles[name]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            for name in leading_cols
        ]
        return np.cumsum(np.diff(codes, prepend=0).any(axis=0))

    def flatten_and_sort(bundles: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = {name: bundles[name].combine_chunks() for name in output_cols}
        flattened = {
            name: column.flatten()
            for name, column in columns.items()
            if name not in group_cols
        }
        parent_idx = pc.list_parent_indices(columns[next(iter(flattened))]).to_numpy()
        keys = pa.table({"_run": compute_run_ids(bundles)[parent_idx]})
        for name in trailing_cols:
            keys = keys.append_column(
                name,
                (
                    flattened[name]
                    if name in flattened
                    else columns[name].take(parent_idx)
                ),
            )
        sort_idx = pc.sort_indices(
            keys,
            [(name, "ascending") for name in keys.column_names],
            null_placement="at_start",
        )
        for start in range(0, len(sort_idx), _ROWS_PER_BATCH):
            idx = sort_idx[start : start + _ROWS_PER_BATCH].to_numpy()
            values = [
                (
                    flattened[n].take(idx)
                    if n in flattened
                    else columns[n].take(parent_idx[idx])
                )
                for n in output_cols
            ]
            yield pa.record_batch(values, output_cols)

    def unbundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            bundles = pa.Table.from_batches([*pending, batch])
            run_ids = compute_run_ids(bundles)
            if last_run_start := np.searchsorted(run_ids, run_ids[-1]):
                yield from flatten_and_sort(bundles[:last_run_start])
            pending = bundles[last_run_start:].to_batches()
        if pending:
            yield from flatten_and_sort(pa.Table.from_batches(pending))

    if len(group_cols) == len(dtypes):
        return repartition(df).select(*output_cols).sortWithinPartitions(*sort_cols)
    bundle_dtypes = {
        name: dtype if name in group_cols else ArrayType(dtype)
        for name, dtype in dtypes.items()
    }
    bundles = (
        repartition(df.mapInArrow(bundle, schema(**bundle_dtypes)))
        .select(*output_cols)
        .sortWithinPartitions(*leading_cols)
    )
    return bundles.mapInArrow(
        unbundle, schema(**{name: dtypes[name] for name in output_cols})
    )
