"""Shared building blocks for streaming jobs: a checkpoint, a foreachBatch handler and a stored result."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattmill.schemas import LONG, extend_schema
from wattmill.session import overridden
from wattmill.sinks.lake import Lake
from wattmill.sinks.table import Partition, StoredTable

# A row of packed readings takes kilobytes, so the default 10,000-row Arrow batch would exhaust Python worker memory.
_ARROW_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming job in which `apply_batch` writes each micro-batch of `rows` to the tables under `home`.

    On restart, Spark resumes from the checkpoint in `home` and replays the unfinished batch.
    `apply_batch` must therefore be idempotent, including after a partial write.
    """

    home: Lake
    rows: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with the given Spark trigger, such as `processingTime="5 minutes"`."""
        with overridden(
            self.rows.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            _ARROW_BATCH_BYTES,
        ):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.home.path("checkpoint"))
                .foreachBatch(self.apply_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the checkpoint, stop, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def get_stream_lake(lake: Lake, name: str) -> Lake:
    """Return a lake rooted at the job's directory. Its checkpoint and tables are only valid together."""
    return Lake(lake.spark, lake.path(f"streams/{name}"))


def get_batch_log_table(
    stream_lake: Lake, name: str, columns: StructType
) -> StoredTable:
    """Return a table partitioned by `batch_id`, for use with `append_idempotent`."""
    return stream_lake.table(
        name, extend_schema(columns, batch_id=LONG), Partition("batch_id", LONG)
    )


def append_idempotent(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch. A replayed batch overwrites its own partition, so no rows are duplicated."""
    table.replace_partitions(with_batch_id(batch_df, batch_id), arranged=True)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("long"))
