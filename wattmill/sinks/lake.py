"""The table catalogue: the path, schema and partitioning of each table under the output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wattmill import schemas
from wattmill.functions.times import utc_date
from wattmill.schemas import (
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    DOUBLE_ARRAY,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    schema,
)
from wattmill.sinks.scratch import create_scratch_folder
from wattmill.sinks.table import Partition, StoredTable
from wattmill.sources import filesystem

BY_DATE = Partition("date", DATE)

PRODUCT_DAYS = schema(
    display_name=STRING, date=DATE, meterpoint_count=LONG, total_kwh=DOUBLE
)
REJECTED_FILES = schema(
    file_name=STRING, modified_at=TIMESTAMP, reason=STRING, had_text=BOOLEAN
)


def partition_by_date(time_col: str) -> Partition:
    """Partition by the UTC date of `time_col`. Half-hourly partitions would create 48 times as many files."""
    return Partition("date", DATE, utc_date(time_col))


class Lake:
    """The tables under one output folder. Defaults to a scratch folder, for trial runs."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else create_scratch_folder(spark, "lake")

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    def table(
        self,
        name: str,
        table_schema: StructType,
        partition: Partition | None = None,
        **layout,
    ) -> StoredTable:
        return StoredTable(
            self.spark, self.path(name), table_schema, partition, **layout
        )

    def sheets_table(self, name: str) -> StoredTable:
        """Return a table of daily reading arrays, partitioned by date and sorted by meter."""
        return self.table(
            name, schemas.DAILY_ARRAYS, BY_DATE, sort_by=[schemas.METER_COL]
        )

    @property
    def delivered_rows(self) -> StoredTable:
        table_schema = extend_schema(
            schemas.READINGS, row_pos=INT, received_at=TIMESTAMP
        )
        return self.table(
            "raw/delivered_rows",
            table_schema,
            partition_by_date(schemas.TIME_COL),
            sort_by=schemas.READING_KEY,
        )

    @property
    def readings(self) -> StoredTable:
        return self.sheets_table("staging/readings")

    @property
    def file_sheets(self) -> StoredTable:
        """Daily arrays per loaded file. Includes superseded readings, which may apply again if another file is rewritten."""
        return self.sheets_table("staging/file_sheets")

    @property
    def file_days(self) -> StoredTable:
        """The dates for which any version of a file has contained readings."""
        return self.table("staging/file_days", schema(source_file=STRING, date=DATE))

    @property
    def published_weights(self) -> StoredTable:
        """The tariff weights used in the last report refresh."""
        return self.table(
            "staging/published_weights",
            schema(meterpoint_id=STRING, display_name=STRING, weight=LONG),
        )

    @property
    def half_hour_totals(self) -> StoredTable:
        table_schema = schema(
            interval_start=TIMESTAMP, meterpoint_count=LONG, total_kwh=DOUBLE
        )
        return self.table(
            "presentation/gold_aggregate_per_half_hour",
            table_schema,
            partition_by_date(schemas.TIME_COL),
            summary=True,
        )

    @property
    def product_half_hours(self) -> StoredTable:
        table_schema = schema(
            interval_start=TIMESTAMP, display_name=STRING, avg_kwh=DOUBLE
        )
        return self.table(
            "presentation/gold_avg_half_hour_by_product",
            table_schema,
            partition_by_date(schemas.TIME_COL),
            summary=True,
        )

    @property
    def active_agreements(self) -> StoredTable:
        table_schema = schema(
            agreement_id=LONG,
            meterpoint_id=STRING,
            display_name=STRING,
            is_variable=INT,
        )
        return self.table("presentation/active_agreements", table_schema)

    @property
    def product_days(self) -> StoredTable:
        return self.table(
            "presentation/consumption_per_product_per_day",
            PRODUCT_DAYS,
            BY_DATE,
            summary=True,
        )

    @property
    def reports(self) -> list[StoredTable]:
        """The four tables that a full run publishes."""
        return [
            self.half_hour_totals,
            self.product_half_hours,
            self.active_agreements,
            self.product_days,
        ]

    @property
    def meter_sketches(self) -> StoredTable:
        table_schema = schema(display_name=STRING, date=DATE, sketch=BINARY)
        return self.table(
            "presentation/daily_meter_sketches", table_schema, BY_DATE, summary=True
        )

    @property
    def ledger(self) -> StoredTable:
        return self.table("logs/raw_ingestion_log", schemas.LEDGER)

    @property
    def rejected_files(self) -> StoredTable:
        return self.table("quarantine/files", REJECTED_FILES)

    @property
    def failed_rows(self) -> StoredTable:
        table_schema = schema(
            source_file=STRING,
            row_pos=INT,
            meterpoint_id=STRING,
            interval_start=STRING,
            consumption_delta=DOUBLE,
            reason=STRING,
            rejected=BOOLEAN,
        )
        return self.table("quarantine/readings", table_schema)

    @property
    def malformed_agreements(self) -> StoredTable:
        return self.table(
            "quarantine/agreements", extend_schema(schemas.AGREEMENT, reason=STRING)
        )

    @property
    def region_export(self) -> StoredTable:
        table_schema = extend_schema(schemas.READINGS, region=STRING, tenant=STRING)
        return self.table("exports/regions", table_schema, Partition("tenant", STRING))

    @property
    def panel_readings(self) -> StoredTable:
        return self.table(
            "exports/panel",
            extend_schema(schemas.READINGS, region=STRING, weight=DOUBLE),
        )

    @property
    def segment_shapes(self) -> StoredTable:
        return self.table(
            "models/segment_shapes",
            schema(segment=INT, meters=LONG, shape=DOUBLE_ARRAY),
        )

    @property
    def day_ahead_weights(self) -> StoredTable:
        return self.table(
            "models/day_ahead_weights", schema(feature=STRING, weight=DOUBLE)
        )

    @property
    def region_curves(self) -> StoredTable:
        table_schema = schema(
            region=STRING,
            weekend=BOOLEAN,
            slot=INT,
            flat_kwh=DOUBLE,
            forecast_kwh=DOUBLE,
        )
        return self.table("models/region_curves", table_schema)
