"""Parquet input tables at `<folder>/<name>.parquet`, each a single file or a folder of files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattmill import schemas
from wattmill.sources import filesystem
from wattmill.sources.folder import create_file_stream_reader, read_folder

INPUT_SCHEMAS = {
    "raw_readings": schemas.RAW_READINGS,
    "reading_files": schemas.READING_FILES,
    "agreement": schemas.AGREEMENT,
    "product": schemas.PRODUCT,
    "meterpoint": schemas.METERPOINT,
    "raw_ingestion_log": schemas.LEDGER,
    "tariff_rate": schemas.TARIFF_RATE,
    "region_weather": schemas.REGION_WEATHER,
}

_BATCH_BYTES_PER_CORE = 64 * 2**20


class ReferenceTables(NamedTuple):
    """Raw agreement, product and meter reference data. Dates are still unparsed strings."""

    agreement: DataFrame
    product: DataFrame
    meterpoint: DataFrame


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables in one folder with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Validate the stored schema, then read the table. A missing column would otherwise be read as nulls."""
        stored_df = self.spark.read.parquet(self._path(name))
        ntz_columns = [
            column for column, dtype in stored_df.dtypes if dtype == "timestamp_ntz"
        ]
        stored_df = stored_df.withColumns(
            {column: stored_df[column].cast("timestamp") for column in ntz_columns}
        )
        schemas.check_schema(
            stored_df.schema, INPUT_SCHEMAS[name], name, allow_extra=True
        )
        return self.read(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. By default the micro-batch size scales with the number of cores."""
        reader = create_file_stream_reader(self.spark, INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE
            )
        # Use a glob pattern, which can also match a single file; a plain path must be a folder.
        return reader.parquet(self._path(f"{{{name}}}"))

    def raw_readings(self) -> DataFrame:
        return self.read("raw_readings")

    def reading_files(self, landing_folder: str | None = None) -> DataFrame:
        """Return the files to parse, from `landing_folder` if given, otherwise from the table if it exists."""
        if landing_folder:
            return read_folder(self.spark, landing_folder)
        if not filesystem.exists(self.spark, self._path("reading_files")):
            return schemas.create_empty_df(self.spark, schemas.READING_FILES)
        return self.read("reading_files")

    def reference(self) -> ReferenceTables:
        return ReferenceTables(*map(self.read, ReferenceTables._fields))

    def ledger(self) -> DataFrame:
        """Return the ingestion ledger from previous runs, or an empty DataFrame on the first run."""
        if filesystem.exists(self.spark, self._path("raw_ingestion_log")):
            return self.read("raw_ingestion_log")
        return schemas.create_empty_df(self.spark, schemas.LEDGER)

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, f"{name}.parquet")
