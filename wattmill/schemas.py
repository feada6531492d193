"""Input schema definitions and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

METER_COL = "meterpoint_id"
TIME_COL = "interval_start"
VALUE_COL = "consumption_delta"

READING_KEY = (METER_COL, TIME_COL)
# For each key, deduplication keeps the row that sorts last by these columns.
DELIVERY_ORDER = ("source_file", "row_pos")

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or stored table does not match its expected schema."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(columns: StructType, **extra_columns: DataType) -> StructType:
    return StructType([*columns, *schema(**extra_columns)])


RAW_READINGS = schema(
    interval_start=STRING,
    consumption_delta=DOUBLE,
    meterpoint_id=STRING,
    source_file=STRING,
    row_pos=INT,
    received_at=TIMESTAMP,
)
READINGS = schema(
    meterpoint_id=STRING,
    interval_start=TIMESTAMP,
    consumption_delta=DOUBLE,
    source_file=STRING,
)
# Readings packed by meter, day and file; see `wattmill.operators.sheets`.
DAILY_ARRAYS = schema(
    meterpoint_id=STRING,
    date=DATE,
    offset=INT,
    source_file=STRING,
    first_pos=INT,
    slots=LONG,
    slot_kwh=DOUBLE_ARRAY,
)
READING_FILES = schema(file_name=STRING, modified_at=TIMESTAMP, file_text=STRING)
AGREEMENT = schema(
    agreement_id=LONG,
    agreement_valid_from=STRING,
    agreement_valid_to=STRING,
    meterpoint_id=STRING,
    product_id=STRING,
    account_id=STRING,
)
PRODUCT = schema(id=LONG, product_id=STRING, display_name=STRING, is_variable=INT)
METERPOINT = schema(meterpoint_id=STRING, region=STRING)
TARIFF_RATE = schema(
    rate_id=LONG,
    product_id=STRING,
    valid_from=STRING,
    valid_to=STRING,
    night_rate=DOUBLE,
    day_rate=DOUBLE,
    peak_rate=DOUBLE,
    standing_charge=DOUBLE,
)
REGION_WEATHER = schema(
    observation_id=LONG, region=STRING, weather_date=STRING, temperature_c=DOUBLE
)
LEDGER = schema(file_name=STRING, logged_at=STRING)
# Schema of Spark's `binaryFile` source.
BINARY_FILE = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)


def check_schema(
    actual: StructType,
    expected: StructType,
    dataset_name: str,
    *,
    allow_extra: bool = False,
) -> None:
    """Raise `SchemaMismatchError` unless column names and types match, ignoring order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not expected"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(errors)}")


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer recognizes as empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in columns
    ]
    return spark.range(1).select(*null_columns).limit(0)
