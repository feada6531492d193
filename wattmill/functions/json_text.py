"""Strict JSON parsing of entire file contents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    when,
)

from wattmill.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Generated per run so that no input file can spoof the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_document(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse `text` as one JSON object with schema `fields_ddl`, for use with `is_valid_document` and `document_value`."""
    return _parse_with_sentinel(
        text,
        f"struct<{fields_ddl}, {_END_SENTINEL}: boolean>",
        f'{{"{_END_SENTINEL}":true}}',
    )


def is_valid_document(document: Column) -> Column:
    """Return whether the text was a single valid JSON value that fully matches the schema. Never null."""
    return _ends_with_sentinel(document, get(document["framed"], 1)[_END_SENTINEL])


def document_value(document: Column) -> Column:
    """Return the parsed value, which may be only partially populated unless `is_valid_document` is true."""
    return get(document["framed"], 0)


def is_json(text: ColumnOrName) -> Column:
    """Return whether `text` is a single valid JSON value, regardless of schema."""
    parsed = array(_parse_with_sentinel(text, "string", f'"{_END_SENTINEL}"'))
    return exists(
        parsed,
        lambda document: _ends_with_sentinel(
            document, get(document["framed"], 1) == _END_SENTINEL
        ),
    )


def _parse_with_sentinel(text: ColumnOrName, value_type: str, sentinel: str) -> Column:
    """Parse `text` inside an array whose second element is the sentinel only if the text is exactly one value.

    `from_json` ignores anything after the first value, so two concatenated files would otherwise be accepted as one.
    """
    wrapped_json = concat(lit('{"framed":['), as_column(text), lit(f",{sentinel}]}}"))
    return from_json(
        wrapped_json,
        f"framed array<{value_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _ends_with_sentinel(document: Column, is_sentinel: Column) -> Column:
    return coalesce(is_sentinel & document["corrupt"].isNull(), lit(False))


def finite_number(cell: Column) -> Column:
    """Parse a cell's text as a double, returning null if it is not a finite number."""
    number = cell.try_cast("double")
    return when(cell.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
