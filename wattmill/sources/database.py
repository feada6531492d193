"""The agreement, product and meter tables, read from any database that has a JDBC driver."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wattmill.schemas import METER_COL
from wattmill.sources.tables import INPUT_SCHEMAS, ReferenceTables


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    `properties` are passed to Spark's JDBC reader (user, password, fetchsize and so on). The two tables
    that grow with the number of meters are each split into `connections` key ranges and read in parallel.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def reference(self, spark: SparkSession) -> ReferenceTables:
        return ReferenceTables(
            agreement=self._read(
                spark,
                "agreement",
                _build_range_predicates("agreement_id", self._agreement_cuts(spark)),
            ),
            product=self._read(spark, "product", None),
            meterpoint=self._read(
                spark,
                "meterpoint",
                _build_range_predicates(METER_COL, self._meter_cuts()),
            ),
        )

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None
    ) -> DataFrame:
        """Read a table with its declared schema, so that the JDBC driver neither parses dates nor pads strings."""
        table_schema = INPUT_SCHEMAS[table]
        schema_ddl = ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in table_schema
        )
        # Disable predicate pushdown: the database may ignore case or trailing spaces when comparing strings.
        properties = {
            "fetchsize": "10000",
            **self.properties,
            "customSchema": schema_ddl,
            "pushDownPredicate": "false",
        }
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        return df.select(*[df[name].alias(name) for name in table_schema.names])

    def _agreement_cuts(self, spark: SparkSession) -> list[str]:
        bounds_query = "(SELECT MIN(agreement_id) AS lo, MAX(agreement_id) AS hi FROM agreement) extent"
        properties = {**self.properties, "customSchema": "lo bigint, hi bigint"}
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if min_id is None:
            return []
        return [
            str(min_id + (max_id - min_id) * i // self.connections)
            for i in range(1, self.connections)
        ]

    def _meter_cuts(self) -> list[str]:
        """Return the meter ID range boundaries. IDs are hexadecimal, so evenly spaced prefixes give balanced partitions."""
        return [
            f"'{0x10000 * i // self.connections:04x}'"
            for i in range(1, self.connections)
        ]


def _build_range_predicates(column: str, boundaries: list[str]) -> list[str] | None:
    """Build JDBC predicates that assign every row to exactly one partition, including rows with a null key."""
    if not boundaries:
        return None
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
