"""Manage the warehouse's Parquet-backed raw, staging and marts schemas in the session catalog."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.errors import InputError
from farelake.schemas import quoted
from farelake.sources import storage
from farelake.sources.day_table import DayTable
from farelake.sources.tables import write_table

RAW_FARES = "raw.fares"
REFUSED_FILES = "raw.refused_files"
STG_FARES = "staging.stg_fares"
FACT_FARES = "marts.fact_fares"
DIM_ROUTE = "marts.dim_route"
DIM_DATE = "marts.dim_date"
TEST_RESULTS = "marts.test_results"


@dataclass(frozen=True)
class Warehouse:
    """Manages tables addressed as ``layer.table``, with a configurable catalog schema name for each layer.

    All tables are external, stored at ``root/schema/table``, so dropping a schema deletes no data. A schema's own
    location contains only table definitions, which let a session without a metastore re-register the tables.
    """

    spark: SparkSession
    root: str
    raw_schema: str = "raw"
    staging_schema: str = "staging"
    marts_schema: str = "marts"

    def create_schemas(self) -> None:
        """Create the raw, staging and marts schemas if they do not exist."""
        for schema in self._schemas.values():
            if not self.spark.catalog.databaseExists(quoted(schema)):
                location = self._location(self._schema_folder(schema))
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} {location}"
                )

    def reset_schemas(self) -> None:
        """Drop and recreate all three schemas, removing their tables and views, including those of earlier sessions."""
        self.create_schemas()
        for schema in self._schemas.values():
            self.spark.sql(f"DROP SCHEMA IF EXISTS {quoted(schema)} CASCADE")
        self.create_schemas()

    def identifier(self, name: str) -> str:
        """Return the quoted, schema-qualified SQL identifier of a table or view."""
        return ".".join(map(quoted, self._parts(name)))

    def path(self, name: str) -> str:
        """Return the table's data directory."""
        return storage.join_path(self.root, *self._parts(name))

    def require(self, name: str) -> None:
        """Raise if the table or view does not exist. Re-register a table from an earlier session in the catalog."""
        if self.spark.catalog.tableExists(self.identifier(name)):
            return
        definition = self._definition(name)
        if not definition:
            raise InputError(f"{name} has not been built in {self.root}")
        self._create_table(
            name, StructType.fromJson(definition["schema"]), definition["day_column"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view. Spark places the partition column last."""
        self.require(name)
        return self.spark.table(self.identifier(name))

    def day_column(self, name: str) -> str | None:
        """Return the date partition column, if this library wrote the table with one."""
        return self._definition(name).get("day_column")

    def replace(
        self,
        name: str,
        df: DataFrame,
        day_column: str | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return it. If ``day_column`` is set, partition via ``DayTable.create``."""
        if day_column:
            DayTable.create(self.path(name), df, day_column, grouped)
        else:
            write_table(df, self.path(name))
        return self.register(name, df.schema, day_column)

    def append(self, name: str, df: DataFrame, day_column: str) -> DataFrame:
        """Append ``df`` to any existing data in the table's directory and return the table."""
        DayTable(self.spark, self.path(name), df.schema, day_column).append(df)
        return self.register(name, df.schema, day_column)

    def register(
        self, name: str, schema: StructType, day_column: str | None = None
    ) -> DataFrame:
        """Register the table's current files in the catalog and return the table."""
        self._create_table(name, schema, day_column)
        definition = {"schema": schema.jsonValue(), "day_column": day_column}
        storage.write_text(
            self.spark, self._definition_path(name), json.dumps(definition)
        )
        return self.spark.table(self.identifier(name)).select(*schema.names)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from the query and return it."""
        self.create_schemas()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(name)} AS {query}")
        return self.spark.table(self.identifier(name))

    def _create_table(
        self, name: str, schema: StructType, day_column: str | None
    ) -> None:
        self.create_schemas()
        storage.make_folder(self.spark, self.path(name))
        table = self.identifier(name)
        location = self._location(self.path(name))
        partitioning = f"PARTITIONED BY ({quoted(day_column)})" if day_column else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet {partitioning} {location}"
        )
        if day_column:
            self.spark.catalog.recoverPartitions(table)

    @property
    def _schemas(self) -> dict[str, str]:
        return {
            "raw": self.raw_schema,
            "staging": self.staging_schema,
            "marts": self.marts_schema,
        }

    def _parts(self, name: str) -> tuple[str, str]:
        layer, table = name.split(".")
        return self._schemas[layer], table

    def _schema_folder(self, schema: str) -> str:
        return storage.join_path(self.root, "_schemas", schema)

    def _definition(self, name: str) -> dict:
        return json.loads(
            storage.read_text(self.spark, self._definition_path(name)) or "{}"
        )

    def _definition_path(self, name: str) -> str:
        schema, table = self._parts(name)
        return storage.join_path(self._schema_folder(schema), f"{table}.json")

    def _location(self, path: str) -> str:
        escaped_path = (
            storage.absolute_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"
