"""JDBC access to an external SQL warehouse."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from farelake.errors import InputError
from farelake.session import is_local
from farelake.sources.storage import absolute_path, join_path, make_folder

URL_CONF_KEY = "spark.farelake.warehouse.url"

_COLUMN_TYPES = {
    "origin": "VARCHAR(8)",
    "dest": "VARCHAR(8)",
    "price_usd": "DECIMAL(10, 2)",
}
# Uppercasing can expand one Unicode character into three.
_MART_TYPES = {"origin": "VARCHAR(24)", "dest": "VARCHAR(24)"}


@dataclass(frozen=True)
class SqlWarehouse:
    """A JDBC warehouse client. Tables are named ``layer.table``, as in the catalog.

    ``properties`` are passed to the connection unchanged and may include credentials. ``connections`` limits
    concurrent task connections. ``column_types`` overrides types by column name, e.g. ``{"gate": "VARCHAR(256)"}``.
    """

    url: str = field(repr=False)
    raw_schema: str = "raw"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 1000
    column_types: Mapping[str, str] = field(default_factory=dict)

    def identifier(self, name: str) -> str:
        """Resolve ``layer.table`` to its schema-qualified name in the database."""
        layer, table = name.split(".")
        return f"{self.raw_schema if layer == 'raw' else layer}.{table}"

    def create_schemas(self, spark: SparkSession) -> None:
        """Create the raw, staging and marts schemas if they do not exist."""
        with self._transaction(spark) as connection:
            existing_schemas = _read_qualified_names(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            )
            for schema in {
                self.raw_schema.lower(),
                "staging",
                "marts",
            } - existing_schemas:
                connection.createStatement().executeUpdate(f"CREATE SCHEMA {schema}")

    def fill_side_table(self, name: str, df: DataFrame) -> str:
        """Load ``df`` in parallel batches into a new, typed shadow table for ``name`` and return its identifier."""
        types = (
            _COLUMN_TYPES
            | (_MART_TYPES if name.startswith("marts.") else {})
            | dict(self.column_types)
        )
        typed_columns = [column for column in df.columns if column in types]
        options = {"numPartitions": self.connections, "batchsize": self.batch_rows}
        if typed_columns:
            options["createTableColumnTypes"] = ", ".join(
                f"{column} {types[column]}" for column in typed_columns
            )

        def write(subset_df: DataFrame, mode: str) -> None:
            subset_df.write.options(**options).jdbc(
                self.url, self._side_table(name), mode, dict(self.properties)
            )

        write(df.limit(0), "overwrite")
        for subset_df in (
            _split_by_null_string_columns(df, typed_columns) if self._is_derby else [df]
        ):
            write(subset_df, "append")
        return self._side_table(name)

    def swap_in(self, spark: SparkSession, names: Sequence[str]) -> None:
        """Replace the named tables with their shadow tables. Atomic if the database supports transactional DDL."""
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            statement = connection.createStatement()
            existing_tables = _read_qualified_names(
                metadata.getTables(None, None, "%", None), "TABLE_SCHEM", "TABLE_NAME"
            )
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            for name in names:
                if self.identifier(name).lower() in existing_tables:
                    statement.executeUpdate(f"DROP TABLE {self.identifier(name)}")
                statement.executeUpdate(
                    rename_sql.format(self._side_table(name), name.partition(".")[2])
                )

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel date ranges of ``partition_column`` if given. Null dates are included."""
        options = {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "fetchsize": self.batch_rows,
        }
        if partition_column:
            quoted_column = f'"{partition_column}"'
            bounds_query = f"SELECT MIN({quoted_column}) AS first_day, MAX({quoted_column}) AS last_day FROM {table}"
            first_day, last_day = self.read_query(spark, bounds_query).first()
            if first_day is not None:
                options |= {
                    "partitionColumn": partition_column,
                    "lowerBound": first_day.isoformat(),
                    "upperBound": last_day.isoformat(),
                    "numPartitions": min(
                        self.connections, max(1, (last_day - first_day).days)
                    ),
                }
        return spark.read.format("jdbc").options(**options).load()

    def read_query(
        self, spark: SparkSession, query: str, partition_column: str | None = None
    ) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.read_table(spark, f"({query}) query_result", partition_column)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _side_table(self, name: str) -> str:
        return f"{self.identifier(name)}_incoming"

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            registry = (
                spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def get_configured_warehouse(spark: SparkSession, embedded_dir: str) -> SqlWarehouse:
    """Return the warehouse configured by ``URL_CONF_KEY``.

    If unset, a local session falls back to an embedded Derby database in ``embedded_dir``. That needs no
    server but is only accessible to this process, so the setting is required on a cluster.
    """
    url = spark.conf.get(URL_CONF_KEY, None)
    if url:
        return SqlWarehouse(url)
    if not is_local(spark):
        raise InputError(
            f"set {URL_CONF_KEY} to a database that all executors can reach"
        )
    make_folder(spark, embedded_dir)
    local_dir = absolute_path(spark, embedded_dir).removeprefix("file:")
    # Derby would otherwise write its log to the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", join_path(local_dir, "derby.log")
    )
    return SqlWarehouse(
        f"jdbc:derby:{join_path(local_dir, 'fares')};create=true", connections=2
    )


def _split_by_null_string_columns(
    df: DataFrame, typed_columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one subset per null pattern of the string columns in ``typed_columns``, dropping the null ones.

    Spark binds null strings as CLOB for Derby, which VARCHAR columns reject.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in typed_columns
    ]
    for null_mask in df.select(*map(isnull, string_columns)).distinct().collect():
        subset_df = df
        for name, is_null in zip(string_columns, null_mask, strict=True):
            subset_df = (
                subset_df.filter(isnull(name)).drop(name)
                if is_null
                else subset_df.filter(isnotnull(name))
            )
        yield subset_df


def _read_qualified_names(result_set: JavaObject, *name_columns: str) -> set[str]:
    """Read lowercase, dot-qualified names from a JDBC metadata result set."""
    names = set()
    while result_set.next():
        names.add(
            ".".join(
                result_set.getString(column) or "" for column in name_columns
            ).lower()
        )
    result_set.close()
    return names
