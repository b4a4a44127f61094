"""Date-partitioned Parquet tables with partition-level updates."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.schemas import quoted
from farelake.sources import storage
from farelake.sources.tables import literal_table, read_parquet

Days = list[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_dates(df: DataFrame, day_column: str) -> Days:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result stays small."""
    return [row[0] for row in df.select(day_column).distinct().collect()]


@dataclass(frozen=True)
class DayTable:
    """A plain Parquet dataset partitioned by ``day_column``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "snapshot_date"

    @classmethod
    def create(
        cls,
        path: str,
        df: DataFrame,
        day_column: str = "snapshot_date",
        prepartitioned: bool = False,
    ) -> "DayTable":
        """Create the table from ``df``, overwriting any existing table.

        Set ``prepartitioned`` to skip the shuffle when ``df`` is read directly from a table with the same partitions.
        """
        table = cls(df.sparkSession, path, df.schema, day_column)
        storage.require_parquet_table(table.spark, path)
        table._writer(df, prepartitioned).option(
            "partitionOverwriteMode", "static"
        ).parquet(path, mode="overwrite")
        return table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        if_empty: StructType,
        day_column: str = "snapshot_date",
    ) -> "DayTable":
        """Open and recover the table, using the merged schema of its files, or ``if_empty`` if it has none."""
        table = cls(spark, path, if_empty, day_column)
        table._require_layout()
        storage.make_folder(spark, path)
        table.recover()
        existing_df = read_parquet(spark, path)
        if not existing_df.columns:
            return table
        return replace(
            table,
            schema=existing_df.withColumn(
                day_column, col(day_column).cast("date")
            ).schema,
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table's current rows. If ``days`` is given, only those partitions are listed and read."""
        requested_paths = [self.path] if days is None else map(self._folder, days)
        existing_paths = [
            path for path in requested_paths if storage.exists(self.spark, path)
        ]
        if not existing_paths:
            return literal_table(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*map(quoted, self.schema.names))

    def append(self, df: DataFrame) -> None:
        """Append the rows to their date partitions."""
        self._require_layout()
        self._writer(df).parquet(self.path, mode="append")

    def replace_days(self, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the partitions present in ``df`` and truncate any in ``days`` for which it has no rows.

        Other partitions are left untouched. ``df`` must not be derived from this table, so that an
        interrupted call can be safely retried.
        """
        self._require_layout()
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        if days:
            for day in set(days) - set(collect_distinct_dates(df, self.day_column)):
                df.drop(self.day_column).limit(0).write.parquet(
                    self._folder(day), mode="overwrite"
                )

    def rewrite_days(
        self,
        change_id: str,
        days: Days,
        transform: Callable[[DataFrame], DataFrame],
        may_empty: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows, exactly once for ``change_id``.

        A failure during the partition swap would lose the source rows, so the output is first staged in
        a write-ahead journal that ``recover`` can replay. Set ``may_empty`` if ``transform`` can remove
        all rows from a partition.
        """
        if self.recover() == change_id or not days:
            return
        transform(self.read(days)).write.parquet(
            self._journal("rows"), mode="overwrite"
        )
        entry = {
            "change_id": change_id,
            "schema": self.schema.jsonValue(),
            "days": days if may_empty else [],
        }
        storage.write_text(
            self.spark, self._journal("staged.json"), json.dumps(entry, default=str)
        )
        self.recover()

    def recover(self) -> str | None:
        """Publish the journaled change if it is still pending. Return its ID, or None if there is no change."""
        staged_json = storage.read_text(self.spark, self._journal("staged.json"))
        try:
            entry = json.loads(staged_json)
        except json.JSONDecodeError:
            return None
        if (
            storage.read_text(self.spark, self._journal("published.json"))
            != staged_json
        ):
            target_table = replace(self, schema=StructType.fromJson(entry["schema"]))
            staged_df = self.spark.read.schema(target_table.schema).parquet(
                self._journal("rows")
            )
            target_table.replace_days(
                staged_df, [day and date.fromisoformat(day) for day in entry["days"]]
            )
            storage.write_text(self.spark, self._journal("published.json"), staged_json)
        return entry["change_id"]

    def _require_layout(self) -> None:
        storage.require_parquet_table(self.spark, self.path, f"{self.day_column}=*")

    def _folder(self, day: date | None) -> str:
        return storage.join_path(
            self.path, f"{self.day_column}={day or _NULL_PARTITION}"
        )

    def _journal(self, name: str) -> str:
        return storage.join_path(self.path, "_journal", name)

    def _writer(self, df: DataFrame, prepartitioned: bool = False) -> DataFrameWriter:
        """Build a partitioned writer, rebalancing unless ``prepartitioned`` is set.

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        df = df.select(*map(quoted, self.schema.names))
        return (
            df if prepartitioned else df.hint("rebalance", self.day_column)
        ).write.partitionBy(self.day_column)
