"""A Parquet table with one row per key that supports incremental upserts without a full table rewrite."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from farelake.operators.scaling import with_join_hint, null_safe_join
from farelake.sources import storage
from farelake.sources.tables import literal_table, write_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves each key to the row with the highest ``version``. Single writer only.

    Upserts are versioned from 1. The directory ``level-K`` holds 2^K upserts and is active if bit K of the table
    version is set. Each upsert compacts all levels below the lowest free one into it, like a binary counter carry.
    Rewrites per row and directories per read are therefore O(log version), and an active level is never overwritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def version(self) -> int:
        """Return the number of committed upserts."""
        return max(
            int(storage.read_text(self.spark, self._marker(parity)) or 0)
            for parity in (0, 1)
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally only for the keys in the materialized ``keys_df``."""
        version = self.version()
        df = self._stored(
            level for level in range(version.bit_length()) if version >> level & 1
        )
        if keys_df is not None:
            df = null_safe_join(
                df, with_join_hint(keys_df.select(*self.key)), self.key, "left_semi"
            )
        return (self._newest(df) if version.bit_count() > 1 else df).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or update the rows in ``df``, which must have unique keys."""
        version = self.version() + 1
        level = (version & -version).bit_length() - 1
        merged_df = self._stored(range(level)).unionByName(
            df.to(self.schema).withColumn("version", lit(version))
        )
        write_table(
            self._newest(merged_df) if level else merged_df, self._folder(level)
        )
        storage.write_text(self.spark, self._marker(version % 2), str(version))

    def _stored(self, levels: Iterable[int]) -> DataFrame:
        ddl = f"{self.schema.toDDL()}, version bigint"
        paths = list(map(self._folder, levels))
        return (
            self.spark.read.schema(ddl).parquet(*paths)
            if paths
            else literal_table(self.spark, [], ddl)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, "version").alias("newest"))
            .select(*self.key, "newest.*")
        )

    def _folder(self, level: int) -> str:
        return storage.join_path(self.path, f"level-{level}")

    def _marker(self, parity: int) -> str:
        """Return a commit marker path. Two markers alternate, so a crash mid-write leaves the other intact."""
        return storage.join_path(self.path, f"_version-{parity}")
