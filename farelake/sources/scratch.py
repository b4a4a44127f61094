"""Materialize intermediate results in shared storage so they survive executor loss.

All data is written under ``spark.checkpoint.dir``. Results are read lazily, so nothing is cleaned up;
configure a retention policy on that directory.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import InputError
from farelake.session import is_local
from farelake.sources.storage import join_path
from farelake.sources.tables import write_table


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join_path(_get_scratch_root(spark), f"{prefix}-{uuid4().hex}")


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so later scans benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, "stage"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage; cheaper than ``stage`` for aggregates and in loops."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()
