"""Read and write a directory of Parquet tables, with one ``NAME.parquet`` per entry in ``schemas.TABLES``."""

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.errors import InputError
from farelake.schemas import TABLES, to_ddl
from farelake.session import configure
from farelake.sources.storage import join_path, exists, require_parquet_table


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return (
        configure(spark)
        .read.schema(to_ddl(TABLES[name]))
        .parquet(get_table_path(data_dir, name))
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting any existing table, and return the written table."""
    require_parquet_table(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with schema merging. If it has no files, the result has no rows or columns."""
    if not exists(spark, path):
        raise InputError(f"input path not found: {path!r}")
    try:
        return configure(spark).read.parquet(path, mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0).drop("id")


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows, such as model scores, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
