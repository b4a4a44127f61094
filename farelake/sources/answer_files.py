"""A Parquet table of API responses, written incrementally by the tasks that fetch them.

Spark's writers only commit output when the job ends, so interrupting a long job would lose all its responses.
"""

import sys
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.sources import storage

ResponseRecords = list[dict[str, Any]]

_CURRENT_FETCH = "_fetch"


@dataclass(frozen=True)
class ResponseFiles:
    """The output files of one fetch, each holding the responses to at most ``calls_each`` API calls."""

    file_system: fs.FileSystem
    folder: str
    schema: pa.Schema
    calls_each: int
    fetch_id: str

    def landed(self, part_name: str) -> ResponseRecords:
        """Return the responses committed under ``part_name``, or an empty list if there are none."""
        if not self.file_system.get_file_info(self._path(part_name)).is_file:
            return []
        with pq.ParquetFile(self._path(part_name), filesystem=self.file_system) as file:
            return file.read().to_pylist()

    def land(self, part_name: str, responses: ResponseRecords) -> None:
        """Atomically commit the responses to the table."""
        temp_path = f"{self.folder}/.draft-{uuid4().hex}"
        pq.write_table(
            pa.Table.from_pylist(responses, self.schema),
            temp_path,
            filesystem=self.file_system,
        )
        # Fence off zombie tasks from an aborted job: they must not commit what the restart already found missing.
        with self.file_system.open_input_stream(
            f"{self.folder}/{_CURRENT_FETCH}"
        ) as fetch_marker:
            if fetch_marker.read().decode() != self.fetch_id:
                raise RuntimeError(f"a later fetch has taken over {self.folder}")
        self.file_system.move(temp_path, self._path(part_name))

    def _path(self, part_name: str) -> str:
        return f"{self.folder}/part-{part_name}.parquet"


def begin_fetch(
    spark: SparkSession, path: str, schema_ddl: str, calls_per_file: int
) -> ResponseFiles:
    """Open the table for a new fetch, preventing earlier fetches from committing to it."""
    fetch_id = uuid4().hex
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    storage.write_text(spark, storage.join_path(path, _CURRENT_FETCH), fetch_id)
    return ResponseFiles(
        *storage.get_arrow_file_system(spark, path), schema, calls_per_file, fetch_id
    )


# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
