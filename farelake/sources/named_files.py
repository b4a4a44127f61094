"""Write text files with caller-specified names in parallel on the executors.

Spark's writers generate their own file names and overwrite whole directories sequentially. Here, tasks first write
every chunk of every file to a hidden temp file (a draft). A second job then moves the temp files into place,
concatenating those of a multi-chunk file. Each file is replaced atomically, and other files are left untouched.
"""

import shutil
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    raise_error,
    regexp_replace,
    replace,
    when,
)

from farelake.operators.scaling import spread_by
from farelake.sources import storage
from farelake.sources.scratch import stage

LINES_PER_CHUNK = 250_000

_TEMP_FILES_PER_BATCH = 1000
_PATH_TRAVERSAL_PATTERN = r"(?:^|/)\.{0,2}(?:/|\z)"
# Spark ignores names that start with "_" or "." and cannot open names with ":". Escape each as "%%" plus its hex code.
_ESCAPES = (
    ("%%", "%%(?=25|5F|2E|3A)", "%%25"),
    ("_", "(?<![^/])_", "%%5F"),
    (".", r"(?<![^/])\.", "%%2E"),
    (":", ":", "%%3A"),
)


def partition_into_chunks(
    lines_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Repartition and sort rows by ``line_no`` for ``write_files``, splitting large files across tasks."""
    chunks_df = lines_df.withColumn("piece", floor(col("line_no") / lines_per_chunk))
    return spread_by(chunks_df, "file_path", "piece").sortWithinPartitions(
        "file_path", "line_no"
    )


def write_files(chunks_df: DataFrame, root: str, header: str = "") -> None:
    """Overwrite each ``file_path`` under ``root`` with the header followed by its rows' ``text``, skipping nulls.

    The rows of each chunk (the ``piece`` column) must be contiguous and sorted. Chunks are concatenated in order.
    """
    storage.make_folder(chunks_df.sparkSession, root)
    writer = _Writer(
        *storage.get_arrow_file_system(chunks_df.sparkSession, root), header.encode()
    )
    df = chunks_df.select(
        _escape_path(col("file_path")).alias("path"),
        col("piece").cast("bigint"),
        "text",
    )
    temp_files_df = stage(
        df.mapInArrow(writer.write_drafts, "path string, piece bigint, draft string")
    )
    sorted_df = spread_by(temp_files_df, "path").sortWithinPartitions("path", "piece")
    sorted_df.mapInArrow(writer.publish, "path string").write.format("noop").mode(
        "append"
    ).save()


def unescape_path(path: Column) -> Column:
    """Recover the original ``file_path`` from a path escaped by ``write_files``."""
    for original, _, escaped in reversed(_ESCAPES):
        path = replace(path, lit(escaped), lit(original))
    return path


def _escape_path(path: Column) -> Column:
    escaped_path = path
    for _, pattern, escaped in _ESCAPES:
        escaped_path = regexp_replace(escaped_path, pattern, escaped)
    error = raise_error(concat(lit("unsafe file path: "), path))
    has_special_chars = concat(lit("/"), path, lit("/")).rlike("/[/._]|[%:]")
    return (
        when(~has_special_chars, path)
        .when(path.rlike(_PATH_TRAVERSAL_PATTERN), error)
        .otherwise(escaped_path)
    )


@dataclass(frozen=True)
class _Writer:
    file_system: fs.FileSystem
    base: str
    header: bytes

    def write_drafts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        temp_files = (
            self._write_draft(*key, rows)
            for key, rows in groupby(_rows(batches), itemgetter(0, 1))
        )
        while records := list(islice(temp_files, _TEMP_FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records)

    def publish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, rows in groupby(_rows(batches), itemgetter(0)):
            temp_paths = [temp_path for _, _, temp_path in rows]
            # The first temp file is missing only if a previous task attempt already published the file.
            if self.file_system.get_file_info(temp_paths[0]).is_file:
                self._move_into_place(temp_paths, path)
        return iter(())

    def _write_draft(
        self, path: str, chunk_id: int, rows: Iterator[tuple]
    ) -> dict[str, str | int]:
        temp_path = self._new_draft(path)
        with self.file_system.open_output_stream(
            temp_path, None, buffer_size=2**16
        ) as stream:
            stream.write(self.header)
            stream.writelines(text.encode() for _, _, text in rows if text)
        return {"path": path, "piece": chunk_id, "draft": temp_path}

    def _move_into_place(self, temp_paths: list[str], path: str) -> None:
        if len(temp_paths) == 1:
            self.file_system.move(temp_paths[0], f"{self.base}/{path}")
            return
        merged_path = self._new_draft(path)
        with self.file_system.open_output_stream(merged_path, None) as stream:
            stream.write(self.header)
            for temp_path in temp_paths:
                with self.file_system.open_input_stream(
                    temp_path, None
                ) as chunk_stream:
                    chunk_stream.read(len(self.header))
                    shutil.copyfileobj(chunk_stream, stream, 2**23)
        self.file_system.move(merged_path, f"{self.base}/{path}")
        for temp_path in temp_paths:
            self.file_system.delete_file(temp_path)

    def _new_draft(self, path: str) -> str:
        parent_dir = f"{self.base}/{path}".rpartition("/")[0]
        self.file_system.create_dir(parent_dir)
        return f"{parent_dir}/.draft-{uuid4().hex}"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
