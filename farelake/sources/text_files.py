"""Read text files recursively, tracking each line's source file and position."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    replace,
    substr,
    url_decode,
    when,
)

from farelake.errors import InputError
from farelake.operators.scaling import with_join_hint
from farelake.session import configure
from farelake.sources import storage
from farelake.sources.named_files import LINES_PER_CHUNK, unescape_path

CHUNK_KEY = ("source", "chunk")
# Suffix for CSV files with reliable (RFC 4180) quoting, where quoted fields may contain line breaks.
MULTILINE_CSV_SUFFIX = ".rfc4180.csv"


@dataclass(frozen=True)
class TextFiles:
    """Text lines split into bounded chunks, so a large file never has to be processed by a single task.

    ``lines`` has the columns ``source``, ``chunk``, ``position`` and ``line_text``; the first three define the
    line order. ``file_path`` is an expression that derives the root-relative path from ``source``.
    """

    lines: DataFrame
    file_path: Column

    def index(self, *aggregates: Column) -> DataFrame:
        """Build an index with one row per chunk: ``file_path``, position range, ``lines_before`` and the aggregates."""
        line_count = col("last_position") - col("first_position") + 1
        return (
            self.lines.groupBy(*CHUNK_KEY)
            .agg(
                F.min("position").alias("first_position"),
                F.max("position").alias("last_position"),
                *aggregates,
            )
            .withColumn("file_path", self.file_path)
            .withColumn(
                "lines_before",
                F.sum(line_count).over(cumulative_chunk_window()) - line_count,
            )
        )

    def numbered(self, index_df: DataFrame) -> DataFrame:
        """Join the lines to the materialized ``index_df`` and add a 1-based ``line_no``.

        This second scan must use the same file splits as the scan that built the index, which is validated per line.
        """
        position = col("position")
        line_no = when(
            position.between(col("first_position"), col("last_position")),
            col("lines_before") + position - col("first_position") + 1,
        ).otherwise(
            raise_error(
                "the files, or the settings that split them, changed while being read"
            )
        )
        return self.lines.join(
            with_join_hint(index_df), list(CHUNK_KEY), "left"
        ).withColumn("line_no", line_no)


def cumulative_chunk_window() -> WindowSpec:
    """Return a window over the chunk index covering a file's chunks up to and including the current one."""
    return (
        Window.partitionBy("file_path")
        .orderBy(*CHUNK_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def is_multiline_csv(path: Column) -> Column:
    """Return whether the path has the multiline CSV suffix. Carriage returns in such files are preserved as data."""
    return path.endswith(MULTILINE_CSV_SUFFIX)


def read_text_files(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str],
    subdirs: Sequence[str] | None = None,
) -> TextFiles:
    """Read the files at or under ``root`` whose names match a glob pattern, optionally only within ``subdirs``.

    Use ``listing.unread_files`` to find matching files that produced no lines.
    """
    if not root or not storage.exists(spark, root):
        raise InputError(f"input path not found: {root!r}")
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for path in ([root] if subdirs is None else subdirs)
    ]
    reader = configure(spark).read.options(
        recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(patterns)}}}"
    )
    raw_df = reader.text(escaped_paths, lineSep="\n").filter(
        ~col("_metadata.file_name").contains(":")
    )
    text = make_valid_utf8("value")
    should_strip_cr = col("value").endswith("\r") & ~is_multiline_csv(
        col("_metadata.file_path")
    )
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("chunk"),
        monotonically_increasing_id().alias("position"),
        when(should_strip_cr, left(text, length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
    )
    return TextFiles(
        lines_df, _relative_path(storage.absolute_uri(spark, root), col("source"))
    )


def read_archived_text_files(archive_df: DataFrame) -> TextFiles:
    """Read files from an archive table of ``file_path``, ``line_no`` and ``line_text`` without restoring them."""
    lines_df = archive_df.select(
        col("file_path").alias("source"),
        floor(col("line_no") / LINES_PER_CHUNK).alias("chunk"),
        col("line_no").alias("position"),
        "line_text",
    )
    return TextFiles(lines_df, col("source"))


def _relative_path(root_uri: str, file_uri: Column) -> Column:
    """Return the path of ``file_uri`` relative to the root, or the file name if the root is the file itself."""
    root_uri = root_uri.rstrip("/")
    root_name = root_uri.rpartition("/")[2]
    relative_path = when(file_uri == root_uri, root_name).otherwise(
        substr(file_uri, lit(len(root_uri) + 2))
    )
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(file_uri.contains("%"), unescape_path(decoded_path)).otherwise(
        relative_path
    )
