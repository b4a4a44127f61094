import pyarrow as pa
import pytest
from pyarrow import fs

from farelake.errors import InputError
from farelake.sources import named_files
from farelake.sources.tables import read_table
from tests.helpers import read_data_files, rows, settings, table, write_files


def archive(spark, files):
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return table(spark, "bronze_csv_lines", lines[::-1])


def test_multi_chunk_file_has_single_header(spark, tmp_path):
    lines_df = spark.range(9).selectExpr(
        "'x' AS file_path", "id AS line_no", "string(id) AS text"
    )
    named_files.write_files(
        named_files.partition_into_chunks(lines_df, 2), str(tmp_path), header="é:"
    )
    assert read_data_files(tmp_path) == {"x": "é:012345678".encode()}


def test_writer_yields_temp_files_incrementally(tmp_path):
    paths = [f"{i}.csv" for i in range(2500)]
    lines = pa.record_batch({"path": paths, "piece": [0] * len(paths), "text": paths})
    batches = named_files._Writer(
        fs.LocalFileSystem(), str(tmp_path), b""
    ).write_drafts(iter([lines]))
    first_batch = next(batches)
    assert len(first_batch) == len(list(tmp_path.iterdir())) < len(paths)
    temp_files = rows(pa.Table.from_batches([first_batch, *batches]))
    assert [
        (path, (tmp_path / temp_file).read_text()) for path, _, temp_file in temp_files
    ] == [(path, path) for path in paths]
