"""Tests that whole-file reads of small files match Spark's line reader."""

from codecs import BOM_UTF8

import pytest

from panelcast.sources import csv_inputs

# Synthetic test data, including deliberately invalid encodings.
FILE_CONTENTS = [
    b"",
    BOM_UTF8,
    b"\r\n\n",
    b"a",
    BOM_UTF8 + b"Store,Size\r\n1,2\r\n\r\n3,4",
    BOM_UTF8 * 2 + b"Store\r1\r" + BOM_UTF8 + b"2\r",
    BOM_UTF8 + b"\n\nStore,Type\n1,\xff\xc3\r2,\xc3\xa9\x85\n",
    "Type\n \x0b\x85 \n".encode(),
    b"Store\n" + b"1\n" * 50,
]


@pytest.mark.parametrize("whole_bytes", [0, 50, csv_inputs.WHOLE_FILE_BYTES])
def test_whole_file_read_matches_line_reader(spark, tmp_path, monkeypatch, whole_bytes):
    monkeypatch.setattr(csv_inputs, "WHOLE_FILE_BYTES", whole_bytes)
    for file_id, content in enumerate(FILE_CONTENTS):
        (tmp_path / f"{file_id}-stores.csv").write_bytes(content)

    def collect_lines_and_headers(raw_df) -> tuple[list, list]:
        csv_files = csv_inputs.CsvFilesWithHeaders.of(raw_df)
        lines_df = csv_files.data_lines().selectExpr("file_path", "hex(line)")
        headers_df = csv_files.headers.select("file_id", "header")
        return sorted(lines_df.collect()), sorted(headers_df.collect())

    actual_df = csv_inputs.read_raw_lines(spark, str(tmp_path))
    expected_df = csv_inputs._with_file_metadata(spark.read.text(str(tmp_path)))
    assert collect_lines_and_headers(actual_df) == collect_lines_and_headers(
        expected_df
    )
    needs_line_reader = whole_bytes < max(map(len, FILE_CONTENTS))
    assert (
        "FileScan text" in actual_df._jdf.queryExecution().toString()
    ) == needs_line_reader
