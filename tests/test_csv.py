"""Test CSV ingestion and prediction output."""

from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from panelcast.errors import InvalidDateError
from panelcast.operators.deliveries import audit_date_strings
from panelcast.queries.deliveries_sql import CSV_LOAD_INPUTS_SQL
from panelcast.sources import csv_inputs, files, landing
from panelcast.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, session_settings
from tests.samples import friday, table


def load(
    spark, folder: Path, date_format=None, **texts: str
) -> csv_inputs.LoadedInputs:
    landing_dir = folder / "a delivery"
    landing_dir.mkdir(exist_ok=True)
    for kind, text in texts.items():
        (landing_dir / f"{kind}.csv").write_bytes(text.encode())
    return csv_inputs.load_inputs(spark, str(landing_dir), str(folder), date_format)


@pytest.mark.parametrize("ending", ["\r", "\n", "\r\n"])
def test_loads_any_line_ending_and_column_order(spark, tmp_path, ending):
    text = ending.join(["\ufeffSize,Note,Type,Store", '10,"x, y",A,1', "", "NA,, B ,2"])
    loaded = load(spark, tmp_path, stores=text)
    assert_same_rows(loaded.table("stores"), [(1, "A", 10), (2, "B", None)])


def test_rejected_lines_include_raw_text_and_reason(spark, tmp_path):
    # Synthetic lines, deliberately malformed for this test.
    reason_by_line = {
        '1,1,2021-01-01,"true': "broken_quoting",
        "1,1,2021-01-01,true,": "too_many_fields",
        "1,1,2021-13-45,true": "unreadable_week_date",
        "Store,Dept,Date,IsHoliday": "unreadable_store_id",
    }
    loaded = load(
        spark,
        tmp_path,
        test="\n".join(["Store,Dept,Date,IsHoliday", *reason_by_line, "1,1"]),
    )
    assert_same_rows(
        loaded.rejected().select("line", "reason"), [*reason_by_line.items()]
    )
    assert_same_rows(loaded.table("test"), [(1, 1, None, None)])


def test_header_is_detected_once_across_file_splits(spark, tmp_path):
    text = "\r\n" * 1500 + "Type,Store\r\n" + "".join(f"A,{n}\r\n" for n in range(2000))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        loaded = load(spark, tmp_path, stores=text)
    assert_same_rows(loaded.table("stores"), [(n, "A", None) for n in range(2000)])
    assert loaded.rejected().isEmpty()


def test_parses_custom_date_format(spark, tmp_path):
    loaded = load(
        spark, tmp_path, "dd/MM/yyyy", test="Date\n05/02/2010\n30/02/2010\nNA"
    )
    assert_same_rows(
        loaded.table("test").select("week_date"), [(date(2010, 2, 5),), (None,)]
    )
    assert_same_rows(loaded.rejected().select("line"), [("30/02/2010",)])


def test_reload_overwrites_tables(spark, tmp_path):
    load(spark, tmp_path, stores="Store\n1\n2")
    assert_same_rows(
        load(spark, tmp_path, stores="Store\n3").table("stores"), [(3, None, None)]
    )


def test_landing_files_are_written_byte_for_byte(spark, tmp_path):
    csv_files_df = table(
        spark, "csv_files", [(1, "train", "\ufeffé\r"), (2, "a/b", None)]
    )
    folder = tmp_path / "100% new"
    landing.write_landing_files(csv_files_df, str(folder))
    bytes_by_filename = {path.name: path.read_bytes() for path in folder.iterdir()}
    assert bytes_by_filename == {
        "1-train.csv": "\ufeffé\r".encode(),
        "2-a%2Fb.csv": b"",
    }


def test_loads_from_hadoop_only_filesystem(spark, awkward_dir, tmp_path):
    mount_key = "fs.viewfs.mounttable.deliveries.link./mounted"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    folder = "viewfs://deliveries/mounted"
    landing.write_landing_files(
        read_table(spark, awkward_dir, "csv_files"), f"{folder}/delivery"
    )
    loaded = csv_inputs.load_inputs(spark, f"{folder}/delivery", folder)
    assert_matches_sql(loaded.accepted(), CSV_LOAD_INPUTS_SQL, awkward_dir)


def test_strict_date_parsing_reports_invalid_value(spark):
    csv_files_df = table(
        spark, "csv_files", [(1, "test", "Date\nNA\n2021-02-28\n2021-02-30")]
    )
    with pytest.raises(InvalidDateError, match="2021-02-30"):
        audit_date_strings(csv_files_df, strict=True)


@contextmanager
def stopping_after(n_renames: int):
    """Allow ``n_renames`` file renames, then raise and expect ``InterruptedError`` on the next."""
    original_move, call_counter = files.move, count()

    def failing_move(*args):
        if next(call_counter) == n_renames:
            raise InterruptedError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        yield
