"""Tests for loading CSV deliveries with schema inference and joining the resulting tables."""

import json
from pathlib import Path

import pytest

from panelcast import cli
from panelcast.errors import InvalidSettingError, PanelcastError
from panelcast.operators.features import merge_sources
from panelcast.operators.inferred_merge import merge_inferred
from panelcast.queries import deliveries
from panelcast.sources import csv_inferred
from tests.comparing import assert_same_rows, session_settings
from tests.samples import friday, table, write_tables


def write_delivery(folder: Path, files: dict[str, str]) -> str:
    delivery_dir = folder / "delivery"
    delivery_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (delivery_dir / f"{name}.csv").write_bytes(text.encode())
    return str(delivery_dir)


def load(spark, folder: Path, files: dict[str, str]) -> csv_inferred.InferredInputs:
    return csv_inferred.load_inferred(spark, write_delivery(folder, files), str(folder))


def test_infers_first_type_matching_all_column_values(spark, tmp_path):
    # The last two lines are synthetic and deliberately malformed.
    lines = [
        "Whole,Huge,Amount,Flag,Mixed,Date,Note,Void",
        f'+7,{2**63},1e2,TRUE,1,2021-01-01,"é, ""🙂""",NA',
        "-2,1,.5,false,true",
        '1,1,1,true,1,x, "y"',
        "1,1,1,true,1,x,y,z,too many",
    ]
    inputs = load(spark, tmp_path, {"4-offers": "\r".join(lines)})
    assert_same_rows(
        inputs.columns().drop("file_id", "file_kind", "table_type"),
        [
            (1, "Whole", "bigint", 2, 0, 5.0),
            (2, "Huge", "double", 2, 0, 2.0**63),
            (3, "Amount", "double", 2, 0, 100.5),
            (4, "Flag", "boolean", 2, 0, 1.0),
            (5, "Mixed", "string", 2, 0, 5.0),
            (6, "Date", "string", 1, 1, 10.0),
            (7, "Note", "string", 1, 1, 6.0),
            (8, "Void", "empty", 0, 2, None),
        ],
    )
    assert_same_rows(
        inputs.table("offers"),
        [
            (4, 7, 2.0**63, 100.0, True, "1", "2021-01-01", 'é, "🙂"', None),
            (4, -2, 1.0, 0.5, False, "true", None, None, None),
        ],
    )
    assert_same_rows(
        inputs.rejected().select("file_id", "line", "reason"),
        [(4, lines[3], "broken_quoting"), (4, lines[4], "too_many_fields")],
    )


def test_single_value_at_end_of_later_file_widens_column_type(spark, tmp_path):
    first = load(
        spark, tmp_path, {"1-stores": "Store,Size\n007,10", "2-test": "Size\ntrue"}
    )
    assert first.table("stores").dtypes[1:] == [("Store", "bigint"), ("Size", "bigint")]
    later_csv = "Note,Size,Store\n" + ",1,1\n" * 3000 + "new,2.5,web"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4001"}):
        second = load(spark, tmp_path, {"3-stores": later_csv})
    counts_df = (
        second.table("stores").groupBy("file_id", "Store", "Size", "Note").count()
    )
    expected = [
        (1, "007", 10.0, None, 1),
        (3, "1", 1.0, None, 3000),
        (3, "web", 2.5, "new", 1),
    ]
    assert_same_rows(counts_df, expected)
    types_df = (
        second.columns()
        .filter("column_name = 'Size'")
        .select("file_type", "table_type")
    )
    assert_same_rows(
        types_df, [("bigint", "double"), ("boolean", "boolean"), ("double", "double")]
    )


def test_preserves_values_of_duplicate_and_unusual_column_names(spark, tmp_path):
    header = "STORE,Store,Store,,file_id,a.b `c`"
    inputs = load(
        spark, tmp_path, {"9-a%2Fb": f"{header}\n1,2,3,4,5,6", "bare": "Only"}
    )
    assert inputs.kinds() == ["a/b", "bare"]
    columns = [
        "file_id",
        "STORE_2",
        "Store",
        "Store_3",
        "unnamed",
        "file_id_2",
        "a.b `c`",
    ]
    assert inputs.table("a/b").first().asDict() == dict(
        zip(columns, [9, 1, 2, 3, 4, 5, 6])
    )
    assert inputs.table("bare").isEmpty()
    merged_df = merge_inferred(*map(inputs.table, ("a/b", "features", "bare")))
    assert_same_rows(merged_df, [(9, 1, 2, 3, 4, 5, 6, None)])


def test_rejects_files_exceeding_column_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_inferred, "MOST_COLUMNS", 3)
    with pytest.raises(PanelcastError, match="lack a header"):
        load(spark, tmp_path, {"1-train": "1,2\n3,4", "2-train": "5,6"})


def test_joins_preserve_extra_columns_when_join_key_types_differ(spark, tmp_path):
    stores_csv = "Store,Type,Note\n10000000.0,A,corner"
    csv_files = [
        (
            1,
            "train",
            "Store,Date,IsHoliday,Note\n10000000,2021-01-01,true,late\n2,2021-01-01,true",
        ),
        (
            2,
            "features",
            "Store,Date,IsHoliday,Note,Wind\n+10000000,2021-01-01 0:00,TRUE,gale,9",
        ),
        (3, "features", "Store,IsHoliday\nStore,IsHoliday"),
        (4, "stores", stores_csv),
        (5, "stores", stores_csv),
    ]
    data_dir = write_tables(tmp_path, csv_files=csv_files)
    deliveries.csv_load_inferred(spark, data_dir, f"{tmp_path}/job")
    merged = spark.read.parquet(f"{tmp_path}/job/merged/train").drop(
        "file_id", "Date", "IsHoliday"
    )
    assert merged.columns == [
        "Store",
        "Note",
        "Note_covariates",
        "Wind",
        "Type",
        "Note_stores",
    ]
    assert_same_rows(
        merged, [(10**7, "late", "gale", 9, "A", "corner"), (2, *[None] * 5)]
    )


def test_merging_typed_tables_preserves_extra_columns(spark):
    tables = {
        "forecast_requests": (1, 1, friday(0), False),
        "store_covariates": (1, friday(0), 50.0, None, None, None, False),
        "stores": (1, "A", 10),
    }
    dfs = (
        table(spark, x, [row]).selectExpr("*", f"'{x}' AS Note")
        for x, row in tables.items()
    )
    assert_same_rows(
        merge_sources(*dfs).select("Note", "Note_covariates", "Note_stores"),
        [tuple(tables)],
    )


def test_detects_type_outliers_across_all_files_of_same_kind(spark, tmp_path):
    # The outliers and malformed line are synthetic. Size is exactly 90% numeric; Code is below 90%.
    files = {
        "1-stores": "Size,Open,Code\n" + "1.5,true,7\n" * 30 + "2,FALSE,x\n" * 6,
        "2-stores": 'Open,Size\n1,big\nNA,big\nyes,true\n,1e999\n,\n"broken,words',
        "3-offers": "Size\nbig",
    }
    delivery_dir = write_delivery(tmp_path, files)
    assert_same_rows(
        csv_inferred.find_type_outliers(spark, delivery_dir).drop("file_kind"),
        [
            (2, 1, "Open", "flag", "1", 1),
            (2, 1, "Open", "flag", "yes", 1),
            (2, 2, "Size", "number", "big", 2),
            (2, 2, "Size", "number", "true", 1),
            (2, 2, "Size", "number", "1e999", 1),
        ],
    )
    outliers_df = csv_inferred.find_type_outliers(spark, delivery_dir, usual_percent=91)
    assert_same_rows(outliers_df.select("value"), [("1",), ("yes",)])
    with pytest.raises(InvalidSettingError):
        csv_inferred.find_type_outliers(spark, delivery_dir, usual_percent=50)


def test_cli_loads_and_joins_with_custom_date_format(spark, tmp_path, capsys):
    files = {
        "train": "Store,Date,Note\n1,5/3/2021,x",
        "features": "Store,Date,Wind\n1,05/03/2021,9",
    }
    command = [
        "load",
        write_delivery(tmp_path, files),
        f"{tmp_path}/out",
        "--date-format",
        "d/M/yyyy",
    ]
    assert cli.main(command) == 0
    summaries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [summary["kind"] for summary in summaries] == ["features", "train"]
    assert summaries[0]["columns"]["Wind"] == "bigint"
    merged_df = spark.read.parquet(f"{tmp_path}/out/merged/train")
    assert_same_rows(merged_df.select("Note", "Wind"), [("x", 9)])
