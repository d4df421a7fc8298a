"""Tests for loading CSV deliveries made up of many small files."""

from panelcast.sources.csv_inputs import load_inputs
from tests.comparing import assert_same_rows, session_settings


def test_small_files_are_coalesced_and_parsed_with_their_own_headers(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    for n in range(6 * n_cores):
        text = f"Store,Size\n{n},7\n" if n % 2 else f"\nSize,Store\n7,{n}\n"
        (delivery_dir / f"{n}-stores.csv").write_text(text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        inputs = load_inputs(spark, str(delivery_dir), str(tmp_path / "job"))
    assert len(inputs.stored.inputFiles()) <= 2 * n_cores
    assert inputs.rejected().isEmpty()
    assert_same_rows(inputs.table("stores"), [(n, None, 7) for n in range(6 * n_cores)])
