"""Test CSV ingestion with skewed file sizes."""

from pyspark.sql import functions as F

from panelcast.sources import csv_inputs


def test_large_files_are_spread_across_partitions_and_read_once(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for n in range(64 * n_cores):
        (tmp_path / f"{n}-stores.csv").write_text(
            "Store\n" + "1\n" * (2000 if n < 30 else 1)
        )
    lines_df = csv_inputs.CsvFilesWithHeaders.of(
        csv_inputs.read_raw_lines(spark, str(tmp_path))
    ).data_lines()
    for path in tmp_path.iterdir():
        path.write_text("")
    partition_sizes = [
        size for _, size in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30 * 1999 + 64 * n_cores
    assert max(partition_sizes) < 0.85 * sum(partition_sizes)
