"""Tests that force the code paths for large or skewed data on small inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.concurrency import spread
from panelcast.errors import InvalidSettingError
from panelcast.models import training_data
from panelcast.operators import joins, ordering
from panelcast.queries import features
from panelcast.schemas import COVARIATES
from panelcast.sources import csv_inputs, workspace
from tests.comparing import assert_same_rows, session_settings
from tests.samples import friday, table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling broadcasts, single-task sorts and AQE coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(ordering, "SINGLE_SORT_ROW_LIMIT", 0)
    with session_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        yield


def test_large_feature_plan_avoids_non_scalable_operators(
    spark, chain_dir, as_if_large
):
    plan = final_plan(features.training_features(spark, chain_dir))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_small_lookup_tables_are_broadcast(spark, chain_dir):
    with session_settings(spark, NO_BROADCAST):
        plan = final_plan(features.training_features(spark, chain_dir))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (3, 1)


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(0, 90_000, 1, 16).select(
        key.alias("key"), F.xxhash64("id").alias("x")
    )
    counts_df = spark.range(-1, 1000).groupBy(F.col("id").alias("key")).count()
    with session_settings(spark, {**NO_BROADCAST, **LOW_SKEW_THRESHOLDS}):
        joined_df = joins.join_lookup(skewed_df, counts_df, ["key"])
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max("x"), F.sum("count"))
        )


def test_hot_covariate_key_is_split_across_tasks(spark):
    week_cols = {"week_date": F.lit(friday(0)), "is_holiday": F.lit(False)}
    store_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    value_cols = dict.fromkeys(COVARIATES, F.sin("id"))
    covariates = spark.range(0, 90_000, 1, 16).withColumns(
        {"store_id": store_id, **week_cols, **value_cols}
    )
    df = spark.range(90_000).toDF("store_id").withColumns(week_cols)
    with session_settings(
        spark, {**NO_BROADCAST, **NO_COALESCING, **LOW_SKEW_THRESHOLDS}
    ):
        joined_df = joins.join_covariates(*map(workspace.checkpoint, (df, covariates)))
        task_ids = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pandas()
            .task
        )
    assert len(task_ids) == 119_999
    assert task_ids.value_counts().max() < 6_000


@pytest.mark.parametrize(
    "job",
    [
        features.scoring_features,
        features.scoring_features_frozen,
        features.merge_scoring_sources,
    ],
)
def test_scoring_pushes_week_filter_down_to_covariate_scan(spark, awkward_dir, job):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(job(spark, awkward_dir))
    scans = [line for line in plan.splitlines() if "store_covariates" in line]
    assert scans and all("GreaterThanOrEqual(week_date" in scan for scan in scans)


def test_training_partition_size_is_configurable():
    n_rows = 84_000_000
    assert training_data.partition_count(n_rows) == 81
    assert training_data.partition_count(n_rows, rows_per_partition=25_000) == 3360
    assert training_data.partition_count(0, rows_per_partition=25_000) == 1
    with pytest.raises(InvalidSettingError, match="rows_per_partition"):
        training_data.partition_count(n_rows, rows_per_partition=0)


@pytest.mark.parametrize("n_copies", [2, 800])
def test_salting_counts_duplicates_only_in_skewed_partitions(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr(training_data, "FEWEST_ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(training_data, "COPIES_PER_LOT", 7)
    data = [(n,) for n in range(1600)] + [(-1,)] * n_copies
    salted_df = training_data.with_salt(
        spark.createDataFrame(data, "value BIGINT"), len(data)
    )
    assert ("Exchange" in final_plan(salted_df)) == (n_copies == 800)
    assert_same_rows(
        [(row.value,) for row in salted_df.collect() for _ in range(row.n_copies)], data
    )


def test_duplicate_rows_are_indexed_across_multiple_tasks(spark, as_if_large):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        F.lit(7).alias("value")
    )
    sizes_df = (
        ordering.with_range_number(duplicates_df, ["value"]).groupBy("range_no").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 1000
    indexed_df = ordering.with_row_index(
        duplicates_df, ["value"], "position", max_rows=4000
    )
    assert_same_rows(indexed_df, [(7, position) for position in range(4000)])


@pytest.mark.parametrize("store", [workspace.stage, workspace.checkpoint])
def test_spread_balances_duplicate_rows_across_partitions(spark, store):
    value = F.when(F.col("id") % 10 == 0, F.xxhash64("id")).otherwise(7).alias("value")
    df = store(spark.range(0, 400_000, 1, 1).select(value))
    sizes = [
        size for _, size in spread(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) >= min(spark.sparkContext.defaultParallelism, 8)
    assert sum(sizes) == 400_000 and max(sizes) < 1.2 * min(sizes)


def test_running_totals_accumulate_across_range_partitions_per_group(
    spark, as_if_large
):
    df = spark.range(900).select(
        (F.col("id") >= 800).alias("group"), "id", F.lit(2).alias("n")
    )
    totals_df = ordering.running_totals(df, ["group"], "id", ["n"])
    assert_same_rows(
        totals_df.select("id", "n_so_far", "n_total"),
        [(n, 2 * (n % 800 + 1), 1600 if n < 800 else 200) for n in range(900)],
    )


def test_median_is_exact_for_group_spanning_many_range_partitions(spark, as_if_large):
    value = F.when(F.col("id") < 300_000, F.col("id") * 7 % 300_000).otherwise(
        F.col("id") % 2
    )
    df = spark.range(300_004).select(
        (F.col("id") < 300_000).alias("group"), value.alias("value")
    )
    medians_df = ordering.lower_medians(df, ["group"], "value")
    assert_same_rows(medians_df, [(True, 300_000, 149_999, 1), (False, 4, 0, 2)])


def test_header_detection_does_not_sort_lines(spark, tmp_path, monkeypatch):
    (tmp_path / "stores.csv").write_text("Store\n" + "1\n" * 2000)
    monkeypatch.setattr(csv_inputs, "checkpoint", lambda df: df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        headers = csv_inputs.CsvFilesWithHeaders.of(
            csv_inputs.read_raw_lines(spark, str(tmp_path))
        ).headers
        assert "Sort" not in final_plan(headers)
        assert [(row.header, row.n_splits) for row in headers.collect()] == [
            (["Store"], 4)
        ]


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
