"""Test the lifecycle of intermediate tables and their effect on the Spark session config."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from panelcast.llm.scratch import (
    SHUFFLE_CLEANUP,
    Scratch,
    _eager_shuffle_cleanup,
    persist_result,
)


def input_files_exist(df: DataFrame) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(spark.range(4))
        persisted_df = persist_result(second_df)
        scratch.release(first_df)
        assert not input_files_exist(first_df) and input_files_exist(second_df)
    assert not input_files_exist(second_df) and persisted_df.count() == 4


def test_overlapping_cleanup_contexts_restore_session_config(spark):
    first = _eager_shuffle_cleanup(spark)
    second = _eager_shuffle_cleanup(spark)
    first.__enter__()
    with second:
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        first.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None


@pytest.mark.parametrize("choice", ["true", "false"])
def test_explicit_shuffle_cleanup_setting_is_not_overridden(spark, choice):
    spark.conf.set(SHUFFLE_CLEANUP, choice)
    try:
        with _eager_shuffle_cleanup(spark):
            assert spark.conf.get(SHUFFLE_CLEANUP) == choice
        assert spark.conf.get(SHUFFLE_CLEANUP) == choice
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)
