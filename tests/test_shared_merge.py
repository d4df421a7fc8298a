"""Tests for joining history and requests to shared covariates with an inferred schema."""

from panelcast.operators.inferred_merge import make_inferred_merger
from tests.comparing import assert_same_rows


def test_covariates_are_read_once_for_all_tables(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_rows = [("+01", "2020-01-03", "TRUE", "wet")] * 2
    covariates = spark.createDataFrame(raw_rows, ["Store", "Date", "IsHoliday", "Note"])
    covariates = covariates.mapInArrow(count_rows, covariates.schema)
    stores = spark.createDataFrame([(1, "A")], ["Store", "Type"])
    merge = make_inferred_merger(["Store", "Date", "IsHoliday"], covariates, stores)
    for is_holiday, note in ((True, "wet"), (False, None)):
        df = spark.createDataFrame(
            [(1, "2020-01-03", is_holiday)], ["Store", "Date", "IsHoliday"]
        )
        assert_same_rows(merge(df), [(1, "2020-01-03", is_holiday, note, "A")])
    assert rows_read.value == 2
