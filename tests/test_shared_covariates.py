"""Tests for caching covariates once and reusing them across joins."""

from panelcast.operators import joins
from panelcast.sources.tables import read_tables
from tests.comparing import assert_same_rows


def test_joins_use_cached_covariates_only_inside_context_manager(spark, awkward_dir):
    sales, covariates = read_tables(
        spark, awkward_dir, "sales_history", "store_covariates"
    )

    def uses_cache(df) -> bool:
        joined = joins.join_covariate_means(df, covariates)
        return (
            "InMemoryRelation"
            in joined._jdf.queryExecution().optimizedPlan().toString()
        )

    with joins.sharing_covariates(covariates):
        assert uses_cache(sales) and uses_cache(sales.drop("dept_id"))
        cached_rows = joins.join_covariate_means(sales, covariates).collect()
    assert not uses_cache(sales)
    assert_same_rows(
        joins.join_covariate_means(sales, covariates), list(map(tuple, cached_rows))
    )
