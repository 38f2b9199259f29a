"""Test jobs against their SQL definitions on sample, edge-case and empty tables."""

import pytest

from holdfast.catalog import JOBS
from holdfast.definitions import has_definition
from tests.compare import assert_matches_definition

pytestmark = pytest.mark.side_by_side

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]
JOBS_TESTED_SEPARATELY = {
    "csv_auto_load",
    "dataset_profile",
    "query_dashboard_refresh",
    "warehouse_publish",
}
APPROXIMATE_JOBS = sorted(set(JOBS) - {*JOBS_WITH_DEFINITIONS, *JOBS_TESTED_SEPARATELY})
ORDERED_JOBS = {
    "churn_risk_users",
    "churn_risk_export",
    "vip_customers",
    "reengagement_targets",
    "revenue_loss_summary",
    "cohort_revenue_analysis",
}


def assert_job_matches_definition(spark, name: str, data_dir: str) -> None:
    assert_matches_definition(
        JOBS[name](spark, data_dir), name, data_dir, in_order=name in ORDERED_JOBS
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_definition_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_definition(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_definition_on_edge_cases_with_large_scale_plans(
    strained, awkward_dir, name
):
    assert_job_matches_definition(strained, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_definition_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_definition(spark, name, empty_dir)


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_jobs_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
