"""Tests that each plan with reference SQL matches it on the sample, edge-case and empty datasets."""

import pytest

from farelake.plans.catalog import all_plans, get_reference_sql
from tests.comparing import assert_matches_sql, start_checks_in_parallel

SQL_PLANS = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}

# Columns excluded from the comparison because their values are intentionally unspecified.
# The ingest tests check their properties.
OPEN_COLUMNS = {
    "ingest_run": ["finished_at"],
    "ingest_attempts": ["write_error"],
    "route_upsert": ["route_id"],
    "search_config_upsert": ["search_id"],
    "snapshot_append": ["snapshot_id"],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, table_folders):
    def check_plan(name, tables):
        plan = SQL_PLANS[name]
        folder = table_folders[tables]
        if (name, tables) == ("latest_raw_offers", "empty"):
            with pytest.raises(FileNotFoundError, match="no .json file"):
                plan(spark, folder)
        else:
            assert_matches_sql(
                plan(spark, folder).drop(*OPEN_COLUMNS.get(name, [])),
                get_reference_sql(plan),
                folder,
            )

    yield from start_checks_in_parallel(request, check_plan)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_PLANS)
def test_plan_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
