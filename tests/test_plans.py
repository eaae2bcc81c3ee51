"""Compare each plan that has an exact result with its reference SQL on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.plans.catalog import all_plans, get_reference_sql
from tests.awkward_inputs import make_edge_case_tables
from tests.support import assert_matches_sql, write_inputs

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.001")
    tables = make_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected plans concurrently, since one small plan leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda plan: plan(spark, folder).toArrow(), PLANS[name])
            for name in PLANS
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_exact_plan_matches_reference_sql(results, folder, name):
    is_ordered = name.startswith(("src_", "dw_"))
    assert_matches_sql(
        results[name].result(), folder, get_reference_sql(PLANS[name]), is_ordered
    )


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_reference_sql_returns_no_duplicate_rows(results, name):
    rows = [tuple(row.values()) for row in results[name].result().to_pylist()]
    assert len(rows) == len(set(rows))
