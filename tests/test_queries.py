"""Test queries against their reference SQL definitions."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starmart.catalog import all_queries
from starmart.definitions import has_sql_definition
from tests.support import assert_matches_reference, get_final_plan

QUERIES = all_queries()
QUERIES_WITH_REFERENCE = [name for name in QUERIES if has_sql_definition(name)]
RESULT_TYPES = dict(
    line.split(" ", 1)
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)
CORE_QUERIES = ["fato_sales", "fato_payments", "sales_cube", "sales_by_payment_type"]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Start the selected tests' queries concurrently, as one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        result = QUERIES[name](spark, data_dir)
        return result, get_final_plan(result), data_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, shop): pool.submit(
                run_query, name, request.getfixturevalue(f"{shop}_dir")
            )
            for name, shop in ((case["name"], case["shop"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, shop",
    [(name, "dirty") for name in QUERIES_WITH_REFERENCE]
    + [(name, "sample") for name in CORE_QUERIES],
)
def test_query_matches_reference_sql(runs, name, shop):
    result, plan, data_dir = runs[name, shop].result()
    assert_matches_reference(result, name, data_dir)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
