"""Tests that every query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries import QUERIES, get_equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def check_query(query):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, get_equivalent_sql(query), data_dir)
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in get_physical_plan(result_df)

    items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, QUERIES[name]) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
