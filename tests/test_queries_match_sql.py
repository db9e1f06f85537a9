"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from healthspark.queries.catalog import get_all_queries
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        return get_all_queries()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    query_args = [
        (case["name"], request.getfixturevalue(case["dataset"])) for case in cases
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {args: pool.submit(run_query, *args) for args in query_args}
    yield lambda name, data_dir: futures.pop((name, data_dir)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "values", [[1.0], [1.0, 2.001], [1.0, None], [1, 2], [1.0, 2.0, 2.0]]
)
def test_assert_same_rows_detects_mismatches(values):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": values}), pa.table({"x": [2.0, 1.0]}))
