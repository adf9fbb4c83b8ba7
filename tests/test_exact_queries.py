"""Test every exact-result query against recorded, edge-case and empty feeds."""

import pytest

from tests.awkward_feeds import write_empty_feeds
from tests.expectations import EXACT_QUERIES, QUERIES, assert_query_result
from tests.side_by_side import run_cases


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_empty_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_recorded(request, spark, small_dir):
    return run_cases(request, lambda name: QUERIES[name](spark, small_dir).toArrow())


@pytest.fixture(scope="module")
def on_awkward(request, slicing_spark, awkward_dir):
    return run_cases(
        request, lambda name: QUERIES[name](slicing_spark, awkward_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_cases(request, lambda name: QUERIES[name](spark, empty_dir).toArrow())


@pytest.mark.parametrize("case", EXACT_QUERIES)
def test_recorded_feeds(case, on_recorded, small_dir):
    assert_query_result(case, on_recorded[case].result(), small_dir)


@pytest.mark.parametrize("case", EXACT_QUERIES)
def test_edge_case_feeds_with_all_hot_keys_sliced(case, on_awkward, awkward_dir):
    assert_query_result(case, on_awkward[case].result(), awkward_dir)


@pytest.mark.parametrize("case", QUERIES)
def test_empty_feeds(case, on_empty, empty_dir):
    result = on_empty[case].result()
    if case in EXACT_QUERIES:
        assert_query_result(case, result, empty_dir)
    else:
        assert result.num_rows == 0
