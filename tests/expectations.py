"""Expected results for exact queries, from reference SQL or the reference implementation of the trading rules."""

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from driftline.plans import all_queries, expected_sql
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.trading_by_hand import ReferenceResults

QUERIES = all_queries()
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if expected_sql(query) or hasattr(ReferenceResults, name)
]

get_reference_results = cache(ReferenceResults)


def assert_query_result(name: str, actual: DataFrame | pa.Table, data_dir: str) -> None:
    if sql := expected_sql(QUERIES[name]):
        assert_matches_sql(actual, sql, data_dir)
    else:
        assert_rows_equal(actual, getattr(get_reference_results(data_dir), name)())
