"""Run test cases concurrently, since jobs on small inputs spend most of their time in Spark query planning."""

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[Hashable, Future]:
    """Return a `run_case` future per `case` of the selected tests that use the calling module-scoped fixture."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {
            case: pool.submit(run_case, case)
            for case in dict.fromkeys(t.callspec.params["case"] for t in tests)
        }
