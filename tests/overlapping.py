"""Run parametrized test cases concurrently, since each spends most of its time waiting on small Spark jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(name)`` for each selected test that uses the calling module-scoped fixture."""
    selected_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name)
            for name in [item.callspec.params["name"] for item in selected_items]
        }
        pool.shutdown(cancel_futures=True)
