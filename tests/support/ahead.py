"""Run parametrized test cases concurrently, since each one mostly waits for small Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_THREADS = 6


def run_cases_in_background(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case(*case)`` for each selected test that uses the calling module fixture; yield futures by case."""
    cases = dict.fromkeys(
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(_THREADS)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
