"""Submit independent Spark jobs together.

The scheduler accepts jobs from several driver threads at once. Writing several
tables, or loading several extracts, this way keeps the cluster busy while a small
table's job would otherwise leave most executors idle. The work inside each job is
still distributed; the threads only submit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Mapping[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run every task, at most `max_parallel` at a time; re-raise the first failure
    after all have finished, so no job is left running unobserved."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    results, first_error = {}, None
    for name, fut in futures.items():
        err = fut.exception()
        if err is not None:
            first_error = first_error or err
        else:
            results[name] = fut.result()
    if first_error is not None:
        raise first_error
    return results
