"""Runs independent Spark actions (table writes) at the same time.

Spark schedules jobs submitted from several threads concurrently, so writing
independent tables together keeps the cluster busy instead of waiting for the
smallest table's last task.  Each action's outcome is kept: a failure is
returned, not raised, so the caller decides how to report it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(actions: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T | BaseException]:
    """Runs every action, returning each one's result or the exception it raised."""
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        out: dict[str, T | BaseException] = {}
        for name, fut in futures.items():
            err = fut.exception()
            out[name] = err if err is not None else fut.result()
        return out


def raise_first(results: dict[str, object]) -> None:
    """Raises the first failure among ``results``, if any."""
    for value in results.values():
        if isinstance(value, BaseException):
            raise value
