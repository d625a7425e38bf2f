"""Running independent Spark actions side by side.

Spark schedules jobs submitted from different driver threads concurrently, so writes that
do not depend on each other (four bronze copies, three gold tables) overlap instead of
waiting for each other's last, smallest tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run each callable in its own thread; return their results by name, in input order.

    The first failure is raised once all tasks have finished.
    """
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
