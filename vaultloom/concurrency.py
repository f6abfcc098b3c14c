"""Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(job, *args)`, which runs a job in a thread pool and returns its future.

    On exit, wait for all jobs to finish before raising the first failure, if any.
    """
    futures = []

    def submit(job: Callable[..., Result], *args: object) -> Future[Result]:
        target = inheritable_thread_target(spark)(job)
        futures.append(pool.submit(copy_context().run, target, *args))
        return futures[-1]

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run `job` on each item concurrently and return the results keyed by item."""
    with side_by_side(spark) as submit:
        futures = {item: submit(job, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
