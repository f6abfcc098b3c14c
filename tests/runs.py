"""Run the built-in jobs concurrently, since a single job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pytest

from tests.support import run_duckdb_query, collect_tuples
from vaultloom.plans.catalog import all_jobs

JOBS = all_jobs()

# Fixture names for the Spark session and data directory of each scenario.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@dataclass(frozen=True)
class JobRuns:
    """Jobs submitted against one data directory."""

    data_dir: str
    started: dict[str, Future[pa.Table]]

    def result(self, job: str) -> pa.Table:
        return self.started[job].result()

    def sql(self, query: str, **tables: pa.Table) -> list[tuple]:
        """Run a DuckDB query over the same data and return its rows."""
        return collect_tuples(run_duckdb_query(self.data_dir, query, **tables))


@contextmanager
def selected_runs(request: pytest.FixtureRequest) -> Iterator[JobRuns]:
    """Submit every `job` that has a selected test in the requesting module."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in tests)

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    try:
        yield JobRuns(
            data_dir, {name: pool.submit(run_job, name) for name in job_names}
        )
    finally:
        pool.shutdown(cancel_futures=True)
