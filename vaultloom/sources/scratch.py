"""Intermediate results, written to the cluster's shared folder so that they outlive executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from vaultloom.session import is_local
from vaultloom.sources.files import hadoop_path
from vaultloom.sources.sizes import is_small

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vaultloom-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A path in the shared folder that nothing else uses.

    What is written there is removed with the enclosing `scratch_scope`, or else when the
    application ends.
    """
    path = f"{_create_run_folder(spark.sparkContext, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    register_cleanup(lambda: _delete_folder(spark, path))
    return path


@cache
def _create_run_folder(context: SparkContext, shared: str) -> str:
    """Create this application's root scratch directory, which is deleted on exit."""
    run_dir = f"{shared}/vaultloom-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(context, run_dir)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return run_dir


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    fs, fs_path = hadoop_path(spark, scratch_dir)
    fs.delete(fs_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate results and scratch directories created in the block."""
    with ExitStack() as cleanup_stack:
        token = _SCOPE.set(cleanup_stack)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the enclosing `scratch_scope`, if any, exits."""
    if (cleanup_stack := _SCOPE.get()) is not None:
        cleanup_stack.callback(callback)


def self_cleaning[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to eagerly materialize its result and delete its intermediate data."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        return materialize_and_clean_up(partial(compute, *args, **kwargs)).rows

    return wrapper


def materialize_and_clean_up(
    compute: Callable[[], DataFrame], **metrics: str
) -> Materialized:
    """Materialize the result of `compute`, then delete the intermediate data it wrote."""
    with scratch_scope():
        result_df = compute()
        cleanup_stack = _SCOPE.get().pop_all()
    with cleanup_stack:
        return Materialized(result_df, **metrics)


class Materialized:
    """A DataFrame materialized to Parquet, so `rows` has truncated lineage and an exact size.

    Keyword arguments are SQL aggregates observed during the write, without an extra pass, and are
    then available by subscript. This object owns its files. They are deleted by `discard`, on exit
    from a `with` block or the enclosing `scratch_scope`, or otherwise when the application ends.
    Pass `session` to read them back in a different session from that of `rows`, such as when
    `rows` is a micro-batch, which has its own session.
    """

    def __init__(
        self, rows: DataFrame, session: SparkSession | None = None, /, **metrics: str
    ):
        self._spark = session or rows.sparkSession
        self._folder = new_folder(self._spark, "scratch")
        observation = Observation()
        if metrics:
            metric_exprs = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
            rows = rows.observe(observation, *metric_exprs)
        rows.write.parquet(self._folder)
        self.metrics = observation.get if metrics else {}
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def __getitem__(self, metric: str) -> Any:
        return self.metrics[metric]

    def discard(self) -> None:
        """Delete the materialized files. `rows` cannot be read afterwards."""
        _delete_folder(self._spark, self._folder)

    def __enter__(self) -> Materialized:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame so that repeated reads, as in hot key detection, are cheap."""
    return rows if is_small(rows) else Materialized(rows).rows
