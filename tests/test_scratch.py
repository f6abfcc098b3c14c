"""Intermediate results in the shared folder, and jobs that run side by side."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from vaultloom.concurrency import side_by_side
from vaultloom.sources.scratch import (
    Materialized,
    scratch_scope,
    self_cleaning,
    shared_folder,
)
from vaultloom.sources.tables import Namespace


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Materialized(spark.range(5), total="sum(id)") as materialized:
        files = [
            Path(unquote(urlparse(uri).path)) for uri in materialized.rows.inputFiles()
        ]

        assert (materialized["total"], materialized.rows.count()) == (10, 5)
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)


def list_shared_files(spark) -> set[Path]:
    return set(Path(shared_folder(spark)).rglob("*.parquet"))


def test_scratch_scope_cleans_up_only_its_own_resources_across_threads(spark):
    outer_result = Materialized(spark.range(2))
    files_before = list_shared_files(spark)

    with scratch_scope(), side_by_side(spark) as submit:
        submit(Materialized, spark.range(3))
        namespace = Namespace.fresh(spark, "test")
        namespace.store("t", outer_result.rows)

    assert list_shared_files(spark) == files_before
    assert not spark.catalog.databaseExists(namespace.name)


def test_self_cleaning_keeps_only_result_files(spark):
    files_before = list_shared_files(spark)

    double_ids = self_cleaning(
        lambda df: Materialized(df).rows.selectExpr("2 * id AS id")
    )
    result_df = double_ids(spark.range(3))

    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]
    assert len(list_shared_files(spark) - files_before) == len(result_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_parallel_jobs_all_finish_before_error_propagates(spark):
    counts = []
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        submit(lambda: counts.append(spark.range(3).count()))

    assert counts == [3]
