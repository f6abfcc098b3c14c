"""End-to-end CLI tests, from the object store to the vault."""

from __future__ import annotations

import pytest

from tests import golden
from tests.support import bag
from vaultloom.cli import main
from vaultloom.plans.catalog import all_jobs


@pytest.fixture
def databases(spark, tmp_path) -> list[str]:
    return [
        "--vault",
        f"vault_{tmp_path.name}",
        "--warehouse",
        str(tmp_path),
        "--segments",
        "2",
    ]


def counts(spark, databases: list[str]) -> dict[str, int]:
    return {
        name: spark.table(f"{databases[1]}.{name}").count()
        for name in golden.VAULT_COUNTS
    }


def test_initial_and_subsequent_scheduled_loads(spark, tmp_path, databases):
    store = golden.deliver(tmp_path / "store", 1, golden.LOG_CSV)
    common_args = [*databases, "--staging", "cli_staging"]
    load_args = [*common_args, "--landing", str(tmp_path / "landing")]

    assert main(["verify", *databases]) == 1
    assert (
        main(["ingest", "--store", store, *load_args, "--load-time", "2024-07-01"]) == 0
    )
    assert counts(spark, databases) == golden.VAULT_COUNTS
    assert spark.table("cli_staging.group_log_rej").count() == 6

    golden.deliver(tmp_path / "landing", 2, golden.LATE_LOG_CSV)
    assert main(["reload", *load_args, "--strict"]) == 1
    assert main(["reload", *load_args, "--delivery", "3"]) == 0
    assert main(["maintain", *databases, "--as-of", "2026-01-01"]) == 0
    assert main(["verify", *databases]) == 0
    assert counts(spark, databases) == golden.VAULT_COUNTS

    assert main(["stage", *load_args, "--delivery", "2"]) == 0
    assert main(["refresh", *common_args, "--strict"]) == 0
    assert set(counts(spark, databases).values()) == {1}


def test_stream_resumes_from_checkpoint(spark, tmp_path, databases):
    stream_args = [
        "stream",
        *databases,
        "--once",
        "--checkpoint",
        str(tmp_path / "progress"),
    ]

    for delivery, csv_text in enumerate([golden.LOG_CSV, golden.LATE_LOG_CSV]):
        assert (
            main(
                [
                    *stream_args,
                    "--landing",
                    golden.deliver(tmp_path / "in", delivery, csv_text),
                ]
            )
            == 0
        )

    assert counts(spark, databases) == golden.LATE_VAULT_COUNTS


def test_run_command_writes_job_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "hub")

    assert main(["run", "hub_groups", "--data", sample_dir, "--output", output]) == 0
    assert bag(spark.read.parquet(output)) == bag(
        all_jobs()["hub_groups"](spark, sample_dir)
    )


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0

    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
