"""Command-line interface with one subcommand per scheduled or manually triggered task."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from vaultloom.functions.keys import COMPACT, PORTABLE, WIDE
from vaultloom.network.schema import ACTIVITY_VAULT, GROUP_LOG_OBJECT, SOURCE_OBJECTS
from vaultloom.network.warehouse import Warehouse
from vaultloom.plans.catalog import all_jobs
from vaultloom.session import build_session, is_local
from vaultloom.sources.files import qualify_path
from vaultloom.sources.object_store import fetch_objects, stream_object
from vaultloom.sources.scratch import scratch_scope
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig, await_all
from vaultloom.streaming.vault import VaultFeed
from vaultloom.vault.audit import IntegrityError, verify_integrity
from vaultloom.vault.model import LoadStamp, VaultModel
from vaultloom.vault.store import UnresolvedRowsError, Vault

log = logging.getLogger(__name__)

Options = argparse.Namespace

_KEY_SCHEMES = {"wide": WIDE, "compact": COMPACT, "portable": PORTABLE}

_ARGUMENTS = {
    "--store": {"required": True, "help": "URI of the object store"},
    "--landing": {"required": True, "help": "URI of the landing folder"},
    "--delivery": {"type": int, "help": "only this delivery (default: all)"},
    "--staging": {"default": "staging", "help": "the staging database"},
    "--vault": {"default": "vault", "help": "the vault's database"},
    "--warehouse": {"help": "folder for new databases (default: the catalog's)"},
    "--segments": {
        "type": int,
        "help": "buckets of a new database (default: one per core)",
    },
    "--keys": {
        "choices": _KEY_SCHEMES,
        "default": "wide",
        "help": "the kind of hash keys",
    },
    "--load-time": {"type": datetime.fromisoformat, "help": "default: now, in UTC"},
    "--strict": {"action": "store_true", "help": "refuse a log with unresolved events"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--minutes": {"type": float, "default": 15, "help": "time between micro-batches"},
    "--max-bytes": {"type": int, "help": "most input in one micro-batch"},
    "--once": {"action": "store_true", "help": "catch up, then stop"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to count ages from (default: today)",
    },
    "job": {"choices": all_jobs(), "metavar": "job"},
    "--data": {"required": True, "help": "folder of <dataset>.parquet"},
    "--output": {"help": "new folder for the result (default: show its first rows)"},
}
_LANDING_ARGS = ("--landing", "--delivery")
_VAULT_ARGS = ("--vault", "--warehouse", "--segments", "--keys")
_DATABASE_ARGS = ("--staging", *_VAULT_ARGS)
_REFRESH_ARGS = (*_DATABASE_ARGS, "--load-time", "--strict")
_SCHEDULE_ARGS = ("--checkpoint", "--minutes", "--max-bytes", "--once")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if a load is rejected or an integrity check fails."""
    options = _build_parser().parse_args(argv)
    if options.command is _jobs:
        _jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vaultloom").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (UnresolvedRowsError, IntegrityError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vaultloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[..., None], *arguments: str) -> None:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command("fetch", _fetch, "--store", *_LANDING_ARGS)
    add_command("stage", _stage, *_LANDING_ARGS, *_DATABASE_ARGS)
    add_command("refresh", _refresh, *_REFRESH_ARGS)
    add_command("reload", _reload, *_LANDING_ARGS, *_REFRESH_ARGS)
    add_command("ingest", _ingest, "--store", *_LANDING_ARGS, *_REFRESH_ARGS)
    add_command("stream", _stream, "--landing", *_VAULT_ARGS, *_SCHEDULE_ARGS)
    add_command("maintain", _maintain, *_VAULT_ARGS, "--as-of")
    add_command("verify", _verify, *_VAULT_ARGS)
    add_command("run", _run, "job", "--data", "--output")
    add_command("jobs", _jobs)
    return parser


def _fetch(spark: SparkSession, options: Options) -> None:
    """Copy the source objects from the store to the landing folder."""
    fetch_objects(
        spark, options.store, SOURCE_OBJECTS, options.landing, options.delivery
    )


def _stage(spark: SparkSession, options: Options) -> None:
    """Overwrite the staging and reject tables from the log in the landing folder."""
    _build_warehouse(spark, options).stage(options.landing, options.delivery)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run a full refresh of the vault from staging."""
    _build_warehouse(spark, options).refresh(_stamp(options), options.strict)


def _reload(spark: SparkSession, options: Options) -> None:
    """Stage, then refresh."""
    warehouse = _build_warehouse(spark, options)
    warehouse.reload(options.landing, _stamp(options), options.delivery, options.strict)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Fetch, stage, then refresh."""
    _fetch(spark, options)
    _reload(spark, options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Load new deliveries into the vault as they arrive."""
    interval = None if options.once else timedelta(minutes=options.minutes)
    lines = stream_object(spark, options.landing, GROUP_LOG_OBJECT, options.max_bytes)
    vault = Vault(
        _build_namespace(spark, options, options.vault), _build_model(options)
    )
    await_all(VaultFeed(vault).start(lines, StreamConfig(options.checkpoint, interval)))


def _maintain(spark: SparkSession, options: Options) -> None:
    """Merge old partitions into monthly and yearly partitions, and compact small files."""
    _get_existing_vault(spark, options).maintain(options.as_of or date.today())


def _verify(spark: SparkSession, options: Options) -> None:
    """Count the vault's rows, and check its primary and foreign keys."""
    vault = _get_existing_vault(spark, options)
    vault.row_counts()
    verify_integrity(vault.contents())
    log.info("all keys are unique and have their parents")


def _run(spark: SparkSession, options: Options) -> None:
    """Run a built-in job on a data folder."""
    with scratch_scope():
        result = all_jobs()[options.job](spark, options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=40)


def _jobs() -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _build_namespace(spark: SparkSession, options: Options, name: str) -> Namespace:
    location = f"{options.warehouse}/{name}" if options.warehouse else None
    if not (location or is_local(spark) or spark.catalog.databaseExists(name)):
        default_dir = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if default_dir.startswith("file:"):
            raise SystemExit(
                f"{default_dir} may be one machine's own disk; name a --warehouse"
            )
    return Namespace(spark, name, location, options.segments)


def _build_model(options: Options) -> VaultModel:
    return replace(ACTIVITY_VAULT, keys=_KEY_SCHEMES[options.keys])


def _stamp(options: Options) -> LoadStamp:
    return LoadStamp(options.load_time) if options.load_time else LoadStamp()


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    staging = _build_namespace(spark, options, options.staging)
    return Warehouse(
        staging, _build_namespace(spark, options, options.vault), _build_model(options)
    )


def _get_existing_vault(spark: SparkSession, options: Options) -> Vault:
    """Return the vault. Raise on missing tables so a typo isn't treated as a valid empty vault."""
    namespace = _build_namespace(spark, options, options.vault)
    model = _build_model(options)
    for entity in model.entities:
        if not namespace.has(entity.table):
            raise IntegrityError(f"there is no table {namespace.name}.{entity.table}")
    return Vault(namespace, model)
