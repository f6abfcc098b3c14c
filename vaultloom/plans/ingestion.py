"""Jobs that ingest text files from object storage into staging and the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from vaultloom.network.feed import LOAD_INTERVAL
from vaultloom.network.inputs import read
from vaultloom.network.readers import EVENT_COLUMNS, events_with_registration
from vaultloom.network.schema import (
    ACTIVITY_VAULT,
    GROUP_LOG,
    GROUP_LOG_OBJECT,
    SOURCE_OBJECTS,
    USERS,
)
from vaultloom.network.warehouse import Warehouse
from vaultloom.plans.common import (
    DEFAULT_LOAD_STAMP,
    create_object_store,
    build_run_report,
    create_workspace,
)
from vaultloom.sources.delimited import accepted
from vaultloom.sources.object_store import (
    list_deliveries,
    fetch_objects,
    measure_objects,
    read_objects,
)
from vaultloom.sources.scratch import new_folder
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.staging import Staging
from vaultloom.vault.store import Vault
from vaultloom.vault.sync import SnapshotSync
from vaultloom.vault.tracking import detect_status_changes

_RELOAD_COUNTS = {
    "staged_rows": "group_log",
    "rejected_rows": "group_log_rej",
    "user_rows": "h_users",
    "group_rows": "h_groups",
    "link_rows": "l_user_group_activity",
    "satellite_rows": "s_auth_history",
}


def fetch_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each delivery's four source objects to the landing zone and return file statistics.

    The object store is simulated by writing `landing_lines` out as text files. Other objects are
    ignored, and a missing object does not prevent the rest from being fetched.
    """
    object_store = create_object_store(read(spark, data_dir, "landing_lines"))
    landing_dir = new_folder(spark, "landing")
    fetch_objects(spark, object_store, SOURCE_OBJECTS, landing_dir)
    return measure_objects(read_objects(spark, landing_dir, SOURCE_OBJECTS))


def stage_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files into staging and return the typed rows, including duplicates.

    A valid line has exactly five fields: three 64-bit integers (the first is required), an event of
    up to 50 characters, and a valid `yyyy-MM-dd HH:mm:ss[.ffffff]` timestamp. Fields are not
    trimmed or unquoted. Invalid lines are rejected without failing the load.
    """
    return _load_staging(spark, data_dir).read()


def stage_group_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files into staging and return each rejected line with its rejection reason.

    Raw lines are preserved so that errors can be reported to the source owner.
    """
    return _load_staging(spark, data_dir).rejects.read()


def stage_repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return rows rejected only for padding, quotes, null markers or a 'T' separator."""
    lines = _read_log_lines(spark, data_dir)
    staging = Staging(
        create_workspace("staging", lines), GROUP_LOG, provenance="line_id bigint"
    )
    staging.replace(lines)
    return staging.recover_rejects().drop("rejected_data")


def landing_to_vault(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Fetch and stage the files, build the vault, and return events with group registration times."""
    lines = read(spark, data_dir, "landing_lines")
    warehouse = Warehouse(
        create_workspace("staging", lines), create_workspace("vault", lines)
    )
    warehouse.ingest(create_object_store(lines), new_folder(spark, "landing"), run)
    return events_with_registration(warehouse.vault.contents())


def scheduled_full_reload(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Reload the same tables from each delivery in order and return the row counts after each run.

    Each delivery is treated as a full snapshot, so rows missing from it are removed from the vault.
    """
    lines = _read_log_lines(spark, data_dir)
    landing_dir = create_object_store(lines)
    warehouse = Warehouse(
        create_workspace("staging", lines), create_workspace("vault", lines)
    )
    report_rows = []
    for delivery in list_deliveries(spark, landing_dir, GROUP_LOG_OBJECT):
        row_counts = warehouse.reload(landing_dir, run, delivery)
        metrics = {
            column: row_counts[table] for column, table in _RELOAD_COUNTS.items()
        }
        report_rows.append({"delivery": delivery, **metrics})
    schema = ", ".join(
        ["delivery int", *(f"{column} bigint" for column in _RELOAD_COUNTS)]
    )
    return build_run_report(spark, report_rows, schema)


def vault_snapshot_sync(
    spark: SparkSession, data_dir: str, run: LoadStamp = DEFAULT_LOAD_STAMP
) -> DataFrame:
    """Sync a vault to each full snapshot in order and return all inserted and deleted rows.

    Only changes are written, so unchanged rows keep their original load timestamp. Group
    registration times are reported as `event_dt`.
    """
    lines = _read_log_lines(spark, data_dir, "landing_snapshots")
    landing_dir = create_object_store(lines)
    namespace = create_workspace("vault", lines)
    sync = SnapshotSync(Vault(namespace, ACTIVITY_VAULT))
    for load_index, delivery in enumerate(
        list_deliveries(spark, landing_dir, GROUP_LOG_OBJECT)
    ):
        load_stamp = LoadStamp(run.load_dt + load_index * LOAD_INTERVAL, run.load_src)
        sync.apply(
            read_objects(spark, landing_dir, [GROUP_LOG_OBJECT], delivery),
            delivery,
            load_stamp,
        )
    changes = sync.changes.read().withColumn(
        "event_dt", coalesce("event_dt", "registration_dt")
    )
    return changes.select("delivery", "table_name", *EVENT_COLUMNS, "change")


def sat_user_status_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a status tracking satellite of users added to or removed from the log per delivery."""
    lines = _read_log_lines(spark, data_dir)
    events = accepted(GROUP_LOG.parse(lines))
    changes = detect_status_changes(
        ACTIVITY_VAULT, USERS, events, lines.select("delivery")
    )
    return create_workspace("vault", lines).store("s_user_status", changes).read()


def _read_log_lines(
    spark: SparkSession, data_dir: str, dataset: str = "landing_lines"
) -> DataFrame:
    return read(spark, data_dir, dataset).where(f"object_key = '{GROUP_LOG_OBJECT}'")


def _load_staging(spark: SparkSession, data_dir: str) -> Staging:
    lines = _read_log_lines(spark, data_dir)
    staging = Staging(create_workspace("staging", lines), GROUP_LOG)
    staging.replace(read_objects(spark, create_object_store(lines), [GROUP_LOG_OBJECT]))
    return staging
