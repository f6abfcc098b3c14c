"""Read-only data quality checks and audits for the feed, staging and the inherited vault."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.network import feed, membership
from vaultloom.network.inputs import read_inherited_vault, read
from vaultloom.network.schema import HISTORY, STAGED_EVENT_WIDTH, STORED_EVENT_WIDTH
from vaultloom.operators import constraints
from vaultloom.plans.common import build_run_report
from vaultloom.vault import audit
from vaultloom.vault.model import LOAD_SOURCE_WIDTH

# Declared maximum lengths of each table's string columns.
WIDTHS = {
    "group_log": {"event": STAGED_EVENT_WIDTH},
    "group_log_feed": {"event": STAGED_EVENT_WIDTH},
    "wh_h_users": {"load_src": LOAD_SOURCE_WIDTH},
    "wh_h_groups": {"load_src": LOAD_SOURCE_WIDTH},
    "wh_l_user_group_activity": {"load_src": LOAD_SOURCE_WIDTH},
    "wh_s_auth_history": {"event": STORED_EVENT_WIDTH, "load_scr": LOAD_SOURCE_WIDTH},
}


def vault_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return row counts for staging and each vault table."""
    vault_tables = read_inherited_vault(spark, data_dir).by_name()
    row_counts = constraints.count_rows(
        {"group_log": read(spark, data_dir, "group_log"), **vault_tables}
    )
    report_rows = [
        {"table_name": name, "row_count": count} for name, count in row_counts.items()
    ]
    return build_run_report(spark, report_rows, "table_name string, row_count bigint")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null group and user IDs in each feed batch.

    Staging requires a group ID and the link requires a user ID, so these rows would be rejected or
    quarantined.
    """
    batches = read(spark, data_dir, "group_log_feed")
    return constraints.not_null(batches, membership.MEMBERSHIP_KEY, per=["batch_no"])


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that exceed each column's declared length and report the maximum length found.

    Run this before writing to a system that would fail on or truncate oversized values.
    """
    reports = {
        table: constraints.count_length_violations(
            read(spark, data_dir, table), max_lengths
        )
        for table, max_lengths in WIDTHS.items()
    }
    return constraints.union_with_label("table_name", reports)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hub and link keys, distinguishing redundant rows from conflicting ones."""
    return audit.repeated_keys(read_inherited_vault(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphans: link rows with no matching hub and satellite rows with no matching link."""
    return audit.orphans(read_inherited_vault(spark, data_dir))


def check_hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash keys that map to multiple business keys, and vice versa."""
    return audit.key_collisions(read_inherited_vault(spark, data_dir))


def check_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events before group creation, leaves without a prior join, and consecutive joins."""
    return membership.find_sequence_violations(read(spark, data_dir, "group_log"))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and skew of each staging column."""
    return constraints.profile_columns(read(spark, data_dir, "group_log"))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delay and the number of previously seen events in each batch."""
    batches = read(spark, data_dir, "group_log_feed")
    return feed.lateness_report(batches, read(spark, data_dir, "group_log"))


def vault_reconcile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the vault, counting total and missing events on each side per group."""
    staged = read(spark, data_dir, "group_log")
    return audit.reconcile(
        read_inherited_vault(spark, data_dir), HISTORY, staged, per="group_id"
    )


def vault_as_loaded(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Count each group's events loaded as of `cutoff` and earlier events that arrived after it.

    Late-arriving events explain why rerunning a historical report gives different results.
    """
    return audit.count_events_as_of(
        read_inherited_vault(spark, data_dir), HISTORY, cutoff, per="group_id"
    )


def vault_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded into each vault table by source and load date."""
    return audit.summarize_load_history(read_inherited_vault(spark, data_dir))
