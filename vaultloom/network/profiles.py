"""Build current state and change history from exported user and group versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultloom.concurrency import side_by_side
from vaultloom.operators.deltas import DeltaTable
from vaultloom.operators.merge import append_new
from vaultloom.operators.skew import flag_matches
from vaultloom.operators.versions import change_history, latest_per_key
from vaultloom.sources.tables import Namespace

# The latest export takes precedence; ties within an export go to the last line ingested.
VERSION_ORDER = ["exported_at", "line_id"]


def current_users(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user, including deleted users."""
    return latest_per_key(
        versions.where("user_id IS NOT NULL"), ["user_id"], VERSION_ORDER
    )


def current_groups(versions: DataFrame) -> DataFrame:
    """Return the latest version of each group."""
    return latest_per_key(
        versions.where("group_id IS NOT NULL"), ["group_id"], VERSION_ORDER
    )


def deleted_users(versions: DataFrame) -> DataFrame:
    """Return the IDs of users whose latest version is marked as deleted."""
    deletion_flags = versions.select("user_id", *VERSION_ORDER, "is_deleted")
    return current_users(deletion_flags).where("is_deleted").select("user_id")


def user_history(versions: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of users: one row per change, with its validity range."""
    valid_versions = versions.where("user_id IS NOT NULL").fillna({"is_deleted": False})
    attributes = ["chat_name", "country", "age", "is_deleted"]
    return change_history(valid_versions, ["user_id"], *VERSION_ORDER, attributes)


def group_history(versions: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of groups: one row per change, with its validity range."""
    valid_versions = versions.where("group_id IS NOT NULL")
    attributes = ["admin_id", "group_name", "is_private"]
    return change_history(valid_versions, ["group_id"], *VERSION_ORDER, attributes)


def admin_terms(versions: DataFrame, group_log: DataFrame) -> DataFrame:
    """Return each continuous admin term, flagging whether the admin has any event in the group."""
    valid_versions = versions.where("group_id IS NOT NULL")
    terms = (
        change_history(valid_versions, ["group_id"], *VERSION_ORDER, ["admin_id"])
        .where("admin_id IS NOT NULL")
        .selectExpr(
            "group_id",
            "admin_id",
            "valid_from AS effective_from",
            "valid_to AS effective_to",
        )
    )
    activity = group_log.selectExpr("group_id", "user_id AS admin_id")
    return flag_matches(
        terms, activity, ["group_id", "admin_id"], "has_activity", probe=valid_versions
    )


class UserDirectory:
    """A persisted table of current users that supports merging exports out of order.

    Deleted users are kept as tombstones with null attributes, so a late-arriving older version
    cannot restore them. Superseded versions are hidden from reads immediately and physically
    removed during compaction; `versions.compact()` purges them all.
    """

    def __init__(self, namespace: Namespace, schema: str):
        self.versions = DeltaTable(namespace, "current_users", schema, current_users)
        self.quarantine = namespace.table("user_profiles_unkeyed", schema)

    def merge(self, versions: DataFrame) -> None:
        """Upsert and soft-delete users. Rows with a null `user_id` are quarantined idempotently."""
        pii_columns = ("chat_name", "country", "age")
        changes = versions.where("user_id IS NOT NULL").selectExpr(
            f"* EXCEPT ({', '.join(pii_columns)})",
            *(f"IF(is_deleted, NULL, {column}) AS {column}" for column in pii_columns),
        )
        null_key_rows = versions.where("user_id IS NULL")
        with side_by_side(self.quarantine.spark) as submit:
            submit(self.versions.add, current_users(changes))
            submit(append_new, self.quarantine, null_key_rows, ["line_id"])

    def read(self) -> DataFrame:
        """Return non-deleted users with their latest attributes."""
        active_users = self.versions.read().where("is_deleted IS NOT TRUE")
        return active_users.select(
            "user_id", "exported_at", "chat_name", "country", "age"
        )
