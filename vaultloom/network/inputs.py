"""Schemas and readers for the social network's Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.network.schema import COMPACT_VAULT, DIALOGS, GROUP_LOG
from vaultloom.vault.contents import VaultContents

INHERITED_PREFIX = "wh_"

_LINES_SCHEMA = "line_id bigint, object_key string, delivery int, line string"
_LOAD_METADATA_SCHEMA = "load_dt timestamp_ntz, load_src string"

SCHEMAS = {
    "group_log": GROUP_LOG.schema,
    "group_log_feed": f"{GROUP_LOG.schema}, landed_at timestamp_ntz, batch_no int",
    "landing_lines": _LINES_SCHEMA,
    "landing_snapshots": _LINES_SCHEMA,
    "user_profiles": (
        "line_id bigint, user_id bigint, exported_at timestamp_ntz,"
        " chat_name string, country string, age int, is_deleted boolean"
    ),
    "group_profiles": (
        "line_id bigint, group_id bigint, exported_at timestamp_ntz,"
        " admin_id bigint, group_name string, is_private boolean"
    ),
    "dialogs": DIALOGS.schema,
    "wh_h_users": f"hk_user_id bigint, user_id bigint, {_LOAD_METADATA_SCHEMA}",
    "wh_h_groups": f"hk_group_id bigint, group_id bigint, registration_dt timestamp_ntz, {_LOAD_METADATA_SCHEMA}",
    "wh_l_user_group_activity": (
        f"hk_l_user_group_activity bigint, hk_user_id bigint, hk_group_id bigint, {_LOAD_METADATA_SCHEMA}"
    ),
    "wh_s_auth_history": (
        "hk_l_user_group_activity bigint, user_id_from bigint, event string,"
        " event_dt timestamp_ntz, load_dt timestamp_ntz, load_scr string"
    ),
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inherited_vault(spark: SparkSession, data_dir: str) -> VaultContents:
    """Read the legacy warehouse's vault, renaming the misspelled `load_scr` to `load_src`."""
    entity_dfs = {
        entity: read(
            spark, data_dir, INHERITED_PREFIX + entity.table
        ).withColumnRenamed("load_scr", "load_src")
        for entity in COMPACT_VAULT.entities
    }
    return VaultContents(COMPACT_VAULT, entity_dfs, prefix=INHERITED_PREFIX)
