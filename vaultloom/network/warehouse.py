"""Scheduler entry points for loading data from the object store into the vault."""

from __future__ import annotations

import logging

from vaultloom.network.schema import ACTIVITY_VAULT, GROUP_LOG_OBJECT, SOURCE_OBJECTS
from vaultloom.sources.object_store import list_deliveries, fetch_objects, read_objects
from vaultloom.sources.tables import Namespace
from vaultloom.vault.model import LoadStamp, VaultModel
from vaultloom.vault.staging import Staging
from vaultloom.vault.store import Vault

log = logging.getLogger(__name__)


class Warehouse:
    """The group log's staging area and vault. Missing tables are created on initialization."""

    def __init__(
        self, staging: Namespace, vault: Namespace, model: VaultModel = ACTIVITY_VAULT
    ):
        self.spark = staging.spark
        self.staging = Staging(staging, model.source)
        self.vault = Vault(vault, model)

    def ingest(
        self,
        store_path: str,
        landing_path: str,
        stamp: LoadStamp | None = None,
        delivery: int | None = None,
    ) -> dict[str, int]:
        """Fetch the source objects from `store_path` into `landing_path`, then run `reload`."""
        fetch_objects(self.spark, store_path, SOURCE_OBJECTS, landing_path, delivery)
        return self.reload(landing_path, stamp, delivery)

    def reload(
        self,
        landing_path: str,
        stamp: LoadStamp | None = None,
        delivery: int | None = None,
        strict: bool = False,
    ) -> dict[str, int]:
        """Run `stage`, then `refresh`, and return the row count of each table.

        The vault is rebuilt only after staging completes, so it never reads a partial load.
        """
        staging_counts = self.stage(landing_path, delivery)
        if staging_counts is None:
            return {**self.staging.row_counts(), **self.vault.row_counts()}
        return {**staging_counts, **self.refresh(stamp, strict)}

    def stage(
        self, landing_path: str, delivery: int | None = None
    ) -> dict[str, int] | None:
        """Overwrite the staging and reject tables from one or all deliveries; return row counts.

        If the group log is missing from the landing zone, return None without changing the tables.
        """
        deliveries = list_deliveries(self.spark, landing_path, GROUP_LOG_OBJECT)
        if not deliveries or delivery not in (None, *deliveries):
            log.warning(
                "%s has not landed in %s; nothing is loaded",
                GROUP_LOG_OBJECT,
                landing_path,
            )
            return None
        return self.staging.replace(
            read_objects(self.spark, landing_path, [GROUP_LOG_OBJECT], delivery)
        )

    def refresh(
        self, stamp: LoadStamp | None = None, strict: bool = False
    ) -> dict[str, int]:
        """Rebuild the vault from staging; return row counts. `strict` rejects unresolved events."""
        return self.vault.refresh(self.staging.read(), stamp, strict).row_counts
