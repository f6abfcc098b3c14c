"""Idempotent vault loading from numbered batches with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from vaultloom.concurrency import side_by_side
from vaultloom.operators.deltas import DeltaTable
from vaultloom.sources.delimited import REJECT_REASON_COLUMN, accepted, rejected
from vaultloom.vault.model import Entity, LoadStamp
from vaultloom.vault.store import Vault


class BatchLoader:
    """Loads valid rows into a vault and invalid rows into a reject table in the same namespace.

    `reject_schema` defines the columns stored for rejected rows. It defaults to the source schema.
    """

    def __init__(self, vault: Vault, reject_schema: str | None = None):
        source = vault.model.source
        self.vault = vault
        self.rejects = DeltaTable(
            vault.namespace,
            f"{source.name}_batch_rej",
            f"{reject_schema or source.schema}, {REJECT_REASON_COLUMN} string, batch_id bigint",
        )

    def load(
        self,
        batch_df: DataFrame,
        batch_id: int,
        stamp: LoadStamp | None = None,
        on_written: Callable[[Entity], None] | None = None,
    ) -> None:
        """Load a parsed or validated batch. Replaying a batch does not duplicate its rejects."""
        with side_by_side(self.vault.namespace.spark) as submit:
            submit(self._reject, rejected(batch_df), batch_id)
            self.vault.extend(accepted(batch_df), stamp, on_written)

    def _reject(self, rejected_df: DataFrame, batch_id: int) -> None:
        if not self.rejects.read().where(f"batch_id = {batch_id}").count():
            self.rejects.add(rejected_df.selectExpr("*", f"{batch_id}L AS batch_id"))
