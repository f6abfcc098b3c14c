"""Streaming ingestion of incoming files into a Data Vault."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.sources.scratch import Materialized
from vaultloom.streaming.runner import StreamConfig
from vaultloom.vault.batches import BatchLoader
from vaultloom.vault.model import LoadStamp
from vaultloom.vault.store import Vault


class VaultFeed:
    """Parses a stream of (line, delivery) rows and loads each micro-batch into a vault.

    The vault's tables are the only state. There is no watermark, so late data is never dropped:
    an event stays in quarantine until its hub row arrives.
    """

    def __init__(
        self, vault: Vault, stamp_factory: Callable[[], LoadStamp] = LoadStamp
    ):
        self.loader = BatchLoader(vault, "delivery int, rejected_data string")
        self._record = vault.model.source
        self._spark = vault.namespace.spark
        self._stamp = stamp_factory

    def start(self, lines_df: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        parsed_df = self._record.parse(lines_df).selectExpr(
            "* EXCEPT (line)",
            "IF(rejected_reason IS NULL, NULL, line) AS rejected_data",
        )
        return [
            config.each_batch(
                parsed_df, self.absorb, numbering=self.loader.rejects.table
            )
        ]

    def absorb(self, parsed_df: DataFrame, batch_id: int) -> None:
        with Materialized(parsed_df, self._spark) as batch:
            self.loader.load(batch.rows, batch_id, self._stamp())
