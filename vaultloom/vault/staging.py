"""Staging area for a source's typed rows and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultloom.operators.constraints import count_rows
from vaultloom.operators.merge import append_new
from vaultloom.operators.swaps import Replacement, finish_swap, swap_partitions
from vaultloom.sources.delimited import (
    REJECT_REASON_COLUMN,
    RecordFormat,
    accepted,
    rejected,
)
from vaultloom.sources.layouts import ByColumns, Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace, Table


class Staging:
    """A record format's staging and reject tables, created if they do not exist.

    Input is parsed once into `<name>_parsed`, where rejected lines retain their raw text and reject
    reason. Those columns populate the reject table, and the staging table is a view of the valid
    rows. `provenance` is the DDL schema of the lineage columns that accompany each line.
    """

    def __init__(
        self,
        namespace: Namespace,
        record_format: RecordFormat,
        provenance: str = "delivery int",
    ):
        self.namespace = namespace
        self.record = record_format
        self._provenance = provenance
        reject_schema = (
            f"{provenance}, rejected_data string, {REJECT_REASON_COLUMN} string"
        )
        self._parsed = namespace.table(
            f"{record_format.name}_parsed",
            f"{record_format.schema}, {reject_schema}, origin string",
            Layout(ByColumns("origin")),
        )
        self.rejects = namespace.table(
            f"{record_format.name}_rej",
            reject_schema,
            Layout(ByColumns(REJECT_REASON_COLUMN)),
        )
        namespace.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {namespace.name}.{record_format.name} AS
                SELECT {", ".join(record_format.columns)}, origin FROM {self._parsed.qualified_name}
                WHERE {REJECT_REASON_COLUMN} IS NULL"""
        )

    def read(self) -> DataFrame:
        """Return the staged rows, including duplicates."""
        return accepted(self._parsed.snapshot()).select(*self.record.columns)

    def replace(self, lines_df: DataFrame) -> dict[str, int]:
        """Parse the `line` column and overwrite the staging and reject tables.

        Neither write requires a shuffle. Returns the stored row counts of both tables.
        """
        finish_swap(self.rejects)
        if self.namespace.has(self._recovered_name):
            self._recovered().drop()
        rejected_data_expr = (
            f"IF({REJECT_REASON_COLUMN} IS NULL, NULL, line) AS rejected_data"
        )
        self._parsed.replace(
            self.record.parse(lines_df).selectExpr(
                "*", rejected_data_expr, "'parsed' AS origin"
            )
        )
        self.rejects.replace(rejected(self._parsed.snapshot()))
        return self.row_counts()

    def row_counts(self) -> dict[str, int]:
        """Log and return the staged and rejected row counts."""
        return count_rows(
            {self.record.name: self.read(), self.rejects.name: self.rejects.scan()}
        )

    def recover_rejects(self) -> DataFrame:
        """Move rejects that pass lenient parsing to staging, and return all rows recovered so far.

        Recovered lines are first saved to a separate table, which is used to rewrite staging's
        'recovered' partition. Only then are they deleted from the reject table, so reruns cannot
        lose or duplicate them.
        """
        finish_swap(self.rejects)
        rejects_df = self.rejects.read().withColumnRenamed(
            REJECT_REASON_COLUMN, "_first_reason"
        )
        recovered_table = self._recovered()
        line_columns = [
            column for column in self.rejects.columns if column != REJECT_REASON_COLUMN
        ]
        with Materialized(
            self.record.parse_leniently(rejects_df, "rejected_data")
        ) as reparsed:
            append_new(recovered_table, accepted(reparsed.rows), line_columns)
            status_exprs = (
                f"string(NULL) AS {REJECT_REASON_COLUMN}",
                "'recovered' AS origin",
            )
            self._parsed.rewrite(recovered_table.read().selectExpr("*", *status_exprs))

            remaining_df = rejected(reparsed.rows).selectExpr(
                *line_columns, f"_first_reason AS {REJECT_REASON_COLUMN}"
            )
            swap_partitions(
                Replacement(self.rejects, remaining_df, self.rejects.partitions())
            )
        return recovered_table.read()

    @property
    def _recovered_name(self) -> str:
        return f"{self.record.name}_recovered"

    def _recovered(self) -> Table:
        schema = f"{self._provenance}, rejected_data string, {self.record.schema}"
        return self.namespace.table(self._recovered_name, schema)
