"""Export a vault to the delimited format of its source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultloom.concurrency import side_by_side
from vaultloom.sources.delimited import accepted, rejected
from vaultloom.sources.layouts import Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.vault.audit import IntegrityError
from vaultloom.vault.contents import VaultContents
from vaultloom.vault.model import Satellite


def export_source(
    vault: VaultContents, satellite: Satellite, target: Namespace
) -> DataFrame:
    """Export a satellite's distinct events in the source format and return the written lines.

    Overwrites the text table `<source>_export`. Events that cannot be serialized are written to
    `<source>_withheld` with the reason. The export is then read back with the staging parser, and
    an `IntegrityError` is raised if any line is rejected or missing.
    """
    record_format = vault.model.source
    events_df = vault.facts(satellite).withColumnsRenamed(dict(satellite.payload))
    formatted_df = record_format.format(events_df.select(*record_format.columns))
    export_table = target.table(
        f"{record_format.name}_export", "line string", Layout(file_format="text")
    )
    with Materialized(formatted_df, lines="count(line)") as materialized, side_by_side(
        target.spark
    ) as submit:
        submit(export_table.replace, accepted(materialized.rows))
        submit(
            target.store,
            f"{record_format.name}_withheld",
            rejected(materialized.rows).drop("line"),
        )
    accepted_count = accepted(record_format.parse(export_table.read())).count()
    if accepted_count != materialized["lines"]:
        raise IntegrityError(
            f"staging accepts {accepted_count} of {materialized['lines']} exported lines"
        )
    return export_table.read()
