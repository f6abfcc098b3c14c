"""Merge-on-read tables that store changes as appended deltas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vaultloom.sources.layouts import ByColumns, Layout
from vaultloom.sources.tables import Namespace, Partition

# The inclusive (first, last) range of versions that a delta covers.
BatchRange = tuple[int, int]


class DeltaTable:
    """A merge-on-read table that appends each batch of changes, regardless of the keys affected.

    Each batch is written as a partition. On read, `combine` merges the batches, identified by their
    `version` column, into the current state. Every `compact_every` batches, one job compacts the
    whole table into a single partition, so a read merges at most that many partitions.

    Existing files are never overwritten. A compacted delta is written alongside its inputs and then
    supersedes them, so a run can be safely interrupted at any point.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        segment_by: str | None = None,
        compact_every: int = 4,
    ):
        layout = Layout(ByColumns("first_version", "version"), segment_by)
        self.table = namespace.table(
            name, f"{schema}, first_version long, version long", layout
        )
        self._columns = self.table.columns[:-2]
        self._combine = combine
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the current state by merging the active deltas."""
        return self._merged(self._spans())

    def partitions(self) -> list[Partition]:
        """Return the active partitions of `table`, which cover every version exactly once."""
        return _as_partitions(self._spans())

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been written."""
        return version < self._next_version()

    def add(self, changes: DataFrame, version: int | None = None) -> None:
        """Append a batch as `version` (the next version by default), skipping replayed batches."""
        version = self._next_version() if version is None else version
        if self.has(version):
            return
        self._store(changes, (version, version))
        if sum(first == last for first, last in self._spans()) >= self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact all deltas into a single partition and remove superseded rows."""
        if len(batch_ranges := self._spans()) > 1:
            self._store(
                self._merged(batch_ranges), (batch_ranges[0][0], batch_ranges[-1][1])
            )
        self.table.drop_partitions(self.table.partitions() - set(self.partitions()))

    def _spans(self) -> list[BatchRange]:
        active_ranges = []
        stored_ranges = [
            (int(first), int(last)) for first, last in self.table.partitions()
        ]
        for first, last in sorted(
            stored_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if not active_ranges or last > active_ranges[-1][1]:
                active_ranges.append((first, last))
        return active_ranges

    def _next_version(self) -> int:
        return max((last + 1 for _, last in self._spans()), default=0)

    def _merged(self, batch_ranges: Sequence[BatchRange]) -> DataFrame:
        return self._combine(self.table.snapshot(_as_partitions(batch_ranges))).select(
            *self._columns
        )

    def _store(self, df: DataFrame, batch_range: BatchRange) -> None:
        first = f"{batch_range[0]}L AS first_version"
        last = f"{batch_range[1]}L AS version"
        self.table.rewrite(df.selectExpr(*self._columns, first, last))


def _as_partitions(batch_ranges: Sequence[BatchRange]) -> list[Partition]:
    return [(str(first), str(last)) for first, last in batch_ranges]
