"""Tests for catalog tables: writes, storage layouts, merges and partition maintenance."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    list_data_files,
    create_df,
    get_query_plan,
    stopping_in_a_swap,
)
from vaultloom.operators.deltas import DeltaTable
from vaultloom.operators.merge import append_new, upsert
from vaultloom.operators.partitions import (
    with_as_of_date,
    compact,
    fragmentation_report,
    read_ranges,
    merge_aged_partitions,
)
from vaultloom.sources.layouts import ByAge, ByColumns, ByDay, Layout
from vaultloom.sources.tables import Namespace, Table

SCHEMA = "id bigint, at timestamp_ntz"
TOTALS_SCHEMA = "id bigint, total bigint"
MAY, JULY = date(2024, 5, 1), date(2024, 7, 1)
DAYS = [
    datetime(2022, 1, 1),
    datetime(2022, 12, 31),
    datetime(2024, 2, 9),
    datetime(2024, 3, 1),
    datetime(2024, 3, 31),
    datetime(2024, 5, 2),
]
ROWS = [(n, day + timedelta(minutes=n * 7 % 10)) for n in range(10) for day in DAYS] + [
    (0, None)
]
TIERED_LAYOUT = Layout(ByAge("at", MAY), segment_by="id", sort_by="at")
JULY_PARTITIONS = {
    ("year", "2022-01-01"),
    ("month", "2024-02-01"),
    ("month", "2024-03-01"),
    ("day", "2024-05-02"),
    (None, None),
}


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


def test_open_and_append_preserve_rows_and_replace_overwrites(spark, namespace, rows):
    namespace.store("t", rows, Layout(ByDay("at")))
    table = namespace.table("t", SCHEMA, Layout(ByDay("at")))

    table.append(rows.select("at", "id"))
    assert bag(spark.table(f"{namespace.name}.t"), ["id", "at"]) == bag(2 * ROWS)

    table.replace(rows.where("false"))
    assert (table.read().count(), table.partitions(), list_data_files(table)) == (
        0,
        set(),
        [],
    )


def test_open_rejects_mismatched_column_types(namespace):
    namespace.table("t", SCHEMA)

    with pytest.raises(ValueError, match="lacks some of the columns"):
        namespace.table("t", "id string, at timestamp_ntz")


def test_replace_clears_all_partitions_in_dynamic_overwrite_mode(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Namespace.fresh(session, "test", 2).store(
        "t", create_df(session, SCHEMA, ROWS), TIERED_LAYOUT
    )

    table.replace(create_df(session, SCHEMA, ROWS[:1]))

    assert bag(table.snapshot(), ["id", "at"]) == bag(table.read()) == bag(ROWS[:1])


@pytest.mark.parametrize("layout", [TIERED_LAYOUT, Layout(ByDay("at"), sort_by="at")])
def test_each_file_is_sorted_by_timestamp(any_session, layout):
    namespace = Namespace.fresh(any_session, "test", segments=2)
    table = namespace.store("t", create_df(any_session, SCHEMA, ROWS[:-1]), layout)

    timestamps_per_file = [
        pq.ParquetFile(file).read()["at"].to_pylist() for file in list_data_files(table)
    ]
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)
    assert len(timestamps_per_file) == len(table.partitions()) * (
        2 if layout.segment_by else 1
    )


def test_identically_bucketed_tables_join_without_shuffle(at_scale):
    namespace = Namespace.fresh(at_scale, "test", segments=4)
    df = create_df(at_scale, SCHEMA, ROWS)
    left_df, right_df = (
        namespace.store(name, df, TIERED_LAYOUT).read() for name in "ab"
    )

    assert "Exchange" not in get_query_plan(left_df.join(right_df, "id"))


def test_table_can_be_reopened_without_metastore(spark, namespace, rows):
    namespace.store("t", rows, TIERED_LAYOUT)
    new_namespace = Namespace(
        spark, f"{namespace.name}_later", namespace.location, segments=8
    )

    table = merge_aged_partitions(new_namespace.table("t", SCHEMA, TIERED_LAYOUT), JULY)

    assert table.segments == 2
    assert bag(table.read().where("id = 3")) == bag(row for row in ROWS if row[0] == 3)
    assert sum(
        pq.read_metadata(file).num_rows for file in list_data_files(table)
    ) == len(ROWS)


def test_read_ranges_returns_all_matching_rows_and_prunes_partitions(namespace, rows):
    table = namespace.store("t", rows, TIERED_LAYOUT)
    ranges = [(datetime(2022, 6, 1), datetime(2023, 1, 5)), (DAYS[3], DAYS[4])]
    for file in list_data_files(table):
        if not re.search("part_date=(2022-01-01|2024-03-01)", str(file)):
            file.write_bytes(b"made unreadable for the test")

    assert bag(read_ranges(table, ranges), ["id", "at"]) == bag(
        (n, ts)
        for n, ts in ROWS
        if ts and any(start <= ts < end for start, end in ranges)
    )


def test_partition_merge_rewrites_only_aged_partitions(namespace, rows):
    table = namespace.store("t", rows, TIERED_LAYOUT)
    with_as_of_date(table, JULY).append(rows.where("month(at) = 3"))
    rows_before = bag(table.read())
    unaffected_files = {
        file for file in list_data_files(table) if "2024-03" not in str(file)
    }

    table = merge_aged_partitions(table, JULY)

    assert table.partitions() == JULY_PARTITIONS
    assert bag(table.read()) == rows_before
    assert unaffected_files < set(list_data_files(table))
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_data_files(table))
        == rows_before.total()
    )


@pytest.mark.parametrize("failing_step", ["rewrite", "drop_partitions", "drop"])
def test_interrupted_partition_merge_completes_on_retry(
    namespace, rows, monkeypatch, failing_step
):
    table = namespace.store("t", rows, TIERED_LAYOUT)

    def fail(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, failing_step, fail)
        merge_aged_partitions(table, JULY)
    table = merge_aged_partitions(table, JULY)

    assert table.partitions() == JULY_PARTITIONS
    assert bag(table.read()) == bag(ROWS)


def test_partition_merge_ignores_partially_written_staging_table(
    namespace, rows, monkeypatch
):
    table = namespace.store("t", rows, TIERED_LAYOUT)
    original_append = Table.append

    def fail_after_partial_append(staging_table, df):
        original_append(staging_table, df.where("id < 5"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_after_partial_append)
        merge_aged_partitions(table, JULY)

    assert bag(merge_aged_partitions(table, JULY).read()) == bag(ROWS)


def test_compaction_rewrites_only_fragmented_partitions(namespace, rows):
    table = namespace.store("t", rows, TIERED_LAYOUT)
    for _ in range(2):
        table.append(rows.where("at IS NULL OR year(at) = 2022"))
    rows_before = bag(table.read())
    unaffected_files = {
        file for file in list_data_files(table) if "part_date=2024" in str(file)
    }

    compacted_partitions = compact(
        with_as_of_date(table, date(2020, 1, 1)), least_loads=3
    )

    assert set(compacted_partitions) == {("year", "2022-01-01"), (None, None)}
    assert bag(table.read()) == rows_before
    assert unaffected_files < set(list_data_files(table))
    assert set(bag(fragmentation_report(table), ["loads"])) == {(1,)}


def test_compaction_interrupted_during_swap_loses_no_rows(namespace, rows):
    table = namespace.store("t", rows, TIERED_LAYOUT)
    table.append(rows)

    with stopping_in_a_swap():
        compact(table, least_loads=2)
    assert table.read().count() == 0
    compact(table, least_loads=2)

    assert bag(table.read()) == bag(2 * ROWS)


def test_append_new_uses_null_safe_equality(any_session):
    table = Namespace.fresh(any_session, "test").table("t", SCHEMA, Layout(ByDay("at")))
    for batch in (ROWS[-3:], ROWS[-5:], ROWS[-5:]):
        batch_df = create_df(any_session, SCHEMA, batch)
        append_new(table, batch_df, ["id", "at"], table.partitions_for(batch_df))

    assert bag(table.read()) == bag(ROWS[-5:])


def add_up(both):
    return both.groupBy("id").agg(F.sum("total").alias("total"))


def create_unit_totals_df(spark, ids):
    return create_df(spark, TOTALS_SCHEMA, [(n, 1) for n in ids])


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, namespace
):
    table = namespace.store(
        "t", create_unit_totals_df(spark, range(3)), Layout(ByColumns("id"))
    )
    files_before = set(list_data_files(table))

    with stopping_in_a_swap():
        upsert(table, create_unit_totals_df(spark, [1]), add_up)
    upsert(table, create_unit_totals_df(spark, [2]), add_up)

    assert bag(table.read()) == bag([(0, 1), (1, 2), (2, 2)])
    assert len(files_before & set(list_data_files(table))) == 1


def test_delta_updating_every_key_is_append_only_and_idempotent(spark, namespace):
    totals = DeltaTable(namespace, "t", TOTALS_SCHEMA, add_up)
    totals.add(create_unit_totals_df(spark, range(6)), 0)
    files_before = set(list_data_files(totals.table))

    for version in (1, 1, 0):
        totals.add(create_unit_totals_df(spark, range(6)), version)

    assert bag(totals.read()) == bag((n, 2) for n in range(6))
    assert files_before < set(list_data_files(totals.table))


def test_every_fourth_batch_compacts_to_single_partition(spark, namespace):
    totals = DeltaTable(namespace, "t", TOTALS_SCHEMA, add_up)
    partition_counts = []

    for _ in range(8):
        totals.add(create_unit_totals_df(spark, [7]))
        partition_counts.append(len(totals.table.partitions()))

    assert partition_counts == [1, 2, 3, 1, 2, 3, 4, 1]
    assert bag(totals.table.read()) == bag([(7, 8, 0, 7)])


def test_delta_compaction_recovers_from_interruption(spark, namespace, monkeypatch):
    totals = DeltaTable(namespace, "t", TOTALS_SCHEMA, add_up, compact_every=2)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "drop_partitions", lambda *_: None)
        for _ in range(2):
            totals.add(create_unit_totals_df(spark, [7]))
    assert (len(totals.table.partitions()), bag(totals.read())) == (3, {(7, 2): 1})

    for _ in range(3):
        totals.add(create_unit_totals_df(spark, [7]))
    assert totals.table.partitions() == {("0", "3"), ("4", "4")}

    totals.compact()
    assert bag(totals.table.read()) == bag([(7, 5, 0, 4)])
