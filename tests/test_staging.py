"""Tests for staging and reject handling. The malformed lines are synthetic."""

from __future__ import annotations

import logging

from tests import golden
from tests.support import bag, create_df
from vaultloom.network.schema import GROUP_LOG
from vaultloom.vault.staging import Staging


def create_lines_df(spark, text: str):
    return create_df(
        spark, "delivery int, line string", [(1, line) for line in text.splitlines()]
    )


def test_replace_stages_or_rejects_every_line_and_overwrites_both_tables(
    spark, namespace, caplog
):
    staging = Staging(namespace, GROUP_LOG)
    (
        header,
        *_,
        missing_group,
        non_numeric,
        invalid_date,
        too_few_fields,
        too_many_fields,
    ) = golden.LOG_CSV.splitlines()

    with caplog.at_level(logging.INFO, "vaultloom"):
        staging.replace(create_lines_df(spark, golden.LOG_CSV))

    assert "group_log holds 10 rows" in caplog.text
    assert bag(staging.read()) == bag(golden.STAGED_ROWS)
    assert bag(staging.rejects.read()) == bag(
        [
            *((1, line, "bad_type") for line in (header, non_numeric, invalid_date)),
            *((1, line, "field_count") for line in (too_few_fields, too_many_fields)),
            (1, missing_group, "not_null"),
        ]
    )
    assert staging.replace(create_lines_df(spark, golden.LATE_LOG_CSV)) == {
        "group_log": 1,
        "group_log_rej": 0,
    }


def test_recover_rejects_is_idempotent(spark, namespace):
    staging = Staging(namespace, GROUP_LOG)
    staging.replace(
        create_lines_df(spark, '1,2,, add ,\n 1,"3",NULL,add,\n 1,"3",NULL,add,\n1;4')
    )

    for _ in range(2):
        recovered_df = staging.recover_rejects()

    assert recovered_df.count() == 2
    assert bag(staging.read()) == {
        (1, 2, None, " add ", None): 1,
        (1, 3, None, "add", None): 2,
    }
    assert bag(staging.rejects.read()) == bag([(1, "1;4", "field_count")])

    staging.replace(create_lines_df(spark, golden.LATE_LOG_CSV))
    staging.recover_rejects()
    assert bag(staging.read()) == bag([golden.LATE_CREATE_ROW])


def test_each_line_is_read_once(spark, namespace):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = create_lines_df(spark, golden.LOG_CSV)
    Staging(namespace, GROUP_LOG).replace(
        source_df.mapInArrow(count_rows, source_df.schema)
    )

    assert rows_read.value == 16
