"""Tests for every deterministic job against independent reference SQL in DuckDB."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.runs import JOBS
from tests.support import bag, run_duckdb_query
from vaultloom.plans.expected import expected_sql, has_expected_sql

# The reference SQL cannot compute hash keys, but each must map one-to-one to these columns.
HASH_KEYS = {
    "hk_user_id": ["user_id"],
    "hk_group_id": ["group_id"],
    "hk_l_user_group_activity": ["user_id", "group_id"],
    "hk_l_invitation": ["group_id", "inviter_id", "invitee_id"],
    "hash_key": ["business_id"],
}


def declared(field: pa.Field) -> tuple[str, pa.DataType]:
    """Return a column's name and type, mapping DuckDB's 128-bit integer sums to Spark's int64."""
    return field.name, pa.int64() if field.type == pa.decimal128(38, 0) else field.type


@pytest.mark.parametrize("job", [name for name in JOBS if has_expected_sql(name)])
def test_job_matches_reference_sql(runs, job):
    actual = runs.result(job)
    expected = run_duckdb_query(runs.data_dir, expected_sql(job))

    assert bag(actual, expected.column_names) == bag(expected)
    shared_fields = [
        field for field in actual.schema if field.name in expected.column_names
    ]
    assert list(map(declared, shared_fields)) == list(map(declared, expected.schema))
    for hash_key in set(actual.column_names) - set(expected.column_names):
        business_keys = HASH_KEYS[hash_key]
        assert actual[hash_key].null_count == 0
        assert (
            len(bag(actual, [hash_key]))
            == len(bag(actual, business_keys))
            == len(bag(actual, [hash_key, *business_keys]))
        )
