"""Tests for parsing delimited lines into typed rows. The malformed lines are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.datasets import EDGE_CASE_LINES
from tests.support import bag, create_df, collect_tuples
from vaultloom.network.schema import GROUP_LOG
from vaultloom.sources.delimited import (
    REJECT_REASON_COLUMN,
    Field,
    RecordFormat,
    accepted,
    rejected,
)


def reference_parse_line(line: str) -> tuple | str:
    """Return a log line's parsed values, or its reject reason."""

    def parse_bigint(text: str) -> int:
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)

    def parse_timestamp(text: str) -> datetime:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
        ):
            raise ValueError(text)
        return datetime.fromisoformat(text)

    fields = line.split(",")
    if len(fields) != 5:
        return "field_count"
    try:
        parsers = (parse_bigint, parse_bigint, parse_bigint, str, parse_timestamp)
        values = tuple(
            parse(text) if text else None for parse, text in zip(parsers, fields)
        )
    except ValueError:
        return "bad_type"
    if values[0] is None:
        return "not_null"
    return "too_long" if len(fields[3]) > 50 else values


def assert_matches_reference_parser(spark, lines: list[str]) -> None:
    parsed_df = GROUP_LOG.parse(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    actual = [
        (line, reason or tuple(values))
        for line, *values, reason in collect_tuples(parsed_df)
    ]
    assert bag(actual) == bag((line, reference_parse_line(line)) for line in lines)


def test_edge_case_lines_match_reference_parser(spark):
    assert_matches_reference_parser(spark, EDGE_CASE_LINES)


NUMBERS = st.one_of(
    st.integers(-(2**63) - 2, 2**63 + 2).map(str), st.text("+-07 .e٣", max_size=3)
)
TIMES = st.one_of(
    st.just(""),
    st.datetimes().map(str),
    st.from_regex(
        r"[02]0[02]\d-[01]\d-[0-3]\d [0-2]\d:[056]\d:[056]\d(\.\d{0,7})?",
        fullmatch=True,
    ),
)
EVENTS = st.text('a "\\,\té😀', max_size=55)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, EVENTS, TIMES), min_size=20, max_size=40))
def test_generated_lines_match_reference_parser(spark, records):
    assert_matches_reference_parser(
        spark, ["{},{},,{},{}".format(*fields) for fields in records]
    )


def test_validation_is_unaffected_by_column_pruning(spark):
    lines_df = create_df(spark, "line string", [("1,2,,add,",), ("1,2,,add,never",)])
    parsed_df = GROUP_LOG.parse(lines_df)

    assert (
        accepted(parsed_df).select("group_id").count()
        == rejected(parsed_df).count()
        == 1
    )


def test_lenient_parsing_handles_padding_quotes_null_markers_and_iso_timestamps(spark):
    lines = [
        (' 3 ,"4",NULL,"NoT",2024-01-01T10:00:00',),
        ('"" 3"",4,\\N,add,',),
        ("3;4",),
    ]
    parsed_df = GROUP_LOG.parse_leniently(create_df(spark, "line string", lines))

    assert collect_tuples(accepted(parsed_df).drop("line")) == [
        (3, 4, None, "NoT", datetime(2024, 1, 1, 10))
    ]
    assert bag(rejected(parsed_df), [REJECT_REASON_COLUMN]) == bag(
        [("bad_type",), ("field_count",)]
    )


def test_parses_other_types_and_delimiters(spark):
    fields = (
        Field("n", "int"),
        Field("x", "double"),
        Field("ok", "boolean"),
        Field("day", "date"),
    )
    lines = [
        ("1|-2.5e1|true|2024-02-29",),
        ("2147483648|||",),
        ("|NaN||",),
        ("||yes|",),
    ]
    parsed_df = RecordFormat("readings", fields, "|").parse(
        create_df(spark, "line string", lines)
    )

    assert collect_tuples(accepted(parsed_df).drop("line")) == [
        (1, -25.0, True, date(2024, 2, 29))
    ]


def test_rejects_unsupported_type():
    with pytest.raises(ValueError, match="unsupported type"):
        Field("tags", "array<string>")
