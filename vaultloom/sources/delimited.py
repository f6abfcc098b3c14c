"""Strict parsing of delimited lines into typed rows, with a reject reason for each invalid line.

Spark's CSV reader trims values, infers time formats and validates only the columns a query reads.
Loads need deterministic validation, so the rules are defined as explicit SQL expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, when

from vaultloom.functions.literals import text_literal

REJECT_REASON_COLUMN = "rejected_reason"

# The only formats accepted for each type. The cast then rejects overflow and invalid dates.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "boolean": r"true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}

# Null markers that export tools write in place of an empty field.
_NULL_MARKERS = ("NULL", "\\N")


@dataclass(frozen=True)
class Field:
    """A typed field. `width` is the maximum string length, in code points."""

    name: str
    type: str
    required: bool = False
    width: int | None = None

    def __post_init__(self) -> None:
        if self.type != "string" and self.type not in _TYPE_PATTERNS:
            raise ValueError(f"field {self.name} has unsupported type {self.type}")

    def value(self, raw_expr: str) -> str:
        """Return SQL that parses `raw_expr` as the field's type, or null if empty or malformed."""
        if self.type == "string":
            return f"nullif({raw_expr}, '')"
        pattern = text_literal(rf"\A(?:{_TYPE_PATTERNS[self.type]})\z")
        return (
            f"IF({raw_expr} RLIKE {pattern}, try_cast({raw_expr} AS {self.type}), NULL)"
        )

    def spelt(self) -> str:
        """Return SQL that serializes the field. Null is empty; fractional seconds get six digits."""
        expr = f"string({self.name})"
        if self.type == "timestamp_ntz":
            expr = f"IF(contains({expr}, '.'), rpad({expr}, instr({expr}, '.') + 6, '0'), {expr})"
        return f"coalesce({expr}, '')"

    def tidied(self, raw_expr: str) -> str:
        """Return SQL that strips padding, enclosing quotes, null markers and the ISO 8601 'T'."""
        quote_re = text_literal(r'(?s)\A"(.*)"\z')
        null_re = text_literal(rf"\A(?:{'|'.join(map(re.escape, _NULL_MARKERS))})\z")
        expr = f"regexp_replace(regexp_replace(trim({raw_expr}), {quote_re}, '$1'), {null_re}, '')"
        return f"replace({expr}, 'T', ' ')" if self.type == "timestamp_ntz" else expr


@dataclass(frozen=True)
class RecordFormat:
    """A delimited format: one record per line, positional fields, no quoting, empty as null."""

    name: str
    fields: tuple[Field, ...]
    delimiter: str = ","

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def parse(self, df: DataFrame, column: str = "line") -> DataFrame:
        """Parse each line into typed columns and add `rejected_reason`, null for valid lines.

        The reason is the first failed check, in order: field_count, bad_type, not_null, too_long.
        """
        raw_fields = self._texts()
        value_exprs = [
            f"{field.value(expr)} AS {field.name}" for field, expr in raw_fields
        ]
        type_checks = [
            f"({expr} <> '' AND {field.name} IS NULL)" for field, expr in raw_fields
        ]
        parse_error = F.expr(
            f"""CASE WHEN size(_fields) <> {len(self.fields)} THEN 'field_count'
                     WHEN {" OR ".join(type_checks)} THEN 'bad_type' END"""
        )
        return (
            self._split(df, column)
            .selectExpr("*", f"inline(array(struct({', '.join(value_exprs)})))")
            .withColumn(REJECT_REASON_COLUMN, coalesce(parse_error, self.violation()))
            .drop("_fields")
        )

    def validate(self, df: DataFrame) -> DataFrame:
        """Add `rejected_reason` to rows that are already typed."""
        return df.withColumn(REJECT_REASON_COLUMN, self.violation())

    def violation(self) -> Column:
        """Return the constraint a typed row violates, 'not_null' or 'too_long', or null if none."""
        null_checks = [
            f"{field.name} IS NULL" for field in self.fields if field.required
        ]
        length_checks = [
            f"length({field.name}) > {field.width}"
            for field in self.fields
            if field.width
        ]
        return F.expr(
            f"""CASE WHEN {" OR ".join(null_checks) or "false"} THEN 'not_null'
                     WHEN {" OR ".join(length_checks) or "false"} THEN 'too_long' END"""
        )

    def format(self, df: DataFrame) -> DataFrame:
        """Serialize each row to a `line` that round-trips through `parse`, or set `rejected_reason`.

        The reason is the first failed check, in order: not_null, too_long, separator (a value
        contains the delimiter or a line break), unspellable (a value does not round-trip, such as
        an empty string or the year 10000).
        """
        separator_re = text_literal(f"{re.escape(self.delimiter)}|[\\r\\n]")
        separator_checks = [
            f"{field.spelt()} RLIKE {separator_re}" for field in self.fields
        ]
        round_trip_checks = [
            f"NOT ({field.value(field.spelt())} <=> {field.name})"
            for field in self.fields
        ]
        format_error = F.expr(
            f"""CASE WHEN {" OR ".join(separator_checks)} THEN 'separator'
                     WHEN {" OR ".join(round_trip_checks)} THEN 'unspellable' END"""
        )
        line = concat_ws(
            self.delimiter, *(F.expr(field.spelt()) for field in self.fields)
        )
        validated_df = df.withColumn(
            REJECT_REASON_COLUMN, coalesce(self.violation(), format_error)
        )
        return validated_df.withColumn(
            "line", when(col(REJECT_REASON_COLUMN).isNull(), line)
        )

    def parse_leniently(self, df: DataFrame, column: str = "line") -> DataFrame:
        """Like `parse`, but first normalize the fields of lines with the expected field count."""
        normalized = [field.tidied(expr) for field, expr in self._texts()]
        line = F.expr(
            f"""IF(size(_fields) = {len(self.fields)},
                   concat_ws({text_literal(self.delimiter)}, {", ".join(normalized)}), {column})"""
        )
        df = self._split(df, column).withColumn("_tidied", line).drop("_fields")
        return self.parse(df, "_tidied").drop("_tidied")

    def _texts(self) -> list[tuple[Field, str]]:
        return [(field, f"get(_fields, {i})") for i, field in enumerate(self.fields)]

    def _split(self, df: DataFrame, column: str) -> DataFrame:
        # Single-row generators prevent a downstream filter from being inlined, which would split
        # and cast each line once per rule.
        split_expr = f"split({column}, {text_literal(re.escape(self.delimiter))}, -1)"
        return df.selectExpr("*", f"explode_outer(array({split_expr})) AS _fields")


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed or validated DataFrame."""
    return validated_df.where(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        REJECT_REASON_COLUMN
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows of a parsed or validated DataFrame."""
    return validated_df.where(f"{REJECT_REASON_COLUMN} IS NOT NULL")
