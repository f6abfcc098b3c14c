"""Small synthetic corpora covering the edge cases that their schemas allow."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df
from vaultloom.llm.jobs import SCHEMAS

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {"en": "th er on an ing the wh ou", "fi": "kk aa ää llä ssa uu yö nen"}


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34 = 46",
    "one",
    "ONE",
    "É é é 😀\0 a b \x1c İ",
    "a <|endoftext|> b",
    "x" * 70_000,
    generate_text(0, 220_000),
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some that collide with operator internals or need quoting."""
    conflicting_names = dict.fromkeys(
        [*names, "row", "id", "_result", "_computed", "a.b"]
    )
    return df.select("*", *(lit("theirs").alias(name) for name in conflicting_names))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_documents(output_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(
        create_arrow_table(SCHEMAS["documents"], rows), output_dir / "documents.parquet"
    )
    return str(output_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
