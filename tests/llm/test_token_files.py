"""Tests for counting tokens in flat files. The files are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_texts_df, with_conflicting_columns
from tests.support import bag, create_df, collect_tuples
from vaultloom.llm.token_files import (
    TokenFormat,
    count_tokens,
    list_files,
    write_token_files,
)
from vaultloom.llm.tokenization import Vocabulary

FILES = {
    "random": np.random.default_rng(1).choice([7, 0x0700, 1, 0], 300).tolist() + [7],
    "one long": [1] * 100 + [7, 7, 2, 7],
    "open": [7, 1, 2, 3, 4, 5],
    "no separator": [1] * 20,
    "empty": [],
}


def build_expected_documents(ids: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate(ids):
        if token == 7:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    return documents + [(len(documents), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize("block_tokens, id_bytes", [(1, 2), (3, 4), (1000, 2)])
def test_documents_are_merged_across_blocks_of_any_size(
    spark, tmp_path, block_tokens, id_bytes
):
    token_format = TokenFormat(7, id_bytes)
    for name, ids in FILES.items():
        (tmp_path / name).write_bytes(
            np.array(ids, token_format.id_type).tobytes() + b"\x07"
        )
    files_df = list_files(spark, str(tmp_path))
    invalid_df = create_df(
        spark, "path string, length bigint", [(None, 8), ("absent", None)]
    )

    counts_df = count_tokens(
        with_conflicting_columns(
            files_df.union(files_df).union(invalid_df), "first", "total"
        ),
        token_format,
        block_tokens,
    )

    assert bag(counts_df) == bag(
        (f"file:{tmp_path}/{name}", *row)
        for name in FILES
        for row in build_expected_documents(FILES[name])
    )


def test_token_counts_round_trip_through_files(spark, tmp_path):
    vocabulary = Vocabulary.default(literal_specials=True)
    token_format = TokenFormat(50256)
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "two words")]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, rows), "path"
    ).repartition(3)

    manifest_df = write_token_files(
        docs_df, str(tmp_path / "new folder"), vocabulary, token_format
    )
    counts_df = count_tokens(manifest_df, token_format, 5000).join(
        manifest_df, ["path", "ordinal"]
    )

    assert bag(counts_df, ["doc_id", "n_tokens"]) == bag(
        (doc_id, len(vocabulary.tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )


def test_empty_corpus_produces_no_counts(spark, tmp_path):
    docs_df = create_texts_df(spark, [])
    token_format = TokenFormat(50256)

    manifest_df = write_token_files(
        docs_df, str(tmp_path), Vocabulary.default(), token_format
    )

    assert collect_tuples(count_tokens(manifest_df, token_format)) == []


@pytest.mark.parametrize(
    "layout, complaint",
    [(TokenFormat(0), "separator"), (TokenFormat(0, 1), "more than 1 bytes")],
)
def test_rejects_ids_the_format_cannot_represent(spark, tmp_path, layout, complaint):
    docs_df = create_texts_df(spark, [(1, "!")])

    with pytest.raises(Exception, match=complaint):
        write_token_files(docs_df, str(tmp_path), Vocabulary.default(), layout)
