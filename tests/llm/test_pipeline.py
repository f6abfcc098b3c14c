"""Tests for each stage of the corpus pipeline. The documents and credential are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import bag, create_df, collect_tuples
from vaultloom.llm.jobs import SCHEMAS
from vaultloom.sources.scratch import self_cleaning

CLEAN_DOCS = [
    (n, generate_text(n, 100), "en", "ab"[n % 2], len(generate_text(n, 100)))
    for n in range(200)
]
UNLABELLED_DOCS = [
    (300, generate_text(300, 9000), None, None, None),
    (None, generate_text(301, 50), None, None, None),
]
DOC_WITH_SECRET = (
    400,
    f"{generate_text(400, 40)} password=Zx81mQpw {generate_text(401, 40)}",
    "en",
    "a",
    507,
)
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (500, *CLEAN_DOCS[1][1:]),
    (501, CLEAN_DOCS[2][1] + " thing", "en", "b", 0),
]
NO_LANGUAGE_DOCS = [
    (600, None, "en", "a", 0),
    (601, "", None, "a", 0),
    (602, "1 2 3", "en", "b", 5),
]


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rows = [
        *CLEAN_DOCS,
        *UNLABELLED_DOCS,
        DOC_WITH_SECRET,
        *DUPLICATE_DOCS,
        *NO_LANGUAGE_DOCS,
    ]
    results = [
        with_conflicting_columns(
            create_df(spark, SCHEMAS["documents"], rows), "score", "size", "secrets"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(self_cleaning(stage)(spark, results[-1], ""))
    columns = results[0].columns
    filtered, deduplicated, redacted, mixed = (
        collect_tuples(df, columns[:5]) for df in results[1:5]
    )

    assert all(result.columns == columns for result in results[:5])
    assert bag(filtered) == bag(rows) - bag(NO_LANGUAGE_DOCS)
    assert bag(deduplicated) == bag([*CLEAN_DOCS, *UNLABELLED_DOCS, DOC_WITH_SECRET])
    redacted_doc = (
        400,
        DOC_WITH_SECRET[1].replace("password=Zx81mQpw", "[REDACTED]"),
        "en",
        "a",
        500,
    )
    assert bag(redacted) == bag([*CLEAN_DOCS, *UNLABELLED_DOCS, redacted_doc])

    word_counts = Counter()
    for _, text, _, source, _ in mixed:
        word_counts[source] += len(split_words(text))
    assert set(mixed) < set(redacted)
    assert max(bag(mixed).values()) == 2
    # Of 43,696 words, source a is capped at 20,162 and source b gets a third of the rest. The null
    # source's budget of 15,690 rounds up to two copies of its one long document.
    assert dict(word_counts) == pytest.approx(
        {"a": 20_162, "b": 7_845, None: 18_000}, abs=100
    )
    assert bag(results[5].where("piece = 0"), ["doc_id"]) == bag(
        row[:1] for row in mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))

    assert collect_tuples(packed_df) == []
    assert packed_df.columns[-2:] == ["sequence_id", "offset"]
