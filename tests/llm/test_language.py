"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, create_df, get_query_plan, collect_tuples
from vaultloom.llm import jobs
from vaultloom.llm.language import (
    HypervectorSpace,
    identify_languages,
    keep_known_languages,
    fit_language_profiles,
)

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    (lang, generate_text(n, 80, lang)) for n in range(5) for lang in ("en", "fi")
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_examples = [(None, "zzz"), ("xx", None), ("xx", "123")]
    return fit_language_profiles(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, EXAMPLES + invalid_examples), "label"
        )
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        digest = hashlib.shake_128(
            f"0:{ord(letter) * letter.isalpha()}".encode()
        ).digest(8)
        return np.roll(
            1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int),
            8 * shift,
        )

    texts = ["Abab, ABAB 1 abé!", "語", "..."]
    normalized_texts = [" abab abab abé ", " 語 ", " "]
    expected = np.zeros((3, 64))
    for row, text in enumerate(normalized_texts):
        for (a, b, c), count in Counter(zip(text, text[1:], text[2:])).items():
            expected[row] += (
                math.ceil(count**0.5)
                * encode_letter(a, 2)
                * encode_letter(b, 1)
                * encode_letter(c, 0)
            )

    assert (
        HypervectorSpace(64).bundle(pa.array(texts), np.arange(3), 3) == expected
    ).all()


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))

    result = collect_tuples(jobs.document_languages(spark, sample_dir))

    is_correct = [
        true_labels[doc_id] == lang for doc_id, held_out, lang, _ in result if held_out
    ]
    assert sorted(row[0] for row in result) == sorted(true_labels)
    assert 0.25 < len(is_correct) / len(true_labels) < 0.4
    assert np.mean(is_correct) > 0.99
    assert all(0 <= score <= 1 for *_, score in result)


def test_classifies_edge_case_rows_independently_without_shuffle(spark, profiles):
    mixed_language_text = generate_text(1, 20, "fi") + " " + generate_text(2, 5000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mixed_language_text),
        (None, mixed_language_text),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows), "score", "lang_pred")

    classified = identify_languages(docs, profiles)

    predictions = collect_tuples(classified, ["lang_pred", "score", "_result"])
    assert profiles.languages == ("en", "fi")
    assert predictions[:4] == [("und", 0, "theirs")] * 4
    assert all(lang != "und" for lang, *_ in predictions[4:])
    assert [lang for lang, *_ in predictions[-3:]] == ["en"] * 3
    assert "Exchange" not in get_query_plan(classified)


def test_breaks_ties_by_language_sort_order(spark):
    identical_profiles = fit_language_profiles(
        create_df(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )

    assert bag(
        identify_languages(create_texts_df(spark, [(1, "same")]), identical_profiles)
    ) == {(1, "same", "a", 1): 1}


def test_drops_only_texts_matching_no_known_language(spark, profiles):
    valid_rows = [(1, generate_text(9, 12)), (2, generate_text(9, 12, "fi"))]
    docs = create_texts_df(
        spark, [*valid_rows, (3, "совсем другой язык"), (4, "42"), (5, None)]
    )

    filtered = keep_known_languages(
        with_conflicting_columns(docs, "_verdict"), profiles
    )

    assert bag(filtered, ["doc_id", "text", "_verdict"]) == bag(
        (*row, "theirs") for row in valid_rows
    )


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(
    spark, profiles
):
    empty_profiles = fit_language_profiles(create_df(spark, LABELLED_SCHEMA, []))
    docs = create_texts_df(spark, [(1, "word"), (2, "42")])

    assert bag(identify_languages(docs, empty_profiles), ["lang_pred", "score"]) == {
        ("und", 0): 2
    }
    assert collect_tuples(keep_known_languages(docs, empty_profiles)) == [(1, "word")]
    assert (
        collect_tuples(identify_languages(create_texts_df(spark, []), profiles)) == []
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_profiles(
            create_df(spark, LABELLED_SCHEMA, EXAMPLES), max_languages=1
        )
