"""Tests for word splitting, token ids and seeded ordering against reference implementations."""

from __future__ import annotations

import os
from itertools import accumulate, chain, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, split_words
from tests.support import bag, create_df, collect_tuples
from vaultloom.llm.arrays import WHITESPACE_TOKENIZER, iter_batch_slices
from vaultloom.llm.columns import word_count
from vaultloom.llm.ordering import with_shuffled_offsets
from vaultloom.llm.tokenization import Vocabulary

_TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", "\xa0", "'s", "Ab", "1", "<|endoftext|>", "a" * 300]
)
TEXTS = st.lists(
    st.lists(_TEXT_FRAGMENTS | st.text(max_size=4), max_size=8).map("".join), max_size=5
)


def assert_ids_match_tokenizer(vocabulary: Vocabulary, texts: list[str]) -> None:
    expected = [
        vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]

    ids, counts = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])

    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == list(chain(*expected))


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_and_respects_text_boundaries(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    word_lists = [split_words(text) for text in texts]

    hashes, counts = WHITESPACE_TOKENIZER.hashes(batch)

    assert hashes.tolist() == [
        xxh3_64_intdigest(word.encode()) for words in word_lists for word in words
    ]
    assert (
        counts.tolist()
        == WHITESPACE_TOKENIZER.count(batch).tolist()
        == list(map(len, word_lists))
    )


@pytest.mark.parametrize(
    "file, literal",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
@given(texts=TEXTS)
@settings(deadline=None)
def test_ids_match_tokenizer_for_every_backend(file, literal, texts):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file), literal)

    assert_ids_match_tokenizer(vocabulary, texts)


def test_ids_match_tokenizer_for_whitespace_combinations():
    whitespace = list(filter(str.isspace, map(chr, range(0x10000))))
    affixes = ["", " ", "\n", "\n\n", "à", "'s", "<|endoftext|>"]
    texts = list(map("".join, product(affixes, affixes, whitespace, affixes, affixes)))

    assert_ids_match_tokenizer(Vocabulary.default(), texts)


def test_ids_match_tokenizer_for_sample_and_edge_case_texts(sample_dir):
    texts = [
        *chain(*read_stored_rows(sample_dir, "documents", "text")),
        *EDGE_CASE_TEXTS,
        "\xa0 " * 9000,
    ]

    assert_ids_match_tokenizer(Vocabulary.default(), [text or "" for text in texts])


@pytest.mark.parametrize(
    "token",
    [
        AddedToken("a b"),
        AddedToken("<x>", rstrip=True),
        AddedToken("<é>", single_word=True),
    ],
)
def test_added_token_matching_rules_are_preserved(tmp_path, token):
    tokenizer = Tokenizer.from_file(Vocabulary.default().path)
    path = str(tmp_path / "added.json")
    tokenizer.add_tokens([token])
    tokenizer.save(path)

    assert_ids_match_tokenizer(
        Vocabulary(path), ["a b <x>  c <é> d<é> e", "<é>", "b a"]
    )


def test_repeated_words_are_encoded_once_even_next_to_long_word(monkeypatch):
    encoded_texts = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def encode_spy(encoding, text, **kwargs):
        encoded_texts.append(text)
        return original_encode(encoding, text, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    assert_ids_match_tokenizer(
        Vocabulary.default(), [" one two" * 50 + " " + "x" * 300] * 9
    )

    assert encoded_texts == [" one two"]


def test_batch_slices_respect_limits_and_isolate_oversized_rows():
    batches = iter_batch_slices(np.array([2, 2, 9, 0, 0, 0, 1]), total=4, rows=3)

    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF20C3') AS text")

    assert collect_tuples(invalid_df.select(word_count())) == [(2,)]


def test_offsets_are_contiguous_and_independent_of_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "50")
    rows = [(n % 3 // 2, n, n % 5 + 1) for n in range(300)]
    results = [
        collect_tuples(
            with_shuffled_offsets(
                create_df(session, "k int, n int, size int", rows), "k", "size", ["n"]
            )
        )
        for session in (spark, other_session)
    ]

    assert bag(results[0]) == bag(results[1])
    offsets, sizes = zip(
        *sorted((offset, size) for k, _, size, offset in results[0] if k == 0)
    )
    assert list(offsets) == [0, *accumulate(sizes)][:-1]
