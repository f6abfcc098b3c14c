"""Tests for sequence packing against a reference that fills one sequence at a time."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_stored_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_tuples
from vaultloom.llm import jobs
from vaultloom.llm.packing import assemble_sequences, best_two_fit, pack_documents
from vaultloom.llm.tokenization import Vocabulary

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        available_space = capacity - sum(sequence[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= available_space
        ]:
            remaining = sorted([*remaining, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
        sequences.append(sorted(sequence, reverse=True))
    return sequences


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def build_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    tokenizer = Vocabulary.default().tokenizer
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            pieces.append(
                (doc_id, piece_index, start, end - start, checksum(ids[start:end]))
            )
    return pieces


def get_validated_sequence_lengths(packed) -> list[int]:
    """Return each sequence's length, asserting that its pieces have no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, ["sequence_id", "offset", "length"])
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(map(sum, sequences.values()))


def test_replacing_shortest_piece_with_pair_reduces_sequence_count():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [([4, 3, 3], 1), ([4, 3, 3], 1)]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=7))
@settings(deadline=None, max_examples=300)
def test_patterns_match_sequential_packing(histogram):
    sequences = [
        pattern for pattern, count in best_two_fit(histogram, 24) for _ in range(count)
    ]

    assert sequences == pack_sequentially(list(Counter(histogram).elements()), 24)


def test_pattern_count_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 2049)}

    assert len(list(best_two_fit(histogram, 2048))) < 4 * 2048


def test_packs_and_assembles_edge_case_rows_without_token_loss(at_scale):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same again")] * 300,
        (20, " a" * 63),
        (21, " a" * 64),
    ]
    docs = with_conflicting_columns(
        create_texts_df(at_scale, rows), "length", "offset", "pieces"
    )

    packed = pack_documents(docs, Vocabulary.default(), capacity=64, with_ids=True)

    expected = build_expected_pieces(rows, 64)
    assert bag(packed, PIECE_COLUMNS) == bag(expected)
    assert max(get_validated_sequence_lengths(packed)) == 64
    assert Counter(
        (doc_id, checksum(ids[start:end]))
        for _, ids, offsets, doc_ids in collect_tuples(assemble_sequences(packed))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], len(ids)])
    ) == Counter((piece[0], piece[-1]) for piece in expected)


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, sample_dir):
    packed = jobs.packed_pieces(spark, sample_dir).toArrow()

    lengths = get_validated_sequence_lengths(packed)
    assert packed.column_names == [*PIECE_COLUMNS, "sequence_id", "offset"]
    assert bag(packed, PIECE_COLUMNS) == bag(
        build_expected_pieces(
            read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2048
        )
    )
    assert max(lengths) == 2048
    assert len(lengths) <= math.ceil(1.005 * sum(lengths) / 2048)
