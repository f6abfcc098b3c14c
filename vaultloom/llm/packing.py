"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

This bin-packing algorithm depends only on chunk lengths, and the number of distinct lengths is
bounded by the sequence capacity. It therefore runs once, on the corpus-wide length histogram, and
produces a short list of patterns with repeat counts. Chunks are then assigned to slots by their
rank among chunks of the same length. No space is wasted at shard boundaries, and the result is
independent of partitioning.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from vaultloom.llm.arrays import (
    counts_to_offsets,
    list_array,
    concat_ranges,
    struct_array,
)
from vaultloom.llm.columns import map_texts, unpack_with_fields
from vaultloom.llm.ordering import with_shuffled_offsets
from vaultloom.llm.tokenization import ENCODING_SLICE_BYTES, Vocabulary
from vaultloom.sources.scratch import Materialized

# The chunk lengths in a sequence, longest first, and the number of sequences using that pattern.
Pattern = tuple[list[int], int]

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "ranks",
    "per_sequence",
    "first_sequence",
    "place",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`. Only documents that exceed
    `capacity` are split; the first chunk may be partial and the rest are full. Returns one row per
    chunk: `doc_id`, `piece` (chunk index), `start` (token offset in the document), `length`,
    `ids_crc32` (CRC-32 of the little-endian 32-bit ids), `ids` (only if `with_ids`),
    `sequence_id`, and `offset` (token offset in the sequence).

    Null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null key. Other columns are ignored, and empty input produces an empty result.
    """
    fields = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
    fields += ", ids: array<int>" if with_ids else ""
    split_fn = partial(_tokenize_and_split, vocabulary, capacity, end_id, with_ids)
    chunks_col = map_texts(
        split_fn, text, f"array<struct<{fields}>>", size=ENCODING_SLICE_BYTES
    )
    chunks_df = docs.select(col(key).alias("doc_id"), chunks_col.alias("pieces"))
    # Plain `inline` would make Spark add an empty-array filter that tokenizes each text again.
    materialized_df = Materialized(
        chunks_df.selectExpr("doc_id", "inline_outer(pieces)")
    ).rows
    return assign_sequences(materialized_df, capacity, ["doc_id", "piece", "ids_crc32"])


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Aggregate chunks packed `with_ids` into each sequence's `ids`, `offsets` and `doc_ids`."""
    members_sql = "sort_array(collect_list(struct(offset, doc_id, ids))) AS members"
    return (
        chunks_df.groupBy("sequence_id")
        .agg(expr(members_sql))
        .selectExpr(
            "sequence_id",
            "flatten(members.ids) AS ids",
            "members.offset AS offsets",
            "members.doc_id AS doc_ids",
        )
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, end_id: int, with_ids: bool, texts: pa.Array
) -> pa.Array:
    ids, token_counts = vocabulary.encode(texts)
    ids = np.insert(ids, np.cumsum(token_counts), end_id)
    chunk_counts = token_counts // capacity + 1
    first_lengths = token_counts % capacity + 1
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = np.repeat(first_lengths, chunk_counts) + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    checksums = [
        zlib.crc32(chunk) for chunk in np.split(ids, counts_to_offsets(lengths)[1:-1])
    ]
    chunk_structs = struct_array(
        piece=chunk_indices.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        ids_crc32=np.array(checksums, np.int64),
        **({"ids": list_array(lengths, ids.astype(np.int32))} if with_ids else {}),
    )
    return list_array(chunk_counts, chunk_structs)


def assign_sequences(
    chunks_df: DataFrame, capacity: int, key_cols: Iterable[str]
) -> DataFrame:
    """Add `sequence_id` and `offset` to each chunk. `length` must be between 1 and `capacity`.

    `key_cols` determine how chunks of the same length are assigned to that length's slots.
    """
    histogram = dict(chunks_df.groupBy("length").count().take(capacity + 1))
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    # Each pattern exhausts a length or leaves too few to repeat, so the pattern count is bounded too.
    slots_df = chunks_df.sparkSession.createDataFrame(
        _build_slot_table(best_two_fit(histogram, capacity))
    )
    nested_df = chunks_df.select(
        "length", struct(*key_cols).alias("identity"), struct("*").alias("row")
    )
    ranked_df = with_shuffled_offsets(nested_df, "length", "1", ["identity"])
    join_condition = (
        "length = slot_length AND ahead >= first_rank AND ahead < first_rank + ranks"
    )
    position = struct(
        expr("first_sequence + (ahead - first_rank) DIV per_sequence AS sequence_id"),
        expr("place + (ahead - first_rank) % per_sequence * length AS offset"),
    )
    return unpack_with_fields(
        ranked_df.join(broadcast(slots_df), expr(join_condition)), "row", position
    )


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[Pattern]:
    """Yield packing patterns for a `histogram` of chunk counts by length.

    Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then
    swapped for two unpacked chunks if they waste less space. The same choices repeat while enough
    chunks remain, so all sequences that share a pattern are filled in one step.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy = _fill_greedily(remaining, capacity)
        unpacked = remaining - np.bincount(greedy, minlength=len(remaining))
        pair = _find_best_fit_pair(unpacked, capacity - sum(greedy[:-1]))
        lengths = (
            sorted(greedy[:-1] + pair, reverse=True)
            if sum(pair) > greedy[-1]
            else greedy
        )
        required, used = Counter(greedy) + Counter(
            pair * (lengths is not greedy)
        ), Counter(lengths)
        repeats = 1 + min(
            (remaining[length] - required[length]) // used[length] for length in used
        )
        remaining -= repeats * np.bincount(lengths, minlength=len(remaining))
        yield lengths, int(repeats)


def _fill_greedily(remaining: np.ndarray, free_space: int) -> list[int]:
    lengths, max_length = [], free_space
    while len(
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = int(candidates[-1])
        count = min(int(remaining[length]), free_space // length)
        lengths += [length] * count
        free_space = free_space - count * length
        max_length = length - 1
    return lengths


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two chunk lengths with the largest sum that fits in `free_space`.

    Ties go to the pair closest in length. Returns an empty list if no pair fits.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    complement_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_idx = np.flatnonzero(complement_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return []
    best_idx = shorter_idx[
        (lengths[shorter_idx] + lengths[complement_idx[shorter_idx]]).argmax()
    ]
    return [int(lengths[complement_idx[best_idx]]), int(lengths[best_idx])]


def _build_slot_table(patterns: Iterable[Pattern]) -> pa.Table:
    """Map chunk rank ranges to sequences and offsets, with one row per pattern and length."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * repeats,
                    count,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
