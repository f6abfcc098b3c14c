"""Represent documents as sets of word shingles, ranking shared shingles by document frequency.

A shingle unique to one document cannot appear in any intersection, so it is counted and then
dropped. This removes nearly all shingles, and the text itself is never shuffled. The only large
shuffle moves 8 bytes per shingle, packed into one row per batch and bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from vaultloom.llm.arrays import (
    WHITESPACE_TOKENIZER,
    counts_to_offsets,
    list_array,
    counts_to_run_ids,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
)
from vaultloom.llm.columns import configure_workers
from vaultloom.session import shuffle_partitions
from vaultloom.sources.scratch import Materialized

# A shared shingle is encoded as a token: its id in these low bits, its frequency class above them.
_NUMBER_BITS = 56
_CLASSES_PER_DOUBLING = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_STATS_COLUMNS = ("id", "size", "spread", "shingle", "documents", "samples")
_PACKED_SCHEMA = "bucket bigint, ids binary, keys binary"

# Target number of (document, shingle) postings that a task processes at once.
_POSTINGS_PER_BUCKET = 1 << 20

# A shingle is common (a hot key) if it occurs in at least this count and fraction of a batch's docs.
_COMMON_DOCUMENTS = 16
_COMMON_SHARE = 0.02

# In a large corpus, a shingle can be rare in every batch and still skew a bucket. It is therefore
# also common if it occurs at least this many times in a 1-in-_SAMPLING_MODULUS sample of postings.
_COMMON_SAMPLES = 8
_SAMPLING_MODULUS = 4096

_MAX_COMMON_SHINGLES = 1 << 18


def token_frequency_sql(token: str) -> str:
    """Return a SQL expression for a token's approximate document frequency."""
    return f"pow(2, shiftright({token}, {_NUMBER_BITS}) / {_CLASSES_PER_DOUBLING})"


def shingle_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (document index, 64-bit hash) arrays for the distinct shingles of each text.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    word_hashes, counts = WHITESPACE_TOKENIZER.hashes(texts)
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    counts = np.minimum(counts, np.maximum(counts - width + 1, 1))
    doc_indices = counts_to_run_ids(counts)
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(doc_indices, hashes)
    return doc_indices[distinct_mask], hashes[distinct_mask]


@dataclass(frozen=True)
class ShingleSets:
    """Per-document shingle sets: `sizes` has (id, size), and `shared` adds the shared `tokens`.

    Tokens are sorted in ascending order, which puts the rarest first.
    """

    sizes: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, texts_df: DataFrame, width: int) -> ShingleSets:
        """Build shingle sets from (id, non-null text) rows whose ids are unique or null.

        The input is scanned twice. The first pass computes set sizes and finds the most common
        shingles. The second salts those across all buckets and hash-partitions the rest for
        counting. Treating a shingle as common affects its bucket and rank, but never the results.
        """
        spark = texts_df.sparkSession
        configure_workers(spark)
        schema = ", ".join(f"{name} bigint" for name in _STATS_COLUMNS)
        stats = Materialized(
            texts_df.mapInArrow(partial(_collect_shingle_stats, width), schema),
            postings="coalesce(sum(size), 0)",
        )
        common_shingles = (
            stats.rows.where("shingle IS NOT NULL")
            .groupBy("shingle")
            .agg(
                *(
                    expr(f"coalesce(sum({n}), 0) AS {n}")
                    for n in ("documents", "samples")
                )
            )
            .where(f"documents > 0 OR samples >= {_COMMON_SAMPLES}")
            .selectExpr(
                "shingle",
                f"greatest(documents, samples * {_SAMPLING_MODULUS}) AS documents",
            )
            .orderBy(desc("documents"), "shingle")
            .take(_MAX_COMMON_SHINGLES)
        )
        num_buckets = max(
            shuffle_partitions(spark),
            math.ceil(stats["postings"] / _POSTINGS_PER_BUCKET),
        )
        counter = _ShingleCounter(
            width,
            num_buckets,
            *np.array(sorted(common_shingles), np.int64).reshape(-1, 2).T,
        )
        tokens_df = (
            texts_df.where("id IS NOT NULL")
            .mapInArrow(counter.scatter, _PACKED_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(lambda bucket: counter.rank(bucket), _PACKED_SCHEMA)
        )
        sizes_df = stats.rows.where("size IS NOT NULL")
        bucketed_docs_df = sizes_df.selectExpr(
            f"spread % {num_buckets} AS bucket", "id", "size"
        ).dropna()
        shared_df = (
            bucketed_docs_df.groupBy("bucket")
            .cogroup(tokens_df.groupBy("bucket"))
            .applyInArrow(
                _attach_sorted_tokens, "id bigint, size bigint, tokens array<bigint>"
            )
        )
        return cls(sizes_df.select("id", "size"), shared_df)


def _collect_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a stats row for each document, locally common shingle and sampled posting."""

    def build_batch(num_rows: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        nulls = pa.nulls(num_rows, pa.int64())
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in _STATS_COLUMNS}
        )

    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids = batch["id"][row_slice]
            doc_indices, hashes = shingle_postings(batch["text"][row_slice], width)
            sizes = np.bincount(doc_indices, minlength=len(ids))
            id_hashes = _mix_hash(ids.fill_null(0).to_numpy())
            yield build_batch(len(ids), id=ids, size=sizes, spread=id_hashes)
            shingles, counts = np.unique(hashes.view(np.int64), return_counts=True)
            is_common = counts >= max(_COMMON_DOCUMENTS, _COMMON_SHARE * len(ids))
            yield build_batch(
                is_common.sum(),
                shingle=shingles[is_common],
                documents=counts[is_common],
            )
            is_sampled = (
                _mix_hash(hashes.view(np.int64) ^ id_hashes[doc_indices])
                % _SAMPLING_MODULUS
                == 0
            )
            sampled = hashes[is_sampled].view(np.int64)
            yield build_batch(
                len(sampled), shingle=sampled, samples=np.ones_like(sampled)
            )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles per bucket. `common` is sorted, with matching counts in `frequencies`."""

    width: int
    buckets: int
    common: np.ndarray
    frequencies: np.ndarray

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack postings into buckets by shingle hash, salting common shingles to avoid skew."""
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 4 * _POSTINGS_PER_BUCKET):
                ids, shingles = map(
                    np.concatenate, zip(*self._postings(batch[row_slice]))
                )
                salts = np.where(self._places(shingles) < 0, 0, _mix_hash(ids))
                yield _pack_postings(
                    _mix_hash(shingles + salts) % self.buckets, ids, shingles
                )

    def rank(self, bucket: pa.Table) -> pa.Table:
        """Encode a bucket's shared shingles as tokens and re-bucket them by document id."""
        ids, shingles = _unpack_postings(bucket)
        order = np.argsort(shingles)
        run_starts = np.flatnonzero(run_start_mask(shingles[order]))
        counts = np.diff(run_starts, append=len(order))
        common_idx = self._places(shingles[order[run_starts]])
        is_shared = (counts > 1) | (common_idx >= 0)
        run_starts = run_starts[is_shared]
        counts = counts[is_shared]
        common_idx = common_idx[is_shared]

        shingle_ids = (
            len(self.common)
            + np.arange(len(run_starts)) * self.buckets
            + bucket["bucket"][0].as_py()
        )
        frequencies = counts.copy()
        frequencies[common_idx >= 0] = self.frequencies[common_idx[common_idx >= 0]]
        frequency_classes = np.round(
            _CLASSES_PER_DOUBLING * np.log2(frequencies)
        ).astype(np.int64)
        tokens = frequency_classes << _NUMBER_BITS | np.where(
            common_idx < 0, shingle_ids, common_idx
        )
        ids = ids[order[concat_ranges(run_starts, counts)]]
        return pa.table(
            _pack_postings(
                _mix_hash(ids) % self.buckets, ids, np.repeat(tokens, counts)
            )
        )

    def _postings(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_slice in iter_text_slices(batch["text"]):
            doc_indices, hashes = shingle_postings(batch["text"][row_slice], self.width)
            yield batch["id"][row_slice].to_numpy()[doc_indices], hashes.view(np.int64)

    def _places(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's index in `common`, or -1 if it is absent."""
        if not len(self.common):
            return np.full(len(shingles), -1)
        indices = np.searchsorted(self.common, shingles).clip(max=len(self.common) - 1)
        return np.where(self.common[indices] == shingles, indices, -1)


def _attach_sorted_tokens(documents: pa.Table, bucket: pa.Table) -> pa.Table:
    """Add a sorted `tokens` array to each of a bucket's (id, size) rows."""
    documents, (ids, tokens) = documents.drop_columns("bucket").sort_by(
        "id"
    ), _unpack_postings(bucket)
    doc_indices = np.searchsorted(documents["id"].to_numpy(), ids)
    counts = np.bincount(doc_indices, minlength=len(documents))
    return documents.append_column(
        "tokens", list_array(counts, tokens[np.lexsort((tokens, ids))])
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash values to evenly distributed non-negative integers, regardless of input patterns."""
    return (values.view(np.uint64) * _HASH_MULTIPLIER >> 24).view(np.int64)


def _pack_postings(
    bucket_ids: np.ndarray, ids: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Serialize (id, key) postings into two compressed binary columns, with one row per bucket."""
    downcast_buckets = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(downcast_buckets[order]))
    groups = [order[start:stop] for start, stop in pairwise([*run_starts, len(order)])]
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_column(values: np.ndarray) -> pa.Array:
        # Transpose into byte planes so low-entropy bytes are adjacent and compress better.
        planes = (
            values[group].view(np.uint8).reshape(-1, 8).T.tobytes() for group in groups
        )
        return pa.array(map(compressor.compress, planes), pa.binary())

    return pa.record_batch(
        {
            "bucket": bucket_ids[order[run_starts]],
            "ids": compress_column(ids),
            "keys": compress_column(keys),
        }
    )


def _unpack_postings(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()

    def decompress_column(column: str) -> np.ndarray:
        blobs = map(decompressor.decompress, bucket[column].to_pylist())
        planes = np.hstack(
            [np.frombuffer(blob, np.uint8).reshape(8, -1) for blob in [b"", *blobs]]
        )
        return np.ascontiguousarray(planes.T).view(np.int64).ravel()

    return decompress_column("ids"), decompress_column("keys")
