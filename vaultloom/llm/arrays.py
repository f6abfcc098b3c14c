"""Vectorized text processing on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Processing a slice uses tens of times its size in memory.
SLICE_BYTES = 1 << 20

_ASCII_LOWER = bytes(range(256)).lower()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split bytes at `offsets` and dictionary-encode the segments as (dictionary, indices)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def iter_batch_slices(
    sizes: np.ndarray, total: int, rows: int = 1 << 14
) -> Iterator[slice]:
    """Yield consecutive slices of at most `rows` rows whose sizes sum to at most `total`.

    A row larger than `total` gets its own slice.
    """
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + total, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES, rows: int = 1 << 14
) -> Iterator[slice]:
    """Yield slices limited to `size` bytes and `rows` rows, without splitting any text."""
    return iter_batch_slices(np.diff(text_bytes(texts)[1]), size, rows)


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer that lowercases A-Z and treats each maximal run of a character class as a word.

    `character` is a bytes regex that must match either all bytes above 127 or none of them.
    """

    character: bytes

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the words in each text."""
        data, offsets = text_bytes(texts)
        _, is_word_start = self._mark(data.tobytes().translate(_ASCII_LOWER), offsets)
        return np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every word in order, and the word count of each text."""
        data, offsets = text_bytes(texts)
        lowercased = data.tobytes().translate(_ASCII_LOWER)
        in_word, is_word_start = self._mark(lowercased, offsets)
        word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        dictionary, indices = dictionary_encode_segments(word_bytes, word_offsets)
        unique_words = dictionary.to_numpy(zero_copy_only=False).tolist()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(dictionary)
        )
        return hashes[indices], np.diff(
            np.searchsorted(np.flatnonzero(is_word_start), offsets)
        )

    def _mark(
        self, lowercased: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the bytes that belong to a word and the bytes that start one."""
        match_character = re.compile(self.character).fullmatch
        table = bytes(match_character(bytes([byte])) is not None for byte in range(256))
        in_word = np.frombuffer(lowercased.translate(table), bool)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[offsets] = False
        return in_word, in_word & ~prev_in_word[:-1]


WHITESPACE_TOKENIZER = WordTokenizer(rb"[^\x20\x09-\x0D]")
