"""Batch tokenization using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vaultloom.llm.arrays import (
    counts_to_offsets,
    dictionary_encode_segments,
    concat_ranges,
    run_start_mask,
    text_bytes,
)

ID_TYPE = np.dtype("<u4")

# Larger slices benefit more from word deduplication, but memory use is about 20x the slice size.
ENCODING_SLICE_BYTES = 1 << 21

_DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Inputs that bypass tiktoken: very long words, on which it is slow or fails, and recently added
# characters that the two libraries' Unicode versions may classify differently.
_LONG_WORD_BYTES = 256
_UNCLASSIFIED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which must be available at `path` on every executor.

    If `literal_specials` is set, special tokens in the input are encoded as ordinary text.
    """

    path: str
    literal_specials: bool = False

    @classmethod
    def default(
        cls, directory: str | None = None, literal_specials: bool = False
    ) -> Vocabulary:
        """Return the byte-level BPE vocabulary in `directory` (default: `$TOKENIZER_DIR`)."""
        path = os.path.join(directory or os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        return cls(path, literal_specials)

    @property
    def tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and a token count per text.

        No special tokens are added. With a plain byte-level vocabulary, each distinct word is
        encoded once, using tiktoken unless it is very long or contains an unclassified character
        or a special token. The ids always match those produced by `tokenizers`.
        """
        encoder, (data, text_offsets) = _load_bpe_encoder(self), text_bytes(texts)
        if encoder is None or not len(data):
            ids = [_encode_text(self.tokenizer, text) for text in texts.to_pylist()]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.concatenate([np.empty(0, ID_TYPE), *ids]), counts
        is_split = _safe_split_mask(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        words, word_indices = dictionary_encode_segments(data, splits)
        ids, token_offsets = encoder.encode(words)
        counts = np.diff(token_offsets)[word_indices]
        tokens_per_text = np.diff(
            counts_to_offsets(counts)[np.searchsorted(splits, text_offsets)]
        )
        return ids[concat_ranges(token_offsets[word_indices], counts)], tokens_per_text


@dataclass(frozen=True)
class _ByteBpeEncoder:
    """A tiktoken encoder with a `tokenizers` fallback. `sizes` maps token ids to byte lengths."""

    tokenizer: Tokenizer
    fast: tiktoken.Encoding
    sizes: np.ndarray
    unusual: str

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words into a flat array of token ids and per-word offsets into it.

        Words separated by a safe split point are encoded in one call, and their boundaries are
        recovered from the token byte lengths.
        """
        data, offsets = text_bytes(words)
        use_fallback = np.diff(offsets) >= _LONG_WORD_BYTES
        use_fallback |= np.asarray(
            pc.match_substring_regex(words.cast(pa.string()), self.unusual)
        )
        starts = np.flatnonzero(
            run_start_mask(use_fallback) | ~_safe_split_mask(data)[offsets[:-1]]
        )

        def encode_run(start: int, stop: int) -> np.ndarray:
            text = data[offsets[start] : offsets[stop]].tobytes().decode()
            if use_fallback[start]:
                return _encode_text(self.tokenizer, text)
            return self.fast.encode_to_numpy(text, disallowed_special=())

        runs = pairwise([*starts.tolist(), len(words)])
        ids = np.concatenate([encode_run(*run) for run in runs], dtype=ID_TYPE)
        return ids, np.searchsorted(counts_to_offsets(self.sizes[ids]), offsets)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or newline follows non-whitespace.

    No match of `_PRETOKENIZE_PATTERN` spans or looks ahead across these offsets, so the two sides
    can be encoded independently.
    """
    offsets = 1 + np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = ~_whitespace_suffix_table()[
        data[offsets - 2], data[offsets - 1]
    ]
    return is_split


@cache
def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte suffixes that may indicate trailing whitespace."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *prefix, last_byte = char.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


@lru_cache(maxsize=2)
def _load_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.literal_specials
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _load_bpe_encoder(vocabulary: Vocabulary) -> _ByteBpeEncoder | None:
    """Build a tiktoken-backed encoder, or return None if the vocabulary is unsupported.

    Requires plain byte-level BPE with merges in token id order and no tokens that span words.
    """
    config = json.loads(vocabulary.tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added = {token["content"]: token for token in config["added_tokens"]}
    if (
        config["normalizer"]
        or any(
            re.search(r"\s", text) or t["lstrip"] or t["rstrip"]
            for text, t in added.items()
        )
        or not required_settings.items() <= pre_tokenizer.items()
        or model["type"] != "BPE"
        or any(map(model.get, unsupported))
    ):
        return None
    # In token strings, printable bytes map to themselves and the rest to code points from U+0100.
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, [*printable, *sorted(set(range(256)) - set(printable))])
    )
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    ranks = [vocab[token] for token in merged]
    if ranks != sorted(set(ranks)) or not vocab.keys() >= set(alphabet):
        return None
    rank_map = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*alphabet, *merged]
    }
    encoding = tiktoken.Encoding(
        "bpe", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=rank_map, special_tokens={}
    )
    tokens = [
        *rank_map.items(),
        *((text.encode(), token["id"]) for text, token in added.items()),
    ]
    sizes = np.zeros(1 + max(token_id for _, token_id in tokens), np.int32)
    sizes[[token_id for _, token_id in tokens]] = [
        len(token_bytes) for token_bytes, _ in tokens
    ]
    fallback_pattern = "|".join([_UNCLASSIFIED_CHAR_PATTERN, *map(re.escape, added)])
    return _ByteBpeEncoder(vocabulary.tokenizer, encoding, sizes, fallback_pattern)
