"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. A trigram's vector is the product of its letter vectors,
each rotated by its position. A text's profile is the sum of its trigram vectors, and a language's
prototype is the sum of its text profiles. Texts are classified by cosine similarity to prototypes.
"""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from vaultloom.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    struct_array,
    iter_text_slices,
)
from vaultloom.llm.columns import (
    map_texts,
    configure_workers,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Three letter code points and the text's index within its slice pack into one sortable integer.
_LETTER_BITS = 18
_TEXT_BITS = 9
_TEXTS_PER_SLICE = 1 << _TEXT_BITS

# Bundling is O(texts * distinct trigrams), so keep the slices small.
_PROFILE_SLICE_BYTES = 1 << 18
_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class HypervectorSpace:
    """Vector space for profiles. `dimensions` must be a multiple of 8; `seed` sets letter vectors."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the text profiles by group. `group_ids` maps each text to one of `n_groups` groups.

        Trigrams are weighted by the square root of their count per text, so repeated lines cannot
        dominate. Weights are rounded up, which keeps sums exact regardless of summation order.
        """
        trigrams, text_ids, counts = _count_trigrams(texts)
        weights = np.ceil(np.sqrt(counts))
        is_run_start = run_start_mask(trigrams)
        flat_idx = (np.cumsum(is_run_start) - 1) * n_groups + group_ids[text_ids]
        signs = self._bind(trigrams[is_run_start])
        negative_sums = np.zeros((n_groups, self.dimensions), np.float32)
        for start in range(0, len(signs), _TRIGRAM_BATCH_SIZE):
            bits = np.unpackbits(signs[start : start + _TRIGRAM_BATCH_SIZE], axis=1)
            batch = slice(
                *np.searchsorted(
                    flat_idx, [start * n_groups, (start + len(bits)) * n_groups]
                )
            )
            table = np.bincount(
                flat_idx[batch] - start * n_groups, weights[batch], len(bits) * n_groups
            )
            negative_sums += table.reshape(-1, n_groups).T.astype(
                np.float32
            ) @ bits.astype(np.float32)
        return (
            np.bincount(group_ids[text_ids], weights, n_groups)[:, None]
            - 2.0 * negative_sums
        )

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return trigram vectors as packed bits. A set bit encodes -1, so XOR is multiplication."""
        code_points = (trigrams >> _LETTER_BITS * np.arange(3)[:, None]) % (
            1 << _LETTER_BITS
        )
        alphabet, letters = np.unique(code_points, return_inverse=True)
        n_bytes = self.dimensions // 8
        hashers = [
            hashlib.shake_128(f"{self.seed}:{code_point}".encode())
            for code_point in alphabet
        ]
        vectors = np.frombuffer(
            b"".join(hasher.digest(n_bytes) for hasher in hashers), np.uint8
        )
        rotated = [
            np.roll(vectors.reshape(-1, n_bytes), shift, axis=1) for shift in range(3)
        ]
        return rotated[0][letters[0]] ^ rotated[1][letters[1]] ^ rotated[2][letters[2]]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, 0)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (trigram, text index, count) arrays.

    Texts are lowercased, and each run of non-letters collapses to a single separator.
    """
    lowered = pc.utf8_lower(texts)
    lengths = pc.utf8_length(lowered).to_numpy() + 2
    padded = f" {'  '.join(lowered.to_pylist())} ".encode("utf-32-le")
    letters = _build_letter_table().take(np.frombuffer(padded, np.int32))
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[counts_to_offsets(lengths)[:-1]] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int16), lengths)[keep_mask]
    letters = letters[keep_mask].astype(np.int64)
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    keys = (trigrams << _TEXT_BITS | text_ids[2:])[text_ids[:-2] == text_ids[2:]]
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> _TEXT_BITS, keys % _TEXTS_PER_SLICE, counts


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype per language, in the order of `languages`."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that a text with no shared trigrams reaches 1 time in 30,000."""
        return 4 / self.space.dimensions**0.5

    def verdict(self, text: str) -> Column:
        """Classify a text column, returning a struct of `lang_pred` and `score`."""
        return map_texts(
            self._classify,
            text,
            "struct<lang_pred: string, score: double>",
            size=_PROFILE_SLICE_BYTES,
            rows=_TEXTS_PER_SLICE,
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.space.bundle(texts, np.arange(len(texts)), len(texts))
            nonzero = profiles.any(axis=1)
            norms = [
                np.linalg.norm(rows, axis=1)
                for rows in (profiles[nonzero], self.prototypes)
            ]
            cosines = profiles[nonzero] @ self.prototypes.T / np.outer(*norms)
            labels[nonzero] = np.array(self.languages, object)[cosines.argmax(axis=1)]
            scores[nonzero] = cosines.max(axis=1).clip(0, 1)
        return struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_language_profiles(
    examples: DataFrame,
    text: str = "text",
    label: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per language from labelled texts in a single pass.

    Rows with a null label or no letters are ignored, and duplicate rows count each time.
    Each task emits one vector per language, regardless of label skew. All prototypes are sent to
    every task, so a ValueError is raised if there are more than `max_languages` labels.
    """
    configure_workers(examples.sparkSession)

    def compute_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], rows=_TEXTS_PER_SLICE):
                labels = batch["label"][chunk].dictionary_encode()
                languages = labels.dictionary.to_pylist()
                bundles = space.bundle(
                    batch["text"][chunk], labels.indices.to_numpy(), len(languages)
                )
                for language, bundle in zip(languages, bundles):
                    sums[language] += bundle.astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"label": [language], "vector": [vector]})

    prototype_rows = (
        examples.select(
            col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
        )
        .where("label IS NOT NULL")
        .mapInArrow(compute_partial_prototypes, "label string, vector array<bigint>")
        .selectExpr("label", "posexplode(vector) AS (axis, value)")
        .groupBy("label", "axis")
        .agg(expr("sum(value) AS value"))
        .groupBy("label")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value AS vector"))
        .orderBy("label")
        .take(max_languages + 1)
    )
    if len(prototype_rows) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} values")
    prototypes = np.array([row.vector for row in prototype_rows], float).reshape(
        -1, space.dimensions
    )
    return LanguageProfiles(
        space, tuple(row.label for row in prototype_rows), prototypes
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1) to every row, without a shuffle.

    Texts are never truncated. Null texts and texts with no letters get `und` with score 0, as do
    all texts if `profiles` has no languages. Ties are broken by language name, ascending.
    Existing `lang_pred` and `score` columns are replaced.
    """
    return with_struct_fields(docs, profiles.verdict(text))


def keep_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Filter to rows whose text has letters and scores at least `min_score` for a known language.

    Rows are returned unchanged. `min_score` defaults to `profiles.chance_score`. If `profiles` has
    no languages to compare against, only texts with no letters are dropped.
    """
    if not profiles.languages:
        return docs.where(sanitize_text(text).rlike(r"\p{L}"))
    threshold = profiles.chance_score if min_score is None else min_score
    pred_col = unique_column_name(docs, "_verdict")
    scored_docs = docs.withColumn(pred_col, profiles.verdict(text))
    is_known = (
        f"{pred_col}.score >= {threshold} AND {pred_col}.lang_pred <> '{UNDETERMINED}'"
    )
    return scored_docs.where(is_known).drop(pred_col)
