"""License detection by an exact containment join of text blocks and templates (Xiao et al., 2008).

Tokens are word bigrams, so matching ignores case, punctuation and line breaks but respects word
order. Blocks are sliding windows of words that overlap by more than the longest template, so any
notice fits entirely within one block. A block matches a template if it contains enough of the
template's tokens. Tokens are ordered by corpus frequency, and prefix, length and positional filters
prune the candidate pairs before verification.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_set,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    transform,
)

from vaultloom.llm.arrays import (
    WordTokenizer,
    counts_to_offsets,
    list_array,
    run_start_mask,
    struct_array,
)
from vaultloom.llm.columns import map_texts
from vaultloom.llm.license_notices import NOTICES, PHRASES
from vaultloom.sources.scratch import Materialized, self_cleaning

_WORD_TOKENIZER = WordTokenizer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HASH_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)

# Limit on the total tokens across templates, since they and their index are sent to every task.
_MAX_TOKENS = 1_000_000

# Hash bits that index the prefilter bitmap, which rejects most hashes before the vocabulary lookup.
_PREFILTER_BITS = 20

_SCAN_SCHEMA = """struct<n_words: bigint, places: array<struct<word: bigint, label: string>>,
    blocks: array<struct<block_start: bigint, tokens: array<int>>>>"""


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of consecutive words."""
    hashes = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for offset in range(n):
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + len(hashes)]
    return hashes


def _hash_words(text: str) -> np.ndarray:
    return _WORD_TOKENIZER.hashes(pa.array([text]))[0]


class LicenseCatalog:
    """License (label, text) templates, their `containment` threshold, and literal `phrases`."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = NOTICES,
        phrases: Mapping[str, str] = PHRASES,
        containment: float = 0.8,
    ):
        words = [_hash_words(text) for _, text in templates]
        self.phrases = [
            (_hash_words(phrase), label) for phrase, label in phrases.items()
        ]
        if min(map(len, words), default=0) < 2 or not all(
            len(p) for p, _ in self.phrases
        ):
            raise ValueError("templates need two words or more, and phrases one")
        if not 0 < containment <= 1 or sum(map(len, words)) > _MAX_TOKENS:
            raise ValueError(
                f"containment must be in (0, 1], over {_MAX_TOKENS} words at most"
            )
        hashes = [np.unique(_hash_ngrams(template, 2)) for template in words]
        self.vocabulary = np.unique(np.concatenate(hashes))
        self.labels = [label for label, _ in templates]
        self.tokens = [
            np.searchsorted(self.vocabulary, template).tolist() for template in hashes
        ]
        self.containment = Fraction(containment).limit_denominator(10**6)
        # Blocks start `stride` words apart and span two strides. The margin allows for insertions.
        self.stride = math.ceil(1.25 * max(map(len, words)))

    def read(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, phrase positions and blocks of template tokens."""
        words, counts = _WORD_TOKENIZER.hashes(texts)
        offsets = counts_to_offsets(counts)
        return struct_array(
            n_words=counts,
            places=self._places(words, offsets),
            blocks=self._blocks(words, offsets),
        )

    def _places(self, words: np.ndarray, offsets: np.ndarray) -> pa.Array:
        matches = [[] for _ in offsets[1:]]
        for phrase, label in self.phrases:
            starts = np.flatnonzero(
                words[: max(0, len(words) - len(phrase) + 1)] == phrase[0]
            )
            starts = starts[
                (words[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            ]
            for _, text_id, position in zip(
                *_filter_ngrams_within_texts(starts, len(phrase), offsets)
            ):
                matches[text_id].append({"word": position, "label": label})
        return pa.array(
            matches, pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()}))
        )

    def _blocks(self, words: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build each text's blocks, omitting non-template tokens as they can't affect containment."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.vocabulary >> (64 - _PREFILTER_BITS)] = True
        hashes = _hash_ngrams(words, 2)
        starts = np.flatnonzero(
            prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        starts = starts[np.isin(hashes[starts], self.vocabulary)]
        starts, text_ids, positions = _filter_ngrams_within_texts(starts, 2, offsets)
        tokens = np.searchsorted(self.vocabulary, hashes[starts])

        last_block_ids = positions // self.stride
        entries = np.hstack(
            [[text_ids, np.maximum(last_block_ids - lag, 0), tokens] for lag in (0, 1)]
        )
        entries = entries[:, np.lexsort(entries[::-1])]
        text_ids, block_ids, tokens = entries[:, run_start_mask(*entries)]
        run_starts = np.flatnonzero(run_start_mask(text_ids, block_ids))
        blocks = struct_array(
            block_start=block_ids[run_starts] * self.stride,
            tokens=list_array(
                np.diff(run_starts, append=len(tokens)), tokens.astype(np.int32)
            ),
        )
        return list_array(
            np.bincount(text_ids[run_starts], minlength=len(offsets) - 1), blocks
        )


def _filter_ngrams_within_texts(starts: np.ndarray, n: int, offsets: np.ndarray):
    """Drop n-grams that cross a text boundary. Return (start, text index, start within text)."""
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + n <= offsets[text_ids + 1]
    return (
        starts[in_bounds],
        text_ids[in_bounds],
        (starts - offsets[text_ids])[in_bounds],
    )


@self_cleaning
def find_license_blocks(
    docs: DataFrame,
    catalog: LicenseCatalog | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all block-template matches as (doc_id, block_start, template, label, containment).

    `block_start` is a 0-based word offset, and `template` is an index into the catalog. Blocks
    overlap, so a notice may match in two of them. Edge cases are handled as in `scan_licenses`.
    """
    catalog = catalog or LicenseCatalog()
    return _match_templates(_scan_documents(docs, catalog, key, text), catalog).drop(
        "row"
    )


@self_cleaning
def scan_licenses(
    docs: DataFrame,
    catalog: LicenseCatalog | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row, with the licenses named or quoted anywhere in its text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. The output has
    `doc_id`; `n_words`; the number of phrase matches, `n_base`; their minimum and maximum start
    offsets, `first_word` and `last_word`; their labels, `base_labels`; `labels`, which also includes
    the labels of matching templates; and the highest template containment, `score`. Labels are
    deduplicated, sorted and comma-separated.

    Null or empty texts and texts with no matches get null offsets, empty labels and score 0.
    Duplicate rows and rows with a null id are scanned normally. Other columns are ignored.
    """
    catalog = catalog or LicenseCatalog()
    scanned_docs = _scan_documents(docs, catalog, key, text)
    template_matches = (
        _match_templates(scanned_docs, catalog)
        .groupBy("row")
        .agg(collect_set("label").alias("quoted"), F.max("containment").alias("score"))
    )

    def format_labels(labels: str) -> str:
        return f"array_join(array_sort(array_distinct({labels})), ',')"

    return scanned_docs.join(template_matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        f"{format_labels('places.label')} AS base_labels",
        f"{format_labels('concat(places.label, coalesce(quoted, array()))')} AS labels",
        "coalesce(score, 0D) AS score",
    )


def _scan_documents(
    docs: DataFrame, catalog: LicenseCatalog, key: str, text: str
) -> DataFrame:
    """Scan the texts once. After materialization, `row` is a unique id even for duplicate rows."""
    scan_result = map_texts(catalog.read, text, _SCAN_SCHEMA).alias("reading")
    scanned_docs = docs.select(col(key).alias("doc_id"), scan_result).select(
        "doc_id", "reading.*"
    )
    return Materialized(
        scanned_docs.withColumn("row", monotonically_increasing_id())
    ).rows


def _match_templates(scanned_docs: DataFrame, catalog: LicenseCatalog) -> DataFrame:
    """Join blocks to templates on their rarest shared token, then verify the candidate pairs."""
    spark = scanned_docs.sparkSession
    blocks = scanned_docs.selectExpr("row", "doc_id", "inline(blocks)")
    counts = dict(
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    )
    frequencies = [counts.get(token, 0) for token in range(len(catalog.vocabulary))]
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))

    template_data = {
        "template": pa.array(range(len(catalog.labels)), pa.int32()),
        "label": catalog.labels,
        "wanted": [
            np.sort(ranks[tokens]).astype(np.int32) for tokens in catalog.tokens
        ],
        "needed": [
            math.ceil(catalog.containment * len(tokens)) for tokens in catalog.tokens
        ],
    }
    templates = spark.createDataFrame(pa.table(template_data))
    prefixes = templates.selectExpr(
        "template",
        "needed",
        "explode(slice(wanted, 1, int(size(wanted) - needed + 1))) AS token",
    )

    rank_lookup = from_json(lit(str(ranks.tolist())), "array<int>")
    sorted_ranks = sort_array(
        transform("tokens", lambda token: get(rank_lookup, token))
    )
    min_overlap = min(template_data["needed"])
    prefix = f"slice(tokens, 1, size(tokens) - {min_overlap - 1})"
    probes = (
        blocks.where(f"size(tokens) >= {min_overlap}")
        .withColumn("tokens", sorted_ranks)
        .selectExpr("*", f"posexplode({prefix}) AS (at, token)")
    )
    length_filter = "size(tokens) >= needed"
    position_filter = "size(tokens) - at >= needed"
    return (
        probes.join(broadcast(prefixes), "token")
        .where(f"{length_filter} AND {position_filter}")
        .join(broadcast(templates.drop("needed")), "template")
        .withColumn("common", array_intersect("tokens", "wanted"))
        .where("size(common) >= needed AND token = array_min(common)")
        .selectExpr(
            "row",
            "doc_id",
            "block_start",
            "template",
            "label",
            "size(common) / size(wanted) AS containment",
        )
    )
