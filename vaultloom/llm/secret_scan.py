"""Detect credentials in text using regex rules and a classifier that scores every candidate."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline
from pyspark.sql.pandas.types import from_arrow_type

from vaultloom.llm.char_cnn import Snippet
from vaultloom.llm.columns import map_texts
from vaultloom.llm.secret_detector import CONTEXT_CHARS, SecretDetector, train_detector
from vaultloom.llm.secret_formats import generate_format_examples

# Maps each finding kind to (regex, capture group, minimum length of that group).
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RULE_KINDS = tuple(_RULES)
MODEL_KIND = "model"

# Group 1 captures a candidate: the value after a credential keyword, a bearer token or URL password.
_KEYWORD_PATTERNS = (
    r"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)"""
    r"""(?:["']? *(?:=>|[:=])| is ) *["']?([^\s"',;]{6,})""",
    r"(?i:bearer) +([A-Za-z0-9+/_.=~-]{8,})",
    r"://[^\s:/@]+:([^\s:/@]{4,})@",
)

# A run of 16+ key characters is also a candidate if it has a letter and matches the non-word pattern.
_KEY_CHARACTER = r"[A-Za-z0-9+/_.-]"
_NON_WORD_PATTERN = r"(?:[0-9]|[a-z][A-Z])"

# Linear-time prefilter: text that does not match this pattern contains no candidates.
_CANDIDATE_PATTERN = "|".join(
    [
        *(pattern for pattern, _, _ in _RULES.values()),
        *_KEYWORD_PATTERNS,
        _NON_WORD_PATTERN + _KEY_CHARACTER + "{7}",
        _KEY_CHARACTER + "{7}" + _NON_WORD_PATTERN,
    ]
)

_CANDIDATE_BATCH_SIZE = 2048

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "chance": pa.float64(),
        }
    )
)
_LABELLED_SNIPPETS_TYPE = pa.list_(
    pa.struct({**dict.fromkeys(Snippet._fields, pa.string()), "is_secret": pa.bool_()})
)


class _Candidate(NamedTuple):
    """A candidate secret's span in code point offsets. Its value begins at `value_start`."""

    kind: str
    start: int
    value_start: int
    end: int

    def snippet(self, text: str) -> Snippet:
        before = text[max(0, self.value_start - CONTEXT_CHARS) : self.value_start]
        after = text[self.end : self.end + CONTEXT_CHARS]
        return Snippet(before, text[self.value_start : self.end], after)


def scan_secrets(
    docs: DataFrame, detector: SecretDetector, text: str = "text"
) -> DataFrame:
    """Add a `secrets` array of (kind, start, end, chance), ordered by start and then kind.

    Offsets are code points in the full text, and `end` is exclusive. Rule matches (`assign`,
    `access` and `hex`) are always reported and span the full match. Other candidates are reported
    as `model` if the detector flags them. For every kind, `chance` is the detector's calibrated
    probability.

    Null or empty text has no secrets. Rows are scanned independently without a shuffle, so
    duplicates and other columns are preserved. An existing `secrets` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return _map_candidate_texts(
            partial(_find_secrets, detector), texts, [], _FINDINGS_TYPE
        )

    return docs.withColumn(
        "secrets", map_texts(scan_batch, text, _to_sql_type(_FINDINGS_TYPE))
    )


def redact_secrets(
    docs: DataFrame,
    detector: SecretDetector,
    text: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that `scan_secrets` reports with `marker`, merging overlapping spans.

    All rows are preserved. Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact_text(content: str) -> str | None:
        segments, cursor = [], 0
        for _, start, end, _ in _find_secrets(detector, content):
            if start >= cursor:
                segments += [content[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*segments, content[cursor:]]) if segments else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return _map_candidate_texts(redact_text, texts, None, pa.string())

    return docs.withColumn(
        text, coalesce(map_texts(redact_batch, text, "string"), col(text))
    )


def label_by_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Extract weakly labelled (before, value, after, is_secret) findings from the corpus.

    Access keys and assigned values that match the non-word pattern are positive examples. For each,
    one of the longest plain words in the same text is used as a negative example, so context alone
    does not leak the label.
    """

    def label_text(content: str) -> list[tuple]:
        snippets = [
            c.snippet(content) for c in _find_rule_matches(content) if c.kind != "hex"
        ]
        positives = [
            snippet
            for snippet in snippets
            if re.search(_NON_WORD_PATTERN, snippet.value)
        ]
        words = (
            re.finditer(r"(?<=[a-z] )[A-Za-z]{8,}(?= )", content) if positives else []
        )
        longest = sorted(words, key=lambda word: -len(word[0]))[: len(positives)]
        negatives = [
            _Candidate("", w.start(), w.start(), w.end()).snippet(content)
            for w in longest
        ]
        return [(*s, True) for s in positives] + [(*s, False) for s in negatives]

    def label_batch(texts: pa.Array) -> pa.Array:
        return _map_candidate_texts(label_text, texts, [], _LABELLED_SNIPPETS_TYPE)

    return docs.select(
        inline(map_texts(label_batch, text, _to_sql_type(_LABELLED_SNIPPETS_TYPE)))
    )


def bootstrap_detector(
    docs: DataFrame, text: str = "text", **train_kwargs: float
) -> SecretDetector:
    """Train a detector for an unlabelled corpus from rule matches and synthetic format examples.

    If manually labelled findings are available, pass them to `train_detector` instead.
    """
    return train_detector(
        label_by_rules(docs, text), generate_format_examples(), **train_kwargs
    )


def _to_sql_type(arrow_type: pa.DataType) -> str:
    return from_arrow_type(arrow_type).simpleString()


def _map_candidate_texts(
    func: Callable[[str], object],
    texts: pa.Array,
    default: object,
    return_type: pa.DataType,
) -> pa.Array:
    results = [default] * len(texts)
    for index in np.flatnonzero(pc.match_substring_regex(texts, _CANDIDATE_PATTERN)):
        results[index] = func(texts[index].as_py())
    return pa.array(results, return_type)


def _find_secrets(
    detector: SecretDetector, text: str
) -> list[tuple[str, int, int, float]]:
    rule_matches = sorted(_find_rule_matches(text), key=lambda match: match.start)
    candidates = sorted(
        [*rule_matches, *_find_unmatched_candidates(text, rule_matches)],
        key=lambda match: match.start,
    )
    findings = []
    for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
        batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
        predictions = detector.judge([candidate.snippet(text) for candidate in batch])
        findings += [
            (candidate.kind, candidate.start, candidate.end, prob)
            for candidate, prob, is_secret in zip(batch, *predictions)
            if is_secret or candidate.kind != MODEL_KIND
        ]
    return findings


def _find_rule_matches(text: str) -> Iterator[_Candidate]:
    for kind, (pattern, group, min_length) in _RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield _Candidate(kind, match.start(), match.start(group), match.end())


def _find_unmatched_candidates(
    text: str, rule_matches: list[_Candidate]
) -> Iterator[_Candidate]:
    """Yield candidates not contained in any rule match. `rule_matches` must be sorted by start."""
    spans = {
        match.span(1)
        for pattern in _KEYWORD_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    }
    for key_match in re.finditer(_KEY_CHARACTER + "{16,}={0,2}", text):
        if re.search(_NON_WORD_PATTERN, key_match[0]) and re.search(
            "[A-Za-z]", key_match[0]
        ):
            spans.add(key_match.span())
    starts = [match.start for match in rule_matches]
    running_max_ends = [0, *accumulate((match.end for match in rule_matches), max)]
    for start, end in sorted(spans):
        if end > running_max_ends[bisect_right(starts, start)]:
            yield _Candidate(MODEL_KIND, start, start, end)
