"""Tests for license scanning against brute-force block-template matching, using synthetic texts."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    read_stored_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, collect_tuples
from vaultloom.llm import jobs
from vaultloom.llm.license_notices import NOTICES, PHRASES
from vaultloom.llm.licenses import LicenseCatalog, find_license_blocks, scan_licenses


def split_license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_matching_blocks(
    text: str | None, templates, catalog: LicenseCatalog
) -> list[tuple]:
    bigrams = list(pairwise(split_license_words(text)))
    matches = []
    template_bigrams = [
        (label, set(pairwise(split_license_words(template))))
        for label, template in templates
    ]
    for start in range(0, len(bigrams), catalog.stride):
        block = set(bigrams[start : start + 2 * catalog.stride])
        for template_index, (label, template) in enumerate(template_bigrams):
            overlap = len(block & template)
            if overlap and overlap >= catalog.containment * len(template):
                matches.append((start, template_index, label, overlap / len(template)))
    return matches


def build_expected_reports(rows: list[tuple]) -> list[tuple]:
    catalog, reports = LicenseCatalog(), []
    for doc_id, text in rows:
        words, blocks = split_license_words(text), find_matching_blocks(
            text, NOTICES, catalog
        )
        phrase_matches = {
            start: label
            for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        base_labels = set(phrase_matches.values())
        labels = [
            ",".join(sorted(label_set))
            for label_set in (base_labels, base_labels | {b[2] for b in blocks})
        ]
        match_range = min(phrase_matches, default=None), max(
            phrase_matches, default=None
        )
        score = max((block[3] for block in blocks), default=0.0)
        reports.append(
            (doc_id, len(words), len(phrase_matches), *match_range, *labels, score)
        )
    return reports


@pytest.mark.parametrize("containment", [0.5, 0.8, 1])
def test_candidate_filters_preserve_all_matching_blocks(spark, containment):
    rng = random.Random(2)

    def generate_skewed_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=num_words))

    templates = [(f"t{n}", generate_skewed_text(rng.randint(2, 14))) for n in range(25)]
    catalog = LicenseCatalog(templates, containment=containment)
    rows = [(n, generate_skewed_text(rng.randrange(120))) for n in range(40)]

    assert bag(find_license_blocks(create_texts_df(spark, rows), catalog)) == bag(
        (n, *block)
        for n, text in rows
        for block in find_matching_blocks(text, templates, catalog)
    )


def test_detects_wrapped_and_edited_notice_at_any_offset(spark):
    notice = max((text for label, text in NOTICES if label == "mit"), key=len)
    edited = notice.upper().replace(" A COPY", " ONE\n * COPY")
    rows = [
        (n, f"{generate_text(n, n)} {edited} {generate_text(n, 9)}") for n in range(90)
    ]

    assert bag(
        scan_licenses(create_texts_df(spark, rows)), ["base_labels", "labels"]
    ) == {("", "mit"): 90}


def test_returns_one_report_per_edge_case_row(at_scale):
    texts = [
        "MIT_License, then the general\npublic-LICENSE and the mit license",
        "ends in apache",
        "license begins; émit license; mit licensed",
        f"{generate_text(3, 100_000)} Apache License",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "All rights reserved"),
        (None, "CC BY-SA"),
    ]
    docs = with_conflicting_columns(
        create_texts_df(at_scale, rows), "score", "reading", "labels"
    )

    assert bag(scan_licenses(docs)) == bag(build_expected_reports(rows))
    assert collect_tuples(scan_licenses(create_texts_df(at_scale, []))) == []


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        LicenseCatalog([("mit", "MIT")])


def test_job_reports_on_every_document(spark, sample_dir):
    expected = build_expected_reports(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )

    assert bag(jobs.document_licenses(spark, sample_dir)) == bag(expected)
