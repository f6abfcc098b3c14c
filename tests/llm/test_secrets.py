"""Tests for secret scanning. All credentials here are fake and grant no access."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import bag, create_df, collect_tuples
from vaultloom.llm import char_cnn, jobs
from vaultloom.llm.char_cnn import CharCNN, Snippet
from vaultloom.llm.secret_detector import find_recall_threshold, train_detector
from vaultloom.llm.secret_formats import generate_format_examples
from vaultloom.llm.secret_scan import label_by_rules, redact_secrets, scan_secrets

HEX = "0123456789abcdef" * 2
GITHUB_TOKEN = "ghp_" + "Zq8xT2mVb7LkP0wYc5RnH3sJd9FgA1uE6oXi"
FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
SNIPPETS = [Snippet("key = ", "aB3/x9", " é"), Snippet("", "plain words " * 9, "")]


def rule_spans(text: str | None) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assign_pattern = re.compile(
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    text = text or ""
    spans = [
        ("assign", *m.span()) for m in assign_pattern.finditer(text) if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(
        create_df(spark, FINDINGS_SCHEMA, []), generate_format_examples()
    )


def collect_spans_by_row(scanned_df) -> list[list[tuple]]:
    rows = collect_tuples(scanned_df, ["secrets"])
    return [[(s["kind"], s["start"], s["end"]) for s in secrets] for (secrets,) in rows]


def test_gradients_match_finite_differences():
    model = CharCNN()
    labels = np.array([1, 0])
    rng = np.random.default_rng(0)
    model.weights = {
        name: weight.astype(float) for name, weight in model.weights.items()
    }

    def compute_loss() -> float:
        logits = model.logits(SNIPPETS)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(SNIPPETS, labels).items():
        delta = 1e-8 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_chunked_logits_match_single_pass_logits(monkeypatch):
    expected = [CharCNN().logits([snippet])[0] for snippet in SNIPPETS]
    monkeypatch.setattr(char_cnn, "_POSITIONS_PER_STEP", 7)

    assert CharCNN().logits(SNIPPETS) == pytest.approx(expected, abs=1e-5)


def test_detector_meets_recall_target_and_is_calibrated_on_held_out_data(detector):
    snippets, labels = zip(*generate_format_examples(3000, seed=99))
    labels = np.array(labels)

    probabilities, flagged = detector.judge(snippets)

    assert flagged[labels].mean() >= 0.97
    assert flagged[~labels].mean() <= 0.05
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_threshold_is_lowered_only_enough_to_meet_recall_target():
    positives = np.arange(1, 100) / 100, np.ones(99)

    assert [find_recall_threshold(*positives, recall) for recall in (0.1, 0.75, 1)] == [
        0.5,
        0.25,
        0.01,
    ]


def test_rule_matches_are_reported_regardless_of_model_score(spark, detector):
    texts = [
        f"😀 API_KEY\": '{HEX}' Token=short token=token=abcdef",
        f"AKIA{'0' * 24} AKIA{'B' * 15} {HEX[:23]} ſecret=abcdefgh passwd\t=abcdefgh",
        f"{generate_text(1, 200_000)} password: hunter22",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [(None, text) for text in texts]), "secrets"
    )

    scanned_df = scan_secrets(docs_df, replace(detector, thresholds=(2, 2)))

    assert collect_spans_by_row(scanned_df) == list(map(rule_spans, texts))


def test_model_detects_secrets_missed_by_rules_without_false_positives(spark, detector):
    secret_texts = [
        f"use {GITHUB_TOKEN} to push",
        "at mysql://app:Xk29!pqLw7@db.example/shop today",
    ]
    benign_texts = [
        "see /usr/lib64/python3.13/site.py for it",
        "call getUserAccountSettings first",
    ]

    spans = collect_spans_by_row(
        scan_secrets(
            create_texts_df(spark, enumerate(secret_texts + benign_texts)), detector
        )
    )

    assert spans == [[("model", 4, 44)], [("model", 15, 25)], [], []]


def test_redaction_removes_secrets_and_preserves_other_text(spark, detector):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"é token = {HEX} and {GITHUB_TOKEN} end")] * 2,
    ]

    redacted_df = redact_secrets(create_texts_df(spark, rows), detector, marker="#")

    assert collect_tuples(redacted_df) == [*rows[:-2], *[(None, "é # and # end")] * 2]
    assert collect_tuples(redact_secrets(create_texts_df(spark, []), detector)) == []


def test_rules_label_keys_as_positives_and_words_as_negatives(spark):
    docs_df = create_texts_df(
        spark, [(1, f"an unremarkable word token={HEX} secret=required"), (2, None)]
    )

    assert bag(label_by_rules(docs_df), ["value", "is_secret"]) == bag(
        [(HEX, True), ("unremarkable", False)]
    )


def test_detector_trains_on_labelled_findings(spark):
    findings = [
        (prefix, f"{prefix}{n}", None, prefix == "zz")
        for n in range(200)
        for prefix in ("zz", "ab")
    ]
    invalid_rows = [("", None, "", True), ("", "zz1", "", None)]

    trained_detector = train_detector(
        create_df(spark, FINDINGS_SCHEMA, findings + invalid_rows), max_examples=300
    )

    _, flagged = trained_detector.judge(
        [Snippet("zz", "zz777", ""), Snippet("ab", "ab777", "")]
    )
    assert list(flagged) == [True, False]
    with pytest.raises(ValueError, match="too few labelled findings"):
        train_detector(create_df(spark, FINDINGS_SCHEMA, []))


def test_job_hashes_rule_matches_and_does_not_flag_clean_documents(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = rule_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )

    assert bag(jobs.document_secrets(spark, sample_dir)) == bag(expected)
