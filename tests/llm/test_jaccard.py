"""Tests for the Jaccard similarity join against a brute-force reference, using synthetic texts."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag
from vaultloom.llm import jaccard, jobs
from vaultloom.llm.expected import SHINGLE_COMPONENTS_SQL
from vaultloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)


def generate_near_duplicates() -> list[str]:
    """Generate texts one edit away from an earlier text, so many pairs are near the threshold."""
    rng = random.Random(8)
    texts = [generate_text(n, num_words) for n, num_words in enumerate([6, 20, 45, 90])]
    while len(texts) < 260:
        words = rng.choice(texts).split()
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = generate_text(
            len(texts), rng.randrange(3)
        ).split()
        texts.append(" ".join(words))
    return texts


THRESHOLD_TEXTS = ["a b c d e f g", "A b\tc d e f g h", "a b c d e f g h i j"]
TEXTS = dict(
    enumerate(
        [
            *generate_near_duplicates(),
            *THRESHOLD_TEXTS,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:3],
        ],
        -5,
    )
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(config: SimilarityConfig) -> tuple[dict, dict]:
    shingles = {
        doc_id: get_shingles(text, config.width) for doc_id, text in TEXTS.items()
    }
    links = {}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - overlap
        if overlap and overlap >= Fraction(str(config.threshold)) * union_size:
            links[a, b] = overlap, overlap / union_size
    return shingles, links


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(0.6, width=2, max_matches=3)]
)
def test_finds_all_similar_pairs_with_exact_overlap(spark, rule):
    shingles, links = brute_force_similar_pairs(rule)
    canonical_ids = {
        n: min(
            m for m in shingles if m == n or shingles[n] and shingles[m] == shingles[n]
        )
        for n in shingles
    }

    result = find_similar_pairs(
        create_texts_df(spark, TEXTS.items()).repartition(3), rule
    )

    assert bag(result.links) == bag(
        (a, b, *links[a, b])
        for a, b in links
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )
    assert bag(result.link_counts()) == bag(
        (n, len(shingles[n]), canonical_ids[n], sum(n in pair for pair in links))
        for n in shingles
    )


def test_groups_match_connected_components(at_scale, monkeypatch):
    shingles, links = brute_force_similar_pairs(SimilarityConfig())
    components = {doc_id: doc_id for doc_id in shingles}
    for pair in links:
        min_id, max_id = sorted(components[doc_id] for doc_id in pair)
        components = {
            doc_id: min_id if component_id == max_id else component_id
            for doc_id, component_id in components.items()
        }
    docs = with_conflicting_columns(
        create_texts_df(at_scale, TEXTS.items()), "size", "component_id"
    )
    monkeypatch.setattr(jaccard, "_TILE_SETS", 5)

    assert bag(near_duplicate_groups(docs)) == bag(
        (n, len(shingles[n]), components[n]) for n in shingles
    )


def test_large_cluster_and_shared_passage_avoid_candidate_pair_explosion(
    spark, monkeypatch
):
    passage = generate_text(1, 100)
    candidate_counts = []
    original_verify = jaccard._verify
    near_duplicates = [(n, f"{passage} own{n}") for n in range(3000)]
    partial_overlaps = [
        (n, f"{passage} {generate_text(n, 60)}") for n in range(3000, 5000)
    ]

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    groups = near_duplicate_groups(
        create_texts_df(spark, near_duplicates + partial_overlaps)
    )

    assert bag(groups, ["component_id"]) == bag(
        [*[(0,)] * 3000, *zip(range(3000, 5000))]
    )
    assert sum(candidate_counts) < 5000


def test_higher_max_matches_reduces_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_verify", lambda pairs, *_: pairs)
    docs = create_texts_df(spark, enumerate(generate_near_duplicates()))

    single_match_pairs, adaptive_pairs = (
        find_similar_pairs(docs, SimilarityConfig(max_matches=n)).links for n in (1, 8)
    )

    assert adaptive_pairs.count() < single_match_pairs.count()


def test_deduplicates_by_group_and_doc_id(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MOST_BROADCAST_IDS", 0)
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "B"),
        (3, "a"),
        (4, None),
        (5, None),
        (None, "a"),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows), "component_id")

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert bag(deduplicated, ["doc_id", "text"]) == bag([rows[0], *rows[4:]])


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, SHINGLE_COMPONENTS_SQL)

    assert bag(jobs.near_duplicates(spark, sample_dir)) == bag(expected)
