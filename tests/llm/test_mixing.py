"""Tests for source mixing against a sequential Sainte-Lague apportionment reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import read_stored_rows, with_conflicting_columns, split_words
from tests.support import bag, create_df, collect_tuples
from vaultloom.llm import jobs
from vaultloom.llm.mixing import Mixture, mix_sources, resample_documents, sainte_lague

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
_rng = random.Random(6)
ROWS = [
    (n, _rng.choice([*"aaaab", "B", "é", None]), _rng.randrange(60)) for n in range(400)
]
SMALL_SHARD_MIXTURE = replace(
    jobs.TRAINING_MIX, block_size=8, least_blocks=1, shard_size=2500
)


def compute_expected_targets(sizes: dict) -> dict:
    """Cap each source's target at twice its size, redistributing the excess until all fit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=5),
    st.integers(0, 60),
)
@settings(deadline=None, max_examples=300)
def test_sainte_lague_allocates_by_highest_quotient(sources, budget):
    weights = [weight for weight, _ in sources]
    caps = [cap for _, cap in sources]
    allocations = [0] * len(sources)
    for _ in range(budget):
        if eligible := [
            i for i in range(len(weights)) if weights[i] and allocations[i] < caps[i]
        ]:
            allocations[
                max(
                    eligible, key=lambda i: Fraction(weights[i], 2 * allocations[i] + 1)
                )
            ] += 1

    assert sainte_lague(weights, budget, caps) == allocations


def test_shards_meet_quotas_without_duplicate_tokens_per_epoch(at_scale):
    rows = [
        *ROWS,
        ROWS[0],
        (None, "a", 9000),
        (500, "a", None),
        (501, "void", 0),
        (502, "z", 3),
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    targets = compute_expected_targets(sizes)
    shard_sizes = defaultdict(Counter)
    docs = with_conflicting_columns(
        create_df(at_scale, DOC_SIZE_SCHEMA, rows), "target", "blocks", "ahead"
    )

    mixed = mix_sources(docs, SMALL_SHARD_MIXTURE).toArrow()

    assert bag(mixed, ["doc_id", "source", "size", "blocks"]) == bag(
        (*r, "theirs") for r in rows
    )
    for row in mixed.to_pylist():
        source, excerpts = row["source"], row["excerpts"]
        tokens = {
            (e["epoch"], e["start"] + n) for e in excerpts for n in range(e["length"])
        }
        assert len(tokens) == row["taken"] == sum(e["length"] for e in excerpts)
        assert all(
            epoch in (0, 1) and 0 <= token < row["size"] for epoch, token in tokens
        )
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        for excerpt in excerpts:
            shard_sizes[source][excerpt["shard"]] += excerpt["length"]
    shards = set().union(*shard_sizes.values())
    assert len(shards) > 10
    for source, target in targets.items():
        assert abs(shard_sizes[source].total() - target) <= 3 * 8
        assert all(
            abs(shard_sizes[source][n] - target / len(shards)) <= 4 * 8 for n in shards
        )


def test_mix_depends_on_seed_but_not_row_order(spark):
    baseline, reordered, reseeded = (
        bag(
            mix_sources(
                create_df(spark, DOC_SIZE_SCHEMA, rows).repartition(num_partitions),
                mixture,
            ),
            ["doc_id", "taken"],
        )
        for rows, num_partitions, mixture in [
            (ROWS, 1, SMALL_SHARD_MIXTURE),
            (ROWS[::-1], 5, SMALL_SHARD_MIXTURE),
            (ROWS, 1, replace(SMALL_SHARD_MIXTURE, seed=1)),
        ]
    )

    assert baseline == reordered != reseeded


def test_downsamples_or_upsamples_whole_documents(spark):
    rows = [(n, "abc"[n % 3], 10) for n in range(300)]
    docs = with_conflicting_columns(
        create_df(spark, DOC_SIZE_SCHEMA, rows), "taken", "document"
    )

    mixed = resample_documents(docs, Mixture({"a": 5, "b": 1}, 0.8, 2), col("size"))

    assert mixed.columns == docs.columns
    assert dict(bag(mixed, ["source"])) == pytest.approx(
        {("a",): 200, ("b",): 40}, abs=1
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    assert (
        collect_tuples(
            mix_sources(create_df(spark, DOC_SIZE_SCHEMA, []), SMALL_SHARD_MIXTURE)
        )
        == []
    )
    with pytest.raises(ValueError, match="more than 2 values"):
        mix_sources(
            create_df(spark, DOC_SIZE_SCHEMA, ROWS),
            replace(SMALL_SHARD_MIXTURE, max_sources=2),
        )


def test_job_samples_each_source_close_to_its_target(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "source", "text")
    sizes, sampled_sizes = Counter(), Counter()

    mixed = jobs.source_mix(spark, sample_dir).toArrow()

    assert bag(mixed, ["doc_id", "size"]) == bag(
        (n, len(split_words(t))) for n, _, t in documents
    )
    for source, size, sampled_size in collect_tuples(
        mixed, ["source", "size", "taken"]
    ):
        assert 0 <= sampled_size <= 2 * size
        sizes[source] += size
        sampled_sizes[source] += sampled_size
    assert dict(collect_tuples(mixed, ["source", "target"])) == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert dict(sampled_sizes) == pytest.approx(
        compute_expected_targets(sizes), rel=0.005
    )
