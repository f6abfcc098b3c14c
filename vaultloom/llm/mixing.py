"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents are shuffled with a seed, concatenated and split into blocks. Output blocks
("seats") are allocated to sources by highest quotient. Each source's blocks and seats are then
split evenly across shards, so every shard has an integer quota per source and the same proportions
as the overall mix. A shard fills its quota with full epochs over its blocks, then takes the
remainder as a contiguous run from a seeded offset. Because the documents are shuffled, that run is
an unbiased sample and splits at most two documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    struct,
)

from vaultloom.llm.columns import unpack_with_fields, unique_column_name
from vaultloom.llm.ordering import with_shuffled_offsets

Source = str | None

# Weights by source, or a function from the sources (sorted by code point, nulls last) to weights.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_PLAN_SCHEMA = pa.schema(
    {
        "planned": pa.string(),
        "number": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "blocks": pa.int64(),
        "seats": pa.int64(),
    }
)


@dataclass(frozen=True)
class Mixture:
    """Configuration for a mix of `volume` times the corpus size, capped at `max_epochs` per source.

    Blocks have `block_size` tokens, or fewer if the smallest target would otherwise span fewer than
    `least_blocks` blocks. Shards have about `shard_size` tokens. One row per source is collected
    and broadcast, so inputs with more than `max_sources` sources are rejected.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 1
    block_size: int = 2048
    least_blocks: int = 500
    shard_size: int = 1 << 24
    max_sources: int = 250_000
    seed: int = 0


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to the others by weight."""
    shares = [Fraction(0)] * len(caps)
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: caps[i] / active_weights[i]):
        shares[i] = min(Fraction(caps[i]), total * active_weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - active_weights[i]
    return shares


def sainte_lague(
    votes: Sequence[Fraction], n_seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate `n_seats` by highest `votes / (2 * seats + 1)`. Ties go to the first party.

    Parties at their cap are skipped. Guaranteed seats are allocated up front, so the running time
    depends on the number of parties rather than the number of seats.
    """
    total_votes = sum(votes)
    n_guaranteed = max(0, n_seats - len(votes))
    if not total_votes:
        return [0] * len(votes)
    seats = [
        min(
            cap, math.floor(Fraction(vote * n_guaranteed, total_votes) + Fraction(1, 2))
        )
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * seats[party] + 1), party

    heap = sorted(make_heap_entry(p) for p, vote in enumerate(votes) if vote)
    remaining = n_seats - sum(seats)
    while remaining and heap:
        _, party = heapq.heappop(heap)
        if seats[party] < caps[party]:
            seats[party], remaining = seats[party] + 1, remaining - 1
            heapq.heappush(heap, make_heap_entry(party))
    return seats


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Annotate each row with the tokens sampled from it. `size` names the token count column.

    Adds the source's `source_size` and `target`, the sampled token count `taken` (including
    repeats), and the sampled spans as `excerpts` of (shard, epoch, start, length). Existing columns
    with these names are replaced. Each source's total is within about two blocks of its target, no
    token is sampled more than `max_epochs` times, and the result depends only on the rows and seed.

    Null is treated as a regular source, and sources without a weight are not sampled. A null or
    negative size counts as 0. Duplicate rows and rows with a null id are treated as regular
    documents. Empty input gives empty output. `docs` is read three times, so materialize sizes
    that are expensive to compute.
    """
    wrapped_docs = docs.select(
        col(source).cast("string").alias("source"),
        greatest(col(size).cast("bigint"), lit(0)).alias("size"),
        col(key).alias("key"),
        struct("*").alias("row"),
    )
    totals = (
        wrapped_docs.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
    )
    sizes = dict(totals.take(mixture.max_sources + 1))
    if len(sizes) > mixture.max_sources:
        raise ValueError(f"{source} has more than {mixture.max_sources} values")
    plan, block_size, n_shards = _build_mix_plan(mixture, sizes)
    plan = broadcast(docs.sparkSession.createDataFrame(plan))

    with_plan = wrapped_docs.join(plan, expr("source <=> planned"))
    with_offsets = with_shuffled_offsets(
        with_plan, "number", "size", ["key", "size"], mixture.seed
    )
    sampled = with_offsets.withColumn(
        "excerpts", _select_excerpts(block_size, n_shards, mixture.seed)
    )
    taken = expr(
        "aggregate(excerpts, 0L, (total, excerpt) -> total + excerpt.length) AS taken"
    )
    return unpack_with_fields(
        sampled, "row", struct("source_size", "target", taken, "excerpts")
    )


def resample_documents(
    docs: DataFrame,
    mixture: Mixture,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Resample whole documents, emitting each row unchanged `round(taken / size)` times.

    Rows with no tokens are dropped. See `mix_sources` for details.
    """
    wrapped_docs = docs.select(
        col(key).alias("doc_id"),
        col(source).alias("source"),
        size.alias("size"),
        struct("*").alias("document"),
    )
    n_copies = "coalesce(int(round(try_divide(taken, size))), 0)"
    repeated = expr(f"explode(array_repeat(true, {n_copies}))").alias(
        unique_column_name(docs, "_copy")
    )
    return (
        mix_sources(wrapped_docs, mixture)
        .select("document", repeated)
        .select("document.*")
    )


def _build_mix_plan(
    mixture: Mixture, sizes: Mapping[Source, int]
) -> tuple[pa.Table, int, int]:
    """Return the plan (one `_PLAN_SCHEMA` row per source), the block size and the shard count."""
    sources = list(sizes)
    weight_spec = mixture.weights
    weights = (
        weight_spec(sources)
        if callable(weight_spec)
        else [weight_spec.get(source, 0) for source in sources]
    )
    budget = Fraction(mixture.volume) * sum(sizes.values())
    targets = allocate_capped_shares(
        budget, weights, [mixture.max_epochs * n for n in sizes.values()]
    )

    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(mixture.block_size, min_target // mixture.least_blocks))
    block_counts = [max(1, -(-size // block_size)) for size in sizes.values()]
    caps = [mixture.max_epochs * count for count in block_counts]
    quotas = sainte_lague(targets, round(sum(targets) / block_size), caps)
    columns = [
        sources,
        range(len(sources)),
        sizes.values(),
        map(float, targets),
        block_counts,
        quotas,
    ]
    n_shards = max(1, math.ceil(sum(targets) / mixture.shard_size))
    return (
        pa.table([list(column) for column in columns], schema=_PLAN_SCHEMA),
        block_size,
        n_shards,
    )


def _select_excerpts(block_size: int, n_shards: int, seed: int) -> Column:
    """Return the sampled spans of a document that starts at token offset `ahead` in its source.

    A source's blocks are split into contiguous ranges (`hand` in the SQL), one per shard. If the
    split is uneven, the first ranges get one extra block each.
    """
    base_size = f"(blocks DIV {n_shards})"
    remainder = f"(blocks % {n_shards})"

    def get_range_index(token_offset: str) -> str:
        block_id = f"(({token_offset}) DIV {block_size})"
        return f"""IF({block_id} < {remainder} * ({base_size} + 1),
            {block_id} DIV ({base_size} + 1), ({block_id} - {remainder}) DIV {base_size})"""

    def split_evenly(count: str) -> str:
        return f"({count}) DIV {n_shards} + int(i < ({count}) % {n_shards})"

    shard_ranges = f"""transform(sequence({get_range_index("ahead")}, {get_range_index("ahead + size - 1")}), i -> struct(
        pmod(i + hash({seed}, source), {n_shards}) AS shard,
        i * {base_size} + least(i, {remainder}) AS first,
        {split_evenly("blocks")} AS held,
        {split_evenly("seats % blocks")} AS extra,
        pmod(xxhash64({seed}, source, i), {split_evenly("blocks")}) AS drawn))"""
    full_epochs = "int(seats DIV blocks)"
    # The sampled run follows the full epochs and may wrap around to the start of the shard's range.
    runs = f"""concat(
        transform(array_repeat(0L, {full_epochs}),
            (low, epoch) -> struct(epoch, low, hand.held AS high)),
        array(
            struct({full_epochs} AS epoch, 0L AS low, hand.drawn + hand.extra - hand.held AS high),
            struct({full_epochs} AS epoch, hand.drawn AS low,
                least(hand.drawn + hand.extra, hand.held) AS high)))"""
    start = f"greatest((hand.first + run.low) * {block_size} - ahead, 0)"
    stop = f"least((hand.first + run.high) * {block_size} - ahead, size)"
    overlaps = f"""flatten(transform({shard_ranges}, hand -> transform({runs}, run -> struct(
        hand.shard AS shard, run.epoch AS epoch, {start} AS start, {stop} - {start} AS length))))"""
    return expr(
        f"IF(size = 0, array(), filter({overlaps}, excerpt -> excerpt.length > 0))"
    )
