"""Exact Jaccard self-join on word shingles by adaptive prefix filtering (Wang, Li and Feng, 2012).

With tokens sorted by ascending frequency, the first common token of two similar sets falls within
a short prefix of each. Extending the prefixes by m - 1 tokens covers the first m common tokens.
Longer prefixes cost more to join but leave fewer candidates to verify, so m is chosen per set.

Identical sets are deduplicated before the join. Posting lists are never truncated, and every pair
is verified against the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, struct

from vaultloom.graph.components import connected_components
from vaultloom.llm.columns import sanitize_text
from vaultloom.llm.shingles import ShingleSets, token_frequency_sql
from vaultloom.operators.skew import skew_join
from vaultloom.sources.scratch import Materialized, self_cleaning

# Approximate cost of verifying one token of a set, relative to joining one posting.
_VERIFY_COST = 1 / 16

# Each posting list is self-joined in tiles of at most roughly this many sets per side.
_TILE_SETS = 256

# Broadcast up to this many duplicate ids (32 MB) to avoid shuffling the document text.
_MOST_BROADCAST_IDS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two documents are similar if the Jaccard index of their `width`-word shingles is at least
    `threshold`. The other settings affect performance only. `max_matches` caps the number of common
    prefix tokens a set can require. A token in the prefixes of more than `crowd` sets is a hot token.
    """

    threshold: float = 0.75
    width: int = 5
    max_matches: int = 8
    crowd: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.max_matches) < 1:
            raise ValueError(
                "threshold must be in (0, 1], and width and max_matches positive"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap between a set of this size and any similar set."""
        numerator, denominator = self._ratio
        return f"int(({numerator}L * {size} + {denominator - 1}) DIV {denominator})"

    def suffices(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether `overlap` meets the threshold for these set sizes."""
        numerator, denominator = self._ratio
        return f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({size} + {other_size})"


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, with identical sets collapsed into one representative.

    `members` holds each document's `doc_id`, `n_shingles` and `representative`: the smallest id
    with the same non-empty set. `links` holds (a, b, overlap, jaccard) for representatives a < b.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents similar to each one."""
        non_null_members = self.members.where("doc_id IS NOT NULL")
        group_sizes = non_null_members.groupBy("representative").agg(
            expr("count(*) AS n")
        )
        directed_edges = self.links.selectExpr(
            "stack(2, a, b, b, a) AS (owner, representative)"
        )
        neighbour_counts = skew_join(
            directed_edges, group_sizes, ["representative"], "inner"
        ).select("owner", "n")
        totals = (
            group_sizes.selectExpr("representative", "n - 1 AS n")
            .union(neighbour_counts)
            .groupBy("representative")
            .agg(F.sum("n").alias("n_links"))
        )
        members_with_counts = skew_join(
            self.members, totals, ["representative"]
        ).fillna(0, ["n_links"])
        return members_with_counts.select(*self.members.columns, "n_links")


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Find similar pairs with a self-join. Edge cases are handled as in `near_duplicate_groups`.

    Distinct near-duplicates produce quadratically many pairs. Use that function to group them.
    """
    members, sets = _deduplicate_shingle_sets(docs, rule, key, text)
    postings = _postings(_build_prefixes(sets, rule).withColumn("camp", col("id")))
    return SimilarPairs(
        members, _verify(_generate_candidate_pairs(postings, rule), sets, rule)
    )


@self_cleaning
def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning (doc_id, n_shingles, component_id).

    `component_id` is the smallest id in the document's connected component of the similarity graph.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    width yields a single shingle. A text that is null or has no words matches nothing. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are never compared and get a
    null component. Other columns are ignored.

    Large groups of near-duplicates are first clustered, each cluster (the `camp` column) around a
    leader that is similar to all its members. Pairs within a cluster cannot change a component, so
    the join only looks for cross-cluster pairs. This makes the cost of a large group linear without
    affecting the result.
    """
    members, sets = _deduplicate_shingle_sets(docs, rule, key, text)
    leader_links = Materialized(
        _verify(_find_cluster_leaders(sets, rule), sets, rule)
    ).rows
    clustered_prefixes = _build_prefixes(sets, rule).join(
        leader_links.selectExpr("b AS id", "a AS camp"), "id", "left"
    )
    postings = _postings(
        Materialized(clustered_prefixes.withColumn("camp", coalesce("camp", "id"))).rows
    )
    links = _verify(_generate_candidate_pairs(postings, rule), sets, rule).union(
        leader_links
    )

    components = connected_components(links.select("a", "b"))
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    component_ids = skew_join(components, min_ids, ["component"], "inner")
    component_ids = Materialized(
        component_ids.selectExpr("node AS representative", "smallest")
    ).rows
    return skew_join(members, component_ids, ["representative"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, representative) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the original row with the smallest id in each group from `near_duplicate_groups`.

    Rows are first deduplicated by id. All rows with a null id are kept.
    """
    docs = _deduplicate_by_id(docs, key, text)
    groups = near_duplicate_groups(docs, rule, key, text)
    duplicate_ids = groups.where("doc_id <> component_id").select("doc_id")
    packed_df = docs.select(
        col(key).cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    if duplicate_ids.count() <= _MOST_BROADCAST_IDS:
        return packed_df.join(broadcast(duplicate_ids), "doc_id", "left_anti").select(
            "row.*"
        )
    return skew_join(packed_df, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _deduplicate_by_id(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Keep the row with the greatest text per id. If ids are unique, only the ids are shuffled."""
    packed_df = docs.select(
        col(key).alias("id"),
        sanitize_text(text).alias("text"),
        struct("*").alias("row"),
    )
    by_id = packed_df.where("id IS NOT NULL").groupBy("id")
    if not by_id.count().where("count > 1").count():
        return docs
    sort_key_sql = "struct(text, xxhash64(string(row)))"
    deduplicated_df = by_id.agg(expr(f"max_by(row, {sort_key_sql}) AS row")).select(
        "row"
    )
    return deduplicated_df.union(packed_df.where("id IS NULL").select("row")).select(
        "row.*"
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, rule: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and (id, size, tokens) of distinct sets that may match."""
    texts = _deduplicate_by_id(docs, key, text).select(
        col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    shingles = ShingleSets.of(texts, rule.width)
    # A set with a unique shingle cannot equal any other set, so its id serves as its fingerprint.
    fingerprint_sql = (
        "IF(size(tokens) = size, unhex(sha2(string(tokens), 256)), binary(string(id)))"
    )
    eligible_sets = shingles.shared.where(
        f"size > 0 AND size(tokens) >= {rule.least_overlap('size')}"
    )
    sets = Materialized(
        eligible_sets.selectExpr(
            "id", "int(size) AS size", "tokens", f"{fingerprint_sql} AS content"
        )
    ).rows

    representatives = Materialized(
        sets.groupBy("content").agg(F.min("id").alias("first"))
    ).rows
    id_mapping = skew_join(
        sets.select("id", "content"), representatives, ["content"], "inner"
    )
    members = shingles.sizes.join(id_mapping, "id", "left").selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(first, id) AS representative"
    )
    distinct_sets = sets.join(
        representatives.selectExpr("first AS id"), "id", "left_semi"
    )
    return Materialized(members).rows, Materialized(distinct_sets.drop("content")).rows


def _build_prefixes(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Replace each set's `tokens` with their count (`shared`) and its longest usable `prefix`."""
    prefix_sql = f"slice(tokens, 1, size(tokens) - {rule.least_overlap('size')} + {rule.max_matches})"
    return sets.selectExpr(
        "* EXCEPT (tokens)", "size(tokens) AS shared", f"{prefix_sql} AS prefix"
    )


def _postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per `token`. `rest` counts shared tokens from that one onward."""
    exploded_df = prefixes.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, token)"
    )
    return exploded_df.selectExpr("* EXCEPT (place)", "shared - place AS rest")


def _find_cluster_leaders(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return pairs (a, b) where a is the most common leader among the hot tokens of set b.

    A hot token's leader is the set in its posting list with the highest mean log token frequency.
    """
    mean_log_freq_sql = f"aggregate(tokens, 0D, (total, t) -> total + ln({token_frequency_sql('t')})) / size"
    sort_key_sql = f"struct(-{mean_log_freq_sql} AS rarity, size, id) AS standing"
    postings = _postings(_build_prefixes(sets.selectExpr("*", sort_key_sql), rule))
    token_leaders = postings.groupBy("token").agg(
        expr("min(standing) AS leader"), expr("count(*) AS n")
    )
    token_leaders = Materialized(
        token_leaders.where(f"n > {rule.crowd}").drop("n")
    ).rows
    return (
        skew_join(postings.select("token", "id"), token_leaders, ["token"], "inner")
        .groupBy(col("id").alias("b"), "leader")
        .count()
        .groupBy("b")
        .agg(expr("min(struct(-count, leader)).leader.id AS a"))
        .where("a <> b")
    )


def _generate_candidate_pairs(postings: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return cross-cluster pairs a < b whose prefix overlap meets either set's required `matches`."""
    tiled_postings = Materialized(_filter_cross_cluster_postings(postings, rule)).rows
    # The largest cluster in a posting list is joined only with other clusters, never with itself.
    small_cluster_postings = tiled_postings.where("NOT inside").selectExpr(
        "*", "pmod(hash(id), rows) AS i", "explode(sequence(0, columns - 1)) AS j"
    )
    all_postings = tiled_postings.selectExpr(
        "*", "explode(sequence(0, rows - 1)) AS i", "pmod(hash(id), columns) AS j"
    )
    min_matches_sql = "least(x.matches, y.matches)"
    max_overlap_sql = (
        f"least(x.shared, y.shared, least(x.rest, y.rest) + {min_matches_sql} - 1)"
    )
    return (
        small_cluster_postings.alias("x")
        .join(all_postings.alias("y"), ["token", "i", "j"])
        .where("x.camp <> y.camp AND (y.inside OR x.id < y.id)")
        .where(rule.suffices(max_overlap_sql, "x.size", "y.size"))
        .selectExpr(
            "least(x.id, y.id) AS a",
            "greatest(x.id, y.id) AS b",
            f"{min_matches_sql} AS matches",
        )
        .groupBy("a", "b", "matches")
        .count()
        .where("count >= matches")
        .select("a", "b")
    )


def _filter_cross_cluster_postings(
    postings: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep postings that may match across clusters, adding the tile grid's `rows` and `columns`."""
    cluster_stats = postings.groupBy("token", "camp").agg(
        expr("count(*) AS n"), expr("min(size) AS smallest"), expr("sum(size) AS sizes")
    )
    token_stats = cluster_stats.groupBy("token").agg(
        expr("max(struct(n, camp)).camp AS largest_camp"),
        expr("sum(n) AS listed"),
        expr("sum(n) - max(n) AS outsiders"),
        expr("min(smallest) AS smallest"),
        expr("sum(sizes) / sum(n) AS typical"),
    )
    token_stats = Materialized(token_stats.where("outsiders > 0")).rows
    postings_with_stats = skew_join(postings, token_stats, ["token"], "inner")
    max_overlap_sql = "least(shared, rest + matches - 1)"
    return (
        _choose_match_counts(
            postings_with_stats.selectExpr("*", "camp = largest_camp AS inside"), rule
        )
        .where(f"{max_overlap_sql} >= {rule.least_overlap('size')}")
        .where(rule.suffices(max_overlap_sql, "size", "smallest"))
        .selectExpr(
            *postings.columns,
            "matches",
            "inside",
            f"int(ceil(outsiders / {_TILE_SETS})) AS rows",
            f"int(ceil(listed / {_TILE_SETS})) AS columns",
        )
    )


def _choose_match_counts(
    postings_with_stats: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add `matches`, the required prefix overlap that minimizes each set's estimated cost.

    A prefix is assumed to join with the other sets in a posting list if it could match a set of the
    list's average size. The cost is the number of joined rows plus the cost of verifying the
    resulting candidates. Each candidate needs at least `matches` joined rows, which bounds the
    number of candidates.
    """

    def build_cost_sql(matches: int) -> str:
        can_match_sql = rule.suffices(
            f"least(shared, rest + {matches - 1})", "size", "typical"
        )
        join_rows_sql = f"sum(IF({can_match_sql}, IF(inside, outsiders, listed - 1), 0)) OVER (PARTITION BY id)"
        return f"struct({join_rows_sql} * (1 + {_VERIFY_COST / matches}D * shared) AS cost, {matches} AS m)"

    costs_sql = ", ".join(map(build_cost_sql, range(1, rule.max_matches + 1)))
    best_matches_sql = (
        f"least(array_min(array({costs_sql})).m, {rule.least_overlap('size')})"
    )
    return postings_with_stats.withColumn("matches", expr(best_matches_sql))


def _verify(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the (a, b) pairs that meet the threshold, with their exact `overlap` and `jaccard`."""
    joined_df = pairs = Materialized(pairs).rows
    for side in "ab":
        side_df = sets.selectExpr(
            f"id AS {side}", f"size AS {side}_size", f"tokens AS {side}_tokens"
        )
        joined_df = skew_join(joined_df, side_df, [side], "inner", probe=pairs)
    return (
        joined_df.withColumn(
            "overlap", expr("bigint(size(array_intersect(a_tokens, b_tokens)))")
        )
        .where(rule.suffices("overlap", "a_size", "b_size"))
        .selectExpr(
            "a", "b", "overlap", "overlap / (a_size + b_size - overlap) AS jaccard"
        )
    )
