"""Graph analytics jobs for memberships and invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.graph.communities import communities
from vaultloom.graph.components import bipartite_components
from vaultloom.graph.cores import bipartite_core
from vaultloom.graph.pagerank import pagerank
from vaultloom.network.inputs import read
from vaultloom.network.invitations import invitation_chains, non_self_invitations
from vaultloom.network.membership import group_user_pairs


def invite_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each member's invitation chain to its root inviter within the group."""
    return invitation_chains(read(spark, data_dir, "group_log"))


def membership_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to connected components of the bipartite user-group graph."""
    edges = group_user_pairs(read(spark, data_dir, "group_log")).select(
        "user_id", "group_id"
    )
    components = bipartite_components(edges)
    return components.toDF(
        "user_id", "component_id", "component_users", "component_groups"
    )


def inviter_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by their direct and indirect invitees using PageRank."""
    invitations = non_self_invitations(read(spark, data_dir, "group_log"))
    return pagerank(invitations.select("invitee_id", "inviter_id").distinct()).toDF(
        "user_id", "score"
    )


def membership_core(
    spark: SparkSession,
    data_dir: str,
    groups_per_user: int = 4,
    users_per_group: int = 10,
) -> DataFrame:
    """Find the bipartite core by iteratively pruning users and groups below the minimum degrees."""
    edges = group_user_pairs(read(spark, data_dir, "group_log"))
    core = bipartite_core(
        edges, {"user_id": groups_per_user, "group_id": users_per_group}
    )
    return core.selectExpr(
        "IF(side = 'user_id', 'user', 'group') AS node_type",
        "node AS node_id",
        "degree AS core_degree",
    )


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities in the invitation graph."""
    invitations = non_self_invitations(read(spark, data_dir, "group_log"))
    assignments = communities(invitations.select("inviter_id", "invitee_id"))
    return assignments.toDF("user_id", "community_id", "community_size", "degree")
