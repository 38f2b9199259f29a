"""Identity resolution: link accounts that share an e-mail address or a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from holdfast.functions.text import normalize_text
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import lookup_join, union_all
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records
from holdfast.warehouse.rules import CHURNED, HIGH_RISK, UNKNOWN_EMAIL


def build_account_groups(users: Records, events: Records) -> DataFrame:
    """Return each user with the id (lowest ``user_id``) and size of their connected component."""
    edge_dfs = run_concurrently(
        users.frame.sparkSession,
        lambda: _build_user_edges(_get_email_tokens(users)),
        lambda: _build_user_edges(_get_session_tokens(users, events)),
    )
    non_root_df = connected_components(union_all(*edge_dfs)).toDF("user_id", "group_id")

    sizes_df = non_root_df.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked_df = union_all(
        lookup_join(non_root_df, sizes_df, ["group_id"]),
        sizes_df.withColumn("user_id", col("group_id")),
    )
    return (
        users.keys()
        .join(linked_df, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def find_moved_customers(groups_df: DataFrame, risks_df: DataFrame) -> DataFrame:
    """Return high-risk or churned customers whose group's most recent buyer is in neither segment.

    ``groups_df`` is the output of ``build_account_groups``. A large group suggests a shared device
    rather than an account switch.
    """
    members_df = materialize(
        risks_df.select("user_id", "segment", "recency_days", "revenue_at_risk").join(
            groups_df.where(col("group_size") > 1), "user_id"
        )
    )
    churn_segments = (HIGH_RISK, CHURNED)
    active_groups_df = (
        members_df.groupBy("group_id")
        .agg(F.min(struct("recency_days", "user_id", "segment")).alias("current"))
        .where(~col("current.segment").isin(*churn_segments))
    )
    comparison_cols = ("user_id", "segment", "recency_days")
    churn_candidates_df = members_df.where(col("segment").isin(*churn_segments))
    return lookup_join(churn_candidates_df, active_groups_df, ["group_id"]).select(
        *comparison_cols,
        "revenue_at_risk",
        *[col("current")[name].alias(f"current_{name}") for name in comparison_cols],
        "group_size",
    )


def _get_email_tokens(users: Records) -> DataFrame:
    return (
        users.frame.select("user_id", normalize_text("email").alias("token"))
        .where(col("token").contains("@") & (col("token") != UNKNOWN_EMAIL))
        .distinct()
    )


def _get_session_tokens(users: Records, events: Records) -> DataFrame:
    """Return (user, session token) pairs for known users in shared sessions.

    Nearly all sessions have a single user, so those are filtered out first.
    """
    tokens_df = (
        events.having("user_id")
        .frame.select("user_id", col("session_id").alias("token"))
        .where(col("token") != "")
    )
    shared_df = lookup_join(
        tokens_df,
        _find_shared_tokens(tokens_df).select("token"),
        ["token"],
        "left_semi",
    )
    user_tokens_df = materialize(shared_df.distinct())
    return lookup_join(user_tokens_df, users.keys(), ["user_id"], "left_semi")


def _find_shared_tokens(user_tokens_df: DataFrame) -> DataFrame:
    """Return tokens shared by multiple users, each with its lowest ``user_id`` as ``other``."""
    return materialize(
        user_tokens_df.groupBy("token")
        .agg(F.min("user_id").alias("other"), F.max("user_id").alias("last"))
        .where(col("other") != col("last"))
        .drop("last")
    )


def _build_user_edges(user_tokens_df: DataFrame) -> DataFrame:
    """Build edges from each shared token's users to its lowest ``user_id``, instead of all pairs."""
    edges_df = lookup_join(
        user_tokens_df, _find_shared_tokens(user_tokens_df), ["token"]
    )
    return edges_df.select(col("user_id").alias("node"), "other")
