"""Consistency checks for data that is replicated across the site's stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import EDGE_KEY, filter_valid_edges


def find_orphan_ids(
    follows: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return ids referenced by follows or posts but missing from accounts, with row counts per role."""
    endpoints = follows.selectExpr(
        "stack(2, follower, 'follower', followee, 'followee') AS (user_id, role)"
    )
    references = endpoints.union(posts.selectExpr("uid", "'author'")).filter(
        "user_id IS NOT NULL"
    )
    role_counts = references.groupBy("user_id").agg(
        *(
            F.count_if(F.col("role") == role).alias(f"as_{role}")
            for role in [*EDGE_KEY, "author"]
        )
    )
    return role_counts.join(
        accounts.select("user_id").distinct(), "user_id", "left_anti"
    )


def reconcile_edges(follows: DataFrame, stored_edges: DataFrame) -> DataFrame:
    """Return edges present in only the table or only the store, comparing ids as strings.

    ``found_in`` identifies the source and ``copies`` is the edge's row count there.
    """
    table_edges = filter_valid_edges(follows).selectExpr(
        "string(follower)", "string(followee)", "true AS in_table"
    )
    return (
        table_edges.union(stored_edges.select(*EDGE_KEY, F.lit(False)))
        .groupBy(*EDGE_KEY)
        .agg(F.count_if("in_table").alias("table_rows"), F.count("*").alias("copies"))
        .filter("table_rows IN (0, copies)")
        .selectExpr(
            *EDGE_KEY, "if(table_rows > 0, 'table', 'store') AS found_in", "copies"
        )
    )


def diff_profiles(profiles: DataFrame, stored_profiles: DataFrame) -> DataFrame:
    """Return the result, per ``row_key``, of upserting account profiles into the profile store.

    ``action`` is ``insert``, ``update`` or ``same`` for users with an account, and ``kept`` otherwise.
    """
    source = profiles.selectExpr(
        "string(user_id) AS row_key", "struct(name, profile) AS wanted"
    )
    target = stored_profiles.selectExpr("row_key", "struct(name, profile) AS stored")
    action = (
        F.when(F.col("wanted").isNull(), "kept")
        .when(
            F.expr("wanted.name <=> stored.name AND wanted.profile <=> stored.profile"),
            "same",
        )
        .when(F.col("stored").isNull(), "insert")
        .otherwise("update")
    )
    return (
        source.join(target, "row_key", "full")
        .select(
            "row_key",
            action.alias("action"),
            F.coalesce("wanted", "stored").alias("merged"),
        )
        .select("row_key", "action", "merged.*")
    )
