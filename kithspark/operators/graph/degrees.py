"""Degree counts, adjacency lists and summary statistics for the follow graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import (
    EDGE_KEY,
    filter_valid_edges,
    distinct_edges,
    undirected_edges,
)
from kithspark.plans.ordering import collect_ordered_lists, collect_ordered_pages


def in_degrees(edges: DataFrame) -> DataFrame:
    """Count incoming edge rows (``followers``) per ``user_id``, omitting users with none."""
    return edges.groupBy(F.col("followee").alias("user_id")).agg(
        F.count("*").alias("followers")
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Count outgoing edge rows (``followees``) per ``user_id``, omitting users with none."""
    return edges.groupBy(F.col("follower").alias("user_id")).agg(
        F.count("*").alias("followees")
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``user_id``, in-degree (``followers``) and out-degree (``followees``)."""
    endpoints = edges.selectExpr(
        "stack(2, followee, true, follower, false) AS (user_id, followed)"
    )
    return endpoints.groupBy("user_id").agg(
        F.expr("count_if(followed) AS followers"),
        F.expr("count_if(NOT followed) AS followees"),
    )


def degrees(follows: DataFrame) -> DataFrame:
    """Count each user's distinct followers, followees and mutual follows, and flag zero in- or out-degree."""
    endpoints = undirected_edges(follows).selectExpr(
        """stack(2, low, low_follows, high_follows, high, high_follows, low_follows)
           AS (user_id, follows, followed)"""
    )
    counts = endpoints.groupBy("user_id").agg(
        F.expr("count_if(followed) AS followers"),
        F.expr("count_if(follows) AS followees"),
        F.expr("count_if(follows AND followed) AS friends"),
    )
    return counts.selectExpr(
        "*", "followees = 0 AS follows_nobody", "followers = 0 AS unfollowed"
    )


def build_adjacency_lists(follows: DataFrame) -> DataFrame:
    """Collect each follower's distinct ``followees`` into an ascending array, and add ``n_followees``."""
    edges = distinct_edges(follows)
    valid_rows = filter_valid_edges(follows)
    lists = collect_ordered_lists(
        edges, "follower", ["followee"], "followee", "followees", sized_by=valid_rows
    )
    return lists.withColumn("n_followees", F.size("followees").cast("long"))


def paginate_follower_ids(follows: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split each followee's distinct ``followers`` into ascending pages of at most ``page_size`` ids."""
    edges = distinct_edges(follows)
    valid_rows = filter_valid_edges(follows)
    return collect_ordered_pages(
        edges, "followee", ["follower"], "follower", "followers", page_size, valid_rows
    )


def follower_histogram(users: DataFrame) -> DataFrame:
    """Count :func:`vertices` by in-degree, with the number and edge share of users at or above each degree."""
    histogram = users.groupBy("followers").agg(F.count("*").alias("n_users"))
    # E edges allow at most sqrt(2E) + 1 distinct counts, so the histogram fits in one task.
    cumulative_window = Window.orderBy(F.desc("followers"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_edges = F.sum(F.col("followers") * F.col("n_users"))
    return histogram.select(
        "*",
        F.sum("n_users").over(cumulative_window).alias("users_at_least"),
        (n_edges.over(cumulative_window) / n_edges.over(total_window)).alias(
            "edge_share"
        ),
    )


def daily_followers(follows: DataFrame) -> DataFrame:
    """Return each user's new followers per day (``gained``) and the end-of-day running total (``followers``).

    A follow is dated by its earliest ``followed_at``, falling back to its earliest ``arrived_at``.
    """
    follow_dates = (
        filter_valid_edges(follows)
        .groupBy(*EDGE_KEY)
        .agg(F.expr("date(nvl(min(followed_at), min(arrived_at))) AS follow_date"))
    )
    daily = follow_dates.groupBy(F.col("followee").alias("user_id"), "follow_date").agg(
        F.count("*").alias("gained")
    )
    # The window is safe from skew: after aggregation, even the most followed user has one row per day.
    cumulative_window = Window.partitionBy("user_id").orderBy("follow_date")
    return daily.withColumn("followers", F.sum("gained").over(cumulative_window))


def summarize_edge_list(parsed: DataFrame) -> DataFrame:
    """Compute one row of summary statistics for parsed edge lines in a single scan.

    Lines are aggregated by edge and then by user, with each level carrying the totals of the previous
    one. Skipped lines are counted under a null ``user_id``.
    """
    valid_cols = [
        F.expr(f"if(fault IS NULL, {name}, NULL) AS {name}")
        for name in [*EDGE_KEY, "line"]
    ]
    edge_counts = (
        parsed.groupBy(*valid_cols)
        .count()
        .groupBy(*EDGE_KEY)
        .agg(F.sum("count").alias("lines"), F.count("line").alias("texts"))
    )
    endpoints = edge_counts.selectExpr(
        """stack(2, followee, true, lines, texts, follower = followee, follower, false, 0L, 0L, false)
           AS (user_id, followed, lines, texts, is_self)"""
    )
    users = endpoints.groupBy("user_id").agg(
        F.expr("sum(lines) AS lines"),
        F.expr("sum(texts) AS texts"),
        F.expr("bool_or(is_self) AS follows_self"),
        F.expr("count(user_id) FILTER (WHERE followed) AS followers"),
        F.expr("count(user_id) FILTER (WHERE NOT followed) AS followees"),
    )
    return users.selectExpr(
        "sum(lines) AS n_lines",
        "sum(lines) FILTER (WHERE user_id IS NULL) AS n_skipped",
        "sum(texts) AS n_distinct_lines",
        "sum(followers) AS n_edges",
        "count_if(follows_self) AS n_self",
        "count(user_id) AS n_users",
        "count(user_id) FILTER (WHERE followees = 0) AS n_dangling",
        "count(user_id) FILTER (WHERE followers = 0) AS n_unfollowed",
        "max(followers) AS max_followers",
    ).fillna(0)
