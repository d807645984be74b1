"""Streaming jobs that maintain follower counts, mutual follows and recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import out_degrees
from kithspark.operators.graph.edges import EDGE_KEY, filter_valid_edges, distinct_edges
from kithspark.operators.recommend.friends_of_friends import (
    count_candidate_paths,
    top_candidates,
    filter_two_hop_edges,
)
from kithspark.operators.recommend.offers import (
    RECOMMENDATION_KEY,
    DEFAULT_TOP_K,
    exclude_self_and_followed,
)
from kithspark.plans.lookup import Scan
from kithspark.plans.ordering import top_per_key
from kithspark.plans.scratch import materialize, materialize_all
from kithspark.plans.skew import skew_join
from kithspark.streaming.job import StreamJob

EDGE_SCHEMA = "follower bigint, followee bigint"


class FollowerCounts(StreamJob):
    """Maintain each user's follow row count, distinct follower count and latest follow time.

    Edges are deduplicated against a state table of those seen so far. ``dropDuplicates`` would shuffle
    all duplicates of an edge to one task; pre-aggregating the batch avoids that skew.
    """

    source = "follow_edges"
    schema = "user_id bigint, follow_rows bigint, followers bigint, last_followed_at timestamp_ntz"
    key = ("user_id",)

    def apply(self, batch: DataFrame, label: str) -> None:
        grouped_edges = filter_valid_edges(batch).groupBy(*EDGE_KEY)
        edge_stats = materialize(
            grouped_edges.agg(F.count("*").alias("n"), F.max("followed_at").alias("at"))
        )
        new_edges = self.table("edges", EDGE_SCHEMA).append_new(
            edge_stats.select(*EDGE_KEY), EDGE_KEY, label
        )
        increments = (
            edge_stats.unionByName(new_edges, allowMissingColumns=True)
            .groupBy(F.col("followee").alias("user_id"))
            .agg(
                F.sum("n").alias("follow_rows"),
                F.count_if(F.col("n").isNull()).alias("followers"),
                F.max("at").alias("last_followed_at"),
            )
        )
        self.result.accumulate(
            increments, label, last_followed_at=F.max("last_followed_at")
        )


class FollowBacks(StreamJob):
    """Maintain the pairs of users who followed each other within a week, and when that first happened.

    Follows are bucketed by week. Two follows can only match in the same or adjacent buckets, so the
    min and max timestamp per direction and bucket are sufficient. Only those are kept as state,
    however many rows a pair has, and no self-join of the input rows is needed.
    """

    source = "follow_edges"
    schema = "user_a bigint, user_b bigint, friends_at timestamp_ntz"
    key = ("user_a", "user_b")
    days = 7

    def apply(self, batch: DataFrame, label: str) -> None:
        agg_funcs = {
            "first_a": F.min,
            "last_a": F.max,
            "first_b": F.min,
            "last_b": F.max,
        }
        columns_ddl = ", ".join(f"{name} timestamp_ntz" for name in agg_funcs)
        schema = f"user_a bigint, user_b bigint, week bigint, {columns_ddl}"
        weeks_table = self.table("weeks", schema, *self.key, "week")

        follows = (
            filter_valid_edges(batch, self_follows=False)
            .filter("followed_at IS NOT NULL")
            .selectExpr(
                "least(follower, followee) AS user_a",
                "greatest(follower, followee) AS user_b",
                f"floor(unix_date(date(followed_at)) / {self.days}) AS week",
                "if(follower < followee, followed_at, NULL) AS a",
                "if(follower > followee, followed_at, NULL) AS b",
            )
        )
        bounds = follows.groupBy(*weeks_table.key).agg(
            *(fn(name[-1]).alias(name) for name, fn in agg_funcs.items())
        )
        updated_weeks = weeks_table.accumulate(
            bounds, label, **{name: fn(name) for name, fn in agg_funcs.items()}
        )
        history = weeks_table.read().join(updated_weeks, list(self.key), "left_semi")
        self.result.upsert(self._earliest_matches(history), label)

    def _earliest_matches(self, weekly_bounds: DataFrame) -> DataFrame:
        pair_window = Window.partitionBy(*self.key).orderBy("week")
        max_gap = F.make_dt_interval(F.lit(self.days))
        first_a = F.col("first_a")
        first_b = F.col("first_b")
        matched_at = F.least(
            F.when(
                first_a.isNotNull() & first_b.isNotNull(), F.greatest(first_a, first_b)
            ),
            F.when(first_a <= F.lag("last_b").over(pair_window) + max_gap, first_a),
            F.when(first_b <= F.lag("last_a").over(pair_window) + max_gap, first_b),
        )
        matches = weekly_bounds.withColumn("matched_at", matched_at).filter(
            "matched_at IS NOT NULL"
        )
        return matches.groupBy(*self.key).agg(F.min("matched_at").alias("friends_at"))


class Recommendations(StreamJob):
    """Maintain each user's top friends-of-friends recommendations.

    A new edge can give its follower new paths to any candidate, so that user's list is fully recomputed.
    That user's own followers gain paths to just one candidate and their other counts are unchanged, so
    only that candidate is recounted and merged into their stored lists. Only changed lists are written.
    """

    source = "follow_edges"
    schema = "user_id bigint, pos bigint, candidate bigint, paths bigint"
    key = ("user_id",)
    # If a user has more candidates than this to recount, a full recompute is cheaper.
    max_recounts = 32

    def apply(self, batch: DataFrame, label: str) -> None:
        edges_table = self.table("edges", EDGE_SCHEMA)
        new_edges = edges_table.append_new(
            distinct_edges(batch, self_follows=False), EDGE_KEY, label
        )
        edges = edges_table.read()
        new_edge_counts = materialize(out_degrees(new_edges).toDF("followee", "n_new"))
        incoming_edges = materialize(
            skew_join(edges, new_edge_counts, "followee").toDF(
                "user_id", "via", "n_new"
            )
        )
        affected_users = materialize(
            incoming_edges.select("user_id", "n_new")
            .union(new_edge_counts.select("followee", F.lit(self.max_recounts + 1)))
            .groupBy("user_id")
            .agg((F.sum("n_new") > self.max_recounts).alias("afresh"))
        )
        recompute_users, merge_users = (
            affected_users.filter(cond).select("user_id")
            for cond in ("afresh", "NOT afresh")
        )
        recount_pairs = skew_join(
            skew_join(incoming_edges, merge_users, "user_id"),
            new_edges.toDF("via", "candidate"),
            "via",
        )
        stored_recs, two_hop_edges, recount_pairs = materialize_all(
            self.result.read(matching=affected_users),
            filter_two_hop_edges(Scan(edges, "follower"), recompute_users),
            recount_pairs.select(*RECOMMENDATION_KEY).distinct(),
        )
        recomputed = top_candidates(two_hop_edges, users=recompute_users)
        new_recs = materialize(
            recomputed.unionByName(
                _merge_recommendations(
                    stored_recs.join(merge_users, "user_id"), recount_pairs, edges
                )
            )
        )
        diff_df = (
            new_recs.unionByName(stored_recs)
            .groupBy(new_recs.columns)
            .count()
            .filter("count = 1")
        )
        changed_users = materialize(diff_df.select("user_id").distinct())
        self.result.upsert(
            new_recs.join(changed_users, "user_id"), label, clear=changed_users
        )


def _merge_recommendations(
    stored_recs: DataFrame, recount_pairs: DataFrame, edges: DataFrame
) -> DataFrame:
    """Recount paths for the given (user, candidate) pairs and merge them into the stored top-k lists."""
    user_edges = skew_join(
        edges, recount_pairs.selectExpr("user_id AS follower"), "follower", "left_semi"
    )
    counts = stored_recs.drop("pos").unionByName(
        count_candidate_paths(
            exclude_self_and_followed(recount_pairs, user_edges), edges
        )
    )
    latest_counts = counts.groupBy(*RECOMMENDATION_KEY).agg(
        F.max("paths").alias("paths")
    )
    return top_per_key(
        latest_counts, "user_id", [F.desc("paths"), "candidate"], DEFAULT_TOP_K
    )
