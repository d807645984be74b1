"""Transformations shared by all recommenders. Recommendations are keyed by ``user_id`` and ``candidate``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import in_degrees, out_degrees
from kithspark.plans.ordering import join_top_ranked, number_rows, top_per_key
from kithspark.plans.skew import salt_hot_keys, skew_join

DEFAULT_TOP_K = 10
RECOMMENDATION_KEY = ["user_id", "candidate"]


def followed(edges: DataFrame) -> DataFrame:
    """Return the edges as ``user_id``, ``candidate`` pairs."""
    return edges.selectExpr("follower AS user_id", "followee AS candidate")


def exclude_self_and_followed(
    recommendations: DataFrame, edges: DataFrame
) -> DataFrame:
    """Filter out self-recommendations and candidates the user already follows."""
    return recommendations.filter("user_id != candidate").join(
        followed(edges), RECOMMENDATION_KEY, "left_anti"
    )


def top_new_candidates(
    scores: DataFrame,
    known_pairs: DataFrame,
    score_col: str,
    top_k: int,
    hot_keys: DataFrame | None,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Aggregate ``score_col`` per user and candidate, and return each user's top-k new candidates.

    Ties are broken by any additional columns in descending order, then by the lowest candidate id.

    ``scores`` is by far a recommender's largest dataset, so it is shuffled only once, by user:
    aggregation, exclusion of ``known_pairs`` and top-k selection all reuse that partitioning. Users
    in ``hot_keys`` are salted, so their top k is computed per salt and then merged in a second pass.
    """
    tiebreak_cols = [
        name for name in scores.columns if name not in [*RECOMMENDATION_KEY, score_col]
    ]
    combined = scores.unionByName(known_pairs, allowMissingColumns=True).filter(
        "user_id != candidate"
    )
    aggregated = (
        salt_hot_keys(combined, "user_id", hot_keys, by="candidate")
        .groupBy(*RECOMMENDATION_KEY, "salt")
        .agg(
            agg_func(score_col).alias(score_col),
            F.bool_and(F.col(score_col).isNotNull()).alias("is_new"),
            *(F.max(name).alias(name) for name in tiebreak_cols),
        )
    )
    sort_order = [*map(F.desc, [score_col, *tiebreak_cols]), "candidate"]
    ranked = top_per_key(
        aggregated.filter("is_new"), ["user_id", "salt"], sort_order, top_k
    )
    if hot_keys is not None:
        ranked = top_per_key(ranked, "user_id", sort_order, top_k)
    return ranked.select("user_id", "pos", "candidate", score_col)


def recommend_follow_backs(edges: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Recommend the followers each user does not follow back, ranked by ``followers`` descending."""
    candidates = exclude_self_and_followed(
        edges.selectExpr("followee AS user_id", "follower AS candidate"), edges
    )
    with_degrees = skew_join(
        candidates,
        in_degrees(edges).toDF("candidate", "followers"),
        "candidate",
        "left",
    )
    ranked = top_per_key(
        with_degrees.fillna({"followers": 0}),
        "user_id",
        [F.desc("followers"), "candidate"],
        top_k,
    )
    return ranked.select("user_id", "pos", "candidate", "followers")


def recommend_popular(
    edges: DataFrame, users: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Recommend the most followed candidates to each ``user_id``, with the popularity rank as ``pos``.

    Over-fetches by a small margin so that ``top_k`` candidates remain after excluding the user and their
    followees. Both ``users`` and ``candidates`` must contain distinct ``user_id`` values.
    """
    popularity = candidates.join(in_degrees(edges), "user_id", "left").selectExpr(
        "0 AS everyone", "user_id AS candidate", "nvl(followers, 0) AS followers"
    )
    ranking = number_rows(popularity, "everyone", [F.desc("followers"), "candidate"])
    user_limits = users.join(out_degrees(edges), "user_id", "left").selectExpr(
        "0 AS everyone", "user_id", f"{top_k} + 1 + nvl(followees, 0) AS depth"
    )
    return join_top_ranked(user_limits, ranking, "everyone").select(
        *RECOMMENDATION_KEY, "pos"
    )
