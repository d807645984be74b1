"""Link prediction for friend-of-friend candidates, trained on historical follows.

All functions expect materialized edges with one row per pair and a ``followed_at`` column.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import vertices
from kithspark.operators.recommend.backtest import label_outcomes
from kithspark.operators.recommend.offers import RECOMMENDATION_KEY
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import fan_out_join, skew_join
from kithspark.plans.small import create_small_df

# Features are bucketed into small integers, mostly on a log scale, so any number of candidates
# aggregates into a bounded number of weighted training rows.
FEATURES = {
    "paths": "floor(2 * log2(paths))",
    "closeness": "floor(log2(closeness))",
    "follows_back": "int(follows_back)",
    "candidate_followers": "floor(log2(candidate_followers))",
    "user_followees": "floor(log2(user_followees))",
    "via_followers": "floor(log2(via_followers) / 2)",
}
# Time-based split: this fraction of the earliest follows provides the features, the rest the labels.
HISTORY_SHARE = 0.8


def build_candidate_features(edges: DataFrame) -> DataFrame:
    """Return each user's friend-of-friend candidates with ``paths`` and one ``x_<name>`` column per feature.

    ``closeness`` weights each path by the inverse out-degree of its intermediate user.
    """
    degrees = vertices(edges)
    hops = skew_join(
        edges, degrees.selectExpr("user_id AS follower", "followees"), "follower"
    )
    hops = skew_join(
        hops, degrees.selectExpr("user_id AS followee", "followers"), "followee"
    )
    hops = materialize(hops.select("follower", "followee", "followees", "followers"))
    paths = fan_out_join(
        hops.toDF("user_id", "via", "user_followees", "via_followers"),
        hops.toDF("via", "candidate", "via_followees", "candidate_followers"),
        "via",
    )
    # Union in the direct edges, in both directions and with a null ``via``, to avoid two joins.
    direct_edges = hops.selectExpr(
        "stack(2, follower, followee, true, followee, follower, false) AS (user_id, candidate, outward)"
    )
    return (
        paths.unionByName(direct_edges, allowMissingColumns=True)
        .filter("user_id != candidate")
        .groupBy(*RECOMMENDATION_KEY)
        .agg(
            F.count("via").alias("paths"),
            F.expr("sum(1 / via_followees) AS closeness"),
            F.expr("count_if(outward) > 0 AS follows"),
            F.expr("count_if(NOT outward) > 0 AS follows_back"),
            *(
                F.min(name).alias(name)
                for name in ("candidate_followers", "user_followees", "via_followers")
            ),
        )
        .filter("paths > 0 AND NOT follows")
        .selectExpr(
            *RECOMMENDATION_KEY,
            "paths",
            *(f"{expr} AS x_{name}" for name, expr in FEATURES.items()),
        )
    )


def train_follow_model(edges: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts which candidates from earlier edges are followed later."""
    follow_day = F.unix_date(F.col("followed_at").cast("date"))
    is_history = follow_day <= F.lit(
        edges.agg(F.percentile(follow_day, HISTORY_SHARE)).first()[0]
    )
    feature_cols = [f"x_{name}" for name in FEATURES]
    examples = (
        label_outcomes(
            build_candidate_features(edges.filter(is_history)),
            edges.filter(~is_history),
        )
        .groupBy(F.col("followed").cast("double").alias("label"), *feature_cols)
        .count()
    )
    # Add one example per class as a prior, so training succeeds even if the history yields no examples.
    prior = create_small_df(
        edges.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    examples = materialize(
        examples.unionByName(prior, allowMissingColumns=True)
        .fillna(0)
        .hint("rebalance")
    )
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    return LogisticRegression(weightCol="count", regParam=1e-6, tol=1e-9).fit(assembled)


def score_candidates(edges: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each candidate's ``paths`` and ``score``, the predicted probability of being followed next."""
    # Score with a column expression to use codegen; ``transform`` would box every row.
    feature_weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(f"x_{name}") * weight for name, weight in feature_weights),
        F.lit(model.intercept),
    )
    return build_candidate_features(edges).select(
        *RECOMMENDATION_KEY, "paths", (1 / (1 + F.exp(-margin))).alias("score")
    )
