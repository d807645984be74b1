"""Backtest recommendations generated at a past cutoff against the follows created afterwards."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import timestamp_ntz_literal
from kithspark.operators.graph.edges import earliest_dated_edges
from kithspark.operators.recommend.friends_of_friends import top_candidates
from kithspark.operators.recommend.offers import (
    RECOMMENDATION_KEY,
    DEFAULT_TOP_K,
    followed,
)
from kithspark.plans.scratch import materialize


def split_edges_by_time(
    follows: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split dated edges, excluding self-follows, into those created before the cutoff and the rest."""
    edges = materialize(earliest_dated_edges(follows, self_follows=False))
    is_before_cutoff = F.col("followed_at") < timestamp_ntz_literal(cutoff)
    return edges.filter(is_before_cutoff), edges.filter(~is_before_cutoff)


def label_outcomes(recommendations: DataFrame, test_edges: DataFrame) -> DataFrame:
    """Add a ``followed`` label indicating whether the user later followed the candidate."""
    labels = followed(test_edges).withColumn("followed", F.lit(True))
    return recommendations.join(labels, RECOMMENDATION_KEY, "left").fillna(
        {"followed": False}
    )


def backtest(
    follows: DataFrame, cutoff: datetime, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return offered and accepted counts, precision@k and recall@k for each list position k."""
    train_edges, test_edges = split_edges_by_time(follows, cutoff)
    position_counts = (
        label_outcomes(top_candidates(train_edges, top), test_edges)
        .groupBy(F.col("pos").alias("own_pos"))
        .agg(F.count("*").alias("offered"), F.count_if("followed").alias("accepted"))
    )
    # Always yields one row. Assigning it position 1 also ensures that every position appears in the output.
    test_edge_count = test_edges.agg(
        F.lit(1).alias("own_pos"), F.count("*").alias("n_new")
    )
    return (
        position_counts.unionByName(test_edge_count, allowMissingColumns=True)
        .fillna(0)
        .withColumn("pos", F.expr(f"explode(sequence(own_pos, {top}))"))
        .groupBy("pos")
        .agg(
            F.expr("sum(if(own_pos = pos, offered, 0)) AS offered"),
            F.expr("sum(if(own_pos = pos, accepted, 0)) AS accepted"),
            F.expr("try_divide(sum(accepted), sum(offered)) AS precision_at"),
            F.expr("try_divide(sum(accepted), sum(n_new)) AS recall_at"),
        )
    )
