"""PageRank, normalized so that the ranks sum to the number of users N.

In each iteration, users split their rank evenly among their followees. The rank of dangling users
(those who follow nobody) is collected in ``pool`` and redistributed, so total rank is conserved::

    rank = (1 - damping) * teleport + damping * (pool / N * teleport + rank received)

``teleport`` is N divided by the number of seeds for a seed, and 0 otherwise. By default, all users are seeds.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.blocks import ColumnArrays, PackedVertices
from kithspark.operators.graph.degrees import follower_histogram
from kithspark.operators.graph.frontier import ChangeLog
from kithspark.operators.graph.messages import Graph
from kithspark.plans.ordering import top_overall
from kithspark.plans.scratch import checkpoint, save_with_metrics
from kithspark.plans.shipping import register_pickle_by_value
from kithspark.plans.small import create_small_df

register_pickle_by_value(__name__)

DAMPING = 0.85
ITERATIONS = 10
TOLERANCE = 0.001
# Ranks are rounded to this many decimals for comparison, so summation order cannot affect tie-breaking.
RANK_DECIMALS = 6
# The two iterations used for power extrapolation when running to convergence.
EXTRAPOLATE_FROM, EXTRAPOLATE_AT = 10, 16
# After extrapolation, switch to frontier-only updates once at most this fraction of users is still changing.
FRONTIER_SHARE = 0.2

# Takes an iteration's ranks and its number, persists the ranks, and returns the persisted DataFrame.
CheckpointFn = Callable[[DataFrame, int], DataFrame]


class PageRankState(NamedTuple):
    """The state and metrics after an iteration, including the dangling mass for the next one."""

    state: DataFrame
    iteration: int
    totals: dict[str, float]
    packed: PackedVertices | None = None

    @property
    def ranks(self) -> DataFrame:
        """The ``user_id`` and ``user_rank`` columns of the state."""
        return self.state.select("user_id", "user_rank")


def _skip_checkpoint(state: DataFrame, _iteration: int) -> DataFrame:
    return state


def _dangling_mass_aggs() -> dict[str, Column]:
    return {
        "pool": F.expr("nvl(sum(if(followees = 0, user_rank, 0)), 0)"),
        "n_seeds": F.count_if("is_seed"),
    }


def _checkpoint_state(state: DataFrame, iteration: int) -> PageRankState:
    state, metrics = save_with_metrics(checkpoint, state, **_dangling_mass_aggs())
    return PageRankState(state, iteration, metrics)


def start(
    graph: Graph, ranks: DataFrame | None = None, iteration: int = 0
) -> PageRankState:
    """Build the initial state from the given ranks, defaulting a missing ``user_rank`` to 1."""
    users = graph.users.selectExpr("user_id", "followees", "true AS is_seed")
    if ranks is None:
        return _checkpoint_state(users.withColumn("user_rank", F.lit(1.0)), iteration)
    users_with_ranks = users.join(
        ranks.select("user_id", "user_rank"), "user_id", "left"
    )
    return _checkpoint_state(users_with_ranks.fillna({"user_rank": 1.0}), iteration)


def _shares(
    senders: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ColumnArrays]:
    contributions = np.bincount(
        ends,
        (senders["user_rank"].to_numpy() / senders["followees"].to_numpy())[starts],
    )
    return np.arange(len(contributions)), {"share": contributions}


def _update_block_ranks(
    users: pa.Table,
    places: np.ndarray,
    sent: ColumnArrays,
    per_seed: float,
    damping: float,
) -> pa.Table:
    ranks = per_seed * users["is_seed"].to_numpy() + damping * np.bincount(
        places, sent["share"], len(users)
    )
    deltas = ranks - users["user_rank"].to_numpy()
    return pa.table({"is_seed": users["is_seed"], "user_rank": ranks, "gain": deltas})


def advance(
    graph: Graph,
    ranking: PageRankState,
    damping: float = DAMPING,
    save: CheckpointFn = _skip_checkpoint,
    **totals: Column,
) -> PageRankState:
    """Run one PageRank iteration as a single Spark action.

    ``totals`` are aggregates over the new ``user_rank`` and its delta, ``gain``. These and the
    dangling mass are observed while the ranks are saved, so they need no extra pass.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    users = ranking.packed or graph.blocks.pack(
        ranking.state["user_id", "followees", "is_seed", "user_rank"]
    )
    teleport_mass = (1 - damping) * graph.n_users + damping * ranking.totals["pool"]
    per_seed = teleport_mass / max(ranking.totals["n_seeds"], 1)
    update_fn = partial(_update_block_ranks, per_seed=per_seed, damping=damping)
    schema = "is_seed boolean, user_rank double, gain double"
    users, metrics = graph.blocks.step(
        users, _shares, update_fn, schema, **_dangling_mass_aggs(), **totals
    )
    return PageRankState(
        save(users.rows(), ranking.iteration + 1), ranking.iteration + 1, metrics, users
    )


def pagerank(
    graph: Graph,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    ranking: PageRankState | None = None,
    save: CheckpointFn = _skip_checkpoint,
) -> DataFrame:
    """Return each user's ``user_rank`` after a fixed number of iterations, including those in ``ranking``."""
    ranking = ranking or start(graph)
    while ranking.iteration < iterations:
        ranking = advance(graph, ranking, damping, save)
    return ranking.ranks


def _extrapolate(
    graph: Graph, earlier: PageRankState, later: PageRankState, damping: float
) -> PageRankState:
    """Cancel the error held in closed groups of users (rank sinks), which decays by only ``damping`` per step.

    Implements power extrapolation (Haveliwala et al., 2003).
    """
    decay = damping ** (later.iteration - earlier.iteration)
    joined = later.ranks.join(earlier.ranks.toDF("user_id", "earlier"), "user_id")
    extrapolated_rank = (F.col("user_rank") - decay * F.col("earlier")) / (1 - decay)
    return start(
        graph, joined.withColumn("user_rank", extrapolated_rank), later.iteration
    )


def _push_residuals(
    graph: Graph, state: DataFrame, threshold: float, damping: float
) -> DataFrame:
    """Finish PageRank by propagating only rank deltas, starting from the last iteration's ``gain``.

    Each user accumulates a residual until it is large enough to push, and the loop ends when no residual
    exceeds ``threshold``. The dangling mass is held constant: changing it would scale all ranks equally, so
    the ranks are normalized to their known sum at the end instead.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("user_rank", "unsent")]
    change_log = ChangeLog(lambda df: df.groupBy("user_id", "followees").agg(*sum_aggs))
    metric_aggs = {
        "most": F.max(F.abs("sent")),
        "n_messages": F.expr("sum(if(sent = 0, 0, followees))"),
    }
    changes = state.selectExpr(
        "user_id", "followees", "user_rank", "gain", "gain AS due"
    )
    while True:
        sent = F.when(
            (F.abs("due") > threshold / 2) & (F.col("followees") > 0), F.col("due")
        ).otherwise(0.0)
        changes = changes.withColumns({"sent": sent, "unsent": F.col("gain") - sent})
        changes, metrics = change_log.add(changes, **metric_aggs)
        if metrics["most"] <= threshold:
            break
        contributions = changes.filter("sent != 0").selectExpr(
            "user_id", f"{damping!r}D * sent / followees AS share"
        )
        contributions = graph.send(contributions)
        changes = (
            change_log.about(contributions, metrics["n_messages"])
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.max("followees").alias("followees"),
                F.sum("share").alias("gain"),
                *sum_aggs,
            )
            .filter("gain IS NOT NULL")
            .selectExpr(
                "user_id",
                "followees",
                "gain AS user_rank",
                "gain",
                "gain + unsent AS due",
            )
        )
    ranks, metrics = save_with_metrics(
        checkpoint, change_log.current(), total=F.sum("user_rank")
    )
    return ranks.select(
        "user_id",
        (F.col("user_rank") * graph.n_users / metrics["total"]).alias("user_rank"),
    )


def pagerank_until_converged(
    graph: Graph,
    tolerance: float = TOLERANCE,
    damping: float = DAMPING,
    ranking: PageRankState | None = None,
    save: CheckpointFn = _skip_checkpoint,
) -> DataFrame:
    """Iterate until every ``user_rank`` is guaranteed to be within a relative tolerance of its limit.

    If no rank changes by more than c, each rank's relative error is at most c / (1 - damping).
    Half the tolerance is allocated to this bound. A change beyond c adds at most the excess,
    relative to that user's rank, divided by (1 - damping). These terms must fit in the other half.

    Late iterations update few ranks and are delegated to :func:`_push_residuals`. Its unpushed residuals
    count as such a change c, and its final normalization at most doubles the error.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    user_excess = F.greatest(F.abs("gain") / (1 - damping) - tolerance / 2, F.lit(0.0))
    total_excess = F.sum(
        user_excess * (1 + tolerance) / F.greatest("user_rank", F.lit(1 - damping))
    )
    ranking = ranking or start(graph)
    earlier = None
    threshold = (1 - damping) * tolerance / (2 + tolerance)
    active_count = F.count_if(F.abs("gain") > threshold)
    while True:
        ranking = advance(
            graph, ranking, damping, save, excess=total_excess, moving=active_count
        )
        if (ranking.totals["excess"] or 0) <= tolerance / 2:
            return ranking.ranks
        if (
            ranking.iteration > EXTRAPOLATE_AT
            and ranking.totals["moving"] <= FRONTIER_SHARE * graph.n_users
        ):
            return _push_residuals(graph, ranking.state, threshold, damping)
        if ranking.iteration == EXTRAPOLATE_FROM:
            earlier = ranking
        elif ranking.iteration == EXTRAPOLATE_AT and earlier:
            ranking = _extrapolate(graph, earlier, ranking, damping)


def trace_convergence(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each iteration's redistributed dangling mass, total rank, and total and maximum rank change."""
    metric_aggs = {
        "total_rank": F.sum("user_rank"),
        "total_change": F.sum(F.abs("gain")),
        "max_change": F.max(F.abs("gain")),
    }
    rows = []
    ranking = start(graph)
    while graph.n_users and ranking.iteration < iterations:
        dangling_mass = ranking.totals["pool"]
        ranking = advance(graph, ranking, damping, **metric_aggs)
        rows.append(
            (
                ranking.iteration,
                dangling_mass,
                *(ranking.totals[name] for name in metric_aggs),
            )
        )
    schema = "round_no bigint, pool double, total_rank double, total_change double, max_change double"
    return create_small_df(graph.edges.sparkSession, rows, schema)


def personalized_pagerank(
    graph: Graph,
    n_seeds: int = 100,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute a personalized ``user_rank`` seeded from the most followed users, flagged by ``is_seed``."""
    seed_weight = graph.n_users / max(min(n_seeds, graph.n_users), 1)
    seeds = graph.users.orderBy(F.desc("followers"), "user_id").limit(n_seeds)
    users = graph.users.join(
        F.broadcast(seeds.selectExpr("user_id", "true AS is_seed")), "user_id", "left"
    )
    initial_rank = F.when(F.col("is_seed"), seed_weight).otherwise(0.0)
    ranking = _checkpoint_state(
        users.fillna({"is_seed": False}).withColumn("user_rank", initial_rank), 0
    )
    for _ in range(iterations):
        ranking = advance(graph, ranking, damping)
    return ranking.state.select("user_id", "is_seed", "user_rank")


def build_leaderboard(
    graph: Graph, ranks: DataFrame, profiles: DataFrame, top: int = 100
) -> DataFrame:
    """Return the top-ranked users with their profiles and their position by follower count, ``follower_pos``."""
    order_by = [F.round("user_rank", RANK_DECIMALS).desc(), "user_id"]
    top_users = top_overall(ranks.join(graph.users, "user_id"), order_by, top)
    follower_positions = follower_histogram(graph.users).selectExpr(
        "followers", "users_at_least - n_users + 1 AS follower_pos"
    )
    top_profiles = profiles.join(F.broadcast(top_users), "user_id", "left_semi")
    return (
        follower_positions.join(F.broadcast(top_users), "followers")
        .join(top_profiles, "user_id", "left")
        .select(
            "pos",
            "user_id",
            "user_rank",
            "followers",
            "follower_pos",
            "name",
            "profile",
        )
    )
