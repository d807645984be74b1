"""Balanced graph partitioning: assign users to evenly sized shards with few cross-shard edges.

Users are sorted by community and split into equal ranges. This assignment is refined by balanced label
propagation (Ugander and Backstrom, 2013): each user proposes a move to the shard with most of their edges,
and the highest-gain moves are applied as long as opposite moves offset them or shard capacity allows.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.components import detect_communities
from kithspark.operators.graph.degrees import vertices
from kithspark.operators.graph.edges import filter_valid_edges, distinct_edges
from kithspark.operators.graph.messages import Graph
from kithspark.plans.ordering import number_rows_by_range, number_rows
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.small import create_small_df

N_SHARDS = 16
# Maximum relative deviation of a shard's size from the average.
BALANCE_TOLERANCE = 0.03
# Capped because move counts for every pair of shards are collected to the driver.
MAX_SHARDS = 1024


def _propose_moves(graph: Graph, assignments: DataFrame) -> DataFrame:
    """Return each user's ``shard``, total ``n_links``, in-shard ``n_local``, and best alternative ``target``.

    ``gain`` is the user's edge count in the target shard minus that in their current shard.
    """
    neighbour_shards = graph.send(assignments.dropna()).union(
        graph.send(assignments.dropna(), backwards=True)
    )
    return (
        neighbour_shards.withColumn("own", F.lit(False))
        .union(assignments.withColumn("own", F.lit(True)))
        .groupBy("user_id", "shard")
        .agg(F.expr("count_if(NOT own) AS n"), F.expr("bool_or(own) AS own"))
        .groupBy("user_id")
        .agg(
            F.expr("max(if(own, shard, NULL)) AS shard"),
            F.expr("sum(n) AS n_links"),
            F.expr("sum(if(own, n, 0)) AS n_local"),
            F.expr(
                "max(if(own, NULL, struct(n, xxhash64(user_id, shard), shard))) AS best"
            ),
        )
        .withColumns(
            {"target": F.col("best.shard"), "gain": F.expr("best.n - n_local")}
        )
        .drop("best")
    )


def _compute_move_quotas(
    move_counts: Counter, sizes: Counter, min_size: int, max_size: int
) -> list[tuple[int, int, int]]:
    """Return the move quota for each shard pair: all swaps, plus one-way moves within the size bounds."""
    quotas, sizes = [], sizes.copy()
    for (shard, target), n in sorted(
        move_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        n_swaps = min(n, move_counts[target, shard])
        n_one_way = max(
            min(n - n_swaps, max_size - sizes[target], sizes[shard] - min_size), 0
        )
        sizes.update({target: n_one_way, shard: -n_one_way})
        quotas.append((shard, target, n_swaps + n_one_way))
    return quotas


def assign_shards(
    follows: DataFrame,
    n_shards: int = N_SHARDS,
    balance_tolerance: float = BALANCE_TOLERANCE,
    iterations: int = 6,
) -> DataFrame:
    """Return each user's zero-based ``shard``, ``n_links`` in both directions, and cross-shard ``n_remote``.

    Shard sizes deviate from the average by at most ``balance_tolerance`` or one user, whichever is larger.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there can be from 1 to {MAX_SHARDS} shards, not {n_shards}")
    communities = detect_communities(follows, iterations).selectExpr(
        "user_id", "circle AS shard"
    )
    users = vertices(filter_valid_edges(follows)).select("user_id")
    with Graph(distinct_edges(follows, self_follows=False)) as graph:
        # Assign users without mutual follows to the community they have the most edges to.
        memberships = _propose_moves(
            graph, materialize(users.join(communities, "user_id", "left"))
        )
        memberships = memberships.selectExpr(
            "0 AS line", "user_id", "coalesce(shard, target, user_id) AS circle"
        )
        memberships, metrics = save_with_metrics(
            materialize, memberships, n=F.count("*")
        )
        assignments = number_rows_by_range(memberships, "line", ["circle", "user_id"])
        assignments = assignments.selectExpr(
            "user_id", f"(pos - 1) * {n_shards} div {max(metrics['n'], 1)} AS shard"
        )
        min_size = int(metrics["n"] / n_shards * (1 - balance_tolerance)) + 1
        max_size = int(metrics["n"] / n_shards * (1 + balance_tolerance))
        for iteration in range(iterations):
            proposals = materialize(_propose_moves(graph, materialize(assignments)))
            # Skip a third of the users in each iteration, so that two neighbours cannot keep swapping shards.
            is_move_requested = F.expr(
                f"gain > 0 AND pmod(xxhash64(user_id, {iteration}), 3) > 0"
            )
            sizes, move_counts = Counter(), Counter()
            for shard, target, n in (
                proposals.groupBy("shard", F.when(is_move_requested, F.col("target")))
                .count()
                .collect()
            ):
                sizes[shard] += n
                if target is not None:
                    move_counts[shard, target] = n
            quotas = _compute_move_quotas(move_counts, sizes, min_size, max_size)
            quotas = create_small_df(
                follows.sparkSession, quotas, "shard long, target long, quota long"
            )
            move_key, requests = ["shard", "target"], proposals.filter(
                is_move_requested
            )
            ranked_requests = number_rows(
                requests, move_key, [F.desc("gain"), "user_id"], sized_by=requests
            )
            reassigned = ranked_requests.join(F.broadcast(quotas), move_key)
            reassigned = reassigned.selectExpr(
                "user_id", "if(pos <= quota, target, shard)"
            )
            assignments = (
                proposals.filter(~is_move_requested.eqNullSafe(True))
                .select("user_id", "shard")
                .union(reassigned)
            )
        edge_counts = _propose_moves(graph, materialize(assignments))
        return materialize(
            edge_counts.selectExpr(
                "user_id", "shard", "n_links", "n_links - n_local AS n_remote"
            )
        )
