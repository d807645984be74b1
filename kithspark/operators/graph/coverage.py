"""Greedy maximum coverage: select a few accounts that together reach the most distinct followers."""

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import in_degrees
from kithspark.operators.graph.edges import distinct_edges
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join
from kithspark.plans.small import create_small_df

# Candidate accounts per batch. Each takes one bit of a follower's bitmask.
CANDIDATES = 63


def _iter_greedy_picks(edges: DataFrame) -> Iterator[tuple[int, int]]:
    """Repeatedly yield the account with the most uncovered followers, along with that marginal gain.

    Marginal gains never increase, so picks are made from a batch of top candidates, using follower counts
    per bitmask, for as long as they beat the last known gain of the best account outside the batch. Only
    then are the edges rescanned.
    """
    while (
        candidates := in_degrees(edges)
        .orderBy(F.desc("followers"), "user_id")
        .take(CANDIDATES + 1)
    ):
        cutoff = [(-row.followers, row.user_id) for row in candidates[CANDIDATES:]]
        bit_positions = [
            (row.user_id, bit) for bit, row in enumerate(candidates[:CANDIDATES])
        ]
        bit_lookup = F.broadcast(
            create_small_df(
                edges.sparkSession, bit_positions, "followee bigint, place int"
            )
        )
        mask = F.expr("bit_or(shiftleft(1L, place)) AS mask")
        masks = materialize(
            edges.join(bit_lookup, "followee").groupBy("follower").agg(mask)
        )
        set_bits = F.expr(
            f"explode(filter(sequence(0, {CANDIDATES}), place -> getbit(mask, place) = 1))"
        )
        mask_counts = materialize(
            masks.groupBy("mask").count().withColumn("place", set_bits)
        )
        picked_mask = 0
        while (
            gains := mask_counts.filter(f"mask & {picked_mask}L = 0")
            .groupBy("place")
            .sum("count")
            .collect()
        ):
            neg_gain, user_id, bit = min(
                (-gain, candidates[bit].user_id, bit) for bit, gain in gains
            )
            if cutoff and cutoff[0] < (neg_gain, user_id):
                break
            picked_mask |= 1 << bit
            yield user_id, -neg_gain
        edges = materialize(
            skew_join(
                edges,
                masks.filter(f"mask & {picked_mask}L != 0"),
                "follower",
                "left_anti",
            )
        )


def greedy_max_coverage(follows: DataFrame, n_picks: int = 20) -> DataFrame:
    """Return up to ``n_picks`` accounts in selection order (``pos``), breaking ties by lower ``user_id``.

    Each row has the account's ``followers``, its marginal ``new_reach``, the cumulative ``total_reach``, and
    ``reach_share``, which is that total as a fraction of all users who follow anyone.
    """
    edges = materialize(distinct_edges(follows))
    picks = list(islice(_iter_greedy_picks(edges), n_picks))
    n_followers = edges.select("follower").distinct().count()
    follower_counts = dict(
        in_degrees(
            edges.filter(F.col("followee").isin([pick[0] for pick in picks]))
        ).collect()
    )
    totals = accumulate(gain for _, gain in picks)
    rows = [
        (pos, user_id, follower_counts[user_id], gain, total, total / n_followers)
        for pos, ((user_id, gain), total) in enumerate(zip(picks, totals), start=1)
    ]
    schema = "pos long, user_id long, followers long, new_reach long, total_reach long, reach_share double"
    return create_small_df(follows.sparkSession, rows, schema)
