"""K-core decomposition of the follow graph.

Each user has an upper bound on their core number. While many bounds are decreasing, every step recomputes
all of them block by block. During long runs with few changes, the state is kept in a change log with two row
types. A row with a ``degree`` records that the user's bound is at most ``level``. A row without one records
that ``n`` more of their neighbours have a bound of ``level``. Neighbours at or above the user's own bound all
support it equally, so they are not recorded and their updates change no rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.graph.blocks import (
    ColumnArrays,
    PackedVertices,
    downcast_unsigned,
)
from kithspark.operators.graph.components import (
    join_edge_endpoints,
    connected_components,
)
from kithspark.operators.graph.edges import to_bidirectional_edges, undirected_edges
from kithspark.operators.graph.frontier import ChangeLog
from kithspark.operators.graph.messages import Graph
from kithspark.plans import skew
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.shipping import register_pickle_by_value
from kithspark.plans.skew import skew_join

register_pickle_by_value(__name__)

# A demotion (a decrease in a bound) propagates one hop per step. Two kinds of full pass speed that up. At
# this step, each level is peeled in a single task, using as many of its edges as the task limit allows.
FIRST_PEELING = 5
LINKS_PER_TASK = 5_000_000
# Most edges cross levels, so this many are scanned for each edge that a task may hold.
SENT_PER_LINK = 16
# Peeling skips a block's edges to any user with more than this many of them, to avoid skewing one task.
CROWDING_LINKS = 1000
# Steps between peeling passes. The interval doubles each time a pass demotes no users.
STEPS_PER_PEELING = 3
# Steps between passes that demote whole chains, for when even low-slack users have too many edges to peel.
STEPS_PER_SHORTCUT = 48
# The change log pays off if demoted users have at most this share of edges and it can run this many steps.
FRONTIER_SHARE, FRONTIER_STEPS = 0.01, 10


def _count_neighbour_bounds(
    senders: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ColumnArrays]:
    """Count each receiver's neighbours in a block (``n``) by their bound (``level``)."""
    keys, counts = np.unique(
        ends.astype(int) << 32 | senders["bound"].to_numpy()[starts], return_counts=True
    )
    return keys >> 32, {
        "level": downcast_unsigned(keys & 0xFFFFFFFF),
        "n": downcast_unsigned(counts),
    }


def _update_block_bounds(
    users: pa.Table, places: np.ndarray, sent: ColumnArrays
) -> pa.Table:
    """Apply the :func:`_recompute_bounds` update to a block, using all neighbours' bounds instead of the log."""
    old_bounds = users["bound"].to_numpy()
    levels = sent["level"].astype(int)
    counts = sent["n"].astype(int)
    slack = (
        np.bincount(
            places, counts * (levels >= old_bounds[places]), len(old_bounds)
        ).astype(int)
        - old_bounds
    )
    message_idx = np.flatnonzero(slack[places] < 0)
    message_idx = message_idx[
        np.argsort((places[message_idx].astype(int) << 32) - levels[message_idx])
    ]
    places = places[message_idx]
    levels = levels[message_idx]
    counts = counts[message_idx]
    degrees = np.where(slack < 0, users["followees"].to_numpy(), 0)
    support = np.cumsum(counts) - (np.cumsum(degrees) - degrees)[places]
    bounds = np.where(slack < 0, 0, old_bounds)
    np.maximum.at(bounds, places, np.minimum(levels, support))
    return pa.table({"old": old_bounds, "bound": bounds, "spare": slack})


def _compact_change_log(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("user_id", "degree", F.expr("if(degree IS NULL, level, NULL)"))
        .agg(F.min("level").alias("level"), F.sum("n").alias("n"))
        .filter("degree IS NOT NULL OR n != 0")
        .select("user_id", "level", "n", "degree")
    )


def _recompute_bounds(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Lower each ``old`` bound to the largest k such that k neighbours have a bound of at least k.

    ``spare`` is the slack: the number of neighbours at or above the old bound, minus that bound. Within a
    level, negative counts are applied first so that no partial sum understates the support.
    """
    remaining_expr = "walk.rest - entry.n"
    merge_expr = f"(walk, entry) -> struct({remaining_expr} AS rest, least(walk.bound, greatest(entry.level, {remaining_expr})))"
    return (
        state.unionByName(
            deltas.withColumn("is_news", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            F.expr("max(degree) AS degree"),
            F.expr("min(if(degree IS NULL, NULL, level)) AS old"),
            F.expr("collect_list(struct(level, n, is_news)) AS below"),
        )
        .withColumn(
            "below", F.expr("sort_array(filter(below, entry -> entry.level < old))")
        )
        .withColumn(
            "end",
            F.expr(
                f"aggregate(below, struct(degree AS rest, old AS bound), {merge_expr})"
            ),
        )
        .selectExpr(
            "user_id", "degree", "old", "below", "end.bound", "end.rest - old AS spare"
        )
    )


def _build_state_changes(recomputed: DataFrame) -> DataFrame:
    """Build the rows to append to the log: relevant count deltas, and each demotion with its ``old`` bound."""
    null_fields = "bigint(NULL) AS degree, bigint(NULL) AS old"
    deltas_expr = "filter(below, entry -> entry.is_news)"
    counts_expr = f"transform({deltas_expr}, entry -> struct(entry.level, entry.n, {null_fields}))"
    demotion_expr = (
        "array_repeat(struct(bound AS level, 0L AS n, degree, old), int(bound < old))"
    )
    return recomputed.selectExpr(
        "user_id", f"inline(concat({demotion_expr}, {counts_expr}))"
    )


def _propagate_frontier(graph: Graph, state: DataFrame, n_steps: int) -> DataFrame:
    """Return each user's ``bound`` after up to ``n_steps`` in which only newly demoted users send messages."""
    log = ChangeLog(_compact_change_log)
    changes = state.selectExpr(
        "user_id",
        "bound AS level",
        "0L AS n",
        "followees AS degree",
        "bigint(NULL) AS old",
    )
    for steps_left in range(n_steps, -1, -1):
        changes, metrics = log.add(changes, n_messages=F.sum("degree"))
        if not (steps_left and metrics["n_messages"]):
            break
        messages = graph.send(
            changes.filter("degree IS NOT NULL").select("user_id", "level", "old")
        )
        deltas = messages.selectExpr(
            "user_id", "stack(2, level, 1L, old, -1L) AS (level, n)"
        ).dropna()
        if metrics["n_messages"] > skew.HOT_ROWS:
            # Pre-aggregate so that a hub's task gets one row per level instead of one per neighbour.
            deltas = deltas.groupBy("user_id", "level").agg(F.sum("n").alias("n"))
        changes = _build_state_changes(
            _recompute_bounds(log.about(messages, metrics["n_messages"]), deltas)
        )
    bounds = log.current().filter("degree IS NOT NULL")
    return bounds.selectExpr("user_id", "degree AS followees", "level AS bound")


def _peel_level(links: pa.Table) -> pa.Table:
    """Return a level's users whose ``spare`` turns negative as demotions cascade. Each edge counts one way."""
    ids = pc.unique(links["user_id"])
    slack = links["spare"].to_numpy()[pc.index_in(ids, links["user_id"]).to_numpy()]
    links = links.filter(pc.is_in(links["neighbour"], ids))
    users, neighbours = (
        pc.index_in(links[name], ids).to_numpy() for name in ("user_id", "neighbour")
    )
    neighbours = neighbours[np.argsort(users)]
    offsets = np.append(0, np.cumsum(np.bincount(users, minlength=len(ids))))
    was_supported = slack >= 0
    queue = np.flatnonzero(slack < 0).tolist()
    for user in queue:
        adjacent = neighbours[offsets[user] : offsets[user + 1]]
        slack[adjacent] -= 1
        queue += adjacent[slack[adjacent] == -1].tolist()
    return pa.table({"user_id": ids.filter(was_supported & (slack < 0))})


def _compute_peel_cutoffs(
    rows: DataFrame, firmness: Column, n_links: Column, max_links: int
) -> DataFrame:
    """For each ``old`` level with a demotion, find the highest slack cutoff (``firmest``) within ``max_links``."""
    sizes = rows.groupBy("old", F.greatest(firmness, F.lit(0)).alias("firmness")).agg(
        F.sum(n_links).alias("n_links"), F.min("spare").alias("least")
    )
    return (
        sizes.withColumn(
            "n_links",
            F.sum("n_links").over(Window.partitionBy("old").orderBy("firmness")),
        )
        .filter(f"n_links <= {max_links}")
        .groupBy("old")
        .agg(F.max("firmness").alias("firmest"), F.min("least").alias("least"))
        .filter("least < 0")
        .drop("least")
    )


def _is_peel_candidate(users: pa.Table, levels: pa.Table) -> np.ndarray:
    max_slack = levels["firmest"].take(pc.index_in(users["old"], levels["old"]))
    return pc.less_equal(users["spare"], max_slack).fill_null(False).to_numpy()


def _send_peel_candidates(
    senders: pa.Table, starts: np.ndarray, ends: np.ndarray, levels: pa.Table
) -> tuple[np.ndarray, ColumnArrays]:
    edge_idx = np.flatnonzero(_is_peel_candidate(senders, levels)[starts])
    edge_idx = edge_idx[np.bincount(ends[edge_idx])[ends[edge_idx]] <= CROWDING_LINKS]
    ids, old_bounds, slack = (
        senders[name].to_numpy()[starts[edge_idx]]
        for name in ("user_id", "old", "spare")
    )
    return ends[edge_idx], {
        "neighbour": ids,
        "old": downcast_unsigned(old_bounds),
        "firmness": downcast_unsigned(slack.clip(0)),
    }


def _build_peel_links(
    users: pa.Table, places: np.ndarray, sent: ColumnArrays, levels: pa.Table
) -> pa.Table:
    mask = _is_peel_candidate(users, levels)[places] & (
        users["old"].to_numpy()[places] == sent["old"]
    )
    links = users.select(["user_id", "old", "spare"]).take(places[mask])
    links = links.append_column(
        "neighbour", pa.array(sent["neighbour"][mask]).cast(users["user_id"].type)
    )
    return links.append_column(
        "firmness", [np.maximum(sent["firmness"][mask], links["spare"].to_numpy())]
    )


def _find_level_demotions(graph: Graph, users: PackedVertices) -> DataFrame:
    """Find users to demote by peeling each level's lowest-slack users, or the whole level if it fits in a task.

    Any user demoted on a subset of the edges is also demoted on the full set, and the regular steps find the
    rest. Long cascades run almost entirely through low-slack users, who have few edges between them.
    """
    # Safe to collect: there are fewer distinct bounds than twice the square root of the edge count.
    levels = _compute_peel_cutoffs(
        users.rows(), F.col("spare"), F.col("followees"), SENT_PER_LINK * LINKS_PER_TASK
    )
    levels, id_type = levels.toArrow(), graph.blocks.id_type
    callbacks = (
        partial(func, levels=levels)
        for func in (_send_peel_candidates, _build_peel_links)
    )
    schema = f"user_id {id_type}, old bigint, spare bigint, neighbour {id_type}, firmness bigint"
    links = materialize(graph.blocks.exchange(users, *callbacks, schema))
    cutoffs = _compute_peel_cutoffs(links, F.col("firmness"), F.lit(1), LINKS_PER_TASK)
    links = (
        links.join(F.broadcast(cutoffs), "old")
        .filter("firmness <= firmest")
        .drop("firmness", "firmest")
    )
    return links.groupBy("old").applyInArrow(_peel_level, f"user_id {id_type}")


def _find_chain_demotions(graph: Graph, users: PackedVertices) -> DataFrame:
    """Find the users that the latest demotions are guaranteed to cascade to.

    A user with no slack is demoted as soon as a neighbour with the same old bound is. One demotion in a
    connected component of such users therefore demotes the whole component.
    """
    state = materialize(users.rows())
    links = join_edge_endpoints(graph.edges, state.filter("spare <= 0"), "old").filter(
        "follower_old = followee_old"
    )
    components = materialize(connected_components(links).drop("n_members"))
    demoted_components = (
        components.join(state.filter("spare < 0"), "user_id")
        .select("component")
        .distinct()
    )
    return skew_join(components, demoted_components, "component").select("user_id")


def core_numbers(follows: DataFrame) -> DataFrame:
    """Return each non-isolated user's degree (``neighbours``), ``core_number`` and that k-core's ``core_size``.

    Edge direction and self-follows are ignored. Each user's upper bound starts at their degree, and all
    bounds are lowered in parallel until they converge (Montresor, De Pellegrini and Miorandi, 2013). This
    takes far fewer passes than peeling one core at a time. Iteration stops only when a full pass over all
    users and edges lowers no bound.
    """
    with Graph(
        to_bidirectional_edges(undirected_edges(follows, self_follows=False))
    ) as graph:
        users = graph.blocks.pack(
            graph.users.selectExpr("user_id", "followees", "followees AS bound")
        )
        columns = "old bigint, bound bigint, spare bigint"
        n_frontier_edges = F.expr("sum(int(spare < 0) * followees)")
        step, next_peel_step, peel_interval = 0, FIRST_PEELING, STEPS_PER_PEELING
        while True:
            users, metrics = graph.blocks.step(
                users,
                _count_neighbour_bounds,
                _update_block_bounds,
                columns,
                n_links=n_frontier_edges,
            )
            if not metrics["n_links"]:
                break
            step += 1
            n_regular_steps = min(next_peel_step - step, -step % STEPS_PER_SHORTCUT) - 1
            if n_regular_steps < 0:
                demotions = (
                    _find_level_demotions
                    if step % STEPS_PER_SHORTCUT
                    else _find_chain_demotions
                )(graph, users)
                demotions, metrics = save_with_metrics(
                    materialize, demotions, n_users=F.count("*")
                )
                if metrics["n_users"]:
                    state = users.rows().join(
                        demotions.withColumn("fall", F.lit(1)), "user_id", "left"
                    )
                    bound_expr = "least(bound, old - fall) AS bound"
                    users = graph.blocks.pack(
                        state.selectExpr("user_id", "followees", bound_expr)
                    )
                if step == next_peel_step:
                    peel_interval = (
                        STEPS_PER_PEELING if metrics["n_users"] else 2 * peel_interval
                    )
                    next_peel_step += peel_interval
            elif (
                n_regular_steps >= FRONTIER_STEPS
                and metrics["n_links"] <= FRONTIER_SHARE * graph.n_edges
            ):
                users = graph.blocks.pack(
                    _propagate_frontier(graph, users.rows(), n_regular_steps)
                )
                step += n_regular_steps
    bounds = materialize(
        users.rows().selectExpr("user_id", "followees AS degree", "bound AS level")
    )
    # The unpartitioned window is safe: E edges allow fewer than sqrt(2E) distinct core numbers.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("level")))
    sizes = (
        bounds.groupBy("level")
        .count()
        .select("level", cumulative_count.alias("core_size"))
    )
    return skew_join(bounds, sizes, "level").selectExpr(
        "user_id", "degree AS neighbours", "level AS core_number", "core_size"
    )
