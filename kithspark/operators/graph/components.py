"""Weakly and strongly connected components, rank sinks and community detection. Ids must be integers."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import vertices
from kithspark.operators.graph.edges import (
    EDGE_KEY,
    to_bidirectional_edges,
    distinct_edges,
    mutual_edges,
    undirected_edges,
)
from kithspark.operators.graph.frontier import ChangeLog
from kithspark.operators.graph.messages import Graph
from kithspark.plans.scratch import checkpoint, materialize, save_with_metrics
from kithspark.plans.skew import skew_join

# An undirected graph is contracted if its labels have not converged after this many steps.
STEPS_PER_CONTRACTION = 6
# A directed graph cannot be contracted, so it switches to pointer doubling after this many steps. That
# costs an extra join per step but traverses a directed chain in a logarithmic number of steps.
PLAIN_STEPS = 12
LEAST_TICKET = -(2**63)

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def _initial_label(graph: Graph) -> Column:
    """Return a unique pseudorandom label per user, with the minimum assigned to the best-connected user.

    Labels cannot collide: ``xxhash64`` and XOR with a constant are both bijections on 64-bit integers.
    """
    xor_mask = F.xxhash64(F.lit(graph.best_connected).cast("long")).bitwiseXOR(
        F.lit(LEAST_TICKET)
    )
    return F.xxhash64(F.col("user_id").cast("long")).bitwiseXOR(xor_mask)


def _send_updated_labels(
    graph: Graph, held: DataFrame, directions: dict[str, bool]
) -> DataFrame:
    return _union_all(
        graph.send(held.filter(f"{name}_is_new").select("user_id", name), backwards)
        for name, backwards in directions.items()
    )


def _min_label_aggs(names: list[str]) -> list[Column]:
    return [F.min(name).alias(name) for name in names]


def _label_changed_aggs(directions: dict[str, bool]) -> list[Column]:
    return [
        F.expr(f"min({name}) < min(if(own, {name}, NULL)) AS {name}_is_new")
        for name in directions
    ]


def _propagate_min_labels(
    graph: Graph, max_steps: int, **directions: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each user the minimum label that reaches them within ``max_steps``.

    ``directions`` maps each label column to whether it propagates against the edge direction. Only changed
    labels are sent and written. Returns the labels and the last step's changes, or None if converged.
    """
    state_cols = [*directions, "followers", "followees"]
    log = ChangeLog(
        lambda rows: rows.groupBy("user_id").agg(*_min_label_aggs(state_cols))
    )
    n_messages = {
        name: F.expr(
            f"sum(if({name}_is_new, {'followers' if backwards else 'followees'}, 0))"
        )
        for name, backwards in directions.items()
    }
    initial = graph.users.withColumns(dict.fromkeys(directions, _initial_label(graph)))
    initial = initial.withColumns(
        {f"{name}_is_new": F.lit(True) for name in directions}
    )
    changed, metrics = log.add(initial, **n_messages)
    for _ in range(max_steps):
        if not (
            active := {
                name: backwards
                for name, backwards in directions.items()
                if metrics[name]
            }
        ):
            break
        messages = _send_updated_labels(graph, changed, active)
        labels = log.about(messages, sum(metrics[name] for name in active)).withColumn(
            "own", F.lit(True)
        )
        min_labels = (
            _union_all([labels, messages])
            .groupBy("user_id")
            .agg(*_min_label_aggs(state_cols), *_label_changed_aggs(directions))
        )
        changed, metrics = log.add(
            min_labels.filter(" OR ".join(f"{name}_is_new" for name in active)),
            **n_messages,
        )
    is_active = any(metrics[name] for name in directions)
    return log.current().select("user_id", *directions), changed if is_active else None


def _converge_labels(graph: Graph, **directions: bool) -> DataFrame:
    """Propagate labels to convergence, switching to pointer doubling after ``PLAIN_STEPS``.

    Users who already have the global minimum label by then (usually most) are final and skip that phase.
    """
    labels, changed = _propagate_min_labels(graph, PLAIN_STEPS, **directions)
    labels = materialize(labels)
    if changed is None:
        return labels
    is_final = F.greatest(*directions, F.lit(LEAST_TICKET)) == LEAST_TICKET
    flags = changed.select(
        "user_id",
        *(f"{name}_is_new" for name in directions),
        F.lit(True).alias("sends"),
    )
    labels = labels.join(flags, "user_id", "left")
    is_done = is_final & F.col("sends").isNull()
    done = labels.filter(is_done).select("user_id", *directions)
    labels = materialize(labels.filter(~is_done))
    edges = join_edge_endpoints(
        graph.edges.filter("follower != followee"), labels, "user_id"
    )
    source_cols = [f"{name}_source" for name in directions]
    for source_col, backwards in zip(source_cols, directions.values()):
        # A user's source is a pointer to an upstream user whose labels propagate to them.
        sender, receiver = reversed(EDGE_KEY) if backwards else EDGE_KEY
        pointers = edges.groupBy(F.col(receiver).alias("user_id")).agg(
            F.min(sender).alias(source_col)
        )
        labels = labels.join(pointers, "user_id", "left").withColumn(
            source_col, F.coalesce(source_col, "user_id")
        )
    labels, active = materialize(labels), directions
    while active:
        candidates = [
            labels.select("user_id", *directions, F.lit(True).alias("own")),
            _send_updated_labels(graph, labels, active),
        ]
        for name, source_col in zip(directions, source_cols):
            # Pointer doubling: take the source's label and its source, which is twice as far away.
            upstream = labels.selectExpr("user_id AS via", name, source_col)
            jumped = skew_join(
                labels.selectExpr("user_id", f"{source_col} AS via"), upstream, "via"
            )
            candidates.append(jumped.drop("via"))
        min_labels = (
            _union_all(candidates)
            .groupBy("user_id")
            .agg(
                *_min_label_aggs([*directions, *source_cols]),
                *_label_changed_aggs(directions),
            )
        )
        change_counts = {name: F.count_if(f"{name}_is_new") for name in directions}
        labels, metrics = save_with_metrics(
            materialize, min_labels.dropna(subset=source_cols), **change_counts
        )
        active = {
            name: backwards for name, backwards in directions.items() if metrics[name]
        }
    return done.union(labels.select(*done.columns))


def join_edge_endpoints(edges: DataFrame, users: DataFrame, column: str) -> DataFrame:
    """Join a user column onto both edge endpoints as ``follower_<column>`` and ``followee_<column>``."""
    for endpoint in EDGE_KEY:
        edges = skew_join(
            edges,
            users.selectExpr(
                f"user_id AS {endpoint}", f"{column} AS {endpoint}_{column}"
            ),
            endpoint,
        )
    return edges


def _relabel_by_min_id(members: DataFrame) -> DataFrame:
    """Replace each ``ticket`` label with its minimum user id as ``component``, and add ``n_members``."""
    components = members.groupBy("ticket").agg(
        F.min("user_id").alias("component"), F.count("*").alias("n_members")
    )
    return skew_join(members, components, "ticket").select(
        "user_id", "component", "n_members"
    )


def _undirected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a bidirectional edge set.

    Users who share a label are connected even before convergence, so each such group is
    contracted to a single vertex with the label as its id. Every level of recursion shortens
    a chain severalfold.
    """
    with Graph(edges) as graph:
        labels, changed = _propagate_min_labels(
            graph, STEPS_PER_CONTRACTION, ticket=False
        )
    if changed is not None:
        labels = materialize(labels)
        contracted = join_edge_endpoints(graph.edges, labels, "ticket").select(
            "follower_ticket", "followee_ticket"
        )
        components = _undirected_components(
            distinct_edges(contracted.toDF(*EDGE_KEY), self_follows=False)
        )
        merged = skew_join(
            labels, components.withColumnRenamed("user_id", "ticket"), "ticket", "left"
        )
        labels = materialize(
            merged.selectExpr("user_id", "nvl(component, ticket) AS ticket")
        )
    return _relabel_by_min_id(labels)


def connected_components(follows: DataFrame) -> DataFrame:
    """Return each user's weakly connected ``component`` (its minimum user id) and its ``n_members``."""
    return _undirected_components(to_bidirectional_edges(undirected_edges(follows)))


def _forward_backward_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of every user on a cycle; other users may be omitted.

    Users whose forward and backward minimum labels match form the component of that label's original
    user. The rest can share a component only if they agree on both labels, so all other edges are
    dropped and the remaining subgraphs are searched again in parallel. Users with no followers or no
    followees cannot be on a cycle and are trimmed before each search.
    """
    components = edges.selectExpr("follower AS user_id", "follower AS component").limit(
        0
    )
    unassigned = vertices(edges).withColumn("tickets", F.lit(0))
    while True:
        candidates = unassigned.filter("followers > 0 AND followees > 0")
        graph = Graph(
            join_edge_endpoints(edges, candidates, "tickets").filter(
                "follower_tickets = followee_tickets"
            )
        )
        if not graph.n_edges:
            return components
        with graph:
            labels = _converge_labels(graph, ticket=False, downstream=True)
        components = components.union(
            _relabel_by_min_id(labels.filter("ticket = downstream")).drop("n_members")
        )
        unassigned = labels.filter("ticket != downstream").join(graph.users, "user_id")
        unassigned = unassigned.withColumn("tickets", F.struct("ticket", "downstream"))
        edges = graph.edges


def strongly_connected_components(follows: DataFrame) -> DataFrame:
    """Return each user's strongly connected component; ``is_trap`` marks rank sinks, which rank cannot leave.

    Users connected by mutual follows always share a component, and these groups are found in a logarithmic
    number of steps. Each is then contracted to a single vertex for the slower directed search.
    """
    edges = materialize(distinct_edges(follows))
    mutual_components = _undirected_components(
        to_bidirectional_edges(mutual_edges(edges))
    )
    users = vertices(edges).join(mutual_components, "user_id", "left")
    users = materialize(
        users.selectExpr("user_id", "nvl(component, user_id) AS island")
    )
    contracted = join_edge_endpoints(edges, users, "island").select(
        "follower_island", "followee_island"
    )
    components = _forward_backward_components(
        materialize(distinct_edges(contracted.toDF(*EDGE_KEY), self_follows=False))
    )
    members = skew_join(users, components.toDF("island", "component"), "island", "left")
    members = materialize(
        members.selectExpr("user_id", "nvl(component, island) AS ticket")
    )
    members = materialize(_relabel_by_min_id(members))
    sink_flags = (
        join_edge_endpoints(edges, members, "component")
        .groupBy(F.col("follower_component").alias("component"))
        .agg(F.expr("bool_and(follower_component = followee_component) AS is_trap"))
    )
    return skew_join(members, sink_flags, "component", "left").fillna(
        {"is_trap": False}
    )


def detect_communities(follows: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each user's community (``circle``) and its ``n_members``, by label propagation on mutual follows.

    Labels start as user ids and update synchronously: each user takes the most frequent label among
    themselves and their mutual follows, with ties broken by the smallest label.
    """
    with Graph(to_bidirectional_edges(mutual_edges(follows))) as graph:
        labels = graph.users.selectExpr("user_id", "user_id AS circle")
        for _ in range(iterations):
            votes = (
                graph.send(labels).union(labels).groupBy("user_id", "circle").count()
            )
            top_label = F.expr("min(struct(-count, circle)).circle AS circle")
            labels = checkpoint(votes.groupBy("user_id").agg(top_label))
    return skew_join(
        labels, labels.groupBy("circle").agg(F.count("*").alias("n_members")), "circle"
    )
