"""A graph whose edges are partitioned and cached once for repeated joins in iterative algorithms."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.operators.graph.blocks import EdgeBlocks
from kithspark.operators.graph.degrees import vertices
from kithspark.operators.graph.edges import EDGE_KEY
from kithspark.plans.parallel import blocks_for, estimate_partition_count
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import skew_join

# Users with more neighbours than this have their adjacency list split into hash buckets, which
# spreads it across partitions.
NEIGHBOURS_PER_LIST = 10_000
# Number of packed edges equivalent in size to one narrow row. Used only for task sizing.
PACKED_EDGES_PER_ROW = 3

_LIST_OF_ARC = "pmod(xxhash64(neighbour), nvl(n_lists, 1))"


class _AdjacencyLists:
    """Cached adjacency lists for one edge direction, partitioned and sorted by sender."""

    def __init__(self, edges: DataFrame, hubs: DataFrame | None, num_partitions: int):
        self._hubs = hubs
        self._key = ["user_id"] if hubs is None else ["user_id", "_list"]
        self.rows = (
            self._with_list(edges, _LIST_OF_ARC)
            .repartition(num_partitions, *self._key)
            .groupBy(*self._key)
            .agg(F.collect_list("neighbour").alias("_neighbours"))
            .sortWithinPartitions(*self._key)
            .persist()
        )
        # Populate the cache eagerly: Spark only relies on its partitioning once it is materialized.
        self.rows.write.format("noop").mode("append").save()

    def _with_list(self, df: DataFrame, bucket_expr: str) -> DataFrame:
        if self._hubs is None:
            return df
        return skew_join(df, self._hubs, "user_id", "left").selectExpr(
            *df.columns, f"{bucket_expr} AS _list"
        )

    def send(self, messages: DataFrame) -> DataFrame:
        senders = self._with_list(
            messages, "explode(sequence(0L, nvl(n_lists, 1) - 1))"
        )
        receiver_expr = "explode(_neighbours) AS user_id"
        columns = [
            receiver_expr if name == "user_id" else name for name in messages.columns
        ]
        return self.rows.join(senders.hint("merge"), self._key).selectExpr(*columns)


class Graph:
    """Distinct ``follower``, ``followee`` edges, cached as partitioned and sorted adjacency lists.

    Each iteration shuffles only the messages, never the edges. The cached lists are recomputed
    from shared storage if an executor is lost. Use the graph as a context manager to release
    the cache.

    Attributes:
        edges: the materialized edges.
        users: ``user_id``, ``followers`` and ``followees`` for every vertex.
        n_edges, n_users: the edge and vertex counts.
        fingerprint: an order-independent identifier of the edge set.
        best_connected: the user with the most two-hop paths through them.
    """

    def __init__(self, edges: DataFrame):
        self.edges, metrics = save_with_metrics(
            materialize,
            edges.select(*EDGE_KEY),
            n_edges=F.count("*"),
            digest=F.bit_xor(F.xxhash64(*EDGE_KEY)),
        )
        self.n_edges = metrics["n_edges"]
        self.fingerprint = f"{self.n_edges}x{(metrics['digest'] or 0) % 2**64:016x}"
        self.users, self._totals = save_with_metrics(
            materialize,
            vertices(self.edges),
            n_users=F.count("*"),
            followers=F.max("followers"),
            followees=F.max("followees"),
            best_connected=F.expr("max_by(user_id, double(followers) * followees)"),
        )
        self.n_users = self._totals["n_users"]
        self.best_connected = self._totals["best_connected"]
        self._lists: dict[bool, _AdjacencyLists] = {}
        self._blocks: EdgeBlocks | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for layout in filter(None, [*self._lists.values(), self._blocks]):
            layout.rows.unpersist()

    def send(self, messages: DataFrame, backwards: bool = False) -> DataFrame:
        """Send each row to the followees of its ``user_id``, or to the followers if ``backwards`` is set.

        The result has the same columns, with ``user_id`` replaced by the receiver.
        """
        self.lay_out(backwards)
        return self._lists[backwards].send(messages)

    def lay_out(self, backwards: bool = False) -> None:
        """Eagerly build one direction's adjacency lists so they outlive a scratch scope that uses them."""
        if backwards not in self._lists:
            edges = self.edges.select(
                *(reversed(EDGE_KEY) if backwards else EDGE_KEY)
            ).toDF("user_id", "neighbour")
            hubs = self._hubs("followers" if backwards else "followees")
            num_partitions = estimate_partition_count(
                self.edges.sparkSession, self.n_edges
            )
            self._lists[backwards] = _AdjacencyLists(edges, hubs, num_partitions)

    @property
    def blocks(self) -> EdgeBlocks:
        """The edges packed into blocks. Much cheaper than :meth:`send` when most users send messages."""
        if self._blocks is None:
            edges = self.edges.toDF("user_id", "neighbour")
            hubs = self._hubs("followees")
            if hubs is not None:
                edges = skew_join(edges, hubs, "user_id", "left")
            edges = edges.withColumn(
                "_list", F.expr("0" if hubs is None else _LIST_OF_ARC)
            )
            n_blocks = blocks_for(
                edges.sparkSession, self.n_edges // PACKED_EDGES_PER_ROW
            )
            self._blocks = EdgeBlocks(edges, n_blocks, NEIGHBOURS_PER_LIST)
        return self._blocks

    def _hubs(self, degree_col: str) -> DataFrame | None:
        """Return users whose lists must be split, materialized so Spark can decide whether to broadcast them."""
        if (self._totals[degree_col] or 0) <= NEIGHBOURS_PER_LIST:
            return None
        list_counts = self.users.selectExpr(
            "user_id", f"ceil({degree_col} / {NEIGHBOURS_PER_LIST}) AS n_lists"
        )
        return materialize(list_counts.filter("n_lists > 1").hint("rebalance"))
