"""PageRank jobs that resume from a checkpoint or warm-start from previously stored ranks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.jobs.edge_lists import read_valid_edges
from kithspark.operators.graph import pagerank
from kithspark.operators.graph.edges import distinct_edges
from kithspark.operators.graph.messages import Graph
from kithspark.operators.graph.pagerank import (
    DAMPING,
    ITERATIONS,
    TOLERANCE,
    PageRankState,
)
from kithspark.sinks.table import Table
from kithspark.sinks.text import require_empty_output_dir, write_tsv
from kithspark.sources.lines import read_tsv

CHECKPOINT_INTERVAL = 4
REFRESH_ITERATIONS = 3


class RankCheckpoint:
    """Periodic checkpoint of PageRank state. Checkpoints for a different graph or settings are ignored."""

    def __init__(self, graph: Graph, folder: str, *settings: float):
        id_type = graph.users.schema["user_id"].dataType.simpleString()
        schema = f"user_id {id_type}, followees bigint, is_seed boolean, user_rank double, gain double"
        self._graph = graph
        self._table = Table(graph.users.sparkSession, f"{folder}/_progress", schema)
        self._run = Table.label_for(graph.fingerprint, *settings)

    def resume(self) -> PageRankState:
        """Return this run's latest checkpointed state, or the initial state if there is none."""
        run_id, _, iteration = (self._table.last_label() or "").partition("_")
        if run_id != self._run:
            return pagerank.start(self._graph)
        return pagerank.start(self._graph, self._table.read(), int(iteration))

    def save(self, state: DataFrame, iteration: int) -> DataFrame:
        """Checkpoint the state for :meth:`resume` every ``CHECKPOINT_INTERVAL`` iterations."""
        if iteration % CHECKPOINT_INTERVAL:
            return state
        return self._table.replace(state, f"{self._run}_{iteration}")


def rank_users(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on a raw edge list and write the user IDs and ranks as TSV."""
    require_empty_output_dir(spark, output_folder)
    with Graph(
        distinct_edges(read_valid_edges(spark, input_folder, output_folder, strict))
    ) as graph:
        checkpoint = RankCheckpoint(graph, output_folder, iterations, damping)
        ranks = pagerank.pagerank(
            graph, iterations, damping, checkpoint.resume(), checkpoint.save
        )
    write_tsv(ranks, output_folder)
    return read_tsv(spark, output_folder, "user_id string, user_rank double")


def rank_until_converged(
    follows: DataFrame,
    checkpoint_folder: str,
    tolerance: float = TOLERANCE,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank until convergence, checkpointing to ``checkpoint_folder``."""
    with Graph(distinct_edges(follows)) as graph:
        checkpoint = RankCheckpoint(graph, checkpoint_folder, damping)
        return pagerank.pagerank_until_converged(
            graph, tolerance, damping, checkpoint.resume(), checkpoint.save
        )


def rank_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of each user's current ``new_rank`` and pre-refresh ``old_rank``."""
    return Table(
        spark, folder, "user_id bigint, old_rank double, new_rank double", key="user_id"
    )


def store_ranks(
    follows: DataFrame, table_folder: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute ranks from scratch and overwrite the rank table."""
    with Graph(distinct_edges(follows)) as graph:
        ranks = pagerank.pagerank(graph, iterations).toDF("user_id", "new_rank")
    table = rank_table(follows.sparkSession, table_folder)
    return table.replace(ranks.withColumn("old_rank", F.lit(None).cast("double")))


def refresh_ranks(
    follows: DataFrame, table_folder: str, iterations: int = REFRESH_ITERATIONS
) -> DataFrame:
    """Warm-start PageRank from the stored ranks, iterate over the full graph, and upsert the result.

    The update is skipped if the edges are unchanged since the last refresh.
    """
    table = rank_table(follows.sparkSession, table_folder)
    with Graph(distinct_edges(follows)) as graph:
        if table.last_label() != graph.fingerprint:
            stored_ranks = table.read().select("user_id", "new_rank")
            initial_state = pagerank.start(
                graph, stored_ranks.toDF("user_id", "user_rank")
            )
            ranks = pagerank.pagerank(graph, iterations, ranking=initial_state).toDF(
                "user_id", "new_rank"
            )
            table.upsert(
                ranks.join(stored_ranks.toDF("user_id", "old_rank"), "user_id", "left"),
                graph.fingerprint,
            )
    return table.read()
