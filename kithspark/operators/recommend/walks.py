"""Recommend the accounts most often visited by short random walks from each user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.graph.degrees import out_degrees
from kithspark.operators.recommend.offers import (
    DEFAULT_TOP_K,
    top_new_candidates,
    followed,
)
from kithspark.plans import skew
from kithspark.plans.parallel import get_shuffle_partitions, estimate_task_count
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.skew import hot_key_sizes, find_hot_keys, skew_join

N_WALKERS = 200
# Used only for task sizing: this many visits in an array take about as much space as one narrow row.
VISITS_PER_ROW = 32


def _extend_walks(
    out_edges: DataFrame, samples: DataFrame | None, n_walkers: int, step: int
) -> DataFrame:
    """Extend the walks by one step, sampling ``visits`` for each outgoing edge from the followee's sample.

    A walk from a user is one step to a followee plus a walk from that followee. Each edge therefore
    sends its ``share`` of the walkers to the followee and draws the same fraction of the followee's
    sample. This uses systematic sampling with a hashed offset, which is unbiased and, on a sorted
    sample, off by at most one for any candidate.
    """
    df = out_edges
    visits = F.expr(f"array_repeat(via, int(ceil({n_walkers} * share - start)))")
    if samples is not None:
        df = out_edges.hint("shuffle_hash").join(
            samples.toDF("via", "copy", "onward"), ["via", "copy"], "left"
        )
        slots_sql = "array_repeat(0, int(ceil(array_size(onward) * share - start)))"
        sample_sql = f"transform({slots_sql}, (_, turn) -> get(onward, int((turn + start) / share)))"
        visits = F.concat(visits, F.expr(f"nvl({sample_sql}, array())"))
    df = df.withColumn(
        "start", F.pmod(F.xxhash64("user_id", "via", F.lit(step)), F.lit(2**52)) / 2**52
    )
    # Most edges of a high out-degree user sample nothing, so dropping empty arrays bounds the rows per user.
    return df.select("user_id", F.explode(F.array(visits)).alias("visits")).filter(
        "size(visits) > 0"
    )


def _merge_visits(edge_visits: DataFrame, n_partitions: int, *key: str) -> DataFrame:
    grouped = edge_visits.repartition(n_partitions, *key).groupBy(*key)
    return grouped.agg(
        F.sort_array(F.flatten(F.collect_list("visits"))).alias("visits")
    )


def _add_replica_index(
    df: DataFrame, user_col: str, hot_keys: DataFrame | None, index_sql: str
) -> DataFrame:
    """Add ``copy``, the index of the user's sample replica. ``index_sql`` may reference ``n_copies``."""
    if hot_keys is None:
        with_counts = df.withColumn("n_copies", F.lit(1))
    else:
        with_counts = df.join(
            F.broadcast(hot_keys.toDF(user_col, "n_rows")), user_col, "left"
        )
        with_counts = with_counts.withColumn(
            "n_copies", F.expr(f"nvl(ceil(n_rows / {skew.HOT_ROWS}), 1)")
        )
    return with_counts.selectExpr(*df.columns, f"{index_sql} AS copy")


def sample_visits(
    edges: DataFrame, n_steps: int, decay: float = 1.0, n_walkers: int = N_WALKERS
) -> DataFrame:
    """Return a sorted ``visits`` array per ``user_id``, covering every step of their walks but the first.

    A walker continues with probability ``decay`` at each step. Array length depends on the number of
    walkers rather than on degree, so the cost is linear. Sampling is hash-based and deterministic.

    Each sample is aggregated in the partition that holds its user's incoming edges and is never shuffled.
    The incoming edges of a hot user are salted across several partitions, each with a replica of the sample.
    """
    follow_pairs = followed(edges).toDF("user_id", "via")
    spark = edges.sparkSession
    hot_keys = hot_key_sizes(follow_pairs, "via")
    out_edges = skew_join(follow_pairs, out_degrees(edges), "user_id")
    out_edges = _add_replica_index(
        out_edges, "via", hot_keys, "pmod(xxhash64(user_id), n_copies)"
    )
    estimated_rows = F.sum(
        1 + n_steps * n_walkers / VISITS_PER_ROW / F.col("followees")
    )
    out_edges, metrics = save_with_metrics(
        materialize, out_edges, n_rows=estimated_rows
    )
    n_partitions = max(
        estimate_task_count(spark, int(metrics["n_rows"] or 0)),
        get_shuffle_partitions(spark),
    )
    transition_prob = decay / F.col("followees")
    by_followee = out_edges.repartition(n_partitions, "via", "copy").withColumn(
        "share", transition_prob
    )
    # Walks are built backward. The step added last only reaches existing followees, so it records no visits.
    edge_visits = _extend_walks(by_followee, None, n_walkers if n_steps > 1 else 0, 1)
    for step in range(2, n_steps + 1):
        edge_visits = _add_replica_index(
            edge_visits, "user_id", hot_keys, "explode(sequence(0L, n_copies - 1))"
        )
        samples = _merge_visits(edge_visits, n_partitions, "user_id", "copy")
        edge_visits = _extend_walks(
            by_followee, samples, n_walkers if step < n_steps else 0, step
        )
    return _merge_visits(edge_visits, n_partitions, "user_id")


def _count_visits(samples: DataFrame) -> DataFrame:
    """Count the visits (``n``) per candidate from the run lengths in the sorted samples.

    Candidates with a single visit tie and are ranked by id, so only those among the ``depth`` smallest
    ids can qualify. Only each user's top ``depth`` candidates are kept for the next shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("n"), "candidate")
    )
    return (
        samples.withColumn(
            "last_single", F.expr("array_max(slice(array_distinct(visits), 1, depth))")
        )
        .selectExpr("*", "posexplode(visits) AS (index, candidate)")
        .filter("NOT candidate <=> get(visits, index + 1)")
        .filter("candidate <=> get(visits, index - 1) OR candidate <= last_single")
        .selectExpr(
            "user_id",
            "depth",
            "candidate",
            "index + 2 - array_position(visits, candidate) AS n",
        )
        .withColumn("place", rank)
        .filter("place <= depth")
    )


def recommend_by_random_walk(
    edges: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    n_steps: int = 4,
    decay: float = 0.85,
    n_walkers: int = N_WALKERS,
) -> DataFrame:
    """Return each user's top-k new candidates by ``score``. ``edges`` must be deduplicated and materialized.

    The score estimates the sum, over steps i, of ``decay ** i`` times the probability that a walk
    visits the candidate at step i.
    """
    known_pairs = followed(edges)
    depth_sql = f"int(least(followees + {top_k} + 1, {n_steps * n_walkers})) AS depth"
    user_limits = out_degrees(edges).selectExpr("user_id", depth_sql)
    visit_counts = _count_visits(
        sample_visits(edges, n_steps, decay, n_walkers).join(user_limits, "user_id")
    )
    scores = visit_counts.select(
        "user_id", "candidate", (F.col("n") / n_walkers).alias("score")
    )
    return top_new_candidates(
        scores, known_pairs, "score", top_k, find_hot_keys(known_pairs, "user_id")
    )
