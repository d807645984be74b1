"""PageRank queries over the crawled edge list and the site's follow graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark.functions.values import timestamp_ntz_literal
from kithspark.jobs import ranks as jobs
from kithspark.operators.graph import pagerank
from kithspark.operators.graph.edges import distinct_edges
from kithspark.operators.graph.messages import Graph
from kithspark.operators.site.accounts import profiles
from kithspark.plans.scratch import new_scratch_path
from kithspark.queries import inputs
from kithspark.queries.inputs import CUTOFF, EDGES_SQL, PROFILES_SQL, TEXT_EDGES_SQL
from kithspark.sources.lines import extract_text_edges
from kithspark.sources.tables import load


def pagerank_sql(
    name: str,
    edges_table: str,
    iterations: int = 10,
    first: str = "1",
    teleport: str = "1",
) -> str:
    """Return PageRank CTEs ``<name>0`` to ``<name><iterations>``, with each iteration's dangling mass (``pool``).

    ``first`` (initial rank) and ``teleport`` (teleport weight) are SQL expressions over ``u.user_id``.
    """
    ctes = [f"""
    {name}0 AS MATERIALIZED (
        SELECT user_id, (SELECT count(*) FROM {edges_table} WHERE follower = u.user_id) AS followees,
               ({teleport})::DOUBLE AS teleport, ({first})::DOUBLE AS user_rank
        FROM (SELECT follower AS user_id FROM {edges_table} UNION SELECT followee FROM {edges_table}) u
    )"""]
    ctes += [f"""
    {name}{step + 1} AS MATERIALIZED (
        SELECT user_id, followees, teleport, pool,
               0.15 * teleport + 0.85 * (pool / n * teleport + coalesce(received, 0)) AS user_rank
        FROM (SELECT user_id, followees, teleport FROM {name}{step})
        CROSS JOIN (SELECT count(*) AS n, sum(if(followees = 0, user_rank, 0)) AS pool FROM {name}{step})
        LEFT JOIN (
            SELECT followee AS user_id, sum(user_rank / followees) AS received
            FROM {edges_table} JOIN {name}{step} r ON follower = r.user_id GROUP BY followee
        ) USING (user_id)
    )""" for step in range(iterations)]
    return ",".join(ctes)


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations over the raw edge files and write every user's rank."""
    edges_path = inputs.export_text_files(spark, data_dir, "edge_lines")
    return jobs.rank_users(spark, edges_path, new_scratch_path(spark, "ranks"))


PAGERANK_JOB_SQL = f"""
    WITH {TEXT_EDGES_SQL}, {pagerank_sql("ranks", "edges")} SELECT user_id, user_rank FROM ranks10"""


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dangling mass and rank deltas per PageRank iteration, to check convergence after ten."""
    with Graph(
        distinct_edges(extract_text_edges(load(spark, data_dir, "edge_lines")))
    ) as graph:
        return pagerank.trace_convergence(graph)


PAGERANK_ROUND_TRACE_SQL = f"WITH {TEXT_EDGES_SQL}, {pagerank_sql('ranks', 'edges')}" + " UNION ALL ".join(
    f"""
    SELECT {step}::BIGINT AS round_no, b.pool, sum(b.user_rank) AS total_rank,
           sum(abs(b.user_rank - a.user_rank)) AS total_change,
           max(abs(b.user_rank - a.user_rank)) AS max_change
    FROM ranks{step - 1} a JOIN ranks{step} b USING (user_id) GROUP BY b.pool"""
    for step in range(1, 11)
)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until every user's rank is within 0.1% of its converged value."""
    return jobs.rank_until_converged(
        load(spark, data_dir, "follow_edges"), new_scratch_path(spark, "ranks")
    )


def pagerank_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store ranks for the follows that arrived before ``cutoff``, then warm-start a refresh on all follows."""
    follows = load(spark, data_dir, "follow_edges")
    ranks_dir = new_scratch_path(spark, "ranks")
    jobs.store_ranks(
        follows.filter(F.col("arrived_at") < timestamp_ntz_literal(cutoff)), ranks_dir
    )
    return jobs.refresh_ranks(follows, ranks_dir)


_STORED_RANK_SQL = (
    "coalesce((SELECT user_rank FROM earlier10 WHERE user_id = u.user_id), 1)"
)
PAGERANK_REFRESH_SQL = f"""
    WITH {EDGES_SQL},
    old_edges AS (SELECT DISTINCT follower, followee FROM follows WHERE arrived_at < '{CUTOFF}'),
    {pagerank_sql("earlier", "old_edges")},
    {pagerank_sql("later", "edges", 3, _STORED_RANK_SQL)}
    SELECT user_id, a.user_rank AS old_rank, b.user_rank AS new_rank
    FROM later3 b LEFT JOIN earlier10 a USING (user_id)"""


def seeded_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank seeded with the 100 most followed users."""
    with Graph(distinct_edges(load(spark, data_dir, "follow_edges"))) as graph:
        return pagerank.personalized_pagerank(graph)


_SEED_WEIGHT_SQL = "coalesce((SELECT weight FROM seeds WHERE user_id = u.user_id), 0)"
SEEDED_PAGERANK_SQL = f"""
    WITH {EDGES_SQL},
    seeds AS (
        SELECT user_id, (SELECT count(*) FROM users) / count(*) OVER () AS weight
        FROM (FROM users ORDER BY followers DESC, user_id LIMIT 100)
    ),
    {pagerank_sql("ranks", "edges", 10, _SEED_WEIGHT_SQL, _SEED_WEIGHT_SQL)}
    SELECT user_id, teleport > 0 AS is_seed, user_rank FROM ranks10"""


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by PageRank with their profiles and follower counts."""
    with Graph(distinct_edges(load(spark, data_dir, "follow_edges"))) as graph:
        ranks = pagerank.pagerank(graph)
    return pagerank.build_leaderboard(
        graph, ranks, profiles(load(spark, data_dir, "accounts"))
    )


TOP_INFLUENCERS_SQL = f"""
    WITH {EDGES_SQL}, {PROFILES_SQL}, {pagerank_sql("ranks", "edges")}
    SELECT row_number() OVER (ORDER BY round(user_rank, 6) DESC, user_id) AS pos, user_id, user_rank,
           followers, rank() OVER (ORDER BY followers DESC) AS follower_pos, name, profile
    FROM ranks10 JOIN users USING (user_id) LEFT JOIN profiles USING (user_id)
    QUALIFY pos <= 100"""
