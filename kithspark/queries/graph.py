"""Structural queries on the follow graph: degrees, components, communities and distances."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs.edge_lists import count_followers
from kithspark.operators.graph import (
    components,
    cores,
    coverage,
    degrees,
    reach,
    sharding,
    triangles,
)
from kithspark.operators.graph.edges import distinct_edges
from kithspark.plans.scratch import new_scratch_path
from kithspark.queries import inputs
from kithspark.queries.inputs import EDGES_SQL, TEXT_EDGES_SQL
from kithspark.sinks.table import save_table
from kithspark.sources.lines import parse_edge_lines, extract_text_edges
from kithspark.sources.tables import load

_FRIENDS_SQL = """
    friends AS (
        SELECT follower AS user_id, followee AS friend FROM links
        INTERSECT SELECT followee, follower FROM links
    )"""


def follower_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw edge lines per followee, including duplicates, and write the counts."""
    edge_files = inputs.export_text_files(spark, data_dir, "edge_lines")
    return count_followers(
        spark, edge_files, new_scratch_path(spark, "follower_counts")
    )


FOLLOWER_COUNT_JOB_SQL = f"""
    WITH {TEXT_EDGES_SQL} SELECT followee AS user_id, count(*) AS followers FROM good_lines GROUP BY ALL"""


def distinct_follower_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw edge lines per followee and write the counts."""
    edge_files = inputs.export_text_files(spark, data_dir, "edge_lines")
    return count_followers(
        spark, edge_files, new_scratch_path(spark, "follower_counts"), distinct=True
    )


DISTINCT_FOLLOWER_COUNT_JOB_SQL = f"""
    WITH {TEXT_EDGES_SQL}
    SELECT followee AS user_id, count(DISTINCT line) AS followers FROM good_lines GROUP BY ALL"""


def approx_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct follower counts from the raw edge lines without deduplicating them first."""
    return reach.estimate_followers(
        extract_text_edges(load(spark, data_dir, "edge_lines"))
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw edge list: counts of lines, edges, users, and users without followees or followers."""
    return degrees.summarize_edge_list(
        parse_edge_lines(load(spark, data_dir, "edge_lines"))
    )


GRAPH_SUMMARY_SQL = f"""
    WITH {TEXT_EDGES_SQL},
    sources AS (SELECT DISTINCT follower FROM edges),
    targets AS (SELECT DISTINCT followee FROM edges)
    SELECT (SELECT count(*) FROM edge_lines) AS n_lines,
           (SELECT count(*) FROM edge_lines) - (SELECT count(*) FROM good_lines) AS n_skipped,
           (SELECT count(DISTINCT line) FROM good_lines) AS n_distinct_lines,
           (SELECT count(*) FROM edges) AS n_edges,
           (SELECT count(*) FROM edges WHERE follower = followee) AS n_self,
           (SELECT count(*) FROM (FROM sources UNION FROM targets)) AS n_users,
           (SELECT count(*) FROM (FROM targets EXCEPT FROM sources)) AS n_dangling,
           (SELECT count(*) FROM (FROM sources EXCEPT FROM targets)) AS n_unfollowed,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM edges GROUP BY followee))
               AS max_followers"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list of followees."""
    return degrees.build_adjacency_lists(load(spark, data_dir, "follow_edges"))


ADJACENCY_LISTS_SQL = f"""
    WITH {EDGES_SQL}
    SELECT follower, list(followee ORDER BY followee) AS followees, count(*) AS n_followees
    FROM edges GROUP BY follower"""


def follower_id_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's follower IDs in pages of 100 to bound row size for popular accounts."""
    return degrees.paginate_follower_ids(
        load(spark, data_dir, "follow_edges"), page_size=100
    )


FOLLOWER_ID_PAGES_SQL = f"""
    WITH {EDGES_SQL}
    SELECT followee, (pos - 1) // 100 + 1 AS page, list(follower ORDER BY follower) AS followers
    FROM (SELECT *, row_number() OVER (PARTITION BY followee ORDER BY follower) AS pos FROM edges)
    GROUP BY ALL"""


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's followers, followees and friends, and flag zero in-degree or out-degree."""
    return degrees.degrees(load(spark, data_dir, "follow_edges"))


USER_DEGREES_SQL = f"""
    WITH {EDGES_SQL}, {_FRIENDS_SQL}
    SELECT *, followees = 0 AS follows_nobody, followers = 0 AS unfollowed
    FROM (
        SELECT user_id, followers,
               (SELECT count(*) FROM edges WHERE follower = user_id) AS followees,
               (SELECT count(*) FROM friends f WHERE f.user_id = u.user_id) AS friends
        FROM users u
    )"""


def follower_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of follower counts (in-degree) across users."""
    return degrees.follower_histogram(
        degrees.vertices(distinct_edges(load(spark, data_dir, "follow_edges")))
    )


FOLLOWER_COUNT_DISTRIBUTION_SQL = f"""
    WITH {EDGES_SQL}
    SELECT DISTINCT followers, count(*) OVER (PARTITION BY followers) AS n_users,
           count(*) OVER (ORDER BY followers DESC) AS users_at_least,
           sum(followers) OVER (ORDER BY followers DESC) / sum(followers) OVER () AS edge_share
    FROM users"""


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every user's follower count day by day."""
    return degrees.daily_followers(load(spark, data_dir, "follow_edges"))


FOLLOWER_GROWTH_SQL = f"""
    WITH {EDGES_SQL}
    SELECT user_id, follow_date, count(*) AS gained,
           (sum(count(*)) OVER (PARTITION BY user_id ORDER BY follow_date))::BIGINT AS followers
    FROM (
        SELECT followee AS user_id, coalesce(min(followed_at), min(arrived_at))::DATE AS follow_date
        FROM follows GROUP BY follower, followee
    )
    GROUP BY user_id, follow_date"""


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient over mutual follows."""
    return triangles.clustering_coefficients(load(spark, data_dir, "follow_edges"))


FRIEND_TRIANGLES_SQL = f"""
    WITH {EDGES_SQL}, {_FRIENDS_SQL},
    closed AS (
        SELECT a.user_id, count(*) AS n
        FROM friends a JOIN friends b ON a.user_id = b.user_id AND a.friend < b.friend
        JOIN friends c ON c.user_id = a.friend AND c.friend = b.friend
        GROUP BY ALL
    )
    SELECT user_id, size AS friends, coalesce(n, 0) AS triangles,
           if(size > 1, triangles / (size * (size - 1) / 2), 0) AS clustering
    FROM (SELECT user_id, count(*) AS size FROM friends GROUP BY ALL) LEFT JOIN closed USING (user_id)"""


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using label propagation over mutual follows."""
    return components.detect_communities(load(spark, data_dir, "follow_edges"))


FRIEND_CIRCLES_SQL = f"""
    WITH RECURSIVE {EDGES_SQL}, {_FRIENDS_SQL},
    voters AS (SELECT * FROM (FROM friends UNION SELECT user_id, user_id FROM friends)),
    votes AS (
        SELECT DISTINCT 0 AS step, user_id, user_id AS circle FROM friends
        UNION ALL
        SELECT step + 1, v.user_id, circle FROM voters v JOIN votes l ON l.user_id = v.friend
        WHERE step < 10 GROUP BY step, v.user_id, circle
        QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY count(*) DESC, circle) = 1
    )
    SELECT user_id, circle, count(*) OVER (PARTITION BY circle) AS n_members FROM votes WHERE step = 10"""


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the follow graph. Recommendations never cross components."""
    return components.connected_components(load(spark, data_dir, "follow_edges"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag the closed ones, which act as rank sinks."""
    return components.strongly_connected_components(
        load(spark, data_dir, "follow_edges")
    )


def hops_to_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from every user to each of the five most followed accounts."""
    return reach.hops_to_most_followed(load(spark, data_dir, "follow_edges"))


def approx_two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's two-hop audience size: their followers and followers of followers."""
    return reach.estimate_audiences(load(spark, data_dir, "follow_edges"))


def approx_separation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the neighborhood function: the number of user pairs within one to six hops."""
    return reach.separation_curve(load(spark, data_dir, "follow_edges"))


def follow_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number, which distinguishes the dense core from peripheral accounts."""
    return cores.core_numbers(load(spark, data_dir, "follow_edges"))


def graph_sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition users into 16 balanced shards with few cross-shard edges and write the assignments."""
    shards = sharding.assign_shards(load(spark, data_dir, "follow_edges"))
    return save_table(shards, new_scratch_path(spark, "shards"))


def widest_reach_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 accounts by greedy maximum coverage, each adding the most followers not yet reached."""
    return coverage.greedy_max_coverage(load(spark, data_dir, "follow_edges"))


WIDEST_REACH_ACCOUNTS_SQL = f"""
    WITH RECURSIVE {EDGES_SQL},
    picks AS (
        SELECT []::BIGINT[] AS ids, 0::BIGINT AS new_reach
        UNION ALL (
            SELECT list_append(ids, followee), count(*) FROM picks, edges e
            WHERE NOT EXISTS (FROM edges r WHERE r.follower = e.follower AND list_contains(ids, r.followee))
              AND len(ids) < 20
            GROUP BY ids, followee ORDER BY count(*) DESC, followee LIMIT 1
        )
    )
    SELECT len(ids) AS pos, user_id, followers, new_reach,
           (sum(new_reach) OVER (ORDER BY pos))::BIGINT AS total_reach,
           total_reach / (SELECT count(DISTINCT follower) FROM edges) AS reach_share
    FROM picks JOIN followed ON user_id = ids[-1]"""
