"""Queries that precompute follower lists, homepages and timelines for all users."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.operators.graph.edges import filter_valid_edges
from kithspark.operators.site import activity, feeds
from kithspark.operators.site.accounts import profiles
from kithspark.operators.site.digest import build_unread_digest
from kithspark.operators.site.followers import build_follower_lists
from kithspark.operators.site.replay import replay_timelines
from kithspark.operators.site.requests import filter_by_route
from kithspark.plans.scratch import new_scratch_path
from kithspark.queries.inputs import COMMENTS_SQL, EDGES_SQL, PROFILES_SQL
from kithspark.sinks.table import save_table
from kithspark.sources.tables import load


def timeline_sql(key: str, deliveries_sql: str) -> str:
    """Build SQL that selects the latest 30 delivered posts per key, numbered oldest first."""
    return f"""
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY posted NULLS FIRST, pid) AS pos,
               * EXCLUDE ({key})
        FROM (
            FROM ({deliveries_sql})
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY posted DESC NULLS LAST, pid) <= 30
        )"""


DISTINCT_TIMELINES_SQL = timeline_sql(
    "reader",
    "SELECT DISTINCT follower AS reader, pid, uid, posted FROM edges JOIN posts ON uid = followee",
)


def all_follower_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's follower list, including and sorted by name and profile picture."""
    follower_lists = build_follower_lists(
        load(spark, data_dir, "follow_edges"),
        profiles(load(spark, data_dir, "accounts")),
    )
    return save_table(follower_lists, new_scratch_path(spark, "follower_lists"))


ALL_FOLLOWER_LISTS_SQL = f"""
    WITH {EDGES_SQL}, {PROFILES_SQL}
    SELECT followee,
           row_number() OVER (
               PARTITION BY followee ORDER BY name NULLS LAST, profile NULLS LAST, follower
           ) AS pos,
           follower, name, profile
    FROM follows JOIN profiles ON user_id = follower"""


def all_user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's homepage as a list of post IDs, oldest first."""
    return feeds.build_post_lists(load(spark, data_dir, "posts"))


ALL_USER_POSTS_SQL = """
    SELECT uid, list(pid ORDER BY posted NULLS FIRST, pid) AS pids, count(*) AS n_posts,
           min(posted) AS first_posted, max(posted) AS last_posted
    FROM posts WHERE uid IS NOT NULL GROUP BY uid"""


def all_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reader's timeline: the latest 30 posts from their followees, oldest first."""
    follows = filter_valid_edges(load(spark, data_dir, "follow_edges"))
    timelines = feeds.build_timelines(follows, load(spark, data_dir, "posts"))
    return save_table(timelines, new_scratch_path(spark, "timelines"))


ALL_TIMELINES_SQL = f"WITH {EDGES_SQL}" + timeline_sql(
    "reader",
    "SELECT follower AS reader, pid, uid, posted FROM follows JOIN posts ON uid = followee",
)


def timeline_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each timeline request against the follows and posts as of the request time."""
    return replay_timelines(
        filter_by_route(load(spark, data_dir, "site_requests"), "timeline"),
        load(spark, data_dir, "follow_edges"),
        load(spark, data_dir, "posts"),
    )


TIMELINE_AT_REQUEST_TIME_SQL = timeline_sql(
    "req_id",
    """SELECT DISTINCT req_id, pid, uid, posted
       FROM site_requests JOIN follow_edges ON follower::VARCHAR = id_param JOIN posts ON uid = followee
       WHERE route = 'timeline' AND followed_at <= requested_at
         AND posted <= strftime(requested_at, '%Y-%m-%d %H:%M:%S')""",
)


def author_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's fan-out deliveries and how many are visible in current timelines."""
    return feeds.summarize_fanout(
        load(spark, data_dir, "follow_edges"), load(spark, data_dir, "posts")
    )


AUTHOR_FANOUT_SQL = f"""
    WITH {EDGES_SQL}, feeds AS ({DISTINCT_TIMELINES_SQL})
    SELECT uid, n_posts, coalesce(f.followers, 0) AS followers,
           n_posts * coalesce(f.followers, 0) AS deliveries,
           (SELECT count(*) FROM feeds WHERE feeds.uid = a.uid) AS feed_places,
           (SELECT count(DISTINCT reader) FROM feeds WHERE feeds.uid = a.uid) AS readers
    FROM (SELECT uid, count(DISTINCT pid) AS n_posts FROM posts WHERE uid IS NOT NULL GROUP BY uid) a
    LEFT JOIN followed f ON user_id = uid"""


def approx_feed_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of candidate posts for a reader's 30-post timeline."""
    return feeds.feed_size_quantiles(
        load(spark, data_dir, "follow_edges"), load(spark, data_dir, "posts")
    )


def unread_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reader's unread post count and newest unread post since their last timeline request."""
    tables = (
        load(spark, data_dir, name)
        for name in ("site_requests", "follow_edges", "posts")
    )
    return save_table(build_unread_digest(*tables), new_scratch_path(spark, "digests"))


UNREAD_DIGEST_JOB_SQL = f"""
    WITH {EDGES_SQL},
    visits AS (
        SELECT id_param, max(requested_at) AS last_read
        FROM site_requests WHERE route = 'timeline' GROUP BY ALL
    )
    SELECT follower AS reader, last_read, count(DISTINCT pid) AS n_unread, count(DISTINCT uid) AS n_authors,
           first(pid ORDER BY posted DESC NULLS LAST, pid) AS newest_pid
    FROM edges JOIN posts ON uid = followee LEFT JOIN visits ON id_param = follower::VARCHAR
    WHERE last_read IS NULL OR arrived_at > last_read GROUP BY ALL"""


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's comment count, distinct commenters and share of comments from followers."""
    return activity.summarize_engagement(
        load(spark, data_dir, "posts"), load(spark, data_dir, "follow_edges")
    )


POST_ENGAGEMENT_SQL = f"""
    WITH {EDGES_SQL}, {COMMENTS_SQL},
    authors AS (
        SELECT uid, count(*) AS n_posts, flatten(list(commenters)) AS commenters
        FROM (SELECT DISTINCT * FROM commented WHERE uid IS NOT NULL) GROUP BY uid
    )
    SELECT uid, n_posts, len(commenters) AS n_comments, len(list_distinct(commenters)) AS n_commenters,
           len([who FOR who IN commenters IF list_contains(fans, who)]) AS follower_comments,
           follower_comments / nullif(n_comments, 0) AS follower_share
    FROM authors
    LEFT JOIN (SELECT followee AS uid, list(follower) AS fans FROM edges GROUP BY ALL) USING (uid)"""
