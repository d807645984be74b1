"""Streaming job queries. Each processes all available files in its source table and then stops."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithspark.jobs.lookups import Stores
from kithspark.plans.scratch import new_scratch_path
from kithspark.queries.feeds import DISTINCT_TIMELINES_SQL
from kithspark.queries.inputs import (
    CORPUS_COUNTS_SQL,
    DOCUMENTS_SQL,
    EDGES_SQL,
    LOGINS_SQL,
    STORED_PROFILES_SQL,
    candidates_sql,
    models_sql,
    words_sql,
)
from kithspark.queries.recommendations import BY_PATHS_SQL
from kithspark.queries.requests import REQUEST_ROUTING_JOB_SQL
from kithspark.sources.tables import load, load_stream
from kithspark.streaming import follows, requests, site, text


def stream_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the n-gram count table as corpus files arrive."""
    job = text.PhraseCounts(spark, new_scratch_path(spark, "phrase_counts"))
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_NGRAM_COUNTS_SQL = f"""
    WITH {CORPUS_COUNTS_SQL}
    SELECT phrase, count(*) AS n, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM grams GROUP BY phrase"""


def stream_suggestion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word completions from the stream of new posts."""
    job = text.Completions(spark, new_scratch_path(spark, "completions"))
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_SUGGESTION_REFRESH_SQL = f"""
    WITH {DOCUMENTS_SQL},
    word_counts AS (
        SELECT phrase, count(*) AS n
        FROM (SELECT unnest({words_sql("line")}) AS phrase FROM post_lines) GROUP BY phrase
    ),
    {models_sql("word_counts")}
    SELECT * FROM completions"""


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update raw and distinct follower counts as follow events arrive."""
    job = follows.FollowerCounts(spark, new_scratch_path(spark, "follower_counts"))
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_FOLLOWER_COUNTS_SQL = f"""
    WITH {EDGES_SQL}
    SELECT followee AS user_id, count(*) AS follow_rows, count(DISTINCT follower) AS followers,
           max(followed_at) AS last_followed_at
    FROM follows GROUP BY followee"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new friendships in the follow stream: two users who follow each other within a week."""
    job = follows.FollowBacks(spark, new_scratch_path(spark, "friendships"))
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_FOLLOW_BACKS_SQL = """
    SELECT a.follower AS user_a, a.followee AS user_b,
           min(greatest(a.followed_at, b.followed_at)) AS friends_at
    FROM follow_edges a JOIN follow_edges b ON a.follower = b.followee AND a.followee = b.follower
    WHERE a.follower < a.followee
      AND a.followed_at BETWEEN b.followed_at - INTERVAL 7 DAY AND b.followed_at + INTERVAL 7 DAY
    GROUP BY ALL"""


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's top ten friend-of-friend recommendations as follow events arrive."""
    job = follows.Recommendations(spark, new_scratch_path(spark, "recommendations"))
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_RECOMMENDATIONS_SQL = f"""
    WITH {EDGES_SQL}
    SELECT user_id, {BY_PATHS_SQL} AS pos, candidate, paths
    FROM ({candidates_sql("links")}) QUALIFY pos <= 10"""


def stream_login_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate a stream of login requests against the account table, each exactly once."""
    job = site.LoginChecks(
        spark, new_scratch_path(spark, "logins"), load(spark, data_dir, "accounts")
    )
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_LOGIN_CHECKS_SQL = (
    f"WITH {LOGINS_SQL} SELECT req_id, requested_at, matched, name, profile FROM logins"
)


def stream_request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle incoming requests for all routes and incrementally update the log of their outcomes."""
    job = requests.RequestRouter(
        spark, new_scratch_path(spark, "answers"), partial(Stores.load, spark, data_dir)
    )
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_REQUEST_ROUTING_SQL = REQUEST_ROUTING_JOB_SQL


def stream_failed_login_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IDs with five or more failed logins in a ten-minute sliding window over the request stream."""
    job = site.FailedLoginAlerts(
        spark, new_scratch_path(spark, "alerts"), load(spark, data_dir, "accounts")
    )
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_FAILED_LOGIN_WINDOWS_SQL = f"""
    WITH {LOGINS_SQL}
    SELECT id_param, time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(back) AS window_start,
           count(*) AS attempts, count(*) FILTER (NOT matched) AS failures
    FROM logins, unnest([0, 5]) AS shifts(back)
    WHERE id_param IS NOT NULL GROUP BY ALL HAVING failures >= 5"""


def stream_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out incoming posts to followers and maintain the latest 30 posts in each timeline."""
    job = site.Timelines(
        spark,
        new_scratch_path(spark, "timelines"),
        load(spark, data_dir, "follow_edges"),
    )
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_TIMELINES_SQL = f"WITH {EDGES_SQL} {DISTINCT_TIMELINES_SQL}"


def stream_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current profiles from the stream of cell-level upserts and deletes."""
    job = site.Profiles(spark, new_scratch_path(spark, "profiles"))
    return job.catch_up(load_stream(spark, data_dir, job.source))


STREAM_PROFILE_UPSERTS_SQL = f"WITH {STORED_PROFILES_SQL} SELECT * FROM stored_profiles"
