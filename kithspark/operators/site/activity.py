"""Site usage metrics: sessions, login retention, post engagement and app usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithspark.operators.graph.edges import distinct_edges
from kithspark.operators.site.accounts import check_logins
from kithspark.operators.site.requests import get_login_attempts, filter_by_route
from kithspark.plans.skew import skew_join
from kithspark.sources.documents import (
    as_integer,
    as_text,
    comment_count,
    extract_commenters,
    field,
    with_parsed_body,
)

SESSION_GAP_MINUTES = 30


def _span_merge_aggs() -> list[Column]:
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "n_requests": F.sum,
        "signed_in": F.bool_or,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def sessionize_requests(
    requests: DataFrame, accounts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each ``id_param``'s requests into numbered sessions, split at gaps longer than ``gap_minutes``.

    Requests are pre-aggregated into time buckets as wide as the gap, so no bucket spans two sessions. The
    window then sorts only the buckets, which keeps a hot id's raw requests from landing in a single task.
    """
    requests = requests.filter("id_param IS NOT NULL").drop("arrived_at").distinct()
    logins = check_logins(filter_by_route(requests, "login"), accounts)
    bucket_sql = f"floor(timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', requested_at) / {gap_minutes}) AS slot"
    request_sql = "struct(requested_at, req_id, route)"
    events = logins.unionByName(
        requests.filter("route != 'login'"), allowMissingColumns=True
    ).selectExpr(
        "id_param",
        bucket_sql,
        f"{request_sql} AS first",
        f"{request_sql} AS last",
        "1 AS n_requests",
        "matched AS signed_in",
    )
    user_window = Window.partitionBy("id_param").orderBy("slot")
    session_expiry = F.lag("last.requested_at").over(user_window) + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        events.groupBy("id_param", "slot")
        .agg(*_span_merge_aggs())
        .withColumn("after_gap", F.col("first.requested_at") > session_expiry)
        .withColumn("visit_no", 1 + F.count_if("after_gap").over(user_window))
        .groupBy("id_param", "visit_no")
        .agg(*_span_merge_aggs())
        .selectExpr(
            "id_param",
            "visit_no",
            "first.requested_at AS started_at",
            "last.requested_at AS ended_at",
            "n_requests",
            "first.route AS entry_route",
            "last.route AS exit_route",
            "signed_in IS TRUE AS signed_in",
        )
    )


def login_retention(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute retention by ``weeks_later`` for weekly cohorts, defined by each user's first successful login."""
    logins = check_logins(get_login_attempts(requests), accounts).filter("matched")
    login_date = F.col("requested_at").cast("date")
    active_weeks = logins.select(
        "id_param", F.date_sub(login_date, F.weekday(login_date)).alias("week")
    ).distinct()
    # Window partitions stay small: after aggregation, each user and cohort has at most one row per week.
    cohort_week = F.min("week").over(Window.partitionBy("id_param"))
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week", F.expr("date_diff(week, cohort_week) div 7 AS weeks_later")
        )
        .agg(F.count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def summarize_engagement(posts: DataFrame, follows: DataFrame) -> DataFrame:
    """Count posts, comments and distinct commenters per author, with the share of comments from followers.

    Only posts with a well-formed document are included.
    """
    valid_posts = with_parsed_body(posts.filter("uid IS NOT NULL")).filter(
        "body IS NOT NULL"
    )
    per_commenter = (
        valid_posts.select(
            "pid", "uid", extract_commenters(F.col("body"))["uid"].alias("commenters")
        )
        .distinct()
        .selectExpr("uid", "posexplode_outer(commenters) AS (place, commenter)")
        .groupBy("uid", "commenter")
        .agg(
            F.expr("count_if(nvl(place, 0) = 0) AS n_posts"),
            F.count("place").alias("n_comments"),
        )
    )
    followers = distinct_edges(follows).selectExpr(
        "followee AS uid", "follower AS commenter", "true AS follows"
    )
    return (
        skew_join(per_commenter, followers, ["uid", "commenter"], "left")
        .groupBy("uid")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_comments").alias("n_comments"),
            F.count("commenter").alias("n_commenters"),
            F.expr("sum(if(follows, n_comments, 0)) AS follower_comments"),
        )
        .withColumn("follower_share", F.try_divide("follower_comments", "n_comments"))
    )


def summarize_app_usage(documents: DataFrame) -> DataFrame:
    """Count posts, authors and comments by the app ``kind`` and ``build`` recorded in each document."""
    body = F.col("body")
    kind = as_text(field(body, "$.app.kind"))
    build = as_integer(field(body, "$.app.build"))
    return (
        documents.filter(body.isNotNull())
        .groupBy(kind.alias("kind"), build.alias("build"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("uid").alias("n_authors"),
            F.sum(comment_count(body)).alias("n_comments"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
