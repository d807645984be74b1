"""Summarize each reader's unread posts since their last timeline request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import exact_id
from kithspark.operators.graph.edges import distinct_edges
from kithspark.operators.site.requests import filter_by_route
from kithspark.plans.ordering import add_preceding_max, number_rows
from kithspark.plans.parallel import scale_tasks_for_rows
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import skew_join


def build_unread_digest(
    requests: DataFrame, follows: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return ``last_read``, ``n_unread``, ``n_authors`` and ``newest_pid`` per ``reader`` with unread posts.

    An as-of join avoids fanning posts out to followers. Each follow is timestamped with the reader's last
    timeline request and sorted among the author's posts, newest first. A running max over the preceding
    rows then gives the unread count and the newest post.
    """
    # Overestimate the row count because each task holds several sorts and aggregations at once.
    with scale_tasks_for_rows(
        follows.sparkSession, 3 * (follows.count() + posts.count())
    ):
        return materialize(_summarize_unread(requests, follows, posts))


def _summarize_unread(
    requests: DataFrame, follows: DataFrame, posts: DataFrame
) -> DataFrame:
    requests_by_reader = filter_by_route(requests, "timeline").groupBy(
        exact_id(F.col("id_param")).alias("reader")
    )
    last_reads = requests_by_reader.agg(F.max("requested_at").alias("time"))
    readers = skew_join(
        distinct_edges(follows).toDF("reader", "uid"), last_reads, "reader", "left"
    )
    # Bitwise NOT reverses the sort order of an id without the overflow risk of negation.
    authored_posts = posts.filter("uid IS NOT NULL").selectExpr(
        "uid", "arrived_at AS time", "posted", "~pid AS id"
    )
    ranked_posts = number_rows(authored_posts.distinct(), "uid", [F.desc("time"), "id"])
    ranked_posts = ranked_posts.selectExpr(
        "uid", "time", "pos", "struct(posted, id) AS post"
    )
    events = ranked_posts.unionByName(readers, allowMissingColumns=True)
    sort_order = [F.desc_nulls_last("time"), F.asc_nulls_first("pos")]
    return (
        add_preceding_max(
            events, "uid", sort_order, {"n_unread": "pos", "newest": "post"}
        )
        .filter("reader IS NOT NULL AND n_unread IS NOT NULL")
        .groupBy("reader", F.col("time").alias("last_read"))
        .agg(
            F.sum("n_unread").alias("n_unread"),
            F.count("*").alias("n_authors"),
            F.expr("~(max(newest).id) AS newest_pid"),
        )
    )
