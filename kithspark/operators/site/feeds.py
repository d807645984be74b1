"""Build homepages and timelines.

Posts are sorted lexicographically by ``posted``, with nulls treated as oldest, then by ``pid``. A timeline
contains a reader's latest posts, displayed oldest first. Only an author's latest posts can appear in any
timeline, so posts are limited per author before they are fanned out to followers.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithspark.functions.values import integer_id
from kithspark.operators.graph.degrees import in_degrees
from kithspark.operators.graph.edges import distinct_edges
from kithspark.plans.lookup import LookupTable
from kithspark.plans.ordering import number_rows, collect_ordered_lists, top_per_key
from kithspark.plans.parallel import scale_tasks_for_rows
from kithspark.plans.scratch import materialize
from kithspark.plans.skew import fan_out_join, skew_join

TIMELINE_LENGTH = 30
CHRONOLOGICAL_ORDER = ["posted", "pid"]
FEED_SIZE_QUANTILES_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)


def filter_authored_posts(posts: DataFrame) -> DataFrame:
    """Return ``pid``, ``uid`` and ``posted`` for posts with a non-null author, keeping duplicates."""
    return posts.filter("uid IS NOT NULL").select("pid", "uid", "posted")


def get_latest_posts(
    posts: DataFrame, key: str | Sequence[str], length: int
) -> DataFrame:
    """Return the latest ``length`` posts per key, breaking ties by lowest ``pid``."""
    return top_per_key(posts, key, [F.desc("posted"), "pid"], length).drop("pos")


def fan_out_posts(
    edges: DataFrame, posts: DataFrame, length: int = TIMELINE_LENGTH
) -> DataFrame:
    """Join each edge to the followee's latest posts, with the follower as ``reader``.

    The edges are scanned twice so that a popular author's fan-out can be spread across several tasks.
    """
    readers = edges.selectExpr("follower AS reader", "followee AS uid")
    return fan_out_join(
        readers,
        materialize(get_latest_posts(filter_authored_posts(posts), "uid", length)),
        "uid",
    )


def scale_tasks_for_fanout(
    edges: DataFrame, posts: DataFrame, length: int = TIMELINE_LENGTH
) -> AbstractContextManager[None]:
    """Return a context manager that scales tasks to the :func:`fan_out_posts` row count, not the edge count."""
    follows = edges.selectExpr("followee AS uid", "true AS is_follow")
    by_author = follows.union(
        filter_authored_posts(posts).selectExpr("uid", "false")
    ).groupBy("uid")
    fanout_counts = by_author.agg(
        F.expr(f"count_if(is_follow) * least(count_if(NOT is_follow), {length}) AS n")
    )
    return scale_tasks_for_rows(
        edges.sparkSession, fanout_counts.agg(F.sum("n")).first()[0] or 0
    )


def rank_timeline_posts(
    candidate_posts: DataFrame, key: str = "reader", length: int = TIMELINE_LENGTH
) -> DataFrame:
    """Keep the latest ``length`` posts per key and number them in ``pos``, oldest first."""
    position = F.row_number().over(
        Window.partitionBy(key).orderBy(*CHRONOLOGICAL_ORDER)
    )
    latest_posts = get_latest_posts(candidate_posts, key, length)
    return latest_posts.select(
        key, position.cast("long").alias("pos"), "pid", "uid", "posted"
    )


def build_timelines(
    edges: DataFrame, posts: DataFrame, length: int = TIMELINE_LENGTH
) -> DataFrame:
    """Build and materialize every follower's timeline. Duplicate edges and posts produce duplicate entries."""
    with scale_tasks_for_fanout(edges, posts, length):
        return materialize(
            rank_timeline_posts(fan_out_posts(edges, posts, length), length=length)
        )


def lookup_timelines(
    ids: DataFrame,
    edges_by_follower: LookupTable,
    posts_by_author: LookupTable,
    length: int = TIMELINE_LENGTH,
) -> DataFrame:
    """Return each ``id_param``'s timeline with full documents, using the wide-column store's follow edges.

    Documents are joined last, and only for the posts that appear in a timeline.
    """
    edges = edges_by_follower.read(ids).select(
        "follower", integer_id(F.col("followee")).alias("followee")
    )
    edges = materialize(edges)
    posts = posts_by_author.read(edges.select("followee"))
    timelines = build_timelines(edges, posts, length)
    documents = skew_join(
        posts.select("pid", "doc"),
        timelines.select("pid").distinct(),
        "pid",
        "left_semi",
    )
    return skew_join(timelines, documents.distinct(), "pid").selectExpr(
        "reader AS id_param", "pos", "pid", "posted", "doc"
    )


def lookup_homepages(ids: DataFrame, posts_by_author: LookupTable) -> DataFrame:
    """Return all posts authored by each ``id_param``, numbered in ``pos``, oldest first."""
    authors = ids.withColumn("uid", integer_id(F.col("id_param")))
    author_posts = skew_join(
        posts_by_author.read(authors.select("uid")), authors, "uid"
    ).drop("uid")
    return number_rows(author_posts, "id_param", CHRONOLOGICAL_ORDER).select(
        "id_param", "pos", "pid", "posted", "doc"
    )


def build_post_lists(posts: DataFrame) -> DataFrame:
    """Return each author's ``pids`` in chronological order, post count, and first and last ``posted``."""
    authored_posts = filter_authored_posts(posts)
    author_stats = authored_posts.groupBy("uid").agg(
        F.count("*").alias("n_posts"),
        F.min("posted").alias("first_posted"),
        F.max("posted").alias("last_posted"),
    )
    return collect_ordered_lists(
        authored_posts,
        "uid",
        CHRONOLOGICAL_ORDER,
        "pid",
        "pids",
        sized_by=authored_posts,
    ).join(author_stats, "uid")


def _count_posts(posts: DataFrame) -> DataFrame:
    return (
        filter_authored_posts(posts)
        .distinct()
        .groupBy("uid")
        .agg(F.count("*").alias("n_posts"))
    )


def summarize_fanout(
    follows: DataFrame, posts: DataFrame, length: int = TIMELINE_LENGTH
) -> DataFrame:
    """Return each author's fan-out (``deliveries``), timeline entries (``feed_places``) and reach (``readers``)."""
    with scale_tasks_for_rows(follows.sparkSession, follows.count()):
        edges = materialize(distinct_edges(follows))
    with scale_tasks_for_fanout(edges, posts, length):
        timeline_posts = get_latest_posts(
            fan_out_posts(edges, filter_authored_posts(posts).distinct(), length),
            "reader",
            length,
        )
        author_reach = materialize(
            timeline_posts.groupBy("reader", "uid")
            .count()
            .groupBy("uid")
            .agg(F.sum("count").alias("feed_places"), F.count("*").alias("readers"))
        )
    return (
        _count_posts(posts)
        .join(in_degrees(edges).withColumnRenamed("user_id", "uid"), "uid", "left")
        .join(author_reach, "uid", "left")
        .fillna(0)
        .withColumn("deliveries", F.col("n_posts") * F.col("followers"))
        .select("uid", "n_posts", "followers", "deliveries", "feed_places", "readers")
    )


def feed_size_quantiles(
    follows: DataFrame,
    posts: DataFrame,
    levels: Sequence[int] = FEED_SIZE_QUANTILES_PER_MILLE,
) -> DataFrame:
    """Return quantiles of the number of candidate posts per timeline, with ``levels`` given in per mille.

    The quantiles are approximate, with a rank error of at most 1/10,000 of the number of readers.
    """
    readers = distinct_edges(follows).toDF("reader", "uid")
    feed_sizes = (
        skew_join(readers, _count_posts(posts), "uid", "left")
        .groupBy("reader")
        .agg(F.expr("nvl(sum(n_posts), 0) AS size"))
    )
    summary = feed_sizes.agg(
        F.lit(list(levels)).cast("array<long>").alias("level_permille"),
        F.count("*").alias("n_readers"),
        F.percentile_approx("size", [level / 1000 for level in levels], 10_000).alias(
            "feed_size"
        ),
    )
    quantiles = summary.select(
        "n_readers", F.inline(F.arrays_zip("level_permille", "feed_size"))
    )
    return quantiles.select("level_permille", "n_readers", "feed_size")
