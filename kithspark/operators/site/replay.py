"""Reconstruct timelines at request time with an as-of join of requests, follows and posts.

There are two plans, both exact. The default lookup plan scales with a reader's requests times their
followees, regardless of post volume. The sweep plan scales with a reader's requests plus all of their
followees' posts. It is used for the few readers whose lookup cost is both large and the higher of the two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import exact_id, format_timestamp_ntz
from kithspark.operators.graph.edges import earliest_dated_edges
from kithspark.operators.site.feeds import (
    TIMELINE_LENGTH,
    filter_authored_posts,
    rank_timeline_posts,
    get_latest_posts,
)
from kithspark.plans.ordering import running_total
from kithspark.plans.scratch import materialize, materialize_all, save_with_metrics
from kithspark.plans.skew import (
    find_skewed_join_keys,
    fan_out_join,
    grid_join,
    skew_join,
)


def _lookup_posts_as_of(
    request_edges: DataFrame, posts: DataFrame, length: int
) -> DataFrame:
    """Return the followee's latest posts as of the request time for each (request, followee) pair.

    The pairs are unioned with the followee's posts and sorted by time, so a running count gives the
    number of posts visible to each pair. Only the last ``length`` are then fetched, by sequence number.
    """
    probes = request_edges.filter("followed_at <= requested_at").select(
        "req_id", "uid", format_timestamp_ntz(F.col("requested_at")).alias("posted")
    )
    events = posts.unionByName(probes, allowMissingColumns=True)
    # On timestamp ties, the lowest pid is treated as the latest post and probes sort after all posts.
    sort_order = ["posted", F.desc_nulls_last("pid")]
    numbered = materialize(
        running_total(events, "uid", sort_order, F.expr("int(pid IS NOT NULL)"), "seen")
    )

    post_blocks = numbered.filter("pid IS NOT NULL").selectExpr(
        "uid", f"(seen - 1) div {length} AS block", "seen AS number", "pid", "posted"
    )
    probe_blocks = numbered.filter("pid IS NULL AND seen > 0").selectExpr(
        "req_id",
        "uid",
        "seen",
        f"explode(sequence(greatest(seen - {length}, 0) div {length}, (seen - 1) div {length})) AS block",
    )
    visible = skew_join(probe_blocks, post_blocks, ["uid", "block"]).filter(
        f"seen - number BETWEEN 0 AND {length - 1}"
    )
    return visible.select("req_id", *posts.columns)


def _sortable_time(column: str) -> Column:
    """Build a sort key that is comparable with both other timestamps and the ``posted`` string."""
    return F.struct(
        format_timestamp_ntz(F.col(column)).alias("second"), F.col(column).alias("time")
    )


def _sweep_deliveries(
    requests: DataFrame, deliveries: DataFrame, length: int
) -> DataFrame:
    """Return a small superset of the latest posts delivered to the reader as of each request.

    Deliveries are unioned with the reader's requests and sorted by when they became visible. A delivery
    preceded by ``turn`` requests is visible to every request with a higher ``turn``. As in a Fenwick
    tree, the range below a request's ``turn`` decomposes into one aligned span per set bit, and each
    span keeps only its latest posts.
    """
    posted = F.expr("struct(posted AS second, NULL AS time)")
    visible_from = F.greatest(_sortable_time("followed_at"), posted)
    events = deliveries.withColumn("at", visible_from).unionByName(
        requests.withColumn("at", _sortable_time("requested_at")),
        allowMissingColumns=True,
    )
    numbered = running_total(
        events, "reader", ["at", "req_id"], F.expr("int(req_id IS NOT NULL)"), "turn"
    )
    numbered, metrics = save_with_metrics(materialize, numbered, last=F.max("turn"))

    highest_bit = (metrics["last"] or 1).bit_length() - 1
    spans = numbered.selectExpr(
        "*", f"explode(sequence(0, {highest_bit})) AS bit"
    ).selectExpr(
        "*",
        "shiftright(turn, bit + 1) AS span",
        "bit_get(turn, bit) = 1 AS is_upper_half",
    )
    span_key = ["reader", "bit", "span"]
    span_posts = get_latest_posts(
        spans.filter("pid IS NOT NULL AND NOT is_upper_half"), span_key, length
    )
    span_requests = spans.filter("req_id IS NOT NULL AND is_upper_half").select(
        "req_id", *span_key
    )
    return skew_join(
        span_requests, span_posts.select(*span_key, "pid", "uid", "posted"), span_key
    ).drop(*span_key)


def _select_sweep_readers(
    skewed_readers: DataFrame, edges: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return the skewed readers that have fewer post deliveries than (request, followee) pairs."""
    post_counts = skew_join(
        edges.join(F.broadcast(skewed_readers), "reader"),
        posts.groupBy("uid").count(),
        "uid",
    )
    costs = post_counts.groupBy("reader", "n_pairs").agg(
        F.sum("count").alias("n_deliveries")
    )
    return costs.filter("n_deliveries < n_pairs").select("reader")


def replay_timelines(
    requests: DataFrame,
    follows: DataFrame,
    posts: DataFrame,
    length: int = TIMELINE_LENGTH,
) -> DataFrame:
    """Return the timeline for each ``req_id`` as of its ``requested_at``, with posts deduplicated."""
    posts = filter_authored_posts(posts).filter("posted IS NOT NULL")
    author_follows = skew_join(
        follows, posts.selectExpr("uid AS followee").distinct(), "followee", "left_semi"
    )
    reader_requests, edges, posts = materialize_all(
        requests.select(
            "req_id", exact_id(F.col("id_param")).alias("reader"), "requested_at"
        ).distinct(),
        earliest_dated_edges(author_follows).toDF("reader", "uid", "followed_at"),
        posts.distinct(),
    )

    skewed_readers = find_skewed_join_keys(reader_requests, edges, "reader")
    if skewed_readers is None:
        candidates = _lookup_posts_as_of(
            reader_requests.join(edges, "reader"), posts, length
        )
        return rank_timeline_posts(candidates, "req_id", length)

    sweep_readers = F.broadcast(
        materialize(_select_sweep_readers(skewed_readers, edges, posts))
    )
    request_edges = grid_join(
        reader_requests.join(sweep_readers, "reader", "left_anti"),
        edges,
        "reader",
        skewed_readers,
    )
    deliveries = fan_out_join(edges.join(sweep_readers, "reader"), posts, "uid")
    candidates = _lookup_posts_as_of(request_edges, posts, length).unionByName(
        _sweep_deliveries(
            reader_requests.join(sweep_readers, "reader"), deliveries, length
        )
    )
    return rank_timeline_posts(candidates, "req_id", length)
