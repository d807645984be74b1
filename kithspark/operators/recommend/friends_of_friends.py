"""Friends-of-friends recommendations: accounts followed by a user's followees.

A two-hop path runs from a user ``via`` one of their followees to a ``candidate``. Candidates are
ranked by path count, excluding the user and any accounts they already follow.

``edges`` has one row per pair and is read several times, so it should be materialized. An optional
``copies`` column gives each edge's multiplicity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.functions.values import exact_id
from kithspark.operators.graph.degrees import in_degrees
from kithspark.operators.graph.edges import count_edge_copies
from kithspark.operators.graph.pagerank import RANK_DECIMALS
from kithspark.operators.recommend.offers import (
    RECOMMENDATION_KEY,
    DEFAULT_TOP_K,
    top_new_candidates,
    followed,
    exclude_self_and_followed,
    recommend_popular,
)
from kithspark.plans.lookup import LookupTable
from kithspark.plans.ordering import join_top_ranked, number_rows, top_per_key
from kithspark.plans.parallel import run_concurrently
from kithspark.plans.scratch import checkpoint, materialize, save_with_metrics
from kithspark.plans.skew import (
    find_skewed_join_keys,
    grid_join,
    find_hot_keys,
    salt_hot_keys,
    skew_join,
)

# A hub is a heavily followed user with more than this many followees. Paths through hubs can be
# aggregated once per group of users who follow the same hubs, instead of being enumerated per user.
HUB_FOLLOWEES = 500
# Costs relative to an enumerated path: a hub path aggregated for a group, and a group member's
# non-hub path, which must be joined to the group's counts.
GROUP_PATH_COST = 6
MEMBER_PATH_COST = 3
# Largest top-k limit that Spark applies within each task, before the shuffle.
SHALLOW_DEPTH = 1000
# Maximum number of followees shuffled as a single array. An array element is about a fifth the size of a
# row, so a longer array would cost more than one row for each of a user's candidates.
LISTED_FOLLOWEES = 5 * DEFAULT_TOP_K


def _split_hops(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges as first hops (``user_id`` to ``via``) and second hops (``via`` to ``candidate``)."""
    weight_expr = "copies" if "copies" in edges.columns else "1L"
    return (
        edges.selectExpr(
            "follower AS user_id", "followee AS via", f"{weight_expr} AS ways_in"
        ),
        edges.selectExpr(
            "follower AS via", "followee AS candidate", f"{weight_expr} AS ways_out"
        ),
    )


def _count_second_hops(second: DataFrame) -> DataFrame:
    return second.groupBy("via").agg(F.count("*").alias("width"))


def _find_skew(first: DataFrame, second: DataFrame) -> list[DataFrame | None]:
    """Find the skewed ``via`` keys for :func:`grid_join`, and the hot users with many hops and paths."""
    weighted_hops = skew_join(
        first, _count_second_hops(second), "via", "left"
    ).withColumn("load", F.expr("1 + nvl(width, 0)"))
    return run_concurrently(
        first.sparkSession,
        lambda: find_skewed_join_keys(first, second, "via"),
        lambda: find_hot_keys(weighted_hops, "user_id", weight="load"),
    )


def _join_hops(
    first: DataFrame, second: DataFrame, busy: DataFrame | None
) -> DataFrame:
    joined = grid_join(first, second, "via", busy)
    return joined.withColumn("paths", F.expr("ways_in * ways_out")).drop(
        "via", "ways_in", "ways_out"
    )


def count_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Return every two-hop pair with its ``paths``, intermediate user count (``n_via``) and ``eligible`` flag."""
    first, second = _split_hops(edges)
    paths = _join_hops(first, second, find_skewed_join_keys(first, second, "via"))
    # Union the edges in as rows with null paths to flag already followed candidates without a join.
    return (
        paths.unionByName(followed(edges), allowMissingColumns=True)
        .groupBy(*RECOMMENDATION_KEY)
        .agg(
            F.sum("paths").alias("paths"),
            F.count("paths").alias("n_via"),
            F.expr("user_id != candidate AND count(paths) = count(*) AS eligible"),
        )
        .filter("n_via > 0")
    )


def _select_grouping_hubs(
    first: DataFrame, second: DataFrame, busy: DataFrame
) -> DataFrame | None:
    """Select the hubs (``via``) to group users by at the lowest cost, or None if enumerating paths is cheapest.

    Each additional hub shrinks the groups, until every group holds a single user and nothing is saved.
    The cost is therefore estimated up front for the top 1, 2, 4, ... hubs by size.
    """
    tier = F.expr(
        "ceil(log2(row_number() OVER (PARTITION BY 0 ORDER BY n_pairs DESC, via))) AS tier"
    )
    hub_tiers = busy.filter(F.col("n_right") > HUB_FOLLOWEES).select("via", tier)
    hub_tiers, metrics = save_with_metrics(
        checkpoint, hub_tiers, last_tier=F.max("tier")
    )
    if metrics["last_tier"] is None:
        return None
    grouping_exprs = [
        f"struct(bit_xor(if(tier <= {max_tier}, xxhash64(via, ways_in), NULL)) AS own_hubs, "
        f"sum(if(tier <= {max_tier}, width, NULL)) AS hub_paths, sum(width) AS paths)"
        for max_tier in range(metrics["last_tier"] + 1)
    ]
    savings_expr = f"sum(paths - {MEMBER_PATH_COST}D * (paths - hub_paths)) - {GROUP_PATH_COST}D * max(hub_paths)"
    best_grouping = (
        skew_join(first, _count_second_hops(second), "via")
        .join(F.broadcast(hub_tiers), "via", "left")
        .groupBy("user_id")
        .agg(F.expr(f"array({', '.join(grouping_exprs)}) AS groupings"))
        .selectExpr("posexplode(groupings) AS (tier, grouping)")
        .select("tier", "grouping.*")
        .filter("own_hubs IS NOT NULL")
        .groupBy("tier", "own_hubs")
        .agg(F.expr(f"{savings_expr} AS saved"))
        .groupBy("tier")
        .agg(F.sum("saved").alias("saved"))
        .filter("saved > 0")
        .orderBy(F.desc("saved"), "tier")
        .first()
    )
    return (
        None
        if best_grouping is None
        else hub_tiers.filter(F.col("tier") <= best_grouping.tier).select("via")
    )


def _rank_group_candidates(
    shared: DataFrame, groups: DataFrame, max_depth: int
) -> DataFrame:
    """Rank each group's candidates in ``pos``, to roughly the depth its members need."""
    order_by = [F.desc("hub_paths"), F.desc("merit"), "candidate"]
    if max_depth <= SHALLOW_DEPTH:
        return top_per_key(shared, "hubs", order_by, max_depth)
    deep_groups = groups.filter(F.col("depth") > SHALLOW_DEPTH).select("hubs")
    shallow_rankings = top_per_key(
        skew_join(shared, deep_groups, "hubs", "left_anti"),
        "hubs",
        order_by,
        SHALLOW_DEPTH,
    )
    return shallow_rankings.unionByName(
        number_rows(
            skew_join(shared, deep_groups, "hubs", "left_semi"), "hubs", order_by
        )
    )


def _paths_past_hubs(
    first: DataFrame, second: DataFrame, busy: DataFrame, hubs: DataFrame, top: int
) -> DataFrame:
    """Count paths to every candidate that could reach a user's top k, without enumerating hub paths per user.

    Users who follow the same hubs share the same hub paths, so these are counted and ranked once
    per group. A candidate reachable only through hubs can qualify only from the first ``depth``
    positions of that ranking: beyond them, enough other candidates that the user does not yet
    follow have at least as many paths.
    """
    hubs = F.broadcast(hubs)
    followed_hubs = F.sort_array(
        F.collect_list(F.when(F.col("is_hub"), F.struct("via", "ways_in")))
    )
    members = (
        first.join(hubs.withColumn("is_hub", F.lit(True)), "via", "left")
        .groupBy("user_id")
        .agg(followed_hubs.alias("steps"), (F.count("*") + top + 1).alias("depth"))
        .filter("size(steps) > 0")
        .withColumn("hubs", F.unhex(F.md5(F.to_json("steps"))))
    )
    members, metrics = save_with_metrics(materialize, members, depth=F.max("depth"))
    groups = members.groupBy("hubs").agg(
        F.first("steps").alias("steps"), F.max("depth").alias("depth")
    )
    members = members.drop("steps")
    group_hops = groups.select("hubs", F.inline("steps"))
    hub_hops = second.join(hubs, "via", "left_semi")
    group_paths = materialize(
        _join_hops(
            group_hops, hub_hops, find_skewed_join_keys(group_hops, hub_hops, "via")
        )
        .groupBy("hubs", "candidate", "merit")
        .agg(F.sum("paths").alias("hub_paths"))
    )
    top_hub_candidates = join_top_ranked(
        members, _rank_group_candidates(group_paths, groups, metrics["depth"]), "hubs"
    )

    first = skew_join(first.join(hubs, "via", "left_anti"), members, "user_id", "left")
    second = second.join(hubs, "via", "left_anti")
    member_candidates = (
        _join_hops(first.filter("hubs IS NOT NULL"), second, busy)
        .unionByName(top_hub_candidates, allowMissingColumns=True)
        .groupBy(*RECOMMENDATION_KEY, "merit", "hubs")
        .agg(F.sum("paths").alias("paths"))
    )
    member_paths = skew_join(
        member_candidates, group_paths.drop("merit"), ["hubs", "candidate"], "left"
    ).selectExpr(
        *RECOMMENDATION_KEY, "merit", "nvl(paths, 0) + nvl(hub_paths, 0) AS paths"
    )
    return member_paths.union(
        _join_hops(first.filter("hubs IS NULL"), second, busy).select(
            *member_paths.columns
        )
    )


def top_candidates(
    edges: DataFrame,
    top: int = DEFAULT_TOP_K,
    users: DataFrame | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top candidates as ``user_id``, ``pos``, ``candidate``, ``paths``.

    Args:
        users: the distinct ``user_id`` values to generate recommendations for. Defaults to all users.
        candidates: the ``candidate`` values that may be recommended, each with a ``merit`` score.
            Ties in path count are broken by higher merit, then by lower id.
    """
    first, second = _split_hops(edges)
    if users is not None:
        first = skew_join(first, users.select("user_id"), "user_id", "left_semi")
    if candidates is None:
        second = second.withColumn("merit", F.lit(0))
    else:
        second = skew_join(second, candidates.select("candidate", "merit"), "candidate")

    skewed_keys, hot_users = _find_skew(first, second)
    hubs = (
        None
        if skewed_keys is None
        else _select_grouping_hubs(first, second, skewed_keys)
    )
    paths = (
        _join_hops(first, second, skewed_keys)
        if hubs is None
        else _paths_past_hubs(first, second, skewed_keys, hubs, top)
    )
    return top_new_candidates(
        paths, first.selectExpr("user_id", "via AS candidate"), "paths", top, hot_users
    )


def filter_two_hop_edges(
    follows_by_follower: LookupTable, users: DataFrame
) -> DataFrame:
    """Return the follows within two hops of the ``user_id`` values in ``users``, which must be materialized.

    The lookup ids are materialized so that Spark can use them to filter the scan when there are few.
    """
    users = users.select("user_id")
    followees = follows_by_follower.read(users).select("followee")
    return follows_by_follower.read(materialize(users.union(followees).distinct()))


def count_candidate_paths(candidate_pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Count ``paths`` for the given distinct ``user_id``, ``candidate`` pairs, omitting pairs with none."""
    first, second = _split_hops(edges)
    second = skew_join(
        second, candidate_pairs.select("candidate").distinct(), "candidate", "left_semi"
    )
    paths = skew_join(
        skew_join(first, candidate_pairs, "user_id"), second, ["via", "candidate"]
    )
    return paths.groupBy(*RECOMMENDATION_KEY).agg(
        F.expr("sum(ways_in * ways_out) AS paths")
    )


def join_candidate_profiles(
    recommendations: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join each candidate's profile. Candidates without an account are dropped, without re-ranking the rest."""
    return skew_join(
        recommendations, profiles.withColumnRenamed("user_id", "candidate"), "candidate"
    )


def lookup_recommendations(
    ids: DataFrame,
    follows: LookupTable,
    profiles: LookupTable,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return arrays of ``candidates`` and their profiles (``recommendation``) for each ``id_param``.

    ``follows`` holds raw rows keyed by follower. Only rows within two hops of the requested users are shuffled.
    """
    users = materialize(ids.withColumn("user_id", exact_id(F.col("id_param"))))
    edges = materialize(count_edge_copies(filter_two_hop_edges(follows, users)))
    recommendations = top_candidates(edges, top, users)
    with_profiles = profiles.join(
        recommendations.selectExpr(
            "string(user_id) AS id_param", "pos", "candidate AS user_id"
        )
    )
    entry = F.struct(
        "pos",
        F.col("user_id").alias("candidate"),
        F.struct("name", "profile").alias("person"),
    )
    ranked_lists = with_profiles.groupBy("id_param").agg(
        F.sort_array(F.collect_list(entry)).alias("best")
    )
    return users.join(ranked_lists, "id_param", "left").selectExpr(
        "id_param",
        "nvl(best.candidate, array()) AS candidates",
        "nvl(best.person, array()) AS recommendation",
    )


def recommend_by_influence(
    edges: DataFrame, ranks: DataFrame, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top candidates, breaking ties in path count by higher ``candidate_rank``."""
    candidates = ranks.toDF("candidate", "candidate_rank")
    scored_candidates = candidates.withColumn(
        "merit", F.round("candidate_rank", RANK_DECIMALS)
    )
    return skew_join(
        top_candidates(edges, top, candidates=scored_candidates),
        candidates,
        "candidate",
    )


def _first_hops_to_candidates(
    recommendations: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return first hops with the ``followers`` count of ``via`` and an array of users ``reached`` through it.

    If ``via`` has few followees, its full adjacency list is joined to each follower. Otherwise, only the
    follower's recommended candidates are looked up, producing one row per match.
    """
    first, second = _split_hops(edges)
    adjacency_lists = (
        top_per_key(second, "via", ["candidate"], LISTED_FOLLOWEES + 1)
        .groupBy("via")
        .agg(
            F.when(F.count("*") <= LISTED_FOLLOWEES, F.collect_list("candidate")).alias(
                "reached"
            )
        )
    )
    via_users = materialize(
        adjacency_lists.join(
            in_degrees(edges).withColumnRenamed("user_id", "via"), "via"
        )
    )
    hops = skew_join(first.select("user_id", "via"), via_users, "via")
    lookups = skew_join(
        hops.filter("reached IS NULL"),
        recommendations.select(*RECOMMENDATION_KEY),
        "user_id",
    )
    matches = skew_join(lookups, second, ["via", "candidate"]).withColumn(
        "reached", F.array("candidate")
    )
    return hops.filter("reached IS NOT NULL").union(matches.select(*hops.columns))


def add_explanations(
    recommendations: DataFrame, edges: DataFrame, n_reasons: int = 3
) -> DataFrame:
    """Add the number of the user's followees who follow the candidate (``n_via``), and the most followed of them.

    Only paths to the recommended candidates are recomputed, at most k per edge for top-k lists.
    """
    recommendations = materialize(recommendations)
    hot_users = find_hot_keys(followed(edges), "user_id")
    hops = _first_hops_to_candidates(recommendations, edges)
    reaches_candidate = "array_contains(reached, candidate)"
    if hot_users is None:
        # A single shuffle by user serves both the join and the aggregation.
        paths = (
            salt_hot_keys(hops, "user_id", hot_users, by="via")
            .join(recommendations, "user_id")
            .filter(reaches_candidate)
        )
    else:
        paths = salt_hot_keys(
            skew_join(hops, recommendations, "user_id").filter(reaches_candidate),
            "user_id",
            hot_users,
            by="via",
        )

    def select_top_reasons(reasons: Column) -> Column:
        return F.slice(F.sort_array(reasons), 1, n_reasons).alias("reasons")

    explained = paths.groupBy(*recommendations.columns, "salt").agg(
        F.count("*").alias("n_via"),
        select_top_reasons(F.collect_list(F.struct(-F.col("followers"), "via"))),
    )
    if hot_users is not None:
        explained = explained.groupBy(*recommendations.columns).agg(
            F.sum("n_via").alias("n_via"),
            select_top_reasons(F.flatten(F.collect_list("reasons"))),
        )
    return explained.select(*recommendations.columns, "n_via", "reasons.via")


def recommend_with_fallback(
    edges: DataFrame, accounts: DataFrame, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a full list for every account: ``origin`` ``friends`` first, padded with ``popular`` candidates."""
    account_ids = materialize(accounts.select("user_id").distinct())
    eligible_candidates = account_ids.selectExpr("user_id AS candidate", "0 AS merit")
    friend_recs = materialize(
        top_candidates(edges, top, account_ids, eligible_candidates)
    )
    fallback_users = account_ids.join(
        friend_recs.filter(F.col("pos") == top), "user_id", "left_anti"
    )
    popular_recs = exclude_self_and_followed(
        recommend_popular(edges, fallback_users, account_ids, top), edges
    ).join(friend_recs, RECOMMENDATION_KEY, "left_anti")
    combined_recs = friend_recs.selectExpr(
        *RECOMMENDATION_KEY, "'friends' AS origin", "paths", "pos AS place"
    ).union(
        popular_recs.selectExpr(*RECOMMENDATION_KEY, "'popular'", "0", f"pos + {top}")
    )
    recommendations = top_per_key(combined_recs, "user_id", ["place"], top)
    return recommendations.select("user_id", "pos", "candidate", "origin", "paths")
