"""Tests for the recommenders: ranking rules, skew handling for hubs, and trained model quality."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithspark.functions.values import timestamp_ntz_literal
from kithspark.jobs.models import train_follow_ranking
from kithspark.operators.graph.edges import count_edge_copies
from kithspark.operators.recommend import friends_of_friends, similarity
from kithspark.operators.recommend.similarity import find_similar_accounts
from kithspark.operators.recommend.walks import recommend_by_random_walk
from kithspark.plans import skew
from kithspark.plans.lookup import Scan
from kithspark.plans.scratch import materialize
from kithspark.plans.small import create_small_df
from kithspark.queries.inputs import CUTOFF
from kithspark.sources.tables import load
from tests import brute_force
from tests.helpers import (
    as_multiset,
    make_edges_df,
    max_join_output_rows,
    collect_as_dict,
    measure_shuffle,
)


def test_duplicate_edges_multiply_paths_and_ties_break_by_lower_id(spark):
    follows = [(1, 2), (1, 2), (1, 3), (2, 50), (3, 10), (3, 9), (2, 1), (2, 3), (1, 1)]
    top_df = friends_of_friends.top_candidates(
        count_edge_copies(make_edges_df(spark, follows))
    )
    assert as_multiset(top_df.filter("user_id = 1")) == as_multiset(
        [(1, 1, 50, 2), (1, 2, 9, 1), (1, 3, 10, 1)]
    )


def test_candidate_without_account_leaves_gap_in_positions(spark):
    edges_df = make_edges_df(
        spark, [(0, 1), *((1, candidate) for candidate in range(10, 21))]
    )
    profile_rows = [(user, "Ann", None) for user in range(11, 21)]
    profiles_df = create_small_df(
        spark, profile_rows, "user_id bigint, name string, profile string"
    )
    result_df = friends_of_friends.join_candidate_profiles(
        friends_of_friends.top_candidates(edges_df), profiles_df
    )
    assert sorted(row.pos for row in result_df.collect()) == list(range(2, 11))


def test_hub_following_all_its_followers_is_not_expanded(spark):
    """Enumerating every path would produce 3.6 billion rows."""
    star_df = spark.range(1, 60_001).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (follower, followee)"
    )
    top_df = materialize(friends_of_friends.top_candidates(materialize(star_df)))
    assert top_df.count() == 600_000
    assert [
        row.candidate for row in sorted(top_df.filter("user_id = 3").collect())
    ] == [1, 2, *range(4, 12)]


@pytest.mark.parametrize("listed, hot_rows", [(50, 1000), (2, 1000), (2, 2), (0, 2)])
def test_explanations_handle_null_duplicate_and_self_follows(
    spark, monkeypatch, listed, hot_rows
):
    monkeypatch.setattr(friends_of_friends, "LISTED_FOLLOWEES", listed)
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    follows = [pair for via in (2, 3, 4, 5) for pair in [(1, via), (via, 9)]]
    follows += [
        (1, 2),
        (2, 9),
        (4, 8),
        (5, 5),
        (5, 8),
        (None, 3),
        (3, None),
        (None, None),
    ]
    edges_df = materialize(count_edge_copies(make_edges_df(spark, follows)))
    explained_df = friends_of_friends.add_explanations(
        friends_of_friends.top_candidates(edges_df), edges_df
    )
    assert sorted(map(tuple, explained_df.collect())) == [
        (1, 1, 9, 7, 4, [5, 2, 3]),
        (1, 2, 8, 2, 2, [5, 4]),
    ]


def test_explanations_do_not_shuffle_a_row_per_follow_and_candidate(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    follows = [
        (user, followee)
        for user in range(300)
        for followee in rng.sample(range(300), 10)
    ]
    edges_df = materialize(make_edges_df(spark, follows))
    top_df = materialize(friends_of_friends.top_candidates(edges_df))
    explained_df, n_rows = measure_shuffle(
        monkeypatch, lambda: friends_of_friends.add_explanations(top_df, edges_df)
    )
    assert as_multiset(
        explained_df.select("user_id", "pos", "candidate", "n_via")
    ) == as_multiset(top_df)
    assert n_rows < 10 * len(follows)


def test_hub_followees_are_not_shuffled_to_each_follower(spark, monkeypatch):
    star_df = materialize(
        spark.range(1, 3001).selectExpr(
            "stack(2, id, 0L, 0L, id) AS (follower, followee)"
        )
    )
    top_df = spark.range(2, 3001).selectExpr("id AS user_id", "1L AS candidate")
    result_df, n_bytes = measure_shuffle(
        monkeypatch,
        lambda: friends_of_friends.add_explanations(top_df, star_df),
        "dataSize",
    )
    assert result_df.filter("n_via = 1 AND via = array(0L)").count() == 2999
    assert n_bytes < 1000 * 3000


def overlapping_hubs(n_hubs: int, n_users: int, out_degree: int) -> set[tuple]:
    """Return edges where each hub follows ``out_degree`` users and is followed by a random half of all users."""
    rng, hubs = random.Random(5), range(-n_hubs, 0)
    edges = {
        (hub, user) for hub in hubs for user in rng.sample(range(n_users), out_degree)
    }
    return edges | {
        (user, hub) for hub in hubs for user in rng.sample(range(n_users), n_users // 2)
    }


@pytest.fixture
def grouped(monkeypatch):
    """Record the hub count of each plan that groups users by hub. Lowers the thresholds so small hubs qualify."""
    hub_counts = []
    original_plan = friends_of_friends._paths_past_hubs
    monkeypatch.setattr(skew, "BUSY_PAIRS", 1000)
    monkeypatch.setattr(friends_of_friends, "HUB_FOLLOWEES", 40)
    monkeypatch.setattr(
        friends_of_friends,
        "_paths_past_hubs",
        lambda *a: hub_counts.append(a[3].count()) or original_plan(*a),
    )
    return hub_counts


def test_skips_hub_grouping_when_each_user_follows_a_distinct_hub_set(spark, grouped):
    edges = overlapping_hubs(40, 200, 50)
    top_df = friends_of_friends.top_candidates(materialize(make_edges_df(spark, edges)))
    assert (
        as_multiset(top_df) == as_multiset(brute_force.friends_of_friends(edges))
        and grouped == []
    )


def test_groups_any_number_of_hubs_when_users_share_hub_sets(spark, grouped):
    edges = {edge for edge in overlapping_hubs(40, 200, 50) if edge[0] < 0}
    edges |= {
        (user, -hub) for user in range(200) for hub in range(1, 41) if (user + hub) % 3
    }
    edges |= {(user, user * 7 % 200) for user in range(1, 200, 2)}
    top_df = friends_of_friends.top_candidates(materialize(make_edges_df(spark, edges)))
    assert as_multiset(top_df) == as_multiset(
        brute_force.friends_of_friends(edges)
    ) and grouped == [40]


def test_single_request_materializes_only_its_neighbourhood(spark, monkeypatch):
    captured_edges = []
    original = friends_of_friends.top_candidates
    monkeypatch.setattr(
        friends_of_friends,
        "top_candidates",
        lambda *a: captured_edges.append(as_multiset(a[0])) or original(*a),
    )
    follows_df = make_edges_df(
        spark, [(1, 2), (1, 2), (2, 3), (3, 4), (0, 1), (5, 2), (1, None)]
    )
    profiles_df = create_small_df(
        spark, [(3, "Ann", None)], "user_id bigint, name string, profile string"
    )
    ids_df = create_small_df(spark, [("1",), ("x",)], "id_param string")
    lookups = Scan(follows_df, "follower"), Scan(profiles_df, "user_id")
    result_df = friends_of_friends.lookup_recommendations(ids_df, *lookups)
    assert collect_as_dict(result_df.select("id_param", "candidates")) == {
        "1": [3],
        "x": [],
    }
    assert captured_edges == [as_multiset([(1, 2, 2), (2, 3, 1)])]


@pytest.mark.parametrize("n_mass, n_accounts", [(24, 1000), (70, 420)])
def test_varied_mass_followers_are_counted_exactly_with_few_join_rows(
    spark, monkeypatch, n_mass, n_accounts
):
    join_dfs, original = [], similarity._contenders
    monkeypatch.setattr(
        similarity,
        "_contenders",
        lambda *a: join_dfs.append(original(*a)) or join_dfs[0],
    )
    rng = np.random.default_rng(6)
    follow_probs = np.repeat([0.55, 4 / n_accounts], [n_mass, n_accounts])
    adjacency = (rng.random((n_accounts, len(follow_probs))) < follow_probs).astype(int)
    result_df = find_similar_accounts(
        materialize(make_edges_df(spark, map(tuple, np.argwhere(adjacency.T).tolist())))
    )

    shared_counts = adjacency @ adjacency.T
    follower_counts = adjacency.sum(axis=1)
    scores = shared_counts / (
        follower_counts + follower_counts[:, None] - shared_counts
    ) - 2 * np.eye(n_accounts)
    assert as_multiset(result_df.drop("similarity")) == as_multiset(
        (user, pos + 1, other, shared_counts[user, other])
        for (user, pos), other in np.ndenumerate(
            np.argsort(-scores, kind="stable")[:, :10]
        )
    )
    assert max_join_output_rows(join_dfs[0]) < (adjacency.sum(axis=0) ** 2).sum() / 50


def test_followers_of_all_accounts_are_not_expanded_into_pairs(spark):
    """Enumerating every pair would produce 5.4 billion rows."""
    mass_follows_df = spark.range(60_000).selectExpr(
        "explode(array(-1L, -2L, -3L)) AS follower", "id AS followee"
    )
    similar_df = materialize(
        find_similar_accounts(
            materialize(
                mass_follows_df.union(make_edges_df(spark, [(-4, 500), (-4, 900)]))
            )
        )
    )
    assert similar_df.count() == 600_000
    nearest = sorted(similar_df.filter("user_id = 500").collect())
    assert [row[2:] for row in nearest] == [
        (900, 4, 1.0),
        *((other, 3, 0.75) for other in range(9)),
    ]


def test_random_walks_shuffle_each_visit_once_and_are_unchanged_by_skew_handling(
    spark, monkeypatch
):
    rng = random.Random(3)
    pairs = {
        (user, followee)
        for user in range(300)
        for followee in [0, *rng.sample(range(300), 5)]
    }
    edges_df = materialize(
        make_edges_df(
            spark, [(user, followee) for user, followee in pairs if user != followee]
        )
    )
    result_df, n_bytes = measure_shuffle(
        monkeypatch, lambda: recommend_by_random_walk(edges_df), "dataSize"
    )
    # Each user's four samples total about 1,300 visits, at 8 bytes per visit.
    assert n_bytes < 1.4 * 300 * 1300 * 8
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    assert as_multiset(recommend_by_random_walk(edges_df)) == as_multiset(result_df)


def area_under_curve(rows, score_col: str) -> float:
    positives, negatives = (
        np.array([row[score_col] for row in rows if row.followed == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_learned_ranking_beats_path_counts_without_data_leakage(
    spark, sample_dir, tmp_path
):
    follows_df = load(spark, sample_dir, "follow_edges")
    scored_rows = sorted(
        train_follow_ranking(follows_df, CUTOFF, str(tmp_path / "all")).collect()
    )
    assert area_under_curve(scored_rows, "score") > area_under_curve(
        scored_rows, "paths"
    )
    assert (tmp_path / "all" / "metadata").is_dir()

    pre_cutoff_df = follows_df.filter(
        F.col("followed_at") < timestamp_ntz_literal(CUTOFF)
    )
    pre_cutoff_rows = sorted(
        train_follow_ranking(pre_cutoff_df, CUTOFF, str(tmp_path / "past")).collect()
    )
    assert [row.score for row in pre_cutoff_rows] == pytest.approx(
        [row.score for row in scored_rows], abs=1e-9
    )
