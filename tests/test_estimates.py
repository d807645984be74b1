"""Tests that each estimate is within its stated error bound of the exact value."""

import random
from collections import Counter

import numpy as np
import pytest
from kithspark.operators.text import sketches
from tests import brute_force
from tests.helpers import make_lines_df


def assert_close(estimates: dict, expected: dict, share: float, abs_tol: int):
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - exact) <= max(share * exact, abs_tol)
        for key, exact in expected.items()
    )


def exact_two_hop_audiences(edges) -> dict:
    followers = brute_force.adjacency_lists(brute_force.reverse_edges(edges))
    return {
        user: len(
            {user}.union(
                direct_followers,
                *(followers[follower] for follower in direct_followers)
            )
        )
        for user, direct_followers in list(followers.items())
    }


def count_pairs_within_hops(edges) -> dict:
    adjacency = brute_force.adjacency_lists(edges)
    distance_maps = (
        brute_force.shortest_distances(adjacency, user)
        for user in brute_force.users(edges)
    )
    hop_counts = Counter(
        distance for distances in distance_maps for distance in distances.values()
    )
    return {
        max_hops: sum(n for distance, n in hop_counts.items() if distance <= max_hops)
        for max_hops in range(1, 7)
    }


def assert_frequent_phrases(rows, lines, share):
    for length in range(1, 6):
        exact_counts = brute_force.phrase_counts(lines, length)
        total = exact_counts.total()
        reported = {row.phrase: row for row in rows if row.n_words == length}
        assert {
            phrase for phrase, n in exact_counts.items() if n >= share * total
        } <= reported.keys()
        for phrase, row in reported.items():
            assert row.total == total
            assert (
                abs(row.n - exact_counts[phrase])
                <= share / 2 * total
                <= exact_counts[phrase]
            )


def test_frequent_phrases_when_long_tail_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5000)]
    weights = 1 / np.arange(1, 5001)
    lines = [" ".join(rng.choices(vocabulary, weights, k=100)) for _ in range(300)] + [
        "a b c d e"
    ] * 400
    assert_frequent_phrases(
        sketches.frequent_phrases(make_lines_df(spark, *lines), 0.01).collect(),
        lines,
        0.01,
    )
