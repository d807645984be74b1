"""Tests for PageRank iterations over packed edge blocks."""

import pytest

from kithspark.operators.graph import messages, pagerank
from kithspark.operators.graph.messages import Graph
from tests.helpers import make_edges_df, collect_as_dict, measure_shuffle


def test_iteration_does_not_shuffle_a_row_per_user_or_edge(spark, monkeypatch):
    edges = [
        (user, (user + 7 * step) % 500) for user in range(500) for step in range(1, 9)
    ]
    with Graph(make_edges_df(spark, edges)) as ring_graph:
        first_state = pagerank.advance(ring_graph, pagerank.start(ring_graph))
        ranks_df, n_rows = measure_shuffle(
            monkeypatch, lambda: pagerank.advance(ring_graph, first_state).ranks
        )
    assert collect_as_dict(ranks_df) == pytest.approx(dict.fromkeys(range(500), 1))
    assert n_rows < 50


def test_hub_rank_propagates_through_blocks_without_users(spark, monkeypatch):
    monkeypatch.setattr(messages, "NEIGHBOURS_PER_LIST", 1)
    monkeypatch.setattr(messages, "blocks_for", lambda *_: 11)
    edges_df = make_edges_df(spark, [*((0, user) for user in range(1, 5)), (1, 0)])
    with Graph(
        edges_df.selectExpr("string(follower)", "string(followee)")
    ) as star_graph:
        ranks = collect_as_dict(
            pagerank.pagerank(star_graph, iterations=2, damping=0.5)
        )
    assert ranks == pytest.approx({"0": 1.24, **dict.fromkeys("1234", 0.94)})
