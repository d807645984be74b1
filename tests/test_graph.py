"""Test components, distances and PageRank against in-memory graph search and linear algebra."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from kithspark.operators.graph import components, cores, coverage, frontier, pagerank
from kithspark.operators.graph.blocks import EdgeBlocks
from kithspark.operators.graph.messages import Graph
from kithspark.queries import ranks
from kithspark.sinks.table import Table
from tests import brute_force
from tests.helpers import (
    as_multiset,
    make_edges_df,
    final_plan,
    collect_as_dict,
    sum_metric,
)


def expected_connected_components(edges) -> list[tuple]:
    adjacency = brute_force.adjacency_lists(
        set(edges) | brute_force.reverse_edges(edges)
    )
    reachable = {
        user: brute_force.shortest_distances(adjacency, user)
        for user in brute_force.users(edges)
    }
    return [(user, min(members), len(members)) for user, members in reachable.items()]


def expected_strong_components(edges) -> list[tuple]:
    adjacency = brute_force.adjacency_lists(edges)
    reachable = {
        user: brute_force.shortest_distances(adjacency, user)
        for user in brute_force.users(edges)
    }
    groups = {
        user: [other for other in others if user in reachable[other]]
        for user, others in reachable.items()
    }
    return [
        (
            user,
            min(group),
            len(group),
            bool(adjacency[user]) and len(group) == len(reachable[user]),
        )
        for user, group in groups.items()
    ]


@pytest.fixture
def sends(monkeypatch):
    """Record one entry per round of message passing."""
    calls = []
    send = Graph.send
    deliver = EdgeBlocks._delivered
    monkeypatch.setattr(Graph, "send", lambda *args: calls.append(1) or send(*args))
    monkeypatch.setattr(
        EdgeBlocks, "_delivered", lambda *args: calls.append(1) or deliver(*args)
    )
    return calls


def test_connected_components_converge_quickly_on_long_chain(spark, sends):
    result_df = components.connected_components(
        make_edges_df(spark, pairwise(range(2000)))
    )
    assert as_multiset(result_df) == as_multiset(
        (user, 0, 2000) for user in range(2000)
    )
    assert len(sends) < 50


def test_early_converged_component_stays_separate_from_contracted_component(spark):
    edges = [*((user, 0) for user in range(1, 9)), *pairwise(range(100, 140))]
    assert as_multiset(
        components.connected_components(make_edges_df(spark, edges))
    ) == as_multiset(expected_connected_components(edges))


def test_strong_components_converge_quickly_on_long_cycle(spark, sends):
    result_df = components.strongly_connected_components(
        make_edges_df(spark, pairwise([*range(500), 0]))
    )
    assert as_multiset(result_df) == as_multiset(
        (user, 0, 500, True) for user in range(500)
    )
    assert len(sends) < 50


def test_strong_components_converge_quickly_on_long_bidirectional_chain(spark, sends):
    chain = list(pairwise(range(500)))
    result_df = components.strongly_connected_components(
        make_edges_df(spark, [*chain, *brute_force.reverse_edges(chain)])
    )
    assert as_multiset(result_df) == as_multiset(
        (user, 0, 500, True) for user in range(500)
    )
    assert len(sends) < 50


def test_core_numbers_converge_quickly_on_long_tail(spark, sends, monkeypatch):
    monkeypatch.setattr(cores, "STEPS_PER_SHORTCUT", 2)
    edges = [*pairwise(range(200)), (0, 30), (10, 20), (300, 301), (302, 302)]
    assert as_multiset(cores.core_numbers(make_edges_df(spark, edges))) == as_multiset(
        brute_force.core_numbers(edges)
    )
    assert len(sends) < 30


def test_strong_components_of_chained_cycles(spark, monkeypatch):
    monkeypatch.setattr(components, "PLAIN_STEPS", 2)
    users = random.Random(4).sample(range(1000), 36)
    edges = [
        *pairwise(users),
        *((users[start + 5], users[start]) for start in range(2, 30, 7)),
    ]
    assert as_multiset(
        components.strongly_connected_components(make_edges_df(spark, edges))
    ) == as_multiset(expected_strong_components(edges))


@pytest.fixture
def steps(monkeypatch):
    """Record the number of rows shuffled and written by each frontier step."""
    row_counts = []
    original_add = frontier.ChangeLog.add

    def recording_add(log, changes, **totals):
        saved, metrics = original_add(log, changes, **totals)
        row_counts.append(
            (
                sum_metric(changes, "^Exchange", "shuffleRecordsWritten"),
                metrics["n_rows"],
            )
        )
        return saved, metrics

    monkeypatch.setattr(frontier.ChangeLog, "add", recording_add)
    return row_counts


def assert_bounded_row_counts(steps, limit: int) -> None:
    n_shuffled, n_written = zip(*steps)
    assert len(steps) >= 3 and max(n_written) <= limit and max(n_shuffled) <= 10 * limit


def test_small_core_level_is_peeled_in_one_step(spark, sends):
    edges = [*pairwise(range(200)), (0, 30), (10, 20)]
    assert as_multiset(cores.core_numbers(make_edges_df(spark, edges))) == as_multiset(
        brute_force.core_numbers(edges)
    )
    assert len(sends) <= cores.FIRST_PEELING + 2


def test_core_level_too_large_for_one_task_is_peeled_from_lowest_degree_users(
    spark, sends, monkeypatch
):
    monkeypatch.setattr(cores, "LINKS_PER_TASK", 500)
    monkeypatch.setattr(cores, "CROWDING_LINKS", 150)
    edges = [*pairwise(range(200)), (0, 30), (10, 20)]
    edges += [(user, hub) for user in range(1000, 1400) for hub in (-3, -1 - user % 2)]
    assert as_multiset(cores.core_numbers(make_edges_df(spark, edges))) == as_multiset(
        brute_force.core_numbers(edges)
    )
    assert len(sends) <= cores.FIRST_PEELING + 2


def test_late_core_number_steps_process_only_the_frontier(spark, steps, monkeypatch):
    monkeypatch.setattr(cores, "FIRST_PEELING", 100)
    edges = [
        *(
            pair
            for start in range(0, 1000, 4)
            for pair in combinations(range(start, start + 4), 2)
        ),
        (0, -1),
    ]
    edges += pairwise(range(-1, -9, -1))
    assert as_multiset(cores.core_numbers(make_edges_df(spark, edges))) == as_multiset(
        brute_force.core_numbers(edges)
    )
    assert_bounded_row_counts(steps[2:], 5)


def test_late_strong_component_steps_process_only_the_frontier(spark, steps):
    cycles = [[0, user, -user, 0] for user in range(1, 300)] + [
        [0, *range(1000, 1020), 0]
    ]
    edges = [pair for cycle in cycles for pair in pairwise(cycle)]
    assert as_multiset(
        components.strongly_connected_components(make_edges_df(spark, edges))
    ) == as_multiset(expected_strong_components(edges))
    assert_bounded_row_counts(steps[-8:], 20)


def test_late_pagerank_steps_process_only_the_frontier(spark, steps, monkeypatch):
    monkeypatch.setattr(pagerank, "EXTRAPOLATE_AT", 1)
    edges = [
        *pairwise([*range(600), 0]),
        *pairwise([*range(1000, 1008), 1004]),
        (1007, 2000),
        (1005, 2000),
    ]
    with Graph(make_edges_df(spark, edges)) as graph:
        actual = collect_as_dict(
            pagerank.pagerank_until_converged(graph, tolerance=0.01)
        )
    assert actual == pytest.approx(brute_force.stationary_ranks(edges), rel=0.01)
    assert_bounded_row_counts(steps[-8:], 10)


@pytest.mark.parametrize("broadcast_users", [100, 0])
def test_change_log_compacts_as_it_grows_and_supports_lookup_by_user(
    spark, monkeypatch, broadcast_users
):
    monkeypatch.setattr(frontier, "MAX_PARTS", 2)
    monkeypatch.setattr(frontier, "BROADCAST_USERS", broadcast_users)
    log = frontier.ChangeLog(
        lambda df: df.groupBy("user_id").agg(F.sum("n").alias("n"))
    )
    sizes = [300, 5, 4, 3, 300, 300, 1]
    for size in sizes:
        log.add(spark.range(size).selectExpr("id AS user_id", "1L AS n"))
    assert collect_as_dict(log.current()) == {
        user: sum(user < size for size in sizes) for user in range(300)
    }
    rows = log.about(spark.range(2).toDF("user_id"), 2).collect()
    assert sum(row.n for row in rows if row.user_id < 2) == 13 and len(rows) < 20


def test_greedy_max_coverage_selects_beyond_initial_candidates(spark, monkeypatch):
    monkeypatch.setattr(coverage, "CANDIDATES", 2)
    audiences = {
        1: range(10),
        2: range(9),
        3: range(8),
        6: [8, 9, 10],
        5: [11],
        4: [12],
    }
    selected_df = coverage.greedy_max_coverage(
        make_edges_df(spark, ((a, b) for b, users in audiences.items() for a in users))
    )
    assert [(row.user_id, row.new_reach) for row in selected_df.collect()] == [
        (1, 10),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_pagerank_redistributes_dangling_node_rank(spark):
    with Graph(make_edges_df(spark, [(1, 2)])) as graph:
        assert collect_as_dict(pagerank.pagerank(graph, iterations=1)) == pytest.approx(
            {1: 0.575, 2: 1.425}
        )


def test_pagerank_continues_after_cache_is_cleared(spark):
    with Graph(make_edges_df(spark, [(1, 2), (2, 3), (3, 1)])) as graph:
        first_iteration = pagerank.advance(graph, pagerank.start(graph))
        spark.catalog.clearCache()
        assert collect_as_dict(
            pagerank.pagerank(graph, 2, ranking=first_iteration)
        ) == pytest.approx({1: 1, 2: 1, 3: 1})


def test_send_does_not_reshuffle_edges(spark):
    with Graph(make_edges_df(spark, [(1, 2), (1, 3), (2, 3)])) as graph:
        graph.send(graph.users).collect()
        plan_above_cache = final_plan(graph.send(graph.users)).split(
            "TableCacheQueryStage"
        )[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
