"""Tests for bitmap-encoded graphs and incremental crawl merges against plain Python edge sets."""

import random

import pytest

from kithspark import cli
from kithspark.jobs.crawls import CrawledGraph
from kithspark.operators.graph.bitmaps import (
    bitmap_degrees,
    to_bitmaps,
    to_edges,
    union_bitmaps,
)
from kithspark.plans.small import create_small_df
from kithspark.sinks.table import Table
from tests import brute_force
from tests.helpers import Stop, as_multiset, make_edges_df, stop, write_text_files

_rng = random.Random(12)
IDS = [*range(60, 70), 0, 127, 128, 10**18 - 1]
FILES = {
    name: [tuple(_rng.choices(IDS[: 6 + 2 * n], k=2)) for _ in range(40)]
    for n, name in enumerate("Aabcé")
}
FILES["b"] = []


def lines(spark, file_names):
    rows = [
        (name, line)
        for name in file_names
        for line in ["no tab", *(f"{a}\t{b}" for a, b in FILES[name])]
    ]
    return create_small_df(spark, rows, "file_name string, line string")


def expected_report() -> list[tuple]:
    edges, prev_totals, rows = set(), (0, 0, 0), []
    for name, pairs in FILES.items():
        edges |= set(pairs)
        totals = (
            len(edges),
            len(brute_force.users(edges)),
            sum(a < b and (b, a) in edges for a, b in edges),
        )
        rows.append(
            (
                name,
                len(set(pairs)),
                *(new - old for new, old in zip(totals, prev_totals)),
                *totals,
            )
        )
        prev_totals = totals
    return rows


def test_bitmap_union_contains_exactly_the_edges_of_both_graphs(spark):
    ids = [*IDS, -1, -64, -65, 2**63 - 1, -(2**63)]
    pairs = [tuple(_rng.choices(ids, k=2)) for _ in range(200)]
    graph = union_bitmaps(
        to_bitmaps(make_edges_df(spark, pairs[:120])).union(
            to_bitmaps(make_edges_df(spark, pairs[80:]))
        )
    )
    assert as_multiset(to_edges(graph)) == as_multiset(
        (a, b, (b, a) in pairs) for a, b in set(pairs)
    )
    followees, followers = (
        brute_force.adjacency_lists(edges)
        for edges in (set(pairs), brute_force.reverse_edges(pairs))
    )
    assert as_multiset(bitmap_degrees(graph)) == as_multiset(
        (
            user,
            len(followers[user]),
            len(followees[user]),
            len(set(followers[user]) & set(followees[user]) - {user}),
        )
        for user in ids
    )


def test_high_degree_user_is_split_into_many_small_rows(spark):
    graph = to_bitmaps(
        spark.range(64_000).selectExpr("id AS follower", "7L AS followee")
    )
    assert graph.filter("user_id = 7").count() == 1000


def test_incremental_merge_is_idempotent_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    graph = CrawledGraph(spark, str(tmp_path))
    graph.merge(lines(spark, "Aa"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "append", stop)
        graph.merge(lines(spark, "bc"))
    for file_names in ("b", "acé", "Aabcé"):
        CrawledGraph(spark, str(tmp_path)).merge(lines(spark, file_names))
    assert as_multiset(graph.report()) == as_multiset(expected_report())
    edges = {pair for pairs in FILES.values() for pair in pairs}
    assert as_multiset(to_edges(graph.bitmaps()).drop("is_mutual")) == as_multiset(
        edges
    )
    assert graph._stored().selectExpr("sum(bit_count(followees))").first()[0] == len(
        edges
    )


def test_cli_merges_directory_of_crawl_files(spark, tmp_path):
    cli.main(
        [
            "merge-crawl",
            write_text_files(tmp_path / "in", a=["1\t2"], b=["02\t1\tx"]),
            f"{tmp_path}/graph",
        ]
    )
    report = CrawledGraph(spark, f"{tmp_path}/graph").report()
    assert as_multiset(report.drop("file_name")) == as_multiset(
        [(1, 1, 2, 0, 1, 2, 0), (1, 1, 0, 1, 2, 2, 1)]
    )
