"""Tests for the streaming jobs on out-of-order input across micro-batches, with restarts in between."""

import os
import random
from datetime import datetime

import pytest

from kithspark import cli
from kithspark.queries import streams
from kithspark.sinks.table import Table
from kithspark.sources.tables import load, read_stream
from kithspark.streaming.follows import FollowerCounts, Recommendations
from tests import brute_force, odd_tables
from tests.helpers import Stop, as_multiset, make_edges_df

EXPECTED_RESULT_SQL = {
    "phrase-counts": streams.STREAM_NGRAM_COUNTS_SQL,
    "completions": streams.STREAM_SUGGESTION_REFRESH_SQL,
    "follower-counts": streams.STREAM_FOLLOWER_COUNTS_SQL,
    "follow-backs": streams.STREAM_FOLLOW_BACKS_SQL,
    "recommendations": streams.STREAM_RECOMMENDATIONS_SQL,
    "login-checks": streams.STREAM_LOGIN_CHECKS_SQL,
    "failed-logins": streams.STREAM_FAILED_LOGIN_WINDOWS_SQL,
    "timelines": streams.STREAM_TIMELINES_SQL,
    "profiles": streams.STREAM_PROFILE_UPSERTS_SQL,
}


@pytest.fixture
def stops(monkeypatch):
    """Simulate a crash after each table write in the second micro-batch and record the affected table paths."""
    table_paths, original_write = [], Table._write

    def write_then_crash(table, df, first, last, label):
        part = original_write(table, df, first, last, label)
        if label == "batch1":
            table_paths.append(table.folder)
            raise Stop
        return part

    monkeypatch.setattr(Table, "_write", write_then_crash)
    return table_paths


def test_running_job_deletes_recommendation_list_that_becomes_empty(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    now = datetime(2025, 1, 1)
    input_dir.mkdir()
    job = Recommendations(spark, str(tmp_path / "job"))
    query = job.start(
        read_stream(spark, str(input_dir), job.source), interval="100 milliseconds"
    )

    def ingest_file(name, *edges):
        odd_tables.write_file(
            tmp_path / name, job.source, [(*edge, now, now) for edge in edges]
        )
        (input_dir / name).hardlink_to(tmp_path / name)
        query.processAllAvailable()
        return as_multiset(job.result.read())

    try:
        assert ingest_file("first.parquet", (1, 2), (2, 3)) == as_multiset(
            [(1, 1, 3, 1)]
        )
        assert ingest_file("second.parquet", (1, 3)) == as_multiset([])
    finally:
        query.stop()


def test_new_follow_rewrites_only_changed_recommendation_lists(spark, tmp_path):
    """Users 100 to 119 all follow 7. Only 100 has a second path to 50, and 101 already follows 50."""
    edges = {
        *((user, 7) for user in range(100, 120)),
        *((7, user) for user in range(20, 32)),
    }
    edges |= {(100, 8), (8, 50), (101, 8), (101, 50)}
    job = Recommendations(spark, str(tmp_path))
    job.apply(make_edges_df(spark, edges), "batch0")
    job.apply(make_edges_df(spark, [(7, 50), (7, 20)]), "batch1")
    assert as_multiset(job.result.read()) == as_multiset(
        brute_force.friends_of_friends(edges | {(7, 50)})
    )
    assert {
        row.user_id
        for row in spark.read.parquet(f"{job.result.folder}/*batch1").collect()
    } == {100}


def test_processes_files_regardless_of_modification_time(spark, tmp_path):
    job = FollowerCounts(spark, str(tmp_path / "job"))
    now = datetime(2025, 1, 1)
    (tmp_path / "inbox").mkdir()
    for follower, mtime in [(1, 2e9), (2, 1e9)]:
        path = tmp_path / "inbox" / f"{follower}.parquet"
        odd_tables.write_file(path, job.source, [(follower, 7, now, now)])
        os.utime(path, (mtime, mtime))
        counts_df = job.catch_up(read_stream(spark, str(path.parent), job.source))
    assert counts_df.collect() == [(7, 2, 2, now)]


def test_phrase_counts_do_not_use_state_store(spark, tmp_path):
    (job_class, _), now = cli.STREAMS["phrase-counts"], datetime(2025, 1, 1)
    job = job_class(spark, str(tmp_path / "job"))
    (tmp_path / "inbox").mkdir()
    odd_tables.write_file(
        tmp_path / "inbox" / "0.parquet", job.source, [(1, "a.txt", "a a", now)]
    )
    counts_df = job.catch_up(read_stream(spark, str(tmp_path / "inbox"), job.source))
    assert as_multiset(counts_df) == as_multiset(
        [("a", 2, now, now), ("a a", 1, now, now)]
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
