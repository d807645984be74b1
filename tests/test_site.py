"""Tests for the output of the site request jobs. All passwords are dummy test values."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kithspark.jobs import site
from kithspark.operators.site import accounts, feeds, responses
from kithspark.operators.site.replay import replay_timelines
from kithspark.plans.scratch import materialize
from kithspark.plans.small import create_small_df
from kithspark.sources.tables import SCHEMAS, load
from tests.helpers import (
    as_multiset,
    make_edges_df,
    collect_as_dict,
    measure_shuffle,
    stop,
)


def parse_responses(spark, output_dir, route) -> dict:
    bodies = defaultdict(str)
    for row in sorted(
        site.response_table(spark, str(output_dir), route).read().collect()
    ):
        bodies[row.id_param] += row.response
    assert all(
        body.startswith("returnRes(") and body.endswith(")") for body in bodies.values()
    )
    return {
        id_param: json.loads(body[len("returnRes(") : -1])
        for id_param, body in bodies.items()
    }


def expected_profile(row) -> dict:
    return {
        field: row[field] for field in ("name", "profile") if row[field] is not None
    }


def expected_post(row) -> dict:
    try:
        document = json.loads(row.doc)
    except ValueError:
        document = None
    placeholder = {"pid": row.pid, "fault": "not_a_json_object", "doc": row.doc}
    return document if isinstance(document, dict) else placeholder


def test_response_body_is_shuffled_once(spark, monkeypatch):
    # The post content is synthetic.
    doc = json.dumps({"content": "la " * 3000})
    profile_schema = "id_param string, pos bigint, name string, profile string"
    profiles_df, followers_df = (
        create_small_df(spark, [("1", 1, name, None)], profile_schema) for name in "AB"
    )
    rows = [("1", pos, pos, doc) for pos in range(1, 31)]
    posts_df = create_small_df(
        spark, rows, "id_param string, pos bigint, pid bigint, doc string"
    )

    def build_responses():
        parts_df = responses.build_timeline_responses(
            profiles_df.drop("pos"), followers_df, posts_df
        )
        return responses.merge_response_parts(materialize(parts_df))

    result_df, n_bytes = measure_shuffle(monkeypatch, build_responses, "dataSize")
    expected_body = (
        'returnRes({"name":"A","followers":[{"name":"B"}],"posts":['
        + ",".join([doc] * 30)
        + "]})"
    )
    assert n_bytes < 1.5 * len(expected_body)
    assert as_multiset(result_df) == as_multiset([("1", expected_body, 1, 30)])


def test_replay_scales_for_user_with_many_followees_and_requests(spark):
    """Joining every request to every followee would produce 900 million rows."""
    event_time = F.expr("TIMESTAMP_NTZ '2025-01-01' + INTERVAL '1' MINUTE * id")
    minutes_df = spark.range(30_000).withColumn("at", event_time)
    timelines_df = replay_timelines(
        minutes_df.selectExpr("id AS req_id", "'7' AS id_param", "at AS requested_at"),
        minutes_df.selectExpr("7L AS follower", "id AS followee", "at AS followed_at"),
        minutes_df.selectExpr("id AS pid", "id AS uid", "string(at) AS posted"),
    )
    match_counts_df = timelines_df.groupBy(
        F.expr("pid = greatest(req_id - 29, 0) + pos - 1")
    ).count()
    assert collect_as_dict(match_counts_df) == {
        True: sum(min(req_id + 1, 30) for req_id in range(30_000))
    }


def test_login_requires_only_accounts_store(spark, odd_dir, tmp_path):
    stores = site.Stores({"accounts": load(spark, odd_dir, "accounts")}.__getitem__)
    responses_df = site.answer_route(
        "login", load(spark, odd_dir, "site_requests"), stores, str(tmp_path)
    )
    rejected_responses = {
        row.response for row in responses_df.filter("NOT matched").collect()
    }
    assert rejected_responses == {'returnRes({"name":"Unauthorized","profile":"#"})'}


def test_login_requires_exact_credential_match(spark):
    accounts_df = create_small_df(
        spark, [(7, "pw", None, "a.png"), (8, None, "Bo", "b.png")], SCHEMAS["accounts"]
    )
    attempts = [
        ("7", "pw"),
        ("7", "PW"),
        ("7", "pw "),
        ("07", "pw"),
        ("8", None),
        ("7", "' OR '1'='1"),
    ]
    result_df = accounts.check_logins(
        create_small_df(spark, attempts, "id_param string, pwd_param string"),
        accounts_df,
    )
    rejected_rows = [
        (id_param, False, "Unauthorized", "#") for id_param, _ in attempts[1:]
    ]
    assert as_multiset(result_df) == as_multiset(
        [("7", True, None, "a.png"), *rejected_rows]
    )


def test_timeline_keeps_latest_thirty_posts_and_breaks_ties_by_lower_id(spark):
    sizes = (0, 29, 30, 31)
    posts = [
        (100 * size + n, size, f"t{max(n, 1):02}")
        for size in sizes
        for n in range(size)
    ]
    timelines_df = feeds.build_timelines(
        make_edges_df(spark, [(-size, size) for size in sizes]),
        create_small_df(spark, posts, "pid bigint, uid bigint, posted string"),
    )
    pids = [*range(3100, 3131), *range(3000, 3030), *range(2900, 2929)]
    assert [row.pid for row in sorted(timelines_df.collect())] == [
        pid for pid in pids if pid != 3101
    ]
