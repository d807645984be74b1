"""Lookups by key: right answers, and only the part of a store that they need read or shuffled."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from kithspark.jobs import lookups, site
from kithspark.plans import lookup, skew
from kithspark.plans.scratch import materialize
from kithspark.plans.small import create_small_df
from kithspark.queries.requests import KEYED_LOOKUP_JOB_SQL
from kithspark.sinks import keyed
from kithspark.sinks.keyed import KeyedTable
from kithspark.sinks.table import Table
from kithspark.sources.cells import EdgesByEnd
from kithspark.sources.tables import SCHEMAS
from kithspark.streaming.site import FailedLoginAlerts, LoginChecks
from tests.helpers import (
    Stop,
    as_multiset,
    keys,
    sum_metric,
    measure_shuffle,
    stop,
    stored_side_is_shuffled,
)

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


def test_one_key_opens_one_file_in_a_later_session_too(spark, tmp_path):
    folder = str(tmp_path / "it's a table")
    KeyedTable.write(
        spark.range(4000).selectExpr("nullif(id div 2, 5) AS k", "id AS v"),
        folder,
        "k",
        16,
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    later = spark.newSession()
    found = KeyedTable(later, folder).read(keys(later, 70, 70, None))
    assert as_multiset(found) == as_multiset([(70, 140), (70, 141)])
    assert (
        sum_metric(found, "keyed_", "numPartitions")
        == sum_metric(found, "keyed_", "numFiles")
        == 1
    )


def test_a_batch_of_keys_opens_only_their_buckets(spark, tmp_path):
    table = KeyedTable.write(
        spark.range(4000).selectExpr("id AS k", "-id AS v"), str(tmp_path), "k", 40
    )
    found = table.read(keys(spark, *range(12)))
    assert as_multiset(found) == as_multiset((n, -n) for n in range(12))
    assert sum_metric(found, "keyed_", "numFiles") <= 12


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_join_leaves_stored_rows_in_place_and_splits_hot_keys(
    spark, tmp_path, monkeypatch, settings, how
):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored = [(7, 0)] * 600 + [(k, k) for k in range(1200)]
    asking = (
        [(8, n) for n in range(300)]
        + [(None, n) for n in range(99)]
        + [(k, 0) for k in range(-5, 600)]
    )
    table = KeyedTable.write(
        create_small_df(spark, stored, "k bigint, v bigint"), str(tmp_path), "k", 12
    )
    joined = table.join(create_small_df(spark, asking, "k bigint, w bigint"), how)

    unmatched = [None] if how == "left" else []
    expected = [
        (k, w, v)
        for k, w in asking
        for v in [v for key, v in stored if key == k] or unmatched
    ]
    assert as_multiset(joined) == as_multiset(expected)
    assert not stored_side_is_shuffled(joined) and sum_metric(
        joined, "SortMergeJoin", "numOutputRows"
    )
    assert stored_side_is_shuffled(table._rows.groupBy("v").count())
    assert table._rows.groupBy("_bucket").count().agg(F.max("count")).first()[0] < 350


def test_a_stopped_write_leaves_the_earlier_table(spark, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path))
    KeyedTable.write(keys(spark, 1), str(tmp_path), "k")
    monkeypatch.setattr(keyed, "write_note", stop)
    with pytest.raises(Stop):
        KeyedTable.write(keys(spark, 2), str(tmp_path), "k")
    assert as_multiset(
        KeyedTable(spark, str(tmp_path)).read(keys(spark, 1, 2))
    ) == as_multiset([(1,)])


def test_a_half_written_note_hides_neither_the_earlier_table_nor_the_next(
    spark, tmp_path
):
    KeyedTable.write(keys(spark, 1), str(tmp_path), "k")
    # This note is cut short on purpose.
    (tmp_path / "_layout00000002").write_text('{"name": "keyed_')
    assert as_multiset(KeyedTable(spark, str(tmp_path)).whole()) == as_multiset([(1,)])
    assert as_multiset(
        KeyedTable.write(keys(spark, 2), str(tmp_path), "k").whole()
    ) == as_multiset([(2,)])


def test_few_keys_are_pushed_to_an_export_and_many_are_joined(spark, monkeypatch):
    monkeypatch.setattr(lookup, "PUSHED_KEYS", 3)
    export = lookup.Scan(
        materialize(spark.range(0, 4000, 1, 20).selectExpr("id AS k", "-id AS v")), "k"
    )
    few = export.read(keys(spark, 70, 70, None, 3999))
    many = export.read(keys(spark, 1, 2, 3, 3, None))
    assert (
        as_multiset(few) == as_multiset([(70, -70), (3999, -3999)])
        and sum_metric(few, "Scan parquet", "numOutputRows") <= 400
    )
    assert (
        as_multiset(many) == as_multiset((n, -n) for n in (1, 2, 3))
        and sum_metric(many, "Join", "numOutputRows") == 3
    )
    assert export.read(keys(spark, None)).isEmpty()


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_overwritten_and_deleted_cells_do_not_show_through_a_lookup(
    spark, monkeypatch, pushed_keys
):
    monkeypatch.setattr(lookup, "PUSHED_KEYS", pushed_keys)
    followees = {
        "kept": [b"1"],
        "left": [b"1", b"2"],
        "came": [b"2", b"1"],
        "gone": [b"1", None],
    }
    cells = [(key, "data", "follower", b"9", EARLY) for key in followees]
    for key, values in followees.items():
        cells += [
            (key, "data", "followee", *version)
            for version in zip(values, (EARLY, LATE))
        ]
    found = EdgesByEnd(
        create_small_df(spark, cells, SCHEMAS["follow_cells"]), "followee"
    )
    found = found.read(create_small_df(spark, [("1",)], "id string"))
    assert as_multiset(found) == as_multiset([("kept", "9", "1"), ("came", "9", "1")])


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_one_request_shuffles_only_its_own_rows_of_the_exports(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(lookup, "PUSHED_KEYS", pushed_keys)

    def cells(pairs: str):
        rows = spark.range(20_000).selectExpr(
            "string(id) AS row_key", f"stack(2, {pairs}) AS (qualifier, n)"
        )
        value = "binary(string(n)) AS cell_value"
        return rows.selectExpr("*", "'data' AS col_family", value, "0 AS written_at")

    exports = {
        "follow_cells": cells("'follower', id, 'followee', id div 4"),
        "profile_cells": cells("'name', id, 'url', id"),
        "accounts": spark.range(20_000).selectExpr(
            "id AS user_id", "'n' AS user_name", "'u' AS url"
        ),
        "posts": spark.range(20_000).selectExpr(
            "id AS pid", "id AS uid", "'' AS posted", "'{}' AS doc"
        ),
    }
    stores = lookups.Stores(
        {name: materialize(rows) for name, rows in exports.items()}.__getitem__
    )
    request = create_small_df(
        spark, [(1, "timeline", "100", None, EARLY, EARLY)], SCHEMAS["site_requests"]
    )
    job = partial(site.answer_route, "timeline", request, stores, str(tmp_path))
    answer, n_rows = measure_shuffle(monkeypatch, job)
    assert as_multiset(answer.select("section")) == {
        ("profile",): 1,
        ("follower",): 4,
        ("post",): 1,
    }
    assert n_rows < 200


def test_one_login_shuffles_only_its_own_account(spark, tmp_path, monkeypatch):
    # The password is made up for the test.
    rows = spark.range(9000).selectExpr(
        "id AS user_id", "'pw' AS passwd", "'n' AS user_name", "'u' AS url"
    )
    stores = lookups.Stores({"accounts": materialize(rows)}.__getitem__)
    request = create_small_df(
        spark, [(1, "login", "100", "pw", EARLY, EARLY)], SCHEMAS["site_requests"]
    )
    job = partial(site.answer_route, "login", request, stores, str(tmp_path))
    answer, n_rows = measure_shuffle(monkeypatch, job)
    assert (
        as_multiset(answer.select("matched", "name")) == {(True, "n"): 1}
        and n_rows < 10
    )

    def micro_batch(stream):
        stream.apply(request, "batch0")
        return stream.result.read()

    for kind in (LoginChecks, FailedLoginAlerts):
        stream = kind(spark, f"{tmp_path}/{kind.__name__}", stores.read("accounts"))
        assert measure_shuffle(monkeypatch, partial(micro_batch, stream))[1] < 10
