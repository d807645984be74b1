"""Test keyed table updates against in-memory rows, and requests served from the updated stores."""

import random
from datetime import datetime

import pytest
from kithspark.jobs import lookups
from kithspark.plans import skew
from kithspark.plans.small import create_small_df
from kithspark.sinks import keyed
from kithspark.sinks.keyed import KeyedTable
from kithspark.sinks.patched import PatchedTable
from tests.helpers import (
    Stop,
    as_multiset,
    keys,
    sum_metric,
    stop,
    stored_side_is_shuffled,
)

ROW_SCHEMA = "k bigint, record bigint, v bigint"
EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


def change(spark, folder, record_ids, rows):
    PatchedTable(spark, folder).change(
        keys(spark, *record_ids).toDF("record"),
        create_small_df(spark, rows, ROW_SCHEMA),
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Write a keyed table of 400 records, two per key, and return its path."""
    df = spark.range(400).selectExpr("id div 2 AS k", "id AS record", "0L AS v")
    KeyedTable.write(df, str(tmp_path), "k", 8)
    return str(tmp_path)


def test_changes_insert_rekey_duplicate_and_delete_records_across_rebuild(
    spark, folder
):
    rng, expected, initial_table = (
        random.Random(3),
        [(n // 2, n, 0) for n in range(400)],
        KeyedTable(spark, folder),
    )
    for step, (n_records, id_limit) in enumerate(
        [(12, 20), (12, 20), (150, 450), (12, 20)], 1
    ):
        record_ids = [*rng.sample(range(id_limit), n_records), 500 + step]
        rows = [
            (rng.choice([None, *range(9)]), record_id, step)
            for record_id in record_ids[3:]
        ]
        rows += rows[-2:]
        change(spark, folder, [*record_ids, record_ids[0], None], rows)
        expected = [row for row in expected if row[1] not in record_ids] + [
            row for row in rows if row[0] is not None
        ]
        assert as_multiset(
            PatchedTable(spark, folder).read(keys(spark, None, *range(200)))
        ) == as_multiset(expected)
        assert (KeyedTable(spark, folder).path == initial_table.path) == (step < 3)


def test_patched_table_preserves_bucketing_for_lookups_and_joins(
    spark, folder, monkeypatch, settings
):
    change(spark, folder, [0, 1, 2], [(900, 2, 1)])
    table = PatchedTable(spark, folder)
    result_df = table.read(keys(spark, 1))
    assert (
        as_multiset(result_df) == as_multiset([(1, 3, 0)])
        and sum_metric(result_df, "keyed_", "numFiles") == 1
    )

    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored_rows = [(900, 2, 1), *((n // 2, n, 0) for n in range(3, 400))]
    probe_keys = [None, -1, *range(200), *[900] * 60, *[0] * 60]
    matched = [row for k in probe_keys for row in stored_rows if row[0] == k]
    inner_df = table.join(keys(spark, *probe_keys))
    assert as_multiset(inner_df) == as_multiset(
        matched
    ) and not stored_side_is_shuffled(inner_df)
    unmatched = [(k, None, None) for k in probe_keys if k in (None, -1, 0)]
    assert as_multiset(table.join(keys(spark, *probe_keys), "left")) == as_multiset(
        matched + unmatched
    )
    with pytest.raises(ValueError):
        table.join(keys(spark, 1), "full")


def test_interrupted_change_has_no_effect_and_rebuild_discards_patch(
    spark, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(keyed, "write_note", stop)
        change(spark, folder, [0], [])
    assert as_multiset(PatchedTable(spark, folder).read(keys(spark, 0))) == as_multiset(
        [(0, 0, 0), (0, 1, 0)]
    )
    change(spark, folder, [0], [])
    KeyedTable.write(create_small_df(spark, [(0, 0, 5)], ROW_SCHEMA), folder, "k")
    assert as_multiset(PatchedTable(spark, folder).read(keys(spark, 0))) == as_multiset(
        [(0, 0, 5)]
    )


def test_refresh_rejects_changes_to_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="acounts"):
        lookups.refresh_keyed_stores(
            lookups.Stores({}.get), {"acounts": keys(spark)}, str(tmp_path)
        )
