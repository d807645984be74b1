"""Tests for the table and text sinks, including recovery from interrupted writes."""

import os
import random

import pytest
from pyspark.sql import functions as F

from kithspark.plans.small import create_small_df
from kithspark.sinks import table as table_module
from kithspark.sinks.table import Table
from kithspark.sinks.text import write_tsv
from kithspark.sources.lines import read_tsv
from tests.helpers import as_multiset, collect_as_dict, read_output_lines

SCHEMA = "key string, n bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, key="key")


@pytest.fixture
def failing_rows(spark):
    n = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("stopped"))
    return spark.range(4, numPartitions=2).select(F.lit("x").alias("key"), n.alias("n"))


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    assert table.read().collect() == []
    assert table.last_label() is None


def test_upsert_replaces_or_deletes_all_rows_for_key(table, frame):
    table.upsert(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(frame(("a", 5), ("d", 6)), clear=frame(("a", 0), ("b", 0)))
    assert as_multiset(table.read()) == as_multiset([("a", 5), ("c", 4), ("d", 6)])
    assert as_multiset(table.read(matching=frame(("a", 0), ("b", 0)))) == as_multiset(
        [("a", 5)]
    )


def test_labelled_write_is_idempotent(table, frame):
    table.accumulate(frame(("a", 1), ("b", 1)), "first")
    for _ in range(2):
        assert collect_as_dict(table.accumulate(frame(("a", 2)), "second")) == {"a": 3}
    assert collect_as_dict(table.read()) == {"a": 3, "b": 1}


def test_failed_write_leaves_table_intact(table, frame, failing_rows):
    table.replace(frame(("a", 1)))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_rows)
    assert collect_as_dict(table.read()) == {"a": 1}
    table.replace(frame(("b", 2)))
    assert collect_as_dict(table.read()) == {"b": 2}
    assert collect_as_dict(snapshot_df) == {"a": 1}


def test_compaction_preserves_rows(table, frame, monkeypatch):
    monkeypatch.setattr(table_module, "MERGE_FAN_IN", 2)
    rng, expected = random.Random(5), {}
    for value in range(11):
        upserted_key, deleted_key = rng.sample("abcde", 2)
        table.upsert(frame((upserted_key, value)), clear=frame((deleted_key, 0)))
        expected[upserted_key] = value
        expected.pop(deleted_key, None)
        assert collect_as_dict(table.read()) == expected
    active_dirs = {
        os.path.dirname(uri.removeprefix("file://"))
        for uri in table.read().inputFiles()
    }
    assert len(active_dirs) == 3
    assert (
        set(table.superseded())
        == {entry.path for entry in os.scandir(table.folder)} - active_dirs
    )


def test_append_new_skips_existing_keys(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="n")
    table.append_new(frame(("a", 1), ("b", None)), "key")
    assert collect_as_dict(table.append_new(frame(("a", 9), ("c", 2)), "key")) == {
        "c": 2
    }
    assert collect_as_dict(table.read()) == {"a": 1, "b": None, "c": 2}
    assert len(list(tmp_path.glob("*/n=*"))) == 3


def test_rejects_invalid_write_mode_or_label(spark, table, frame):
    with pytest.raises(ValueError):
        table.append(frame())
    with pytest.raises(ValueError):
        table.upsert(frame(), "../elsewhere")
    with pytest.raises(ValueError):
        Table(spark, table.folder, SCHEMA).upsert(frame())


def test_text_round_trip(spark, tmp_path):
    rows = [('\ufeff"a ', 0.1 + 0.2), ("é", 1e-20)]
    schema = "key string, value double"
    write_tsv(create_small_df(spark, rows, schema), str(tmp_path))
    assert as_multiset(read_tsv(spark, str(tmp_path), schema)) == as_multiset(rows)


def test_write_tsv_allows_rerun_after_failure_but_not_after_success(
    tmp_path, frame, failing_rows
):
    with pytest.raises(Exception, match="stopped"):
        write_tsv(failing_rows, str(tmp_path))
    write_tsv(frame(("a", 1)), str(tmp_path))
    with pytest.raises(FileExistsError, match="already holds a finished run"):
        write_tsv(frame(("b", 2)), str(tmp_path))
    assert read_output_lines(tmp_path) == ["a\t1"]


def test_temporary_files_from_killed_run_are_not_committed(tmp_path, frame):
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_202501010000_0000_m_000000"
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-00000-killed.txt").write_text("stale\t9\n")
    write_tsv(frame(("a", 1)), str(tmp_path))
    assert read_output_lines(tmp_path) == ["a\t1"]
    assert (tmp_path / "_SUCCESS").exists()


def test_write_tsv_rejects_and_preserves_directory_with_unrelated_files(
    tmp_path, frame
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_tsv(frame(("a", 1)), str(tmp_path))
    assert os.listdir(tmp_path) == ["notes.txt"]
