"""Tests for search bar suggestions served from models keyed by the typed text."""

from datetime import datetime
from functools import partial

import pytest

from kithspark import cli
from kithspark.jobs import search_bar
from kithspark.operators.text import search
from kithspark.plans.small import create_small_df
from kithspark.sinks.keyed import KeyedTable
from tests import odd_tables
from tests.helpers import as_multiset, sum_metric, measure_shuffle, write_text_files


def make_typed_inputs_df(spark, *texts):
    rows = [(input_id, None, text) for input_id, text in enumerate(texts)]
    return create_small_df(
        spark, rows, "input_id bigint, user_id bigint, typed_text string"
    )


def test_lookup_keys_are_last_word_or_up_to_four_suffixes_after_trailing_space(spark):
    inputs_df = make_typed_inputs_df(
        spark, "one two Th", "a b c d e ", "x  y ", "y", "", " ", "42", None
    )
    expected_keys = ["th", "e", "d e", "c d e", "b c d e", "y", "x y"]
    assert as_multiset(search.get_lookup_keys(inputs_df)) == as_multiset(
        (key,) for key in expected_keys
    )


def test_single_input_reads_one_file_and_shuffles_only_matching_rows(
    spark, tmp_path, monkeypatch
):
    models_df = spark.range(9000).selectExpr(
        "translate(string(id), '0123456789', 'abcdefghij') AS lookup_key",
        "'prefix' AS kind",
        "1L AS pos",
        "lookup_key || 'z' AS suggestion",
        "double(id) AS score",
    )
    table = KeyedTable.write(models_df, str(tmp_path), "lookup_key", 12)
    inputs_df = make_typed_inputs_df(spark, "the BC")
    result_df, n_rows = measure_shuffle(
        monkeypatch, partial(search.suggest_by_key, inputs_df, table)
    )
    assert (
        as_multiset(result_df) == as_multiset([(0, 1, "prefix", "bc", "bcz", 12.0)])
        and n_rows < 20
    )
    assert (
        sum_metric(table.read(search.get_lookup_keys(inputs_df)), "keyed_", "numFiles")
        == 1
    )


def test_cli_rebuild_replaces_previous_models(spark, tmp_path):
    def run_cli(*args):
        cli.main(list(map(str, args)))

    def build_and_suggest(build_name, line):
        corpus = write_text_files(tmp_path / build_name, text=[line] * 3)
        run_cli(
            "build-suggestions", corpus, tmp_path / f"{build_name}-counts", models_dir
        )
        run_cli("key-suggestions", models_dir, keyed_dir)
        run_cli("suggest", inputs_path, keyed_dir, output_dir)
        return as_multiset(
            search_bar.input_suggestions_table(spark, str(output_dir))
            .read()
            .select("input_id", "suggestion")
        )

    inputs_path, models_dir, keyed_dir, output_dir = (
        tmp_path / name for name in ("inputs", "models", "keyed", "answers")
    )
    now = datetime(2025, 1, 1)
    odd_tables.write_file(
        inputs_path, "typed_inputs", [(1, None, "red ", now), (2, None, "f", now)]
    )
    with pytest.raises(FileNotFoundError):
        run_cli("key-suggestions", models_dir, keyed_dir)
    assert build_and_suggest("old", "red fox") == as_multiset([(1, "fox"), (2, "fox")])
    assert build_and_suggest("new", "red hen") == as_multiset([(1, "hen"), (2, None)])
