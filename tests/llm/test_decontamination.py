"""Tests for winnowing-based decontamination against a brute-force lookup of every window."""

import random

import pytest

from kithspark.llm import decontamination
from kithspark.llm.decontamination import benchmark_overlap, drop_contaminated
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, edge_case_texts


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("window, screen_cells", [(10, 1 << 22), (7, 1)])
def test_overlap_matches_brute_force_regardless_of_prefilter_size(
    spark, monkeypatch, window, screen_cells
):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_CELLS", screen_cells)
    rng = random.Random(6)
    rows = [*edge_case_texts(), (None, "one, two; three")]
    word_lists = [text.split() for _, text in rows if text and len(text.split()) > 70]
    items = [
        (n, ", ".join(rng.choice(word_lists)[-40 + n :][:n]).upper())
        for n in range(1, 30)
    ]
    items += [
        (100, None),
        (101, "?!"),
        (102, "a " * 40),
        (None, "one two three"),
        items[12],
        (7, "É-é"),
    ]
    actual = benchmark_overlap(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window
    ).collect()
    expected = [
        (doc_id, *brute_force.overlap(text, items, window)) for doc_id, text in rows
    ]
    assert as_multiset((*row[:3], *row.item_ids) for row in actual) == as_multiset(
        (*row[:3], *row[3]) for row in expected
    )


def test_windows_do_not_cross_document_boundaries(spark):
    clean_rows = [(1, "x a b"), (2, "c d y"), (3, None)]
    docs = (
        make_documents_df(spark, [*clean_rows, (4, "A, b. C d!"), (None, "a b c d")])
        .coalesce(1)
        .sort("doc_id")
    )
    decontaminated_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, "a b c d e")]), window=4
    )
    assert as_multiset(decontaminated_df) == as_multiset(
        make_documents_df(spark, clean_rows)
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
