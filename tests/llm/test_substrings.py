"""Tests for relative Lempel-Ziv deduplication against a brute-force reference that stores every window."""

import random

import pytest

from kithspark.llm.substrings import find_duplicate_factors, remove_repeated_passages
from tests.helpers import as_multiset, sum_metric
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df


def overlapping_repeat_texts() -> list[tuple]:
    """Return texts whose repeats frequently overlap each other and cross block boundaries."""
    rng = random.Random(1)
    return [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in rng.sample(range(99), 40)
    ]


def test_finds_repeat_spanning_factor_boundary(spark):
    """A plain greedy parse would match "a b c d" and miss "e", which is shorter than the window."""
    docs = make_documents_df(
        spark, [(1, "a b c d"), (2, "x c d e"), (3, "a b c d e f")]
    )
    factors = find_duplicate_factors(docs, window=3).selectExpr(
        "doc_key.doc_id", "* EXCEPT (doc_key)"
    )
    assert as_multiset(factors) == as_multiset([(3, 0, 4, 1, 0), (3, 2, 5, 2, 1)])


def test_removal_preserves_surrounding_whitespace_and_other_columns(spark):
    unchanged_rows = [(1, "a b c"), (None, "a b c"), (3, None)]
    cleaned = remove_repeated_passages(
        make_documents_df(spark, [*unchanged_rows, (2, " é\n\na\tb c  z\n")]), window=3
    )
    assert as_multiset(cleaned) == as_multiset(
        make_documents_df(spark, [*unchanged_rows, (2, " é\n\nz\n")])
    )


def test_boilerplate_heavy_text_is_parsed_against_shared_passages_only(spark):
    rng = random.Random(4)
    sentences = [" ".join(f"s{n}w{pos}" for pos in range(12)) for n in range(40)]
    rows = [(doc_id, " ".join(rng.choices(sentences, k=40))) for doc_id in range(150)]
    factors = find_duplicate_factors(make_documents_df(spark, rows), window=20)
    assert sum_metric(factors, "MapInArrow", "pythonDataSent") < 5 * sum(
        len(text) for _, text in rows
    )
    covered = {
        (row.doc_key.doc_id, pos)
        for row in factors.collect()
        for pos in range(row.start, row.end)
    }
    expected = brute_force.deduplicate_substrings(rows, 20)
    for doc_id, text in rows:
        assert [
            word
            for pos, word in enumerate(text.split())
            if (doc_id, pos) not in covered
        ] == expected[doc_id]
