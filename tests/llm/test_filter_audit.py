"""Tests for trie deduplication against brute force, and for the filter audit against sequential filtering."""

import random
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithspark.llm import text_tries
from kithspark.llm.filter_audit import audit_filters
from kithspark.llm.storage import settle
from kithspark.llm.text_tries import (
    RadixTrie,
    drop_exact_duplicates,
    partition_by_prefix,
    find_exact_duplicates,
)
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset
from tests.llm.corpora import make_documents_df, edge_case_texts, prose

SIMILAR_TEXTS = st.lists(st.sampled_from(["a", "b", "\0", "a" * 40])).map("".join)


def is_later_duplicate(rows, doc_id, text) -> bool:
    matching_ids = [
        other_id
        for other_id, other_text in rows
        if other_id is not None and (other_text or "") == (text or "")
    ]
    return doc_id is not None and doc_id > min(matching_ids)


def skewed_texts() -> list[tuple]:
    """Return rows where a third are exact duplicates and another third differ only after a long common prefix."""
    rng = random.Random(2)
    prefix = prose(rng, 500)[:3000]
    texts = [[prefix, f"{prefix}{n % 400}", prose(rng, 9)][n % 3] for n in range(1500)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 9), SIMILAR_TEXTS)))
def test_trie_flags_duplicates_of_lower_ids(rows):
    trie = RadixTrie()
    for index, (doc_id, text) in enumerate(rows):
        trie.insert(text.encode(), (doc_id, index))
    expected = [
        ((row[0], index), row[1].encode(), is_later_duplicate(rows, *row))
        for index, row in enumerate(rows)
    ]
    assert sorted(trie.traverse()) == sorted(expected)


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for n in range(1500):
        trie.insert(b"a" * n, (n, 0))
    assert [is_duplicate for *_, is_duplicate in trie.traverse()] == [False] * 1500


@pytest.mark.parametrize(
    "trie_bytes, max_crowded", [(32 << 20, 1000), (2000, 1000), (2000, 2)]
)
def test_drops_exact_duplicates_regardless_of_trie_and_range_size(
    spark, monkeypatch, trie_bytes, max_crowded
):
    monkeypatch.setattr(text_tries, "TRIE_BYTES", trie_bytes)
    monkeypatch.setattr(text_tries, "MAX_CROWDED_PREFIXES", max_crowded)
    long_text = "x" * 300_000
    rows = [
        *edge_case_texts(),
        *skewed_texts()[:300],
        (None, "one"),
        (1, long_text),
        (2, f"{long_text}y"),
        (3, long_text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert as_multiset(deduplicated_df.select("doc_id", "text")) == as_multiset(
        row for row in rows if not is_later_duplicate(rows, *row)
    )


def test_duplicates_and_long_common_prefixes_do_not_skew_partitions(spark, settings):
    docs = settle(make_documents_df(spark, skewed_texts()))
    settings({"spark.sql.shuffle.partitions": "10"})
    candidates_df, known_duplicates_df = partition_by_prefix(docs)
    partition_sizes = [
        row[1]
        for row in candidates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) < 150
        and sum(partition_sizes) <= 1003
        and known_duplicates_df.count() >= 497
    )


def test_audit_matches_sequential_filtering_for_every_order(spark):
    texts = [*edge_case_texts(), (None, "one")]
    rows = [
        (doc_id, text, [None, "en", "de"][len(text or "") % 3])
        for doc_id, text in texts
    ]
    good_ids = {doc_id for doc_id, _ in texts[:-1:2]}
    labels = [
        (doc_id, label) for doc_id in good_ids for label in (True, False, None)
    ] + [(None, True), (1234, True)]
    predicates = {
        "short": lambda row: row[1] is not None and len(row[1]) < 500,
        "accent": lambda row: "é" in (row[1] or ""),
        "copy": lambda row: is_later_duplicate(texts, *row[:2]),
    }

    expected = []
    for lang in (None, "en", "de"):
        lang_rows, steps = [row for row in rows if row[2] == lang], []
        for order in permutations(predicates):
            remaining = lang_rows
            for step, name in enumerate(order, 1):
                removed, remaining = list(filter(predicates[name], remaining)), [
                    r for r in remaining if not predicates[name](r)
                ]
                n_redundant = sum(map(predicates[name], lang_rows)) - len(removed)
                n_unique = sum(
                    [n for n in predicates if predicates[n](row)] == [name]
                    for row in lang_rows
                )
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    sum(row[0] in good_ids for row in removed),
                )
                steps.append((lang, ">".join(order), step, name, *counts))
        expected += [
            (*row, sum(other[5] for other in steps if other[3] == row[3]))
            for row in steps
        ]

    docs = make_documents_df(spark, rows)
    filters = dict(
        zip(
            predicates,
            [
                F.length("text") < 500,
                F.col("text").contains("é"),
                find_exact_duplicates(docs),
            ],
        )
    )
    labels = create_small_df(spark, labels, "doc_id long, good boolean")
    assert as_multiset(
        audit_filters(docs, filters, F.col("lang"), labels, ">")
    ) == as_multiset(expected)


def test_audit_rejects_zero_or_too_many_filters(spark):
    for filters in ({}, dict.fromkeys("ABCDEFGH", F.lit(True))):
        with pytest.raises(ValueError):
            audit_filters(make_documents_df(spark, []), filters, F.col("lang"))
