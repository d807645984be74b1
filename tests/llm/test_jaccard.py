"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from kithspark.llm import jaccard
from kithspark.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.helpers import as_multiset
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, apply_random_edits, prose


def near_threshold_texts() -> list[tuple]:
    """Return short texts from a small vocabulary, so that many pairs fall right at the similarity threshold."""
    rng = random.Random(2)
    return [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for n in range(250)
    ]


def test_large_near_duplicate_cluster_verifies_few_pairs_per_document(
    spark, monkeypatch
):
    rng = random.Random(3)
    pair_counts = []
    original_verified = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verified(join, pairs),
    )
    base_text = prose(rng, 200)
    rows = [
        (0, base_text),
        *((n, apply_random_edits(rng, base_text, 2)) for n in range(1, 1500)),
    ]
    assert as_multiset(
        JaccardJoin(make_documents_df(spark, rows)).classes().select("component_id")
    ) == {(0,): 1500}
    assert sum(pair_counts) < 5 * len(rows)


def test_template_variants_cluster_without_generating_all_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(6)
    candidate_dfs = []
    original_join = jaccard.fan_out_join
    monkeypatch.setattr(
        jaccard,
        "fan_out_join",
        lambda *args: candidate_dfs.append(original_join(*args)) or candidate_dfs[-1],
    )

    def make_variant() -> str:
        return " ".join(
            f"w{i}" if i % 20 != 10 else f"w{i}v{rng.randrange(3)}" for i in range(400)
        )

    rows = [(n, make_variant()) for n in range(500)]
    clusters_df = (
        JaccardJoin(make_documents_df(spark, rows), 4, 0.85).classes().drop("doc_key")
    )
    assert as_multiset(clusters_df) == as_multiset(
        brute_force.similarity_classes(rows, 4, 0.85)
    )
    assert sum(pairs.count() for pairs in candidate_dfs) < 500 * len(rows)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = random.Random(4)
    text, other_text, null_id_text = (prose(rng, 200) for _ in range(3))
    expected = [
        (2, apply_random_edits(rng, text, 1)),
        (4, other_text),
        (5, None),
        (6, ""),
        (7, ""),
        (None, null_id_text),
    ]
    rows = [
        *expected,
        (3, text),
        (None, text),
        (4, other_text),
        (5, None),
        (None, null_id_text + " more"),
    ]
    assert as_multiset(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == as_multiset(make_documents_df(spark, expected))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        JaccardJoin(make_documents_df(spark, []), threshold=0)
