"""Tests for text statistics against a pure Python reference, and for robust estimates on injected outliers."""

import random
from itertools import combinations

import numpy as np
import pytest

from kithspark.llm import mcd
from kithspark.llm.quality import drop_low_quality, evaluate_quality
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, edge_case_texts, prose


def test_statistics_and_rules_match_reference(spark):
    lang_source_pairs = [("en", "web"), (None, "web"), ("en", None), (None, None)]
    rows = [
        (*row, *lang_source_pairs[n % 4])
        for n, row in enumerate([*edge_case_texts(), (None, "<a> | #\r\nb\nb\n" * 9)])
    ]
    actual = evaluate_quality(make_documents_df(spark, rows)).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert as_multiset(
        [row[name] for name in columns] for row in actual
    ) == as_multiset(
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text, *_ in rows
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept is False if row.base_failed else row.kept is not None


def test_drops_outliers_per_source_even_when_heavily_duplicated(spark):
    rng = random.Random(7)

    def make_text() -> str:
        return prose(rng, rng.randint(40, 300))

    clean_rows = [(n, make_text(), "en", "web") for n in range(60)]
    clean_rows += [(n, make_text().upper(), "en", "telegrams") for n in range(100, 140)]
    # These texts are intentionally corrupted.
    bad_texts = [make_text().upper() for _ in range(15)] + [
        make_text().replace(" ", "### ") for _ in range(15)
    ]
    bad_texts += [
        " ".join(f"{word} {word}" for word in make_text().split()),
        "too short",
        *[bad_texts[0]] * 300,
    ]
    docs = make_documents_df(
        spark,
        clean_rows
        + [(1000 + n, text, "en", "web") for n, text in enumerate(bad_texts)],
    )
    assert as_multiset(drop_low_quality(docs)) == as_multiset(
        make_documents_df(spark, clean_rows)
    )


def test_estimates_are_robust_to_forty_percent_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 3000)
    contaminated = np.concatenate([clean[:1800], rng.normal([8, -5, 3], 1, (1200, 3))])
    rows = [
        (group, x)
        for group, points in enumerate([clean, contaminated])
        for x in points.tolist()
    ]
    points_df = create_small_df(spark, rows, "group int, x array<double>")
    clean_fit, contaminated_fit = sorted(
        mcd.fit_robust_estimates(points_df, [0.01] * 3).collect()
    )
    assert np.linalg.inv(np.reshape(clean_fit.precision, (3, 3))) == pytest.approx(
        covariance, rel=0.2, abs=0.3
    )
    assert contaminated_fit.centre == pytest.approx([1, 2, 3], abs=0.25)


def test_estimate_matches_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(0, 1, (7, 2)), rng.normal(25, 20, (5, 2))])
    best_subset = min(
        combinations(points, 7),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    points_df = create_small_df(
        spark, [(0, x) for x in points.tolist()], "group int, x array<double>"
    )
    assert mcd.fit_robust_estimates(
        points_df, [0.01] * 2
    ).first().centre == pytest.approx(np.mean(best_subset, axis=0))


def test_chi_square_quantiles_match_published_tables():
    assert mcd.chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)
