"""Tests for tokenization, n-grams and language models, using cases small enough to verify by hand."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithspark.functions import text
from kithspark.operators.text import language_models, phrases, search, suggestions
from kithspark.plans.small import create_small_df
from kithspark.sinks.table import Table
from kithspark.sources.lines import aggregate_phrase_counts
from kithspark.sources.tables import load
from tests import brute_force
from tests.helpers import as_multiset, make_counts_df, make_lines_df, collect_as_dict


def test_text_normalization(spark):
    expected = {
        'A <ref name="x">b</ref> c': "a b c",
        "</refa<ref/?<refB?'>": "refa",
        "see HTTP://x.y/z?q=1. Now": "see now",
        "a''b it's 'x o'c'd it’s": "a b it's x o'c'd it s",
        "éa bé2c": "a b c",
        " 42\t": "",
    }
    normalized_col = F.array_join(text.words(F.col("line")), " ")
    assert (
        collect_as_dict(make_lines_df(spark, *expected).select("line", normalized_col))
        == expected
    )


def test_long_lines_and_words_are_not_truncated(spark):
    word = "'".join("a" * 50_000)
    counts_df = phrases.ngram_counts(
        make_lines_df(spark, word, "x " * 100_000 + "end"), max_words=2
    )
    assert collect_as_dict(counts_df) == {
        word: 1,
        "x": 100_000,
        "x x": 99_999,
        "end": 1,
        "x end": 1,
    }


def test_ngrams_have_up_to_five_words_and_do_not_span_lines(spark):
    assert phrases.ngrams(make_lines_df(spark, "a b c d e f")).count() == 20
    documents_df = create_small_df(
        spark, [(1, "a b\r\nc\na"), (2, "a"), (3, None)], "doc_id bigint, text string"
    )
    assert as_multiset(phrases.document_phrase_counts(documents_df)) == as_multiset(
        [("a", 3, 2), ("b", 1, 1), ("c", 1, 1), ("a b", 1, 1)]
    )


def test_cooccurrence_counts_are_symmetric(spark):
    pairs_df = phrases.count_cooccurrences(make_lines_df(spark, "a b a", "c"), reach=2)
    assert as_multiset(pairs_df) == as_multiset(
        [("a", "b", 2), ("b", "a", 2), ("a", "a", 2)]
    )


def test_completions_exclude_exact_match_and_break_ties_alphabetically(spark):
    counts_df = make_counts_df(spark, {"a": 9, "ad": 2, "ac": 2, "ab": 2, "a z": 9})
    assert as_multiset(suggestions.prefix_completions(counts_df, top=2)) == as_multiset(
        [("a", 1, "ab", 2), ("a", 2, "ac", 2)]
    )


def test_probabilities_are_normalized_after_threshold_and_before_top_k(spark):
    counts_df = make_counts_df(spark, {"a b c": 9, "a b d": 3, "a b e": 2, "a": 50})
    assert as_multiset(
        suggestions.build_next_word_model(counts_df, threshold=2, top=1)
    ) == as_multiset([("a b", 1, "c", 9, 0.75)])


def test_next_word_model_takes_precedence_on_cell_conflict(spark):
    models_df = suggestions.build_suggestion_models(
        make_counts_df(spark, {"ab": 7, "ac": 4, "a ab": 3})
    )
    assert models_df.count() == 3
    assert suggestions.to_wide_rows(models_df).collect() == [
        ("a", {"ab": "1.0", "ac": "4"}, 2)
    ]


def test_kneser_ney_sums_to_one_over_seen_and_unseen_words(spark):
    model = language_models.fit_kneser_ney_bigrams(
        make_lines_df(spark, "a b a c", "a b c", "c c")
    ).collect()
    continuation_probs = {row.word: row.continuation for row in model}
    for context, backoff in {(row.context, row.backoff) for row in model}:
        seen_probs = {
            row.word: row.probability for row in model if row.context == context
        }
        total = sum(
            seen_probs.get(word, backoff * prob)
            for word, prob in continuation_probs.items()
        )
        assert total == pytest.approx(1)


def reference_probabilities(counts: dict, lines: list[str]) -> np.ndarray:
    context_totals = Counter()
    for phrase, n in counts.items():
        context_totals[tuple(phrase.split(" ")[:-1])] += n
    uniform_prob = 1 / (1 + sum(" " not in phrase for phrase in counts))
    rows = []
    for tokens in map(brute_force.words, lines):
        for end in range(1, len(tokens) + 1):
            row = [uniform_prob]
            for length in range(1, 6):
                phrase = tokens[end - length : end]
                total = context_totals[tuple(phrase[:-1])] if length <= end else 0
                row.append(
                    counts.get(" ".join(phrase), 0) / total if total else row[-1]
                )
            rows.append(row)
    return np.array(rows)


@pytest.mark.parametrize(
    "counts, perplexity", [({}, 1), ({"x": 5, "y": 1}, 3), ({"a": 5}, 1)]
)
def test_fit_mixture_handles_identical_or_zero_probability_models(
    spark, counts, perplexity
):
    probabilities_df = language_models.compute_word_probabilities(
        make_counts_df(spark, counts), make_lines_df(spark, "a a a")
    )
    assert language_models.fit_mixture(probabilities_df).perplexity == pytest.approx(
        perplexity, rel=0.005
    )


def test_coverage_gaps_are_classified_by_reason(spark):
    counts_df = make_counts_df(spark, {"ant": 5, "anthem": 3, "ant hill": 4})
    texts = [
        "ant",
        "ant ",
        "anthem",
        "an anthem",
        "anthem ",
        "zebra",
        "zebra ",
        "",
        None,
    ]
    rows = [(input_id, 1, typed_text) for input_id, typed_text in enumerate(texts)]
    inputs_df = create_small_df(
        spark, rows, "input_id bigint, user_id bigint, typed_text string"
    )
    assert as_multiset(
        search.find_coverage_gaps(
            inputs_df, suggestions.build_suggestion_models(counts_df), counts_df
        )
    ) == as_multiset(
        [
            ("prefix", "anthem", "complete_word", 2, 1),
            ("next", "anthem", "no_continuation", 1, 1),
            ("prefix", "zebra", "unknown_word", 1, 1),
            ("next", "zebra", "unknown_word", 1, 1),
        ]
    )
