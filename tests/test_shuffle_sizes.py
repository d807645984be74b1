"""Tests that bound the shuffle size of the text operators. All words are synthetic."""

import random
from string import ascii_lowercase

from kithspark.operators.text import frequent, language_models, search
from kithspark.plans.small import create_small_df
from tests.helpers import (
    as_multiset,
    make_counts_df,
    make_lines_df,
    sum_metric,
    measure_shuffle,
)


def rare_words(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(ascii_lowercase[:-1], k=40)) for _ in range(n)]


def test_non_recurring_phrases_are_not_shuffled_as_text(spark, monkeypatch):
    words = rare_words(4000)
    lines = [" ".join(words[start : start + 50]) for start in range(0, 4000, 50)] + [
        "zig zag"
    ] * 3
    lines_df = make_lines_df(spark, *lines)
    result_df, n_bytes = measure_shuffle(
        monkeypatch, lambda: frequent.find_recurring_phrases(lines_df), "dataSize"
    )
    assert as_multiset(result_df) == as_multiset([("zig zag", 2, 3, True)])
    assert n_bytes < 5 * sum(map(len, lines))


def test_rare_neighbours_of_recurring_phrases_are_not_shuffled(spark, monkeypatch):
    rng, words = random.Random(2), rare_words(30)
    lines = [" ".join(rng.choices(words, k=50)) for _ in range(80)]
    lines_df = make_lines_df(spark, *lines)
    result_df, n_bytes = measure_shuffle(
        monkeypatch, lambda: frequent.find_recurring_phrases(lines_df), "dataSize"
    )
    assert result_df.count() > 500
    assert n_bytes < 10 * sum(map(len, lines))


def test_full_context_is_not_shuffled_for_every_ngram_model(spark):
    line = " ".join([*rare_words(1000), "zig zag"])
    counts_df = make_counts_df(spark, {"zig": 1, "zag": 3, "zig zag": 1, "zig zug": 1})
    probabilities_df = language_models.compute_word_probabilities(
        counts_df, make_lines_df(spark, line)
    )
    expected = [
        (1 / 3, *[0] * 5, 1000),
        (1 / 3, *[0.25] * 5, 1),
        (1 / 3, 0.75, *[0.5] * 4, 1),
    ]
    assert as_multiset(probabilities_df) == as_multiset(expected)
    assert sum_metric(probabilities_df, "^Exchange", "dataSize") < 60 * len(line)


def test_words_matching_no_input_are_not_exploded_into_prefixes(spark):
    texts_df = create_small_df(
        spark, [(1, " ".join([*rare_words(500), "zig"]))], "uid bigint, content string"
    )
    inputs_df = create_small_df(
        spark, [(9, 1, "zi")], "input_id bigint, user_id bigint, typed_text string"
    )
    global_completions_df = create_small_df(
        spark, [("zi", "zip", 1)], "prefix string, suggestion string, pos bigint"
    )
    result_df = search.complete_personalized(inputs_df, texts_df, global_completions_df)
    assert as_multiset(result_df) == as_multiset(
        [(9, 1, "zig", 1, None), (9, 2, "zip", 0, 1)]
    )
    assert sum_metric(result_df, "Generate", "numOutputRows") < 1000
