"""Test suffix counts, level-wise counts, recurring phrases and the completion trie against in-memory results."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithspark.operators.text import frequent, suffix_counts
from kithspark.operators.text.completion_trie import (
    trie_completions,
    build_trie_nodes,
    walk_trie,
)
from kithspark.operators.text.frequent import frequent_phrases, find_recurring_phrases
from kithspark.operators.text.phrases import ngram_counts
from kithspark.operators.text.suffix_counts import counts_from_suffixes
from kithspark.plans import sieve, skew
from kithspark.sources.tables import load
from tests.helpers import (
    as_multiset,
    make_counts_df,
    make_lines_df,
    collect_as_dict,
    measure_shuffle,
)


def generate_lines(n_lines: int, n_words: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    words = [
        "a",
        "a'b",
        "ab",
        *("".join(rng.choices("abcdefgh", k=4)) for _ in range(n_words)),
    ]
    return [" ".join(rng.choices(words, k=rng.randrange(14))) for _ in range(n_lines)]


def count_ngrams(lines: list[str], max_words: int) -> Counter:
    return Counter(
        " ".join(words[start : start + size])
        for words in map(str.split, lines)
        for start in range(len(words))
        for size in range(1, min(max_words, len(words) - start) + 1)
    )


def expected_completions(counts: dict[str, int], top_k: int) -> list[tuple]:
    ranked = sorted(counts, key=lambda word: (-counts[word], word))
    return [
        (prefix, pos, word, counts[word])
        for prefix in {word[:size] for word in counts for size in range(1, len(word))}
        for pos, word in enumerate(
            [word for word in ranked if word[:-1].startswith(prefix)][:top_k], 1
        )
    ]


@pytest.mark.parametrize(
    "longest, hot_rows, n_split", [(5, 10**6, 1), (5, 12, 9999), (3, 12, 7), (1, 12, 2)]
)
def test_suffix_counts_are_exact_regardless_of_key_splitting(
    spark, monkeypatch, longest, hot_rows, n_split
):
    monkeypatch.setattr(suffix_counts, "SAMPLED_LINES", 0.5)
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(skew, "MAX_SPLIT_KEYS", n_split)
    lines = [
        *generate_lines(300, 3),
        *["one common line of six words"] * 50,
        "a " * 400,
    ]
    assert collect_as_dict(
        counts_from_suffixes(make_lines_df(spark, *lines), longest)
    ) == count_ngrams(lines, longest)


def test_hot_first_word_is_spread_across_partitions(spark, monkeypatch, settings):
    monkeypatch.setattr(suffix_counts, "SAMPLED_LINES", 0.5)
    monkeypatch.setattr(skew, "HOT_ROWS", 200)
    settings({"spark.sql.shuffle.partitions": "10"})
    lines_df = make_lines_df(
        spark, *(line.replace(" ", " of the ") for line in generate_lines(500, 2000))
    )
    counts_df = counts_from_suffixes(lines_df).filter("phrase LIKE 'of the %'")
    partition_sizes = [
        row[1] for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_suffix_and_levelwise_counts_shuffle_less_than_ngram_counts(
    spark, sample_dir, monkeypatch
):
    lines_df = load(spark, sample_dir, "corpus_lines")

    def shuffle_cost(count_fn, metric):
        return measure_shuffle(monkeypatch, lambda: count_fn(lines_df), metric)[1]

    assert shuffle_cost(
        counts_from_suffixes, "shuffleBytesWritten"
    ) < 0.6 * shuffle_cost(ngram_counts, "shuffleBytesWritten")
    assert shuffle_cost(frequent_phrases, "shuffleRecordsWritten") < 0.4 * shuffle_cost(
        ngram_counts, "shuffleRecordsWritten"
    )


@pytest.mark.parametrize("threshold, max_cells", [(2, 1 << 20), (2, 1), (10_000, 8)])
def test_frequent_phrases_are_exact_even_with_saturated_filter(
    spark, monkeypatch, threshold, max_cells
):
    monkeypatch.setattr(sieve, "MAX_CELLS", max_cells)
    lines = [
        *generate_lines(400, 8),
        *["exactly three times five words"] * 3,
        *["only twice"] * 2,
    ]
    expected = {
        phrase: n for phrase, n in count_ngrams(lines, 5).items() if n > threshold
    }
    assert (
        collect_as_dict(frequent_phrases(make_lines_df(spark, *lines), threshold))
        == expected
    )


@pytest.mark.parametrize("spelled_words", [16, 1])
def test_recurring_phrases_have_no_length_limit(spark, monkeypatch, spelled_words):
    monkeypatch.setattr(frequent, "SPELLED_WORDS", spelled_words)
    passage = " ".join(generate_lines(20, 50, seed=1)).split()[:60]
    excerpts = [
        " ".join(passage[start:end])
        for start, end in [(0, 16), (0, 17), (3, 35), (5, 60), (0, 32)]
    ]
    lines = [
        *generate_lines(100, 3),
        *excerpts,
        *[" ".join(passage)] * 3,
        "x " * 40,
        "y z " * 20,
        "lone",
    ]
    counts = {
        phrase: n
        for phrase, n in count_ngrams(lines, 100).items()
        if n > 2 and " " in phrase
    }
    max_extension_counts = Counter()
    for phrase, n in counts.items():
        for subphrase in (phrase.partition(" ")[2], phrase.rpartition(" ")[0]):
            max_extension_counts[subphrase] = max(max_extension_counts[subphrase], n)
    expected = [
        (p, len(p.split()), n, not max_extension_counts[p])
        for p, n in counts.items()
        if max_extension_counts[p] < n
    ]
    assert as_multiset(
        find_recurring_phrases(make_lines_df(spark, *lines))
    ) == as_multiset(expected)


def test_recurring_phrases_handle_null_empty_and_duplicate_lines(spark):
    edge_case_lines = [None, "", " ", "42", "lone"] * 3
    assert as_multiset(
        find_recurring_phrases(make_lines_df(spark, *edge_case_lines))
    ) == as_multiset([])
    result_df = find_recurring_phrases(
        make_lines_df(
            spark, *edge_case_lines, "Zig zag", "zig, zag!", *["zig zag zug"] * 3
        )
    )
    assert as_multiset(result_df) == as_multiset(
        [("zig zag", 2, 5, False), ("zig zag zug", 3, 3, True)]
    )


@pytest.mark.parametrize("max_cells", [1 << 20, 1])
def test_extension_counts_even_if_its_start_position_is_pruned(
    spark, monkeypatch, max_cells
):
    """No candidate starts at "b", which always follows "a", but "b c d e" still extends "c d e"."""
    monkeypatch.setattr(sieve, "MAX_CELLS", max_cells)
    result_df = find_recurring_phrases(
        make_lines_df(spark, *["a b c d e"] * 3, "x c d e")
    )
    assert as_multiset(result_df) == as_multiset(
        [("a b c d e", 5, 3, True), ("c d e", 3, 4, False)]
    )


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.text("abé🌿", min_size=2, max_size=7), st.integers(0, 3)))
def test_trie_yields_all_completions_with_at_most_two_nodes_per_word(counts):
    nodes = list(walk_trie(sorted(counts.items(), key=lambda item: item[0][:-1]), 2))
    assert len(nodes) <= 2 * len(counts)
    assert as_multiset(expected_completions(counts, 2)) == as_multiset(
        (prefix[:size], pos, word, -negated_count)
        for prefix, min_length, top_words in nodes
        for size in range(min_length, len(prefix) + 1)
        for pos, (negated_count, word) in enumerate(top_words, 1)
    )


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_range_partitioned_tries_yield_global_completions(spark, settings, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(6)
    words = ("".join(rng.choices("aab￮é🌿", k=rng.randint(1, 6))) for _ in range(400))
    counts = {word: rng.choice([0, 1, 1, 2**40]) for word in words}
    assert as_multiset(
        trie_completions(make_counts_df(spark, counts | {"a b": 9}), 3)
    ) == as_multiset(expected_completions(counts, 3))


def test_trie_compresses_long_word_into_one_node(spark):
    assert (
        build_trie_nodes(
            make_counts_df(spark, {"a" * 50_000: 1, "a" * 20_000 + "bb": 2, "cc": 1})
        ).count()
        <= 4
    )
